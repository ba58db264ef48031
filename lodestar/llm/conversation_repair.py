"""Repair conversations so that an optional system turn is followed by question and answer in turn.

Every turn gets at most one fault, the first that holds: ``blank`` (no text), ``duplicate``
(role and text came earlier in the conversation) or ``truncated`` (the text does not end
a sentence).  The cheapest edits then turn the roles into ``s?(ua)+`` or nothing: keep a
turn (K), give it another role (R), delete it (D) or insert an empty turn (I).  Blank
and duplicate turns are always deleted; a truncated turn that stays costs extra.  Of
equally cheap ways the one whose letters come first in ASCII order is taken.

*Checkpoints.*  The cost of finishing a conversation from a turn on depends only on which
of four states the turns before it lead to.  These costs are computed from the last turn
to the first, and the edits are read off from the first to the last.  A long
conversation is cut into blocks of about the square root of its length.  Only the costs
at the edges of blocks are kept; each block computes those inside it again when
its edits are read off.  So no task holds more than a block, or one small row for each
block of a conversation.

Turns are ordered by number (null first), then role, then text, so repeated rows stay
separate turns.  Null roles and texts are empty.  Texts may be of any length.  An empty
table gives an empty result.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

from lodestar.operators.sequence import ranks_in_key

RELABEL, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
# Conversations up to this many turns are one block.
SHORT = 1000

# What the turns so far lead to: nothing yet, a system turn, a question or an answer.
# The role a new turn needs there, and the state that this role leads to.
_NEEDED = ("u", "u", "a", "u")
_NEXT = (2, 2, 3, 2)
_NEVER = 1 << 60
_FINISHED = (0, _NEVER, _NEVER, 0)
# How a turn looks to the program: its role's first letter, as a capital if the text is
# truncated, or this sign if it has to go.
_GONE = "-"


def _kept_state(state: int, role: str) -> int | None:
    """The state after keeping a turn of ``role``, or None where it cannot stand."""
    if role == "s" and state == 0:
        return 1
    return _NEXT[state] if role == _NEEDED[state] else None


def _with_inserts(costs: list[int]) -> list[int]:
    """Costs before a turn when turns may be inserted there first."""
    for _ in range(2):
        costs = [min(c, INSERT + costs[_NEXT[state]]) for state, c in enumerate(costs)]
    return costs


def _choices(turn: str, state: int) -> list[tuple[str, int, int]]:
    """What can be done with a turn in ``state``, in ASCII order: letters, cost and the state after it."""
    found = [("D", DELETE, state)]
    if turn != _GONE:
        extra = UNFINISHED if turn.isupper() else 0
        after = _kept_state(state, turn.lower())
        if after is not None:
            found.append(("K", extra, after))
        found.append(("R" + _NEEDED[state], RELABEL + extra, _NEXT[state]))
    return found


def finishing_costs(turns: str, after: list[int]) -> list[list[int]]:
    """For every turn and the end: the cost of all that follows, by state."""
    costs = [list(after)]
    for turn in reversed(turns):
        later = costs[-1]
        costs.append(_with_inserts([min(c + later[to] for _, c, to in _choices(turn, state)) for state in range(4)]))
    return costs[::-1]


def block_edits(turns: str, state: int, after: list[int], last: bool) -> tuple[list[str], int]:
    """The edits at each turn of a block and the state they lead to.

    An edit is its letter, with the new role's first letter if it gives one.  Inserted
    turns stand before the edit of the turn that they come before; those at the very
    end are an entry of their own.
    """
    costs, edits = finishing_costs(turns, after), []
    for at, turn in enumerate(turns):
        written = ""
        while True:
            left = costs[at][state]
            fits = [(letters, to) for letters, c, to in _choices(turn, state) if c + costs[at + 1][to] == left]
            if fits and (fits[0][0] == "D" or INSERT + costs[at][_NEXT[state]] != left):
                edits.append(written + fits[0][0])
                state = fits[0][1]
                break
            written, state = written + "I" + _NEEDED[state], _NEXT[state]
    if last:
        written = ""
        while costs[-1][state]:
            written, state = written + "I" + _NEEDED[state], _NEXT[state]
        edits.append(written)
    return edits, state


def _series(function, kind):
    """``function`` over the values of each row, as a column function."""
    return F.pandas_udf(lambda *columns: pd.Series([function(*row) for row in zip(*columns)], dtype=object), kind)


def _block_costs(turns: str) -> list[int]:
    """Cheapest way through a block from each state to each other, row by row."""
    ways = [finishing_costs(turns, [0 if state == end else _NEVER for state in range(4)])[0] for end in range(4)]
    return [min(_NEVER, ways[end][state]) for state in range(4) for end in range(4)]


def _edge_costs(blocks) -> list[list[int]]:
    """Finishing costs after each block of a conversation, from all blocks' costs in order."""
    after = [_with_inserts(list(_FINISHED))]
    for ways in reversed(blocks[1:]):
        after.append(_with_inserts([min(ways[4 * state + end] + after[-1][end] for end in range(4)) for state in range(4)]))
    return [[int(c) for c in costs] for costs in reversed(after)]


def _first_states(leads) -> list[int]:
    """The state in which each block begins, from where each block leads to."""
    states = [0]
    for to in leads[:-1]:
        states.append(int(to[states[-1]]))
    return states


def _block_edges(turns: DataFrame) -> DataFrame:
    """``begins`` and ``after`` of every block: the state it starts in and the finishing costs after it."""
    longs, nested = ArrayType(LongType()), ArrayType(ArrayType(LongType()))
    blocks = turns.groupBy("conv_id", "block").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("position", "code")))["code"], "").alias("codes"))
    in_order = lambda name: F.array_sort(F.collect_list(F.struct("block", name)))[name]
    costs = blocks.withColumn("ways", _series(_block_costs, longs)("codes")).groupBy("conv_id").agg(in_order("ways").alias("ways"))
    after = costs.select("conv_id", F.posexplode(_series(_edge_costs, nested)("ways")).alias("block", "after"))
    leads = _series(lambda codes, costs: [block_edits(codes, s, costs, False)[1] for s in range(4)], longs)
    edged = blocks.join(after, ["conv_id", "block"]).select("conv_id", "block", "after", leads("codes", "after").alias("leads"))
    begins = edged.groupBy("conv_id").agg(in_order("leads").alias("leads")).select(
        "conv_id", F.posexplode(_series(_first_states, longs)("leads")).alias("block", "begins"))
    return edged.select("conv_id", "block", "after").join(begins, ["conv_id", "block"])


def faulty_turns(conversations: DataFrame) -> DataFrame:
    """Turns with their ``position`` in the conversation and their ``fault``, null for none."""
    said = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                F.coalesce("text", F.lit("")).alias("text"), F.lit(1).alias("one"))
    order = [F.col("turn").asc_nulls_first(), F.col("role").asc(), F.col("text").asc()]
    turns = ranks_in_key(said, "conv_id", order, "one").withColumn("position", F.col("_dense") - 1).withColumn(
        "says", F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256))
    repeated = turns.groupBy("conv_id", "says").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    end = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*$", 1)
    fault = (F.when(end == "", "blank").when(F.col("position") > F.col("first"), "duplicate")
             .when(~end.isin(".", "!", "?"), "truncated"))
    return turns.join(repeated.drop("n"), ["conv_id", "says"], "left").select(
        "conv_id", "turn", "position", "role", "text", fault.alias("fault"))


def repair(conversations: DataFrame, short: int = SHORT) -> DataFrame:
    """One row per conversation and block: its turns as they were (``before``) and the ``edits`` in order.

    An edit has its letter, the fault of its turn, and the role and text after it.
    """
    first = F.substring("role", 1, 1)
    role = F.when(first.isin("s", "u", "a"), first).otherwise("x")
    code = F.when(F.col("fault").isin("blank", "duplicate"), _GONE).when(F.col("fault") == "truncated", F.upper(role)).otherwise(role)
    turns = faulty_turns(conversations).withColumn("code", code)
    long = turns.groupBy("conv_id").agg(F.max("position").alias("last")).filter(F.col("last") >= short).select(
        "conv_id", F.greatest(F.lit(short), F.ceil(F.sqrt("last"))).alias("length"), "last")
    length = F.coalesce("length", F.lit(short))
    blocked = turns.join(long, "conv_id", "left").withColumn("block", F.floor(F.col("position") / length).cast("int"))
    gathered = blocked.groupBy("conv_id", "block").agg(
        F.array_sort(F.collect_list(F.struct("position", "turn", "role", "text", "fault", "code"))).alias("before"),
        (F.max("position") >= F.coalesce(F.max("last"), F.lit(0))).alias("final"))
    edges = _block_edges(blocked.filter("last is not null"))
    finished = F.array(*[F.lit(c).cast("long") for c in _with_inserts(list(_FINISHED))])
    edits_of = _series(lambda codes, state, after, last: block_edits(codes, state, list(after), last)[0], ArrayType(StringType()))
    planned = gathered.join(edges, ["conv_id", "block"], "left").withColumn("plan", edits_of(
        F.array_join("before.code", ""), F.coalesce("begins", F.lit(0)), F.coalesce("after", finished), "final"))

    names = lambda letter, old: F.when(letter == "u", "user").when(letter == "a", "assistant").otherwise(old)

    def written(plan: Column, at: Column) -> Column:
        item = F.get("before", at)
        return F.transform(F.regexp_extract_all(plan, F.lit("[A-Z][a-z]?"), F.lit(0)), lambda e: F.struct(
            F.substring(e, 1, 1).alias("edit"), F.when(~e.startswith("I"), item["fault"]).alias("fault"),
            names(F.substring(e, 2, 1), item["role"]).alias("role"),
            F.when(e.startswith("I"), "").otherwise(item["text"]).alias("text")))

    return planned.select("conv_id", "block", "before", F.flatten(F.transform("plan", written)).alias("edits"))


def repair_audit(conversations: DataFrame, listed: DataFrame | None = None, short: int = SHORT) -> DataFrame:
    """One row per conversation: its faults, the cost and letters of its repair, and a checksum of the result.

    ``gaps`` counts missing turn numbers and ``illegal`` neighbours whose roles do not follow each
    other.  ``listed`` may name conversations (``conv_id``) to report even without turns.
    A checksum covers a whole conversation, so its texts meet in one row here; the
    repair itself never gathers more than a block.
    """
    count = lambda items, test: F.size(F.filter(items, test))
    edit_cost = lambda e: (F.when(e["edit"] == "D", DELETE).when(e["edit"] == "R", RELABEL).when(e["edit"] == "I", INSERT).otherwise(0)
                           + F.when((e["edit"] != "D") & (e["fault"] == "truncated"), UNFINISHED).otherwise(0))
    lines = F.transform(F.filter("edits", lambda e: e["edit"] != "D"), lambda e: F.concat(e["role"], F.lit(":"), e["text"]))
    having = lambda fault: count("before", lambda t: t["fault"] == fault).cast("long").alias(fault)
    faults = [having(fault) for fault in ("blank", "duplicate", "truncated")]
    blocks = repair(conversations, short).select(
        "conv_id", *faults, F.aggregate("edits", F.lit(0), lambda a, e: a + edit_cost(e)).cast("long").alias("cost"),
        F.struct("block", F.array_join("edits.edit", "").alias("audit"), lines.alias("lines"),
                 F.transform("before", lambda t: F.substring(t["role"], 1, 1)).alias("roles")).alias("part"))
    whole = blocks.groupBy("conv_id").agg(*[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "cost")],
                                          F.array_sort(F.collect_list("part")).alias("parts"))
    roles = F.flatten("parts.roles")
    neighbours = F.zip_with(F.slice(roles, 1, F.size(roles) - 1), F.slice(roles, 2, F.size(roles)), lambda a, b: F.concat(a, b))
    turns = conversations.groupBy(F.col("conv_id").alias("numbered")).agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    audited = whole.join(turns, F.col("conv_id") == F.col("numbered")).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated",
        count(neighbours, lambda pair: ~pair.isin("su", "ua", "au")).cast("long").alias("illegal"), "cost",
        F.array_join("parts.audit", "").alias("audit"),
        F.sha2(F.array_join(F.flatten("parts.lines"), "\n"), 256).alias("repaired_sha256"))
    if listed is None:
        return audited
    return listed.select("conv_id").distinct().join(audited, "conv_id", "left").fillna(0).fillna("", ["audit"]).withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
