"""Format conversations for training within a token budget.

A conversation is cut into windows between turns.  Running totals of turn
tokens choose the cuts: a window takes turns until the next one would pass its
room.  Every later window repeats the system turn and a limited tail of the
turns before it, so the model sees context; repeated turns are masked, so each
assistant text is a training target exactly once.

A turn is written as ``<|im_start|>role``, a line feed, the text and
``<|im_end|>`` with a line feed.  Texts may hold such marks themselves: a
backslash is put between their ``<`` and ``|`` and taken out again on reading.

A turn longer than the room gets a window of its own.  Null text and null roles
are empty.  Turns are ordered by number, then role, then text, so repeated rows
stay separate turns.  Very long conversations are worked on in blocks of
``BLOCK_TURNS`` turns, counted by position, so gaps between turn numbers do not
matter.  A new block starts a new window, which repeats the last turns of the
block before it like any other.  An empty table gives no windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.operators.sequence import ranks_in_key

BUDGET = 4096
HISTORY_TOKENS = 512
HISTORY_TURNS = 4
BLOCK_TURNS = 1024
# Bytes per token for the budget; a stand-in for a tokenizer's count.
TOKEN_BYTES = 4
START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """``text`` without any ``<|``; each mark gains one backslash."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _escape_role(role: Column) -> Column:
    for char, code in (("%", "%25"), ("\n", "%0A"), ("<", "%3C")):
        role = F.replace(role, F.lit(char), F.lit(code))
    return role


def _unescape_role(role: Column) -> Column:
    for char, code in (("<", "%3C"), ("\n", "%0A"), ("%", "%25")):
        role = F.replace(role, F.lit(code), F.lit(char))
    return role


def _running_totals(tokens: Column) -> Column:
    """Tokens up to and including each turn."""
    start = F.struct(F.lit(0).cast("long").alias("sum"), F.array().cast("array<bigint>").alias("all"))
    step = lambda a, x: F.struct((a["sum"] + x).alias("sum"), F.array_append(a["all"], a["sum"] + x).alias("all"))
    return F.aggregate(tokens, start, step, lambda a: a["all"])


def _window_starts(totals: Column, room: Column, first: Column) -> Column:
    """Numbers of the turns at which windows start, from turn ``first`` on."""
    start = F.struct(F.array(first).alias("starts"), F.coalesce(F.get(totals, first - 1), F.lit(0)).cast("long").alias("before"))

    def step(a: Column, i: Column) -> Column:
        full = (F.get(totals, i) - a["before"] > room) & (i > F.element_at(a["starts"], -1))
        return F.when(full, F.struct(F.array_append(a["starts"], i).alias("starts"), F.get(totals, i - 1).alias("before"))
                      ).otherwise(a)

    return F.aggregate(F.sequence(first, F.size(totals) - 1), start, step, lambda a: a["starts"])


def _loss_spans(segments: Column) -> Column:
    """Character ranges of target texts in the joined segments."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,stop:int>>").alias("spans"))

    def step(a: Column, s: Column) -> Column:
        begin = a["at"] + len(START) + F.length(s["role"]) + 1
        stop = begin + F.length(s["text"])
        span = F.struct(begin.alias("start"), stop.alias("stop"))
        return F.struct((stop + len(END)).alias("at"),
                        F.when(s["target"], F.array_append(a["spans"], span)).otherwise(a["spans"]).alias("spans"))

    return F.aggregate(segments, start, step, lambda a: a["spans"])


def _in_blocks(turns: DataFrame) -> DataFrame:
    """Sorted turns of each block, led by ``carried`` turns from the end of the block before."""
    block = F.floor(F.col("item.position") / BLOCK_TURNS).cast("long")
    at_end = F.col("item.position") % BLOCK_TURNS >= BLOCK_TURNS - HISTORY_TURNS
    dealt = turns.select("conv_id", "item", F.explode(F.when(at_end, F.array(block, block + 1)).otherwise(F.array(block))).alias("block"))
    blocks = dealt.groupBy("conv_id", "block").agg(F.array_sort(F.collect_list("item")).alias("items"))
    carried = F.size(F.filter("items", lambda x: x["position"] < F.col("block") * BLOCK_TURNS))
    return blocks.withColumn("carried", carried).filter(F.col("carried") < F.size("items"))


def format_windows(conversations: DataFrame, budget: int = BUDGET, history_tokens: int = HISTORY_TOKENS) -> DataFrame:
    """One row per window: ``text``, ``loss_spans`` and how many leading turns are ``repeated``."""
    role = F.coalesce("role", F.lit(""))
    text = escape(F.coalesce("text", F.lit("")))
    said = conversations.select(
        "conv_id", F.lit(1).alias("one"),
        F.struct(F.col("turn"), _escape_role(role).alias("role"), text.alias("text"), (role == "assistant").alias("target"),
                 F.ceil((F.octet_length(text) + F.octet_length(role)) / TOKEN_BYTES + 4).alias("tokens")).alias("item"))
    turns = ranks_in_key(said, "conv_id", [F.col("item").asc()], "one").select(
        "conv_id", F.struct((F.col("_dense") - 1).alias("position"), "item.*").alias("item"))
    systems = turns.filter(F.col("item.role") == "system").groupBy(F.col("conv_id").alias("system_conv")).agg(
        F.min("item").alias("system"))
    joined = _in_blocks(turns).join(systems, F.col("conv_id").eqNullSafe(F.col("system_conv")), "left")
    room = budget - history_tokens - F.coalesce(F.col("system.tokens"), F.lit(0))
    totals = joined.withColumn("totals", _running_totals(F.transform("items", lambda x: x["tokens"])))
    starts = totals.withColumn("starts", _window_starts(F.col("totals"), room, F.col("carried")))
    windows = starts.select("*", F.posexplode("starts").alias("window", "first"))

    stop = F.coalesce(F.get("starts", F.col("window") + 1), F.size("items"))
    own = F.slice("items", F.col("first") + 1, stop - F.col("first"))
    tail_from = F.greatest(F.lit(0), F.col("first") - HISTORY_TURNS)
    upto = F.get("totals", F.col("first") - 1)
    tail = F.filter(
        F.transform(F.slice("items", tail_from + 1, F.col("first") - tail_from), lambda x, i: F.struct(
            (upto - F.get("totals", tail_from + i) + x["tokens"]).alias("cost"), x.alias("item"))),
        lambda x: (x["cost"] <= history_tokens) & ~x["item"].eqNullSafe(F.col("system")))
    masked = lambda x: x.withField("target", F.lit(False))
    lead = F.when(F.col("system.position") < F.get("items", F.col("first"))["position"], F.array("system")).otherwise(F.slice("items", 1, 0))
    repeated = F.transform(F.concat(lead, F.transform(tail, lambda x: x["item"])), masked)
    shaped = windows.select("conv_id", "block", "window", repeated.alias("context"), own.alias("own")).withColumn(
        "segments", F.concat("context", "own"))
    written = F.transform("segments", lambda s: F.concat(F.lit(START), s["role"], F.lit("\n"), s["text"], F.lit(END)))
    return shaped.select("conv_id", "block", "window", F.array_join(written, "").alias("text"),
                         _loss_spans(F.col("segments")).alias("loss_spans"), F.size("context").alias("repeated"))


def read_windows(windows: DataFrame) -> DataFrame:
    """Turns and target texts of each window, read back from its text; repeated turns are left out."""
    marked = F.split("text", r"<\|im_start\|>")
    parts = F.slice(marked, F.col("repeated") + 2, F.size(marked))
    turns = F.transform(parts, lambda p: F.struct(
        _unescape_role(F.substring_index(p, "\n", 1)).alias("role"),
        unescape(F.substr(p, F.instr(p, "\n") + 1, F.length(p) - F.instr(p, "\n") - len(END))).alias("text")))
    targets = F.transform("loss_spans", lambda s: unescape(F.substr(F.col("text"), s["start"] + 1, s["stop"] - s["start"])))
    return windows.select("conv_id", "block", "window", turns.alias("turns"), targets.alias("targets"),
                          F.length("text").alias("chars"))


def digest(windows: DataFrame) -> DataFrame:
    """One row per conversation with checksums of what its windows hold.

    A checksum covers a whole conversation, so its texts meet in one row here;
    formatting itself never gathers more than a block.
    """
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    per_window = read_windows(windows).select("conv_id", "chars", F.struct(
        "block", "window", F.size("turns").alias("n"), said.alias("said"), F.array_join("targets", "").alias("loss")).alias("w"))
    whole = per_window.groupBy("conv_id").agg(F.array_sort(F.collect_list("w")).alias("w"), F.sum("chars").alias("formatted_chars"))
    joined = whole.select("conv_id", "formatted_chars", F.aggregate("w", F.lit(0), lambda a, x: a + x["n"]).alias("n_turns"),
                          F.array_join(F.col("w.said"), "").alias("said"), F.array_join(F.col("w.loss"), "").alias("loss"))
    return joined.select(
        "conv_id", F.col("n_turns").cast("long").alias("n_turns"), F.sha2("said", 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"))
