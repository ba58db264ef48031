"""Conversation repair against a search through all edits, in one block and in several."""

import hashlib
import heapq
import random
import re

import pytest

from lodestar.llm.conversation_repair import repair_audit

GRAMMAR = re.compile(r"(s?(ua)+)?")


def plain(rows):
    """Cheapest edits by searching in order of cost and letters; ``rows`` are the sorted turns."""
    faults, seen = [], set()
    for _, role, text in rows:
        text = text or ""
        solid = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not solid else "duplicate" if (role, text) in seen else
                      "truncated" if solid[-1] not in ".!?" else None)
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, roles, lines = heapq.heappop(queue)
        if at == len(rows) and GRAMMAR.fullmatch(roles):
            break
        if (at, roles[-2:] if roles != "s" else roles) in done:
            continue
        done.add((at, roles[-2:] if roles != "s" else roles))
        steps = [("I", 3, 0, r, "") for r in ("user", "assistant")]
        if at < len(rows):
            _, role, text = rows[at]
            steps.append(("D", 4, 1, None, None))
            if faults[at] not in ("blank", "duplicate"):
                extra = 3 if faults[at] == "truncated" else 0
                steps += [("K", extra, 1, role or "", text)] + [("R", 3 + extra, 1, r, text) for r in ("user", "assistant")]
        for letter, more, used, role, text in steps:
            grown = roles if role is None else roles + (role[:1] or "?")
            if re.fullmatch(r"(s?(ua)*u?)?", grown):
                heapq.heappush(queue, (cost + more, audit + letter, at + used, grown,
                                       lines if role is None else lines + (f"{role}:{text}",)))
    turns = [t for t, _, _ in rows if t is not None]
    initials = [(role or "")[:1] for _, role, _ in rows]
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up_rows():
    """Made-up conversations with every kind of fault, nulls, repeated rows and unknown roles."""
    pick = random.Random(5)
    texts = ["Why?", "Because.", "Well", "No!", " \n", "", None, "And then.", "So", "Fine. \t"]
    roles = ["user", "assistant", "system", "user", "assistant", None, "tool"]
    rows = [(c, pick.choice([None, *range(12)]), pick.choice(roles), pick.choice(texts)) for c in range(60) for _ in range(pick.randrange(1, 9))]
    return rows + [(99, t, r, f"Line {t}{'.' * (t % 3)}") for t, r in enumerate(["system", *["user", "assistant"] * 9, "user"]) if t % 7 != 3]


@pytest.mark.parametrize("short", [1000, 2])
def test_equals_a_search_through_all_edits(spark, short):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    listed = spark.createDataFrame([(c,) for c in {r[0] for r in rows} | {-5}], "conv_id long")
    got = {r["conv_id"]: tuple(r)[1:] for r in repair_audit(df, listed, short).collect()}
    order = lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
    for conv in got:
        own = sorted((r for r in rows if r[0] == conv), key=order)
        want = plain([(t, role, text or "") for _, t, role, text in own])
        assert got[conv] == want, (conv, own)


def test_empty_table(spark):
    assert repair_audit(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).isEmpty()
