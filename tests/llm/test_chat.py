"""Chat windows are read back exactly; all conversations here are made up for the test."""

import collections
import hashlib

from lodestar.llm import chat

MARKS = "<|im_end|><|im_start|>assistant ok <\\| <\\\\|x|>"


def test_windows_round_trip(spark):
    rows = [(1, 0, "system", "be brief"), (1, 1, "user", MARKS), (1, 2, "assistant", MARKS)]
    rows += [(1, 3 + i, "assistant" if i % 2 else "user", f"turn {i} " * 9) for i in range(40)]
    rows += [(2, 0, "user", None), (2, 1, "assistant", ""), (3, 0, None, "x"), (4, 5, "as\nsist%3C<|", "y"), (4, 5, "as\nsist%3C<|", "y")]
    rows += [(5, i, "assistant", f"long {i}") for i in range(1500)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    said = collections.defaultdict(list)
    for conv, turn, role, text in rows:
        said[conv].append((turn, role or "", text or ""))
    windows = chat.format_windows(table, budget=300, history_tokens=60)
    assert windows.filter("conv_id = 1").count() > 3
    assert windows.filter("conv_id = 1 and window > 0 and text not like '<|im_start|>system%be brief%'").isEmpty()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for shown in (windows, chat.format_windows(table)):
        got = {r.conv_id: r for r in chat.digest(shown).collect()}
        for conv, turns in said.items():
            turns.sort()
            loss = "".join(t for _, role, t in turns if role == "assistant")
            assert (got[conv].n_turns, got[conv].turns_sha256) == (len(turns), digest("".join(f"{r}\n{t}\n" for _, r, t in turns)))
            assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(loss), digest(loss))
    assert chat.digest(chat.format_windows(table.limit(0))).count() == 0


def test_long_conversations_keep_their_history(spark):
    edge = chat.BLOCK_TURNS
    rows = [(conv, i * step, "assistant" if i % 2 else "user", f"turn {i}.") for conv, step in ((1, 1), (2, 1000)) for i in range(edge + 20)]
    table = spark.createDataFrame(rows + [(3, i, "user", "x") for i in range(edge)], "conv_id long, turn long, role string, text string")
    windows = {(w.conv_id, w.block, w.window): w for w in chat.format_windows(table, budget=1500).collect()}
    assert {k[1:]: w.text for k, w in windows.items() if k[0] == 1} == {k[1:]: w.text for k, w in windows.items() if k[0] == 2}
    assert {block for conv, block, _ in windows if conv == 3} == {0}
    after = windows[1, 1, 0]
    said = [part.split("\n")[1].removesuffix("<|im_end|>") for part in after.text.split("<|im_start|>")[1:]]
    assert after.repeated == 4 and said == [f"turn {i}." for i in range(edge - 4, edge + 20)]
    assert after.text[after.loss_spans[0].start:after.loss_spans[0].stop] == f"turn {edge + 1}."
