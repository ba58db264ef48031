"""Text operators against plain Python versions, on small rows that include odd ones."""

import collections
import hashlib
import os
import random
import re
import textwrap
import zlib

import numpy as np
import pytest

from lodestar.llm import (
    decontamination, jaccard_join, license_scan, line_dedup, packing, passage_dedup, quality, sharding, suffix_array, token_count)

WHITE = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, source string, n_words string, mark string, page string, id string"


def texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    sentence = lambda n: " ".join(rng.choice(words) for _ in range(n))
    base, passage, hot = sentence(120), sentence(70), sentence(40)
    near = base.split()
    near[60] = "changed"
    found = [base, base, " ".join(near), base.upper(), passage + " " + sentence(60), sentence(60) + "\n" + passage,
             "spam " * 300, "a" * 1500, "x", "", None, " \t\n", "one two three", "one two three", "İ K ß 🙂 " * 4,
             sentence(30) + "\nReleased under the MIT License.\nMIT license mit license", "General  Public-License",
             sentence(6000), "<|endoftext|> a\x1cb c ́d"]
    found += [hot + " " + sentence(8) for _ in range(12)] + [sentence(rng.randint(1, 90)) for _ in range(40)]
    return found


@pytest.fixture(scope="module")
def rows():
    return list(enumerate(texts()))


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, None if i % 7 == 0 else f"s{i % 2}", "w", "m", "p", "i") for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    words = WHITE.findall((text or "").translate(LOWER))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(docs, rows, empty):
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = {k: a if g == b else g for k, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    kept = jaccard_join.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(group.values())
    assert jaccard_join.near_duplicates(empty).count() == 0


def test_passages_match_every_string(docs, rows, empty):
    length, seen = 100, collections.Counter()
    bodies = {i: (t or "").encode() for i, t in rows}
    for b in bodies.values():
        seen.update(b[i:i + length] for i in range(len(b) - length + 1))
    want = {}
    for i, b in bodies.items():
        gone = np.zeros(len(b) + 1, dtype=bool)
        for k in range(len(b) - length + 1):
            if seen[b[k:k + length]] > 1:
                gone[k:k + length] = True
        spans = sum(gone[k] and (k == 0 or not gone[k - 1]) for k in range(len(b)))
        want[i] = (bytes(c for c, g in zip(b, gone) if not g), int(gone.sum()), spans)
    got = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in passage_dedup.without_repeats(docs, length).collect()}
    assert got == want
    assert passage_dedup.without_repeats(empty).count() == 0


def test_suffix_array_matches_sorting():
    rng = random.Random(2)
    for n in range(150):
        text = [rng.randint(1, rng.choice([1, 2, 20])) for _ in range(rng.randint(0, 50))] * (1 + n % 3) + [0]
        array = suffix_array.suffix_array(np.array(text, dtype=np.uint16))
        assert array.tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_numbers_are_ordered_with_or_without_their_places():
    keys = np.array([5, 0, 3, 5, 1, 0])
    for most in (5, 1 << 62):
        order, found = suffix_array._ordered(keys, most)
        assert found.tolist() == sorted(keys.tolist()) == keys[order].tolist()
        assert sorted(order.tolist()) == list(range(len(keys)))


def test_texts_marked_together_have_the_stretches_of_each_alone():
    rng = np.random.default_rng(4)
    texts = [rng.integers(97, 123, size, dtype=np.uint8) for size in (40, 41, 300, 90)]
    texts += [texts[2], np.tile(texts[0], 3), np.full(100, 97, dtype=np.uint8)]
    together = list(zip(*(column.tolist() for column in passage_dedup.stretches(texts, 40))))
    alone = [(n, *row[1:]) for n, text in enumerate(texts)
             for row in zip(*(column.tolist() for column in passage_dedup.stretches([text], 40)))]
    assert together == alone
    for n, text in enumerate(texts):
        assert sum(row[4] for row in together if row[0] == n) == len(text) - 39
    assert [any(row[5] for row in together if row[0] == n) for n in range(len(texts))] == [False] * 5 + [True] * 2


def test_contamination_matches_every_window(spark, docs, rows, empty, monkeypatch):
    long = " ".join(WHITE.findall(rows[0][1])[20:45])
    bench = spark.createDataFrame([(1, long), (2, long.upper()), (3, "ONE, two three"), (4, None), (5, "--")], "item_id long, text string")
    windows = {}
    for item in bench.collect():
        words = ALNUM.findall((item.text or "").translate(LOWER))
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(str(item.item_id))
    got = {r.kept.doc_id: r for r in decontamination.with_matches(docs, bench, ["doc_id"]).collect()}
    for i, text in rows:
        words, hit, items = ALNUM.findall((text or "").translate(LOWER)), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    items |= windows[tuple(words[k:k + size])]
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(words), len(hit), sorted(items))
    assert got[0].longest_match == 25
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 20)
    in_blocks = decontamination.with_matches(docs, bench, ["doc_id"])
    assert {r.kept.doc_id: r for r in in_blocks.collect()} == got
    clean = decontamination.remove_contaminated(docs, bench)
    assert clean.schema == docs.schema and {r.doc_id for r in clean.collect()} == {i for i in got if not got[i].n_hit}
    assert decontamination.remove_contaminated(empty, bench).count() == 0


def test_word_suffixes_match_sorting():
    rng = random.Random(3)
    for n in range(100):
        texts = [[rng.randint(1, 1 + n % 4) for _ in range(rng.randint(0, 30))] for _ in range(rng.randint(0, 5))]
        texts += texts[:n % 3]
        words = np.array([w for t in texts for w in t], dtype=np.uint64)
        bounds = np.cumsum([0] + [len(t) for t in texts])
        suffixes = [t[k:] for t in texts for k in range(len(t))]
        array = decontamination.SuffixArray(words, bounds)
        assert [suffixes[i] for i in array.places] == sorted(suffixes)
        asked = np.array([rng.randint(1, 4) for _ in range(12)], dtype=np.uint64)
        run, first, last = array.find(asked, np.arange(10), np.full(10, 3))
        got = {r: sorted(array.places[a:b].tolist()) for r, a, b in zip(run.tolist(), first, last)}
        want = {r: [i for i, x in enumerate(suffixes) if x[:3] == asked[r:r + 3].tolist()] for r in range(10)}
        assert got == {r: places for r, places in want.items() if places}


def test_quality_measures(docs, rows, empty):
    measured = quality.measure(docs)
    got = {r.row.doc_id: r for r in measured.collect()}
    for i, text in rows:
        words = WHITE.findall(text or "")
        count = collections.Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        inside = {k + j for k in range(len(words) - 4) if count[tuple(words[k:k + 5])] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if WHITE.search(x)]
        assert (got[i].n_words, got[i].word_chars, got[i].n_dup_lines, got[i].n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(inside))
    kept = {r.row.doc_id for r in quality.judge(measured).filter("kept").collect()}
    assert 0 in kept and 6 not in kept and 9 not in kept
    assert quality.judge(quality.measure(empty)).count() == 0


def test_quality_agrees_with_labels(spark, sf001):
    judged = quality.judge_documents(spark, sf001).join(spark.read.parquet(os.path.join(sf001, "labels.parquet")), "doc_id")
    rows = judged.filter("n_words >= 10").select("kept", "quality").collect()
    assert sum(r.kept == bool(r.quality) for r in rows) >= 0.97 * len(rows)


def test_license_scan(docs, rows, empty):
    got = {r.doc_id: r for r in license_scan.scan(docs, "doc_id").collect()}
    for i, text in rows:
        words = ALNUM.findall((text or "").translate(LOWER))
        places = [k for p in license_scan.PHRASES for q in [p.split()] for k in range(len(words)) if words[k:k + len(q)] == q]
        assert (got[i].n_words, got[i].n_base, got[i].first_word, got[i].last_word) == (
            len(words), len(places), min(places, default=None), max(places, default=None))
    assert got[15].base_labels == "mit" and got[15].labels == "mit,text:released-mit" and got[16].labels == "gpl"
    assert license_scan.scan(empty, "doc_id").count() == 0


def test_notices_match_every_stretch(spark):
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(40)]
    some = lambda n: [vocabulary[int(40 * rng.random() ** 2)] for _ in range(n)]
    # Made-up notices, and texts that hold most, some or none of their words.
    notices = [license_scan.Notice(f"n{i}", " ".join(some(rng.randint(12, 20)))) for i in range(5)]
    texts = [some(rng.randint(0, 60)) for _ in range(60)]
    for notice in notices * 8:
        kept = [w for w in notice.text.split() if rng.random() < 0.85]
        texts.append(some(rng.randint(0, 40)) + rng.sample(kept, len(kept)) + some(rng.randint(0, 40)))
    want = {}
    for i, words in enumerate(texts):
        shares = {}
        for notice in notices:
            wanted, step = set(notice.text.split()), -(-len(notice.text.split()) // 2)
            most = max((len(wanted & set(words[k:k + 4 * step])) for k in range(0, len(words), step)), default=0)
            if 10 * most >= 8 * len(wanted):
                shares[notice.label] = most / len(wanted)
        want[i] = (",".join(sorted(shares)), max(shares.values(), default=0))
    df = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: (r.labels, r.score) for r in license_scan.scan(df, "doc_id", notices=notices).collect()}
    assert got == want and 10 < sum(bool(labels) for labels, _ in want.values()) < 90


def test_license_notices_keep_their_own_label(spark):
    cases = {
        "Licensed under CC BY 4.0": "text:cc-by", "Licensed under CC BY-SA 4.0.": "text:cc-by-sa",
        "Version 4.0, licensed under CC BY-NC-SA 4.0": "text:cc-by-nc-sa", "Licensed under CC BY-NC 4.0": "text:cc-by-nc",
        "Released under the Apache License": "text:released-apache",
        "Released under the BSD License": "text:released-bsd", "Released under the Other License": "",
        "This work is licensed under the GNU Lesser General Public License, version 3": "text:lgpl",
    }
    cases |= {n.text: n.label for n in license_scan.NOTICES if len(n.text) > 120}
    rows = [(i, "word " * 50 + text + " word" * 50) for i, text in enumerate(cases)]
    got = {r.doc_id: r.labels for r in license_scan.scan(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id").collect()}
    texts_only = lambda labels: [x for x in labels.split(",") if x.startswith("text:")]
    assert {text: texts_only(got[i]) for i, text in enumerate(cases)} == {text: texts_only(label) for text, label in cases.items()}


def test_words_of_a_short_notice_in_other_order_are_no_notice(spark):
    # Made-up sentences that hold the words of short notices.
    texts = ["Spark 4 was released by the Apache foundation under new management",
             "The permit was released by the city; under bsd the license plate", "Released under Apache License."]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.labels for r in license_scan.scan(df, "doc_id").collect()}
    assert got[0] == got[1] == "" and "text:released-apache" in got[2]


def test_wrapped_license_notices(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
           " documentation files (the \"Software\"), to deal in the Software without restriction")
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files."
    rows = [(i, "\n".join(f"{mark}{line}" for line in textwrap.wrap(text, width)))
            for i, (text, width, mark) in enumerate([(mit, 76, ""), (mit, 76, " * "), (grant, 76, "# "), (grant, 20, "")])]
    got = license_scan.scan(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id").collect()
    assert [r.labels for r in got] == ["text:mit"] * 4


def test_packing_round_trip(docs, rows, empty):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = Tokenizer.from_file(path)
    packed = packing.pack_table(docs, path).collect()
    pieces = {(r.doc_id, r.piece): r for r in packed}
    for i, text in rows:
        ids = encoder.encode(text or "", add_special_tokens=False).ids + [packing.END_TOKEN]
        for k in range(0, len(ids), packing.CAPACITY):
            part = ids[k:k + packing.CAPACITY]
            r = pieces.pop((i, k // packing.CAPACITY))
            assert (r.start, r.length, r.ids_crc32) == (k, len(part), zlib.crc32(np.array(part, "<u4").tobytes()))
    assert not pieces
    ends = collections.defaultdict(int)
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= packing.CAPACITY
    assert len(ends) == -(-sum(ends.values()) // packing.CAPACITY)
    assert packing.pack_table(empty, path).count() == 0


def test_packing_encodes_words_as_their_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = packing.WordEncoder(path)
    # Made-up words with capitals, stops, marks, white space other than blanks, and letters of several scripts.
    words = ["", "Word", "word,", "word.,", "WORD", "...", "A", "É.", "a\tb", "x\u00a0y", "\r", "naïve", "don't", "3.14", "語", "☕.", "²,", "</w>"]
    texts = ["", " ", *[" ".join(words[i:] + words[:i]) for i in range(len(words))], "\n".join(words), *words]
    wanted = [np.array(encoder.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert list(encoder.encode(texts)) == wanted
    assert list(encoder.encode([])) == []


@pytest.mark.parametrize("shortest, longest", [(1, 300), (1, 40), (90, 190), (160, 300), (300, 300)])
def test_packing_plan_holds_every_piece(shortest, longest):
    lengths = np.random.default_rng(4).integers(shortest, longest + 1, 5000)
    counts = np.bincount(lengths, minlength=301)
    plan = packing.plan_sequences(counts)
    held = sum(uses * np.bincount(items, minlength=301) for items, uses in plan)
    assert held.tolist() == counts.tolist() and all(items.sum() <= 300 for items, _ in plan)
    # Pieces of more than half a sequence need one each.
    bound = max(-(-lengths.sum() // 300), (lengths > 150).sum())
    assert sum(uses for _, uses in plan) <= 1.02 * bound + 1
    if shortest == 1:
        assert sum(uses * len(items) for items, uses in packing.solve_configurations(counts)) > 0.8 * len(lengths)


def test_token_counts(docs, rows, empty):
    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    got = {r.doc_id: r for r in token_count.count_tokens(docs, path).collect()}
    for i, text in rows:
        assert (got[i].n_tokens, got[i].n_bytes) == (len(model.encode(text or "")), len((text or "").encode()))
    assert token_count.count_tokens(empty, path).count() == 0


def test_site_lines(spark):
    notice = "All rights reserved"
    rows = [(i, f"page {i} says\n{notice}\n\nmore of page {i}", "a") for i in range(30)]
    rows += [(100 + i, f"other {i}\n{notice if i == 0 else 'x' + str(i)}", "b") for i in range(30)]
    rows += [(200, None, "a"), (201, "", None), (202, notice, "a")]
    pages = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.page.doc_id: r for r in line_dedup.drop_boilerplate(pages, "source", "text").collect()}
    assert got[3].clean_text == "page 3 says\n\nmore of page 3" and got[3].dropped_lines == 1
    assert got[100].clean_text == f"other 0\n{notice}"
    assert (got[200].clean_text, got[201].clean_text, got[202].clean_text) == (None, "", "")
    assert (got[200].dropped_lines, got[201].dropped_lines, got[202].dropped_lines) == (0, 0, 1)
    assert line_dedup.drop_boilerplate(pages.limit(0), "source", "text").count() == 0


def test_site_lines_on_hosts_of_any_size(spark):
    page = lambda i, *lines: "\n".join((f"page {i} says {i * i}", *lines, f"more of page {i}"))
    rows = [(i, page(i, "menu", *["rare"] * (i < 2)), "nine") for i in range(9)]
    rows += [(100 + i, page(i, *["menu"] * (i < 8), *["rare"] * (i > 47)), "fifty") for i in range(50)]
    rows += [(200 + i, page(i), "copies") for i in range(30)] + [(300 + i, page(0), "copies") for i in range(30)]
    pages = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.page.doc_id: r.clean_text for r in line_dedup.drop_boilerplate(pages, "source", "text").collect()}
    assert got == {i: text.replace("\nmenu", "") for i, text, _ in rows}


def test_short_pages_and_copies_lose_site_lines(spark):
    notice = "a notice that is longer than the text of a short page"
    rows = [(i, f"page {i}\n{notice}", "a") for i in range(30)] + [(100 + i, f"copied\n{notice}\nagain", "a") for i in range(30)]
    pages = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.page.doc_id: (r.clean_text, r.dropped_lines) for r in line_dedup.drop_boilerplate(pages, "source", "text").collect()}
    assert got == {i: (text.replace("\n" + notice, ""), 1) for i, text, _ in rows}


def test_shards_are_even_and_grow_into_the_new_one(spark, sf001):
    got = sharding.shard_documents(spark, sf001).collect()
    load, slots = collections.Counter(), collections.defaultdict(list)
    for r in got:
        load[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert max(load.values()) - min(load.values()) <= max(r.size for r in got)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    weights = {s: 1 + s % 5 for s in range(sharding.VIRTUAL_SLOTS)}
    old = sharding.balanced_map(weights, 8)
    new = sharding.rebalanced_map(old, weights, 9)
    assert {new[s] for s in old if new[s] != old[s]} == {8}
    assert set(sharding.rebalanced_map(new, weights, 8).values()) == set(range(8))
