"""The audit of sources against a plain computation with whole numbers."""

import re
from collections import Counter, defaultdict

import pytest

from lodestar.llm.source_divergence import source_divergence, terms_of

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain(rows, least, top):
    """The same result from dictionaries, one source after another."""
    used, holders, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in TERM.findall(text or "")]
        sources[lang or ""].add(source or "")
        used[lang or "", source or ""].update(words)
        holders[lang or ""].update(set(words))
    out = []
    f = lambda p, q: (p - q) ** 2 // (p + q)
    for lang, names in sources.items():
        kept = [t for t, n in holders[lang].items() if n >= least]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10 ** 9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        whole = shares(sum((used[lang, s] for s in names), Counter()))
        own = {s: shares(used[lang, s]) for s in names}
        for s in names:
            pair = [(sum(f(own[s][t], own[o][t]) for t in kept), o) for o in names if o != s]
            term = [(f(own[s][t], whole[t]), t) for t in kept if used[lang, s][t] and own[s][t] > whole[t]]
            for part, found, limit in (("pair", pair, None), ("term", term, top)):
                ordered = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:limit]
                out += [(lang, s, part, item, value, n) for n, (value, item) in enumerate(ordered, 1)]
    return sorted(out)


# Made-up documents: nulls, empty texts, repeats, ties, capitals beyond ASCII, a source without terms.
ROWS = [("Red red blue", "en", "a"), ("red GREEN blue42blue", "en", "b"), ("red it's blue", "en", "b"), (None, "en", "c"),
        ("", None, None), ("Éa éa red", "fr", "a"), ("éa x Éa", "fr", "b"), ("red red blue", "en", "a"), ("1 2 3", "de", "d"),
        ("zeta eta theta red", "en", "d"), ("zeta eta theta", "en", "d"), ("green " * 300 + "blue", "en", "a"), ("x", "de", "e")]


@pytest.mark.parametrize("bits", [64, 2])
def test_equals_the_plain_computation_even_when_terms_share_digests(spark, bits):
    documents = spark.createDataFrame(ROWS, "text string, lang string, source string")
    got = source_divergence(documents, min_documents=2, top_terms=2, digest_bits=bits)
    assert sorted(map(tuple, got.collect())) == plain(ROWS, 2, 2)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).isEmpty()


def test_long_text_is_cut_between_terms():
    text = b"word " * 500_000 + b"x" * 2_000_000 + b" end"
    pieces = list(terms_of(text))
    assert len(pieces) > 2 and sum(map(len, pieces)) == 500_002
