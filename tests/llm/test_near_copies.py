"""Near-duplicate groups equal those of a comparison of all pairs, around the similarity limit too."""

import random

from lodestar.llm.jaccard_join import near_duplicates


def _expected(texts):
    sets = [{tuple(words[i:i + 5]) for i in range(len(words) - 4)} for words in (t.split() for t in texts)]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


def test_copies_of_one_text_at_every_distance(spark):
    # Made-up words: copies with a few words changed, most of them close to the limit.
    rng = random.Random(7)
    base = [f"w{rng.randrange(500)}" for _ in range(150)]
    texts = []
    for _ in range(160):
        words = list(base)
        for at in rng.sample(range(150), rng.randrange(8)):
            words[at] = f"x{rng.randrange(40)}"
        texts.append(" ".join(words[rng.randrange(12):]))
    rows = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    expected = _expected(texts)
    assert len(set(expected)) > 3
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(expected))
