"""Randomised properties over many generated rows at once."""

import random

from pyspark.sql import functions as F

from lodestar.functions.lists import python_list_literal
from lodestar.operators.ranking import rank_places, rank_places_window

# Characters for made-up category names: quotes, backslashes, brackets, accents, emoji.
ALPHABET = list("abcXYZ '\"\\[]é☕ ,")


def test_list_literal_matches_repr_on_random_lists(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        if rng.random() < 0.05:
            rows.append((i, None))
            continue
        items = []
        for _ in range(rng.randint(0, 4)):
            items.append(None if rng.random() < 0.1 else "".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 6))))
        rows.append((i, items))
    df = spark.createDataFrame(rows, "i int, t array<string>")
    got = {r["i"]: r["s"] for r in df.select("i", python_list_literal(F.col("t")).alias("s")).collect()}
    for i, items in rows:
        assert got[i] == (repr(items) if items is not None else None), items


def test_skew_safe_ranking_equals_the_window(spark):
    rng = random.Random(11)
    cats = [None, "", "A", "B", "'A', 'B'"]
    rows = []
    for i in range(3000):
        cat = cats[0] if rng.random() < 0.05 else rng.choice(cats[1:] + ["A"] * 6)
        rating = None if rng.random() < 0.1 else rng.choice([0.0, 3.5, 4.0, 4.5, 5.0])
        count = None if rng.random() < 0.1 else rng.choice([0, 1, 2, 10, 100])
        rows.append((f"p{i}", cat, rating, count))
    df = spark.createDataFrame(rows, "place_id string, category string, rating double, user_ratings_total bigint")
    for method in ("dense", "gapped"):
        a = rank_places(df, method=method, partitions=8).select("place_id", "rating_rank").collect()
        b = rank_places_window(df, method=method).select("place_id", "rating_rank").collect()
        assert sorted(a) == sorted(b)
