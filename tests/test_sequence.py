"""The skew-safe previous-row operator equals lag over a key window."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from lodestar.operators.sequence import previous_in_key


def _expected(df):
    w = Window.partitionBy("k").orderBy(F.col("t").asc(), F.col("v").asc_nulls_first())
    return df.select("k", "t", "v", F.lag("v").over(w).alias("previous_v"))


def test_hot_key_spanning_partitions(spark):
    rng = random.Random(3)
    # Made-up rows: one key holds most of them, others are small; values may be NULL.
    rows = [("hot", i, None if rng.random() < 0.1 else rng.random()) for i in range(3000)]
    rows += [(f"k{j}", i, rng.random()) for j in range(50) for i in range(rng.randint(1, 5))]
    rows += [(None, i, float(i)) for i in range(3)]
    df = spark.createDataFrame(rows, "k string, t int, v double")
    order = [F.col("t").asc(), F.col("v").asc_nulls_first()]
    got = previous_in_key(df, "k", order, ["t", "v"], ["v"], partitions=16)
    assert sorted(got.collect(), key=str) == sorted(_expected(df).collect(), key=str)
    spread = (df.repartitionByRange(16, F.col("k").asc(), *order).where(F.col("k") == "hot")
              .select(F.spark_partition_id().alias("p")).distinct().count())
    assert spread > 1


def test_ranks_of_a_hot_category_spanning_partitions(spark):
    from lodestar.operators.ranking import rank_places, rank_places_window
    rng = random.Random(9)
    # Made-up places: one category with many distinct (rating, count) pairs, and small ones.
    rows = [(f"h{i}", "hot", rng.choice([None, 1.0, 2.5, 4.0, 4.5]), rng.randint(0, 400)) for i in range(4000)]
    rows += [(f"s{i}", rng.choice(["a", "b", None]), rng.choice([3.0, 4.0]), rng.randint(0, 3)) for i in range(300)]
    df = spark.createDataFrame(rows, "place_id string, category string, rating double, user_ratings_total bigint")
    for method in ("dense", "gapped"):
        got = rank_places(df, method=method, partitions=12).select("place_id", "rating_rank").collect()
        want = rank_places_window(df, method=method).select("place_id", "rating_rank").collect()
        assert sorted(got) == sorted(want)


def test_without_exchange_reuse(spark):
    rng = random.Random(4)
    rows = [("hot", i, rng.random()) for i in range(2000)] + [("a", i, float(i)) for i in range(5)]
    df = spark.createDataFrame(rows, "k string, t int, v double")
    order = [F.col("t").asc(), F.col("v").asc_nulls_first()]
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = previous_in_key(df, "k", order, ["t", "v"], ["v"], partitions=8).collect()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")
    assert sorted(got, key=str) == sorted(_expected(df).collect(), key=str)
