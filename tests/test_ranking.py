"""Ranking within categories: dense, gapped and text order, ties, NULL groups, skew plan."""


from pyspark.sql import functions as F

from lodestar.jobs import places as jobs
from lodestar.operators.ranking import preview_ranked, rank_places, rank_places_window, sort_ranked, top_places

# Made-up places in one category that tell the three rankings apart.
TIES = [("a", 4.8, 1200), ("b", 4.8, 300), ("c", 4.8, 300), ("d", 4.8, 95), ("e", 4.1, 5000), ("f", 0.0, 0)]


def _ranks(df):
    return {r["place_id"]: r["rating_rank"] for r in df.collect()}


def _ties(spark):
    return spark.createDataFrame([(p, "Cafe", r, n) for p, r, n in TIES],
                                 "place_id string, category string, rating double, user_ratings_total bigint")


def test_dense_and_gapped(spark):
    df = _ties(spark)
    assert _ranks(rank_places(df, method="dense")) == {"a": 1, "b": 2, "c": 2, "d": 3, "e": 4, "f": 5}
    assert _ranks(rank_places(df, method="gapped")) == {"a": 1, "b": 2, "c": 2, "d": 4, "e": 5, "f": 6}


def test_text_order_gapped(spark):
    text = _ties(spark).select("place_id", "category", F.col("rating").cast("string").alias("rating"),
                               F.col("user_ratings_total").cast("string").alias("user_ratings_total"))
    assert _ranks(rank_places(text, method="gapped")) == {"a": 4, "b": 2, "c": 2, "d": 1, "e": 5, "f": 6}


def test_null_and_empty_categories_are_separate_groups(spark):
    rows = [("p1", None, 4.0, 1), ("p2", None, 3.0, 1), ("p3", "", 2.0, 1), ("p4", "", 5.0, 1)]
    df = spark.createDataFrame(rows, "place_id string, category string, rating double, user_ratings_total bigint")
    assert _ranks(rank_places(df)) == {"p1": 1, "p2": 2, "p3": 2, "p4": 1}


def test_nulls_rank_after_values(spark):
    rows = [("p1", "c", None, 5), ("p2", "c", 1.0, None), ("p3", "c", 1.0, 2), ("p4", "c", None, None)]
    df = spark.createDataFrame(rows, "place_id string, category string, rating double, user_ratings_total bigint")
    assert _ranks(rank_places(df)) == {"p3": 1, "p2": 2, "p1": 3, "p4": 4}


def test_matches_direct_window_on_real_tables(spark, sf001):
    df = jobs._with_category(spark, sf001)
    for method in ("dense", "gapped"):
        b = rank_places_window(df, method=method).select("place_id", "name", "category", "rating_rank")
        for partitions in (None, 8):
            a = rank_places(df, method=method, partitions=partitions).select(
                "place_id", "name", "category", "rating_rank")
            assert sorted(a.collect()) == sorted(b.collect())


def test_properties(spark, sf001):
    df = jobs._with_category(spark, sf001)
    dense = rank_places(df, method="dense").withColumnRenamed("rating_rank", "d")
    both = rank_places(dense, method="gapped").withColumnRenamed("rating_rank", "g")
    assert both.where(F.col("d") > F.col("g")).count() == 0
    assert both.count() == df.count()
    mins = both.groupBy("category").agg(F.min("d").alias("m")).where(F.col("m") != 1)
    assert mins.count() == 0
    again = rank_places(df.repartition(3), method="dense")
    assert sorted(again.select("place_id", "rating_rank").collect()) == \
        sorted(dense.select("place_id", F.col("d").alias("rating_rank")).collect())


def test_top_places_keeps_ties_at_k(spark):
    df = _ties(spark)
    kept = {r["place_id"] for r in top_places(df, k=2).collect()}
    assert kept == {"a", "b", "c"}


def test_sort_is_bytewise_with_null_first(spark):
    rows = [("1", "Açaí", 1), ("2", "Art", 1), ("3", None, 1), ("4", "Art", 2)]
    df = spark.createDataFrame(rows, "place_id string, category string, rating_rank bigint")
    assert [r["place_id"] for r in sort_ranked(df).collect()] == ["3", "2", "4", "1"]


def test_preview_limit_is_global(spark):
    rows = [(f"p{i:02d}", "A", float(i % 5), i, 0) for i in range(25)] + [("z", "B", 5.0, 1, 0)]
    df = spark.createDataFrame(rows, "place_id string, main_type string, rating double, "
                                     "user_ratings_total bigint, rating_rank bigint")
    ranked = rank_places(df.drop("rating_rank"), key="main_type")
    out = preview_ranked(ranked, 20).collect()
    assert len(out) == 20 and {r["main_type"] for r in out} == {"A"}


def test_ranking_plan_has_no_python(spark, sf001):
    plan = rank_places(jobs._with_category(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "HashAggregate" in plan


def test_ranking_without_broadcast_falls_back_to_a_shuffled_join(spark, sf001):
    df = jobs._with_category(spark, sf001)
    expect = sorted(rank_places(df).select("place_id", "rating_rank").collect())
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        ranked = rank_places(df)
        got = sorted(ranked.select("place_id", "rating_rank").collect())
        plan = ranked._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert got == expect
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
