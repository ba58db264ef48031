"""End-to-end flows: resuming from a stored stage, and the shape of key plans."""

import os
import uuid

import pytest

from lodestar import storage
from lodestar.jobs import indicators as ind_jobs
from lodestar.jobs import places as place_jobs
from lodestar.plans import places as flow
from lodestar.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_resume_from_any_stage_gives_the_same_report(spark, sf0001, scratch_dir):
    items = read_table(spark, sf0001, "crawl_items")
    reports = []
    for skip in ((), ("raw",), ("raw", "clean")):
        db = f"e2e_{uuid.uuid4().hex[:8]}"
        spark.sql(f"CREATE DATABASE {db}")
        report = flow.places_end_to_end(spark, items, scratch_dir, db, skip=skip)
        reports.append(sorted(report.collect()))
    assert reports[0] == reports[1] == reports[2]
    assert len(reports[0]) == items.count()


def test_report_is_sorted(spark, sf0001):
    rows = place_jobs.load_and_rank(spark, sf0001).collect()
    keys = [((r["category"] is not None), (r["category"] or "").encode(), r["rating_rank"]) for r in rows]
    assert keys == sorted(keys)


def test_counts_read_only_their_columns(spark, sf0001):
    plan = _plan(place_jobs.count_missing(spark, sf0001))
    assert "ReadSchema: struct<rating:double,user_ratings_total:bigint>" in plan


def test_indicator_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(ind_jobs.detail_table(spark, sf0001))
    assert "PushedFilters: [In(indicator.id" in plan


def test_trend_is_sorted_by_year(spark, sf001):
    years = [r["Year"] for r in ind_jobs.country_trend(spark, sf001).collect()]
    assert years == sorted(years) and years


def test_report_without_stored_stages_equals_the_stored_flow(spark, sf001, scratch_dir):
    items = read_table(spark, sf001, "crawl_items")
    db = f"e2e_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db}")
    stored = flow.places_end_to_end(spark, items, scratch_dir, db).collect()
    lazy = flow.places_end_to_end(spark, items, None, None).collect()
    assert sorted(stored, key=str) == sorted(lazy, key=str)


def test_rerun_in_the_same_places_replaces_and_empty_titles_stay(spark, scratch_dir):
    from pyspark.sql import functions as F
    # Made-up raw zone rows: an empty name, a missing one, and missing figures.
    rows = [("a", "", 0.0, None, ["Bar"]), ("b", None, None, 5, ["Bar"]), ("c", "C", float("nan"), 0, None)]
    raw = spark.createDataFrame(rows, "place_id string, name string, rating double, user_ratings_total long, "
                                      "types array<string>")
    raw = raw.withColumn("address", F.lit("x")).withColumn("geometry", F.struct(F.lit(1.0).alias("lat"), F.lit(2.0).alias("lng")))
    raw.write.parquet(f"{scratch_dir}/tables/raw_places.parquet")
    db = f"resume_{uuid.uuid4().hex[:8]}"
    for skip in ((), (), ("clean",)):
        report = place_jobs.resume_places_run(spark, f"{scratch_dir}/tables", f"{scratch_dir}/run", db, skip)
        got = [(r["place_id"], r["name"], r["rating"], r["user_ratings_total"], r["rating_rank"]) for r in report.collect()]
        assert got == [("c", "C", 4.0, 0, 1), ("b", None, 4.0, 5, 1), ("a", "", 0.0, 20, 2)]
        assert spark.table(f"{db}.places").count() == 3


def test_a_failed_run_leaves_the_earlier_output(spark, scratch_dir):
    target = f"{scratch_dir}/out"
    with storage.replacing(spark, target) as path:
        spark.range(3).write.parquet(path)
    with pytest.raises(RuntimeError):
        with storage.replacing(spark, target) as path:
            spark.range(5).write.parquet(path)
            raise RuntimeError("stopped")
    assert spark.read.parquet(target).count() == 3
    assert os.listdir(f"{scratch_dir}/_unfinished") == []


def test_one_indicator_is_parsed_by_many_tasks_and_fetched_once(spark, scratch_dir):
    import json

    from lodestar.plans.indicators import land_indicator
    from lodestar.sources.paged_api import read_paged_api
    os.makedirs(f"{scratch_dir}/A")
    for page in range(1, 41):  # made-up API pages
        with open(f"{scratch_dir}/A/{page}.json", "w") as out:
            out.write(json.dumps([{"pages": 40}, [{"value": page}]]))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        pages = read_paged_api(spark, url="file://" + scratch_dir + "/{indicator}/{page}.json", indicators="A")
        records, written = land_indicator(pages, f"{scratch_dir}/landed")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for page in range(1, 41):
        with open(f"{scratch_dir}/A/{page}.json", "w") as out:
            out.write("changed since")
    assert written == 40 and records.count() == 40
    assert sum(name.endswith(".txt") for name in os.listdir(f"{scratch_dir}/landed")) > 1
