"""Catalog tables, the place store merge and the partitioned lake."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from lodestar.plans.merge import PLACE_STORE_COLUMNS, PlaceStore, upsert_place_store
from lodestar.sources.tables import read_table


def _db(spark):
    name = f"t_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {name}")
    return name


def test_merge_is_order_free_and_idempotent(spark, sf001):
    items = read_table(spark, sf001, "crawl_items")
    one, two = f"{_db(spark)}.store", f"{_db(spark)}.store"
    early, late = items.where(F.col("runId") < "m"), items.where(F.col("runId") >= "m")
    upsert_place_store(spark, late, one)
    upsert_place_store(spark, early, one)
    upsert_place_store(spark, items, two)
    upsert_place_store(spark, items, two)
    a = spark.table(one).select(*PLACE_STORE_COLUMNS).collect()
    b = spark.table(two).select(*PLACE_STORE_COLUMNS).collect()
    assert sorted(a, key=str) == sorted(b, key=str)
    assert len(b) == items.select("placeId").distinct().count()
    newest = items.groupBy("placeId").agg(F.max("scrapedAt").alias("m"))
    joined = spark.table(two).join(newest, "placeId").where(F.col("scrapedAt") != F.col("m"))
    assert joined.count() == 0


def test_store_keeps_its_bucket_count(spark, sf0001):
    items = read_table(spark, sf0001, "crawl_items")
    table = f"{_db(spark)}.store"
    PlaceStore(table, buckets=4).upsert(items.where(F.col("runId") < "m"))
    PlaceStore(table, buckets=16).upsert(items)
    assert {r["bucket"] for r in spark.table(table).select("bucket").distinct().collect()} <= {0, 1, 2, 3}
    assert spark.table(table).count() == items.select("placeId").distinct().count()


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_one_place_leaves_all_others(spark, sf0001, mode):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    items = read_table(spark, sf0001, "crawl_items")
    store = PlaceStore(f"{_db(spark)}.store", buckets=8)
    store.upsert(items)
    before = store.read(spark).collect()
    place = before[0]["placeId"]
    changed = items.where(F.col("placeId") == place).withColumn("scrapedAt", F.lit("2999-01-01").cast("timestamp"))
    store.upsert(changed)
    after = store.read(spark).collect()
    assert {r["placeId"] for r in after} == {r["placeId"] for r in before}
    assert [r for r in after if r["placeId"] != place] == [r for r in after if r in before]
    plan = store.table.read(spark, [3])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "bucket" in plan.split("PartitionFilters: [")[1]
    spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_stop_before_the_switch_keeps_the_old_rows(spark, sf0001, monkeypatch):
    items = read_table(spark, sf0001, "crawl_items")
    store = PlaceStore(f"{_db(spark)}.store", buckets=4)
    early = items.where(F.col("runId") < "m")
    store.upsert(early)
    before = sorted(store.read(spark).collect(), key=str)
    sql = type(spark).sql

    def stop(self, text, *args, **kwargs):
        if text.startswith("ALTER TABLE") and " ADD " in text:
            raise RuntimeError("stopped")
        return sql(self, text, *args, **kwargs)

    with monkeypatch.context() as patched:
        patched.setattr(type(spark), "sql", stop)
        with pytest.raises(RuntimeError):
            store.upsert(items)
    assert sorted(store.read(spark).collect(), key=str) == before
    store.upsert(items)
    assert store.read(spark).count() == items.select("placeId").distinct().count()


def test_stop_after_the_switch_leaves_no_row_twice(spark, sf0001, monkeypatch):
    items = read_table(spark, sf0001, "crawl_items")
    store = PlaceStore(f"{_db(spark)}.store", buckets=4)
    store.upsert(items.where(F.col("runId") < "m"))
    sql = type(spark).sql

    def stop(self, text, *args, **kwargs):
        if " DROP " in text:
            raise RuntimeError("stopped")
        return sql(self, text, *args, **kwargs)

    with monkeypatch.context() as patched:
        patched.setattr(type(spark), "sql", stop)
        with pytest.raises(RuntimeError):
            store.upsert(items)
    places = items.select("placeId").distinct().count()
    assert store.read(spark).count() == places
    store.upsert(items.limit(1))
    store.upsert(items)
    assert spark.table(store.table.name).count() == places


def _store_rows(spark, names):
    # Made-up places, all in one bucket.
    return spark.createDataFrame([(n, 1, "r") for n in names], "placeId string, scrapedAt int, runId string")


def test_two_writers_keep_each_others_rows(spark):
    columns = ["placeId", "scrapedAt", "runId"]
    store = PlaceStore(f"{_db(spark)}.store", columns, buckets=1)
    store.upsert(_store_rows(spark, ["a"]))
    # While one writer merges its row, others replace the same bucket once, then twice.
    waiting = [["b"], ["c", "d"]]
    merge = store.merge

    def interrupted(rows):
        if waiting:
            for name in waiting.pop(0):
                PlaceStore(store.table.name, columns).upsert(_store_rows(spark, [name]))
        return merge(rows)

    store.merge = interrupted
    store.upsert(_store_rows(spark, ["e"]))
    assert sorted(r["placeId"] for r in spark.table(store.table.name).collect()) == ["a", "b", "c", "d", "e"]


def test_reading_does_not_slow_down_with_updates(spark):
    store = PlaceStore(f"{_db(spark)}.store", ["placeId", "scrapedAt", "runId"], buckets=2)
    for n in range(12):
        store.upsert(_store_rows(spark, ["a", "b", "c"]))
        if n in (0, 11):
            files = store.read(spark).inputFiles()
            assert len(files) <= 2, files
    assert spark.sql(f"SHOW PARTITIONS {store.table.name}").count() == 2
