"""Streaming jobs: restarts lose and repeat nothing; late rows never win."""

import os

from pyspark.sql import functions as F

from lodestar.jobs import places as jobs
from lodestar.sources.tables import read_table
from lodestar.plans.merge import PlaceStore
from lodestar.streaming import crawl, indicators
from lodestar.streaming.sources import stream_table


def _split(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files of one table folder, in stored order."""
    numbered = df.withColumn("_n", F.monotonically_increasing_id())
    path = os.path.join(folder, "crawl_items.parquet")
    numbered.repartitionByRange(parts, "_n").sortWithinPartitions("_n").drop("_n").write.parquet(path)
    return folder


def test_latest_places_and_run_counts_equal_batch(spark, sf001, scratch_dir):
    items = read_table(spark, sf001, "crawl_items")
    src = _split(spark, items, os.path.join(scratch_dir, "src"), 5)
    db = "s_" + os.path.basename(scratch_dir).replace("-", "_")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    store = PlaceStore(f"{db}.latest", crawl.LATEST_COLUMNS, buckets=8)
    table = crawl.RunCountTable(f"{db}.run_counts")
    q = crawl.start_latest_places(stream_table(spark, src, "crawl_items", 2), store,
                                  os.path.join(scratch_dir, "ck1"), available_now=False)
    q.processAllAvailable()
    q.stop()
    crawl.start_latest_places(stream_table(spark, src, "crawl_items", 2), store,
                              os.path.join(scratch_dir, "ck1")).awaitTermination()
    q = crawl.start_run_quality(stream_table(spark, src, "crawl_items", 1), table,
                                os.path.join(scratch_dir, "ck2"), available_now=False)
    q.processAllAvailable()
    q.stop()
    crawl.start_run_quality(stream_table(spark, src, "crawl_items", 1), table,
                            os.path.join(scratch_dir, "ck2")).awaitTermination()
    batch = jobs.merge_crawl_runs(spark, sf001).select(*crawl.LATEST_COLUMNS)
    assert sorted(store.read(spark).collect(), key=str) == sorted(batch.collect(), key=str)
    runs = jobs.crawl_run_quality(spark, sf001)
    assert sorted(table.read(spark).collect()) == sorted(runs.collect())


def test_page_landing_skips_bad_bodies(spark, scratch_dir):
    # Made-up captured pages: one good, one truncated.
    rows = [("A", 1, '[{"pages": 1}, [{"v": 1}, {"v": 2}]]'), ("A", 2, '[{"pages": 1}, [{"v": ')]
    src = os.path.join(scratch_dir, "src")
    spark.createDataFrame(rows, "indicator_code string, page int, body string").write.parquet(
        os.path.join(src, "indicator_pages.parquet"))
    out = os.path.join(scratch_dir, "landed")
    indicators.start_page_landing(stream_table(spark, src, "indicator_pages"), out,
                                  os.path.join(scratch_dir, "ck")).awaitTermination()
    got = indicators.read_landed(spark, out).orderBy("position").collect()
    assert [(r["page"], r["position"]) for r in got] == [(1, 1), (1, 2)]


def test_place_rankings_follow_the_stream(spark, sf001, scratch_dir):
    from lodestar.plans.merge import PlaceStore
    from lodestar.streaming.rankings import RANKING_STORE_COLUMNS, RankingTable, start_place_rankings
    from lodestar.jobs.streams import STREAM_PLACE_RANKINGS_SQL
    from tests.compare import assert_same, duck
    items = read_table(spark, sf001, "crawl_items")
    src = _split(spark, items, os.path.join(scratch_dir, "src"), 4)
    db = "r_" + os.path.basename(scratch_dir).replace("-", "_")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    table = RankingTable(PlaceStore(f"{db}.latest", RANKING_STORE_COLUMNS, buckets=4), f"{db}.ranks", buckets=4)
    ck = os.path.join(scratch_dir, "ck")
    q = start_place_rankings(stream_table(spark, src, "crawl_items", 1), table, ck, available_now=False)
    q.processAllAvailable()
    q.stop()
    start_place_rankings(stream_table(spark, src, "crawl_items", 1), table, ck).awaitTermination()
    assert_same(table.read(spark), duck(sf001), STREAM_PLACE_RANKINGS_SQL)


def test_a_place_leaves_the_category_it_was_alone_in(spark, scratch_dir):
    from lodestar.streaming.rankings import RANKING_STORE_COLUMNS, RankingTable
    db = "m_" + os.path.basename(scratch_dir).replace("-", "_")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    table = RankingTable(PlaceStore(f"{db}.latest", RANKING_STORE_COLUMNS, buckets=4), f"{db}.ranks", buckets=8)
    schema = ("placeId string, title string, totalScore double, reviewsCount long, categories array<string>,"
              " runId string, scrapedAt timestamp_ntz")
    rows = lambda *found: spark.createDataFrame([(p, p, 4.0, 1, [c], r, None) for p, c, r in found], schema).withColumn(
        "scrapedAt", F.to_timestamp(F.concat(F.lit("2024-01-0"), "runId")))
    table.update(rows(("a", "Zoo", "1"), ("b", "Cafe", "1"), ("c", "Bar", "1")))
    table.update(rows(("a", "Cafe", "2")))
    got = {(r["placeId"], r["category"]) for r in table.read(spark).collect()}
    assert len(got) == 3 and len({c for _, c in got}) == 2


def test_stream_reads_a_folder_that_python_cannot_see(spark, sf0001, scratch_dir, monkeypatch):
    items = read_table(spark, sf0001, "crawl_items")
    src = _split(spark, items, os.path.join(scratch_dir, "src"), 3)
    monkeypatch.setattr(os.path, "isdir", lambda path: False)
    monkeypatch.setattr(os.path, "exists", lambda path: False)
    raw = os.path.join(scratch_dir, "raw")
    crawl.start_raw_zone(stream_table(spark, src, "crawl_items"), raw, os.path.join(scratch_dir, "ck")).awaitTermination()
    assert crawl.read_raw_zone(spark, raw).count() == items.count()
