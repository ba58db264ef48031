"""Streaming jobs over a data folder.

Each job reads a stored table as a stream, runs it to the end of the
available data (``availableNow``) with its progress checkpointed under ``output``,
and returns the sink's contents.  With the output folder (and database) of an
earlier run it takes up where that stopped; otherwise it starts afresh.  A backlog is taken at most
FILES_PER_BATCH files per micro-batch, so a large backlog never becomes one
giant batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestar import storage
from lodestar.jobs.places import (
    GEOMETRY_SQL_EXPR,
    REVIEWS_SQL_EXPR,
    TYPES_TEXT_SQL_EXPR,
    newest_reviews_sql_expr,
)
from lodestar.operators import reviews
from lodestar.plans.merge import MergedTable, PlaceStore
from lodestar.streaming import crawl, indicators, rankings
from lodestar.streaming.sources import stream_table

FILES_PER_BATCH = 1000


def stream_crawl_to_raw_zone(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Crawl items streamed into the raw zone with their newest five reviews."""
    run = output or storage.new_run_dir(spark, "stream_crawl_to_raw_zone")
    items = stream_table(spark, folder, "crawl_items", FILES_PER_BATCH)
    crawl.start_raw_zone(items, f"{run}/raw", f"{run}/checkpoint").awaitTermination()
    return crawl.read_raw_zone(spark, f"{run}/raw")


def stream_latest_places(spark: SparkSession, folder: str, output: str | None = None,
                         database: str | None = None) -> DataFrame:
    """The latest version of every place, upserted from the crawl stream."""
    run, database = storage.job_targets(spark, "stream_latest_places", output, database)
    store = PlaceStore(f"{database}.latest_places", crawl.LATEST_COLUMNS)
    items = stream_table(spark, folder, "crawl_items", FILES_PER_BATCH)
    crawl.start_latest_places(items, store, f"{run}/checkpoint").awaitTermination()
    return store.read(spark)


def stream_run_quality(spark: SparkSession, folder: str, output: str | None = None,
                       database: str | None = None) -> DataFrame:
    """Running per-run quality counts of the crawl stream."""
    run, database = storage.job_targets(spark, "stream_run_quality", output, database)
    table = crawl.RunCountTable(f"{database}.run_counts")
    items = stream_table(spark, folder, "crawl_items", FILES_PER_BATCH)
    crawl.start_run_quality(items, table, f"{run}/checkpoint").awaitTermination()
    return table.read(spark)


def stream_indicator_landing(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Records of every captured page, landed as JSON Lines as pages arrive."""
    run = output or storage.new_run_dir(spark, "stream_indicator_landing")
    pages = stream_table(spark, folder, "indicator_pages", FILES_PER_BATCH)
    indicators.start_page_landing(pages, f"{run}/landed", f"{run}/checkpoint").awaitTermination()
    return indicators.read_landed(spark, f"{run}/landed")


def stream_place_rankings(spark: SparkSession, folder: str, output: str | None = None,
                          database: str | None = None) -> DataFrame:
    """Category ranks of every place's latest version, kept current from the crawl stream."""
    run, database = storage.job_targets(spark, "stream_place_rankings", output, database)
    store = PlaceStore(f"{database}.latest_places", rankings.RANKING_STORE_COLUMNS)
    table = rankings.RankingTable(store, f"{database}.place_rankings")
    items = stream_table(spark, folder, "crawl_items", FILES_PER_BATCH)
    rankings.start_place_rankings(items, table, f"{run}/checkpoint").awaitTermination()
    return table.read(spark)


def stream_review_freshness(spark: SparkSession, folder: str, output: str | None = None,
                            database: str | None = None) -> DataFrame:
    """When each place was last reviewed and the reviews it gained since its previous version."""
    run, database = storage.job_targets(spark, "stream_review_freshness", output, database)
    versions = MergedTable(f"{database}.last_versions", reviews.VERSION_COLUMNS, reviews.last_two_versions)
    items = stream_table(spark, folder, "crawl_items", FILES_PER_BATCH)
    crawl.start_review_freshness(items, versions, f"{run}/checkpoint").awaitTermination()
    return reviews.review_freshness(versions.read(spark))


STREAM_REVIEW_FRESHNESS_SQL = """
WITH v AS (SELECT placeId, scrapedAt, runId, max(reviewsCount) AS n FROM crawl_items GROUP BY ALL),
w AS (SELECT placeId, n - lead(n) OVER latest_first AS reviews_added, row_number() OVER latest_first AS place
      FROM v WINDOW latest_first AS (PARTITION BY placeId ORDER BY scrapedAt DESC, runId DESC)),
r AS (SELECT placeId, max(try_cast(r.publishedAtDate AS TIMESTAMPTZ)) AS newest_review
      FROM (SELECT placeId, unnest(reviews) AS r FROM crawl_items) GROUP BY placeId)
SELECT w.placeId, newest_review, reviews_added FROM w LEFT JOIN r ON w.placeId = r.placeId WHERE place = 1
"""


STREAM_PLACE_RANKINGS_SQL = f"""
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (
      PARTITION BY placeId
      ORDER BY scrapedAt DESC, runId DESC, title DESC NULLS LAST, totalScore DESC NULLS LAST,
               reviewsCount DESC NULLS LAST, categories DESC NULLS LAST) AS n
    FROM crawl_items) WHERE n = 1),
t AS (
  SELECT placeId, title,
         CASE WHEN totalScore IS NULL OR isnan(totalScore) THEN 0.0 ELSE totalScore END AS rating,
         coalesce(reviewsCount, 0) AS user_ratings_total,
         trim(translate({TYPES_TEXT_SQL_EXPR.replace('types', 'categories')}, '[]"', '')) AS category
  FROM latest)
SELECT placeId, title, rating, user_ratings_total, category,
       CAST(dense_rank() OVER (PARTITION BY category ORDER BY rating DESC NULLS LAST,
                               user_ratings_total DESC NULLS LAST) AS BIGINT) AS rating_rank
FROM t
"""


STREAM_LATEST_PLACES_SQL = """
SELECT placeId, title, totalScore, reviewsCount, categories, runId, scrapedAt
FROM (SELECT *, row_number() OVER (
        PARTITION BY placeId
        ORDER BY scrapedAt DESC, runId DESC, title DESC NULLS LAST, totalScore DESC NULLS LAST,
                 reviewsCount DESC NULLS LAST, categories DESC NULLS LAST) AS n
      FROM crawl_items) WHERE n = 1
"""

STREAM_CRAWL_TO_RAW_ZONE_SQL = f"""
WITH g AS (SELECT *, {GEOMETRY_SQL_EXPR} AS geometry, {REVIEWS_SQL_EXPR} AS renamed FROM crawl_items)
SELECT placeId AS place_id, title AS name, totalScore AS rating, reviewsCount AS user_ratings_total,
       geometry.lat AS latitude, geometry.lng AS longitude, address, categories AS types,
       {newest_reviews_sql_expr('renamed')} AS reviews, scrapedAt AS scraped_at
FROM g
"""
