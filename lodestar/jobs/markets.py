"""Jobs that compare searched markets and follow places through time.

Each ``*_SQL`` constant states, in DuckDB SQL over the tables registered as
views, what the job of the same name returns; the tests compare the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lodestar import storage
from lodestar.jobs.places import PLACES_END_TO_END_SQL
from lodestar.operators import periods, reviews as review_operators
from lodestar.plans import searches
from lodestar.plans.merge import DEFAULT_BUCKETS, MergedTable
from lodestar.sinks.buckets import BucketTable
from lodestar.sources.tables import read_table


def reports_per_search(spark: SparkSession, folder: str, output: str | None = None, names: dict[str, str] | None = None,
                       skip: Sequence[str] = (), max_places: int | None = None, max_reviews: int | None = 5,
                       rating: float | None = None, reviews: int | None = None) -> DataFrame:
    """A clean file and a ranked report of its own for every search, and all reports as one table.

    ``output`` then holds ``raw``, ``clean`` and ``report``, each with a folder per search,
    which ``names`` may name.  Other searches' files stay.
    """
    out = (output or storage.new_run_dir(spark, "reports_per_search")).rstrip("/")
    return searches.reports_per_search(read_table(spark, folder, "crawl_items"), out, names, skip, max_places, max_reviews,
                                       rating, reviews)


REPORTS_PER_SEARCH_SQL = PLACES_END_TO_END_SQL.replace("SELECT placeId", "SELECT searchString, placeId").replace(
    "SELECT place_id", "SELECT searchString, place_id").replace("PARTITION BY category", "PARTITION BY searchString, category")


def review_words_by_search(spark: SparkSession, folder: str) -> DataFrame:
    """Which words go with good and bad reviews in each searched market."""
    return review_operators.review_words(read_table(spark, folder, "crawl_items"))


REVIEW_WORDS_BY_SEARCH_SQL = r"""
WITH r AS (
  SELECT DISTINCT searchString, placeId, r.name, r.stars AS stars, r.text AS text, r.publishedAtDate
  FROM (SELECT searchString, placeId, unnest(reviews) AS r FROM crawl_items)
  WHERE r.text IS NOT NULL AND r.stars IS NOT NULL),
w AS (
  SELECT searchString, stars, unnest(list_distinct(regexp_extract_all(lower(text), '[\p{L}\p{M}\p{Nd}]+'))) AS word FROM r),
s AS (SELECT searchString, count(*) AS n, sum(stars) AS total FROM r GROUP BY searchString)
SELECT w.searchString, word, count(*) AS reviews, sum(stars) / count(*) AS avg_stars,
       (any_value(total) - sum(stars)) / nullif(any_value(n) - count(*), 0) AS other_avg_stars
FROM w JOIN s ON w.searchString = s.searchString GROUP BY w.searchString, word
"""


def place_periods(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Merge the crawl runs into the place dimension: the periods in which each place's details held.

    With the ``database`` of an earlier run they are merged into its tables: ``place_versions``
    holds what was seen when, so late rows can split or extend the periods of ``place_periods``.
    """
    _, database = storage.job_targets(spark, "place_periods", database=database)
    items = read_table(spark, folder, "crawl_items").select(*periods.VERSION_COLUMNS)
    versions = MergedTable(f"{database}.place_versions", periods.VERSION_COLUMNS, periods.place_versions)
    dimension = BucketTable(f"{database}.place_periods", periods.PERIOD_COLUMNS, "placeId", DEFAULT_BUCKETS)
    versions.upsert(items)
    touched = versions.touched(items)
    dimension.make(periods.place_periods(items))
    dimension.update(spark, touched, lambda _: periods.place_periods(versions.table.read(spark, touched)))
    return dimension.read(spark)


PLACE_PERIODS_SQL = """
WITH v AS (
  SELECT placeId, scrapedAt, runId, max(title) AS title, max(totalScore) FILTER (WHERE NOT isnan(totalScore)) AS totalScore,
         max(reviewsCount) AS reviewsCount, max(address) AS address, max(categories) AS categories
  FROM crawl_items GROUP BY placeId, scrapedAt, runId
  QUALIFY row_number() OVER (PARTITION BY placeId, scrapedAt ORDER BY runId DESC) = 1),
d AS (SELECT *, row(title, totalScore, reviewsCount, address, categories) AS details FROM v),
p AS (
  SELECT * FROM d WINDOW w AS (PARTITION BY placeId ORDER BY scrapedAt)
  QUALIFY row_number() OVER w = 1 OR details IS DISTINCT FROM lag(details) OVER w)
SELECT placeId, title, totalScore, reviewsCount, address, categories, scrapedAt AS valid_from,
       lead(scrapedAt) OVER (PARTITION BY placeId ORDER BY scrapedAt) AS valid_to
FROM p
"""
