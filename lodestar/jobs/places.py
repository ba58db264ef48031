"""Jobs of the places flow: normalising, cleaning, ranking and reporting listings.

Each ``*_SQL`` constant states, in DuckDB SQL over the tables registered as
views, what the job of the same name returns; the tests compare the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar import storage
from lodestar.functions import lists
from lodestar.operators import cleaning, movement, normalize, quality, ranking, reviews
from lodestar.plans import places as flow
from lodestar.plans.merge import PLACE_STORE_COLUMNS, MergedTable, upsert_place_store
from lodestar.schemas import RAW_PLACE
from lodestar.sinks import files as sinks
from lodestar.sinks import tables
from lodestar.sources.files import scan_csv_text, scan_jsonl
from lodestar.sources.tables import read_table

REPORT = flow.REPORT_COLUMNS
WIDE = flow.WIDE_COLUMNS


def _typed_clean(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.typed_clean_places(read_table(spark, folder, "clean_places"))


def _with_category(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.derive_category(cleaning.backfill_main_type(_typed_clean(spark, folder)))


# ---------------------------------------------------------------- normalising

def normalize_places(spark: SparkSession, folder: str) -> DataFrame:
    """Crawler items as raw place records: renamed fields, chosen geometry, renamed reviews."""
    return normalize.normalize_places(read_table(spark, folder, "crawl_items"))


def geometry_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Each item's coordinates: placeLocation unless missing or empty, else location."""
    items = read_table(spark, folder, "crawl_items")
    return items.select("placeId", normalize.fallback_geometry(F.col("placeLocation"), F.col("location")).alias("geometry"))


def normalize_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Every item's reviews renamed to the place schema, order kept."""
    items = read_table(spark, folder, "crawl_items")
    return items.select("placeId", normalize.renamed_reviews(F.col("reviews")).alias("reviews"))


def newest_reviews(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Each raw place's ``n`` newest reviews, newest first, undated last."""
    raw = read_table(spark, folder, "raw_places")
    return raw.select("place_id", normalize.newest_first(F.col("reviews"), n).alias("reviews"))


def cap_places_per_query(spark: SparkSession, folder: str, n: int | None = 25) -> DataFrame:
    """At most ``n`` items per search string, earliest scraped first."""
    items = read_table(spark, folder, "crawl_items")
    return normalize.cap_places_per_query(items, n).select("searchString", "placeId", "runId", "scrapedAt")


CAP_PLACES_PER_QUERY_SQL = """
SELECT searchString, placeId, runId, scrapedAt FROM (
  SELECT *, row_number() OVER (PARTITION BY searchString
                               ORDER BY scrapedAt, placeId, runId) AS n
  FROM crawl_items) WHERE n <= 25
"""

# ------------------------------------------------------------------- cleaning

def fill_defaults(spark: SparkSession, folder: str, rating: float | None = None,
                      reviews: int | None = None) -> DataFrame:
    """Raw places with missing rating and review count filled (defaults 0)."""
    raw = read_table(spark, folder, "raw_places")
    return cleaning.fill_defaults(raw, rating, reviews).select("place_id", "rating", "user_ratings_total")


FILL_DEFAULTS_SQL = """
SELECT place_id,
       CASE WHEN rating IS NULL OR isnan(rating) THEN 0.0 ELSE rating END AS rating,
       coalesce(user_ratings_total, 0) AS user_ratings_total
FROM raw_places
"""


def extract_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Latitude and longitude of every raw place from its geometry."""
    raw = read_table(spark, folder, "raw_places")
    return cleaning.extract_coordinates(raw).select("place_id", "latitude", "longitude")


EXTRACT_COORDINATES_SQL = """
SELECT place_id, geometry.lat AS latitude, geometry.lng AS longitude FROM raw_places
"""


def select_existing(spark: SparkSession, folder: str,
                        columns: tuple[str, ...] = ("name", "nope", "place_id")) -> DataFrame:
    """The requested clean-file columns in order; unknown ones are skipped with a warning."""
    return cleaning.select_existing(read_table(spark, folder, "clean_places"), list(columns))


SELECT_EXISTING_SQL = "SELECT name, place_id FROM clean_places"


def backfill_main_type(spark: SparkSession, folder: str) -> DataFrame:
    """main_type filled from the stored category text of every clean place."""
    text = read_table(spark, folder, "clean_places")
    return cleaning.backfill_main_type(text).select("place_id", "types", "main_type")


BACKFILL_MAIN_TYPE_SQL = """
SELECT place_id, types, trim(translate(types, '[]"', '')) AS main_type FROM clean_places
"""


def derive_category(spark: SparkSession, folder: str) -> DataFrame:
    """Each typed clean place's ranking category."""
    return _with_category(spark, folder).select("place_id", "category")


DERIVE_CATEGORY_SQL = """
SELECT place_id, trim(translate(nullif(types, ''), '[]"', '')) AS category FROM clean_places
"""


def strip_list_text(spark: SparkSession, folder: str) -> DataFrame:
    """Category text with brackets and double quotes removed and outer spaces trimmed."""
    text = read_table(spark, folder, "clean_places")
    return text.select("place_id", "types", lists.strip_list_text(F.col("types")).alias("stripped"))


STRIP_LIST_TEXT_SQL = """
SELECT place_id, types, trim(translate(types, '[]"', '')) AS stripped FROM clean_places
"""


def types_to_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw place's category list as a Python list literal."""
    raw = read_table(spark, folder, "raw_places")
    return raw.select("place_id", lists.python_list_literal(F.col("types")).alias("types_text"))


# The Python list literal of a types array, in DuckDB SQL.
TYPES_TEXT_SQL_EXPR = r"""
  CASE WHEN types IS NULL THEN NULL ELSE
    '[' || array_to_string(list_transform(types, lambda e:
      CASE WHEN e IS NULL THEN 'None'
           WHEN contains(e, '''') AND NOT contains(e, '"')
             THEN '"' || replace(e, '\', '\\') || '"'
           ELSE '''' || replace(replace(e, '\', '\\'), '''', '\''') || '''' END), ', ') || ']'
  END"""

TYPES_TO_TEXT_SQL = f"SELECT place_id, {TYPES_TEXT_SQL_EXPR} AS types_text FROM raw_places"


def clean_raw_places(spark: SparkSession, folder: str, output: str | None = None, rating: float | None = None,
                     reviews: int | None = None, columns: list[str] | None = None) -> DataFrame:
    """Clean the raw zone into the clean-file columns, eight unless chosen, and write the clean CSV."""
    raw = read_table(spark, folder, "raw_places")
    out = output or storage.new_run_dir(spark, "clean_raw_places")
    with storage.replacing(spark, f"{out}/clean") as path:
        clean, _ = flow.clean_stage(raw, path, rating, reviews, columns)
    return clean


CLEAN_RAW_PLACES_SQL = f"""
SELECT place_id, name,
       CASE WHEN rating IS NULL OR isnan(rating) THEN 0.0 ELSE rating END AS rating,
       coalesce(user_ratings_total, 0) AS user_ratings_total,
       geometry.lat AS latitude, geometry.lng AS longitude, address,
       {TYPES_TEXT_SQL_EXPR} AS types
FROM raw_places
"""

# ------------------------------------------------------------------ ranking

_TYPED_SQL = """
  SELECT place_id, nullif(name, '') AS name,
         try_cast(nullif(rating, '') AS DOUBLE) AS rating,
         CAST(try_cast(nullif(user_ratings_total, '') AS DOUBLE) AS BIGINT) AS user_ratings_total,
         try_cast(nullif(latitude, '') AS DOUBLE) AS latitude,
         try_cast(nullif(longitude, '') AS DOUBLE) AS longitude,
         nullif(address, '') AS address,
         nullif(types, '') AS types,
         trim(translate(nullif(types, ''), '[]"', '')) AS category
  FROM clean_places
"""


def _rank_sql(fn: str, key: str = "category", where: str = "") -> str:
    return f"""
WITH t AS ({_TYPED_SQL})
SELECT place_id, name, rating, user_ratings_total, {key if key == 'category' else key + ' AS category'},
       CAST({fn}() OVER (PARTITION BY {key} ORDER BY rating DESC NULLS LAST,
                         user_ratings_total DESC NULLS LAST) AS BIGINT) AS rating_rank
FROM t {where}
"""


def dense_rank_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Typed clean places dense-ranked within category by rating, then review count."""
    return ranking.rank_places(_with_category(spark, folder), "category", "dense").select(*REPORT)


DENSE_RANK_BY_CATEGORY_SQL = _rank_sql("dense_rank")


def rank_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Typed clean places ranked within category with gaps after ties."""
    return ranking.rank_places(_with_category(spark, folder), "category", "gapped").select(*REPORT)


RANK_BY_CATEGORY_SQL = _rank_sql("rank")


def top_places_per_category(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Places within the first ``k`` dense ranks of their category."""
    return ranking.top_places(_with_category(spark, folder), k).select(*REPORT)


TOP_PLACES_PER_CATEGORY_SQL = f"""
SELECT * FROM ({_rank_sql("dense_rank")}) WHERE rating_rank <= 20
"""


def sort_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """The dense-ranked report sorted by category, rank and place id."""
    return ranking.sort_ranked(storage.stored(dense_rank_by_category(spark, folder), "sort_ranked"))


SORT_RANKED_SQL = DENSE_RANK_BY_CATEGORY_SQL


def _wide(spark: SparkSession, folder: str) -> DataFrame:
    places = cleaning.backfill_main_type(_typed_clean(spark, folder))
    return ranking.rank_places(places, "main_type", "dense").select(*WIDE)


_WIDE_SQL = f"""
WITH t AS ({_TYPED_SQL})
SELECT place_id, name, category AS main_type, rating, user_ratings_total, latitude, longitude, address,
       CAST(dense_rank() OVER (PARTITION BY category ORDER BY rating DESC NULLS LAST,
                               user_ratings_total DESC NULLS LAST) AS BIGINT) AS rating_rank
FROM t
"""


def dense_rank_by_main_type(spark: SparkSession, folder: str) -> DataFrame:
    """The nine-column wide ranking: dense rank within main_type."""
    return _wide(spark, folder)


DENSE_RANK_BY_MAIN_TYPE_SQL = _WIDE_SQL


def preview_ranked(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """First ``n`` rows of the wide ranking by main_type, rank and place id."""
    return ranking.preview_ranked(_wide(spark, folder), n)


PREVIEW_RANKED_SQL = f"""
SELECT * FROM ({_WIDE_SQL})
ORDER BY main_type ASC NULLS FIRST, rating_rank, place_id LIMIT 20
"""


def rank_text_order(spark: SparkSession, folder: str) -> DataFrame:
    """Wide ranking as the all-text script stores it: ratings and counts compared as text."""
    text = cleaning.backfill_main_type(read_table(spark, folder, "clean_places"))
    return ranking.rank_places(text, "main_type", "dense").select(*WIDE)


RANK_TEXT_ORDER_SQL = """
WITH t AS (SELECT *, trim(translate(types, '[]"', '')) AS main_type FROM clean_places)
SELECT place_id, name, main_type, rating, user_ratings_total, latitude, longitude, address,
       CAST(dense_rank() OVER (PARTITION BY main_type ORDER BY rating DESC, user_ratings_total DESC)
            AS BIGINT) AS rating_rank
FROM t
"""


def _text_report(spark: SparkSession, folder: str) -> DataFrame:
    text = cleaning.derive_category(cleaning.backfill_main_type(read_table(spark, folder, "clean_places")))
    return ranking.rank_places(text, "category", "gapped").select(*REPORT)


_TEXT_REPORT_SQL = """
WITH t AS (SELECT *, trim(translate(types, '[]"', '')) AS category FROM clean_places)
SELECT place_id, name, rating, user_ratings_total, category,
       CAST(rank() OVER (PARTITION BY category ORDER BY rating DESC, user_ratings_total DESC)
            AS BIGINT) AS rating_rank
FROM t
"""


def ranking_report_script(spark: SparkSession, folder: str) -> DataFrame:
    """The all-text script's run: wide ranking table, preview and gapped CRLF report."""
    database = storage.run_database(spark, "ranking_report_script")
    out = storage.new_run_dir(spark, "ranking_report_script")
    report, _preview = flow.ranking_report_script(
        spark, read_table(spark, folder, "clean_places"), database, f"{out}/report", mode="overwrite")
    return report


RANKING_REPORT_SCRIPT_SQL = _TEXT_REPORT_SQL


def category_size_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and estimated distinct places per category."""
    return quality.category_size_approx(read_table(spark, folder, "clean_places"))


# ----------------------------------------------------------------- quality

def count_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Raw-zone rows with missing ratings and review counts, before the fill."""
    return quality.count_missing(read_table(spark, folder, "raw_places"))


COUNT_MISSING_SQL = """
SELECT count(*) AS rows,
       count(*) FILTER (WHERE rating IS NULL OR isnan(rating)) AS missing_rating,
       count(*) FILTER (WHERE user_ratings_total IS NULL) AS missing_count
FROM raw_places
"""


def count_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Raw-zone rows, and rows with a latitude."""
    return quality.count_coordinates(read_table(spark, folder, "raw_places"))


COUNT_COORDINATES_SQL = """
SELECT count(*) AS rows, count(geometry.lat) AS with_latitude FROM raw_places
"""


def crawl_run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per crawl run: rows, missing scores and counts, rows with coordinates."""
    return quality.quality_by_run(read_table(spark, folder, "crawl_items"))


CRAWL_RUN_QUALITY_SQL = """
SELECT runId, count(*) AS rows,
       count(*) FILTER (WHERE totalScore IS NULL OR isnan(totalScore)) AS missing_rating,
       count(*) FILTER (WHERE reviewsCount IS NULL) AS missing_count,
       count(CASE WHEN placeLocation IS NULL
                   OR (placeLocation.lat IS NULL AND placeLocation.lng IS NULL)
                  THEN location.lat ELSE placeLocation.lat END) AS with_latitude
FROM crawl_items GROUP BY runId
"""

# ------------------------------------------------------- tables and files

def table_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Load typed clean places plus main_type into ``places`` twice; the table after."""
    database = storage.run_database(spark, "table_replace")
    typed = _typed_clean(spark, folder)
    for _ in range(2):
        flow.load_places(typed, f"{database}.places")
    return spark.table(f"{database}.places")


TABLE_REPLACE_SQL = """
SELECT place_id, nullif(name, '') AS name,
       try_cast(nullif(rating, '') AS DOUBLE) AS rating,
       CAST(try_cast(nullif(user_ratings_total, '') AS DOUBLE) AS BIGINT) AS user_ratings_total,
       try_cast(nullif(latitude, '') AS DOUBLE) AS latitude,
       try_cast(nullif(longitude, '') AS DOUBLE) AS longitude,
       nullif(address, '') AS address, nullif(types, '') AS types,
       trim(translate(nullif(types, ''), '[]"', '')) AS main_type
FROM clean_places
"""


def table_ctas(spark: SparkSession, folder: str) -> DataFrame:
    """Drop and recreate ``place_ranking`` from the ranking query, twice; the table after."""
    database = storage.run_database(spark, "table_ctas")
    places = cleaning.backfill_main_type(_typed_clean(spark, folder))
    for _ in range(2):
        tables.table_ctas(spark, flow.ranking_query(places), f"{database}.place_ranking")
    return spark.table(f"{database}.place_ranking")


TABLE_CTAS_SQL = DENSE_RANK_BY_CATEGORY_SQL


def load_and_rank(spark: SparkSession, folder: str, output: str | None = None,
                  database: str | None = None) -> DataFrame:
    """Clean file -> places table -> place_ranking table -> sorted report CSV."""
    out, database = storage.job_targets(spark, "load_and_rank", output, database)
    clean_text = read_table(spark, folder, "clean_places")
    with storage.replacing(spark, f"{out}/report") as path:
        return flow.load_and_rank(spark, clean_text, database, path)


LOAD_AND_RANK_SQL = DENSE_RANK_BY_CATEGORY_SQL


def places_end_to_end(spark: SparkSession, folder: str, output: str | None = None, database: str | None = None,
                      skip: Sequence[str] = (), max_places: int | None = None, max_reviews: int | None = 5,
                      rating: float | None = None, reviews: int | None = None, columns: list[str] | None = None,
                      files: dict[str, str] | None = None) -> DataFrame:
    """Crawl items through raw zone, clean file and tables to the ranked report.

    ``max_places`` limits each search string's places and ``max_reviews`` each place's
    reviews.  With the ``output`` and ``database`` of an earlier run, ``skip`` ('raw',
    'clean', 'load') resumes from what that run stored; ``files`` names places of
    their own for the 'raw', 'clean' and 'report' files.
    """
    out, database = storage.job_targets(spark, "places_end_to_end", output, database)
    items = None if "raw" in skip else read_table(spark, folder, "crawl_items")
    return flow.places_end_to_end(spark, items, out, database, max_reviews, max_places, skip, rating, reviews,
                                  columns, files)


def resume_places_run(spark: SparkSession, folder: str, output: str | None = None, database: str | None = None,
                      skip: Sequence[str] = (), rating: float = 4.0, reviews: int = 20,
                      columns: Sequence[str] = ("place_id", "name", "rating", "user_ratings_total", "address",
                                                "types"), files: dict[str, str] | None = None) -> DataFrame:
    """Rank places from a saved raw zone, with fill values and clean-file columns of one's own.

    'clean' in ``skip`` resumes from the stored clean file, and 'load' refreshes that
    file alone.  ``files`` may name the places of the 'clean' and 'report' files.
    """
    out, database = storage.job_targets(spark, "resume_places_run", output, database)
    return flow.places_end_to_end(
        spark, None, out, database, skip=("raw", *skip), rating=rating, reviews=reviews, columns=list(columns),
        files=files, raw=read_table(spark, folder, "raw_places"))


RESUME_PLACES_RUN_SQL = f"""
WITH t AS (
  SELECT place_id, name, CASE WHEN rating IS NULL OR isnan(rating) THEN 4.0 ELSE rating END AS rating,
         coalesce(user_ratings_total, 20) AS user_ratings_total,
         trim(translate({TYPES_TEXT_SQL_EXPR}, '[]"', '')) AS category
  FROM raw_places)
SELECT *, CAST(dense_rank() OVER (PARTITION BY category ORDER BY rating DESC, user_ratings_total DESC)
               AS BIGINT) AS rating_rank
FROM t
"""


def sink_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write clean places as a CSV with byte-order mark and read it back as text."""
    out = storage.new_run_dir(spark, "sink_csv") + "/clean"
    sinks.sink_csv(read_table(spark, folder, "clean_places"), out, bom=True, mode="overwrite")
    return scan_csv_text(spark, out)


SINK_CSV_SQL = "SELECT * FROM clean_places"


def sink_csv_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the gapped text-order report as a CRLF CSV and read it back."""
    out = storage.new_run_dir(spark, "sink_csv_report") + "/report"
    ranked = storage.stored(_text_report(spark, folder), "sink_csv_report")
    sinks.sink_csv_report(ranking.sort_ranked(ranked), out)
    back = scan_csv_text(spark, out)
    return back.withColumn("rating_rank", F.col("rating_rank").cast("bigint"))


SINK_CSV_REPORT_SQL = _TEXT_REPORT_SQL


def sink_raw_json(spark: SparkSession, folder: str) -> DataFrame:
    """Write raw places as JSON Lines keeping nulls, and read the folder back."""
    out = storage.new_run_dir(spark, "sink_raw_json") + "/raw"
    sinks.sink_raw_json(read_table(spark, folder, "raw_places"), out, mode="overwrite")
    return scan_jsonl(spark, out, RAW_PLACE)


def merge_crawl_runs(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Upsert every crawl run into a place store keeping each place's latest version.

    With the ``database`` of an earlier run, the runs are merged into its store.

    The runs are merged twice; the second merge leaves the store unchanged.
    """
    _, database = storage.job_targets(spark, "merge_crawl_runs", database=database)
    store = f"{database}.place_store"
    items = read_table(spark, folder, "crawl_items")
    upsert_place_store(spark, items, store)
    upsert_place_store(spark, items, store)
    return spark.table(store).select(*PLACE_STORE_COLUMNS)


MERGE_CRAWL_RUNS_SQL = """
SELECT placeId, title, totalScore, reviewsCount, address, categories, searchString, runId, scrapedAt
FROM (SELECT *, row_number() OVER (
        PARTITION BY placeId
        ORDER BY scrapedAt DESC, runId DESC, title DESC NULLS LAST, totalScore DESC NULLS LAST,
                 reviewsCount DESC NULLS LAST, address DESC NULLS LAST,
                 categories DESC NULLS LAST, searchString DESC NULLS LAST) AS n
      FROM crawl_items) WHERE n = 1
"""


def rank_movement(spark: SparkSession, folder: str, before: str = "2025-09-01T00:00:00Z") -> DataFrame:
    """Each place's category rank as of ``before`` beside today's, with the change."""
    return movement.rank_movement(read_table(spark, folder, "crawl_items"), before)


RANK_MOVEMENT_SQL = f"""
WITH v AS (
  SELECT placeId, scrapedAt, runId, max(trim(translate({TYPES_TEXT_SQL_EXPR.replace('types', 'categories')}, '[]"', '')))
           AS category,
         coalesce(max(totalScore) FILTER (WHERE NOT isnan(totalScore)), 0) AS score,
         coalesce(max(reviewsCount), 0) AS reviews
  FROM crawl_items GROUP BY ALL),
n AS (SELECT *, dense_rank() OVER (PARTITION BY category ORDER BY score DESC, reviews DESC) AS r
      FROM (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY placeId ORDER BY scrapedAt DESC, runId DESC) = 1)),
o AS (SELECT *, dense_rank() OVER (PARTITION BY category ORDER BY score DESC, reviews DESC) AS r
      FROM (SELECT * FROM v WHERE epoch_us(scrapedAt) < epoch_us(TIMESTAMP '2025-09-01')
            QUALIFY row_number() OVER (PARTITION BY placeId ORDER BY scrapedAt DESC, runId DESC) = 1))
SELECT n.placeId, o.category AS old_category, o.r AS old_rank, n.category AS new_category, n.r AS new_rank,
       CASE WHEN o.category IS NOT DISTINCT FROM n.category THEN o.r - n.r END AS rank_change
FROM n LEFT JOIN o ON n.placeId = o.placeId
"""


def review_history(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Merge the reviews of all crawl runs into a table that holds each review once.

    With the ``database`` of an earlier run, they are merged into its table.
    """
    _, database = storage.job_targets(spark, "review_history", database=database)
    history = MergedTable(f"{database}.reviews", reviews.REVIEW_COLUMNS, reviews.distinct_reviews)
    history.upsert(reviews.carried_reviews(read_table(spark, folder, "crawl_items")))
    return history.read(spark)


REVIEW_HISTORY_SQL = """
SELECT placeId, r.name AS author_name, r.stars AS rating, r.text AS text, r.publishedAtDate AS time,
       min(scrapedAt) AS first_seen, max(scrapedAt) AS last_seen
FROM (SELECT placeId, scrapedAt, unnest(reviews) AS r FROM crawl_items)
WHERE r IS NOT NULL GROUP BY ALL
"""


PLACES_END_TO_END_SQL = f"""
WITH t AS (
  SELECT placeId AS place_id, title AS name,
         CASE WHEN totalScore IS NULL OR isnan(totalScore) THEN 0.0 ELSE totalScore END AS rating,
         coalesce(reviewsCount, 0) AS user_ratings_total,
         trim(translate({TYPES_TEXT_SQL_EXPR.replace('types', 'categories')}, '[]"', '')) AS category
  FROM crawl_items)
SELECT place_id, name, rating, user_ratings_total, category,
       CAST(dense_rank() OVER (PARTITION BY category ORDER BY rating DESC NULLS LAST,
                               user_ratings_total DESC NULLS LAST) AS BIGINT) AS rating_rank
FROM t
"""


def rating_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every crawled version of a place with its change in score and review count."""
    return quality.rating_changes(read_table(spark, folder, "crawl_items"))


RATING_CHANGES_SQL = """
WITH v AS (SELECT DISTINCT placeId, runId, scrapedAt, totalScore, reviewsCount FROM crawl_items),
o AS (SELECT *,
        lag(totalScore) OVER w AS previous_score, lag(reviewsCount) OVER w AS previous_count
      FROM v WINDOW w AS (PARTITION BY placeId ORDER BY scrapedAt, runId,
                          totalScore ASC NULLS FIRST, reviewsCount ASC NULLS FIRST))
SELECT placeId, runId, scrapedAt, totalScore, previous_score, totalScore - previous_score AS score_change,
       reviewsCount, previous_count, reviewsCount - previous_count AS reviews_added
FROM o
"""


def category_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per category of the typed clean file: places, rated places and rating spread."""
    return quality.category_rating_summary(_with_category(spark, folder))


CATEGORY_RATING_SUMMARY_SQL = f"""
WITH t AS ({_TYPED_SQL})
SELECT category, count(*) AS places, count(*) FILTER (WHERE rating > 0) AS rated_places,
       avg(rating) FILTER (WHERE rating > 0) AS avg_rating,
       min(rating) FILTER (WHERE rating > 0) AS min_rating, max(rating) AS max_rating,
       CAST(sum(user_ratings_total) AS BIGINT) AS reviews
FROM t GROUP BY category
"""


def places_first_seen_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Per crawl run: places seen, and places seen for the first time."""
    return quality.places_first_seen_by_run(read_table(spark, folder, "crawl_items"))


PLACES_FIRST_SEEN_BY_RUN_SQL = """
WITH f AS (SELECT placeId, arg_min(runId, (scrapedAt, runId)) AS runId FROM crawl_items GROUP BY placeId),
n AS (SELECT runId, count(*) AS new_places FROM f GROUP BY runId),
s AS (SELECT runId, count(DISTINCT placeId) AS places FROM crawl_items GROUP BY runId)
SELECT s.runId, s.places, coalesce(n.new_places, 0) AS new_places FROM s LEFT JOIN n ON s.runId = n.runId
"""


# Coordinates chosen as the geometry fallback does, in DuckDB SQL.
GEOMETRY_SQL_EXPR = """CASE WHEN placeLocation IS NULL
                   OR (placeLocation.lat IS NULL AND placeLocation.lng IS NULL)
              THEN location ELSE placeLocation END"""

# Crawled reviews renamed to the place schema, in DuckDB SQL; NULL gives [].
REVIEWS_SQL_EXPR = """coalesce(list_transform(reviews, lambda r: {'author_name': r.name, 'rating': r.stars,
                                                'text': r.text, 'time': r.publishedAtDate}),
             [])"""


def newest_reviews_sql_expr(reviews: str, n: int = 5) -> str:
    """The newest ``n`` reviews of a review list, in DuckDB SQL."""
    return f"""coalesce(list_transform(list_slice(list_sort(list_transform({reviews}, lambda r: {{
        'k0': try_cast(r.time AS TIMESTAMPTZ) IS NULL,
        'k1': -epoch_us(try_cast(r.time AS TIMESTAMPTZ)),
        'k2': r.author_name IS NULL, 'k3': r.author_name,
        'k4': r.text IS NULL, 'k5': r.text,
        'k6': r.rating IS NULL, 'k7': r.rating, 'review': r}})), 1, {n}), lambda k: k.review), [])"""


NORMALIZE_PLACES_SQL = f"""
SELECT placeId AS place_id, title AS name, totalScore AS rating, reviewsCount AS user_ratings_total,
       {GEOMETRY_SQL_EXPR} AS geometry, address, categories AS types, {REVIEWS_SQL_EXPR} AS reviews
FROM crawl_items
"""

GEOMETRY_FALLBACK_SQL = f"SELECT placeId, {GEOMETRY_SQL_EXPR} AS geometry FROM crawl_items"

NORMALIZE_REVIEWS_SQL = f"SELECT placeId, {REVIEWS_SQL_EXPR} AS reviews FROM crawl_items"

NEWEST_REVIEWS_SQL = f"SELECT place_id, {newest_reviews_sql_expr('reviews')} AS reviews FROM raw_places"

SINK_RAW_JSON_SQL = "SELECT * FROM raw_places"
