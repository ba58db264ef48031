"""Counts the cleaning and ingestion stages report.

Each is one aggregation; global counts are a single partial aggregation with
no shuffle of rows, and per-run counts shuffle one partial row per run per
map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.functions.lists import strip_list_text
from lodestar.operators.normalize import fallback_geometry


def _missing_double(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def count_missing(df: DataFrame, rating: str = "rating",
                  count: str = "user_ratings_total") -> DataFrame:
    """Rows, ratings missing (NULL or NaN) and review counts missing, before any fill."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(_missing_double(F.col(rating))).alias("missing_rating"),
        F.count_if(F.col(count).isNull()).alias("missing_count"),
    )


def count_coordinates(df: DataFrame, geometry: str = "geometry") -> DataFrame:
    """Rows and rows with a latitude; longitude is not examined."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.col(geometry)["lat"]).alias("with_latitude"),
    )


def quality_by_run(items: DataFrame, run: str = "runId") -> DataFrame:
    """Per crawl run: rows, missing scores, missing counts and rows with a latitude.

    Coordinates come from placeLocation unless it is NULL or empty, else from
    location.  Counts are taken before any fill.
    """
    geom = fallback_geometry(F.col("placeLocation"), F.col("location"))
    return items.groupBy(run).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(_missing_double(F.col("totalScore"))).alias("missing_rating"),
        F.count_if(F.col("reviewsCount").isNull()).alias("missing_count"),
        F.count(geom["lat"]).alias("with_latitude"),
    )


def category_size_approx(clean_text: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Rows and estimated distinct places per category, to plan for skew.

    The estimate is a DataSketches HLL sketch per category.  Small sets are
    held as hash coupons, so categories with few places are counted all but
    exactly; from a few thousand places on the sketch switches to HLL with a
    relative error near 1.04 / sqrt(2 ** lg_config_k) (0.8% at the default).
    Each map task ships one compact sketch per category, never the place ids.
    """
    category = F.coalesce(strip_list_text(F.col("types")), F.lit(""))
    sized = clean_text.groupBy(category.alias("category")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_agg("place_id", lg_config_k).alias("_sketch"),
    )
    return sized.select("category", "rows",
                        F.hll_sketch_estimate("_sketch").cast("double").alias("approx_places"))


def rating_changes(items: DataFrame, key: str = "placeId") -> DataFrame:
    """Each scraped version of a place next to the version before it.

    Exact repeats of (place, run, time, score, count) are one version; versions
    are ordered by scrapedAt, runId, then score and count (NULL first), so the
    order is total.  The score and count changes are NULL for a place's first
    version.  Dropping repeats is a partial aggregation, and the previous
    version comes from ``previous_in_key``, so a place with very many
    versions is spread over several tasks.
    """
    from lodestar.operators.sequence import previous_in_key
    versions = items.select(key, "runId", "scrapedAt", "totalScore", "reviewsCount").dropDuplicates()
    order_names = ["scrapedAt", "runId", "totalScore", "reviewsCount"]
    order = [F.col("scrapedAt").asc(), F.col("runId").asc(),
             F.col("totalScore").asc_nulls_first(), F.col("reviewsCount").asc_nulls_first()]
    with_prev = previous_in_key(versions, key, order, order_names, ["totalScore", "reviewsCount"])
    return with_prev.select(
        key, "runId", "scrapedAt", "totalScore", F.col("previous_totalScore").alias("previous_score"),
        (F.col("totalScore") - F.col("previous_totalScore")).alias("score_change"),
        "reviewsCount", F.col("previous_reviewsCount").alias("previous_count"),
        (F.col("reviewsCount") - F.col("previous_reviewsCount")).alias("reviews_added"),
    )


def category_rating_summary(places: DataFrame, key: str = "category") -> DataFrame:
    """Per category: places, rated places, and the mean, lowest and highest rating.

    Rated means a rating above 0, since missing ratings are filled with 0 and
    still ranked.  One partial aggregation; a large category is reduced inside
    every map task before the shuffle.
    """
    rated = F.col("rating") > 0
    return places.groupBy(key).agg(
        F.count(F.lit(1)).alias("places"),
        F.count_if(rated).alias("rated_places"),
        F.avg(F.when(rated, F.col("rating"))).alias("avg_rating"),
        F.min(F.when(rated, F.col("rating"))).alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.sum("user_ratings_total").alias("reviews"),
    )


def places_first_seen_by_run(items: DataFrame, key: str = "placeId", run: str = "runId") -> DataFrame:
    """Per crawl run: distinct places it saw, and how many were seen for the first time.

    A place is first seen in the run holding its earliest (scrapedAt, runId).
    Both counts are aggregations with partial combining; no place's history is
    gathered in one task.
    """
    first = items.groupBy(key).agg(F.min(F.struct("scrapedAt", run)).alias("_first")).select(
        key, F.col("_first")[run].alias(run))
    new_places = first.groupBy(run).agg(F.count(F.lit(1)).alias("new_places"))
    seen = items.select(run, key).distinct().groupBy(run).agg(F.count(F.lit(1)).alias("places"))
    return seen.join(new_places, on=run, how="left").select(
        run, "places", F.coalesce("new_places", F.lit(0)).cast("bigint").alias("new_places"))
