"""How places moved in their category's ranking since a date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar import storage
from lodestar.functions.lists import python_list_literal, strip_list_text
from lodestar.functions.values import nan_to_null
from lodestar.operators.ranking import rank_places


def rank_movement(items: DataFrame, before: str) -> DataFrame:
    """Every place's category and dense rank by the versions scraped ``before`` a time, and by all.

    A place counts by its latest version; repeated rows of a version are one, with the
    greatest value of each field.  ``rank_change`` is positive for a place that rose
    and NULL for one that is new or moved to another category.
    """
    version = items.groupBy("placeId", "scrapedAt", "runId").agg(
        F.max(strip_list_text(python_list_literal(F.col("categories")))).alias("category"),
        F.coalesce(F.max(nan_to_null(F.col("totalScore"))), F.lit(0.0)).alias("rating"),
        F.coalesce(F.max("reviewsCount"), F.lit(0)).alias("user_ratings_total"))
    row = F.struct("scrapedAt", "runId", "category", "rating", "user_ratings_total")
    early = F.col("scrapedAt") < F.lit(before).cast("timestamp")
    places = storage.stored(version.groupBy("placeId").agg(F.max(F.when(early, row)).alias("old"),
                                                           F.max(row).alias("new")), "rank_movement")

    def ranked(side: str) -> DataFrame:
        rows = places.where(F.col(side).isNotNull()).select(
            "placeId", *[F.col(side)[c].alias(c) for c in ("category", "rating", "user_ratings_total")])
        return rank_places(rows).select("placeId", F.col("category").alias(f"{side}_category"),
                                        F.col("rating_rank").alias(f"{side}_rank"))

    same = F.col("old_category").eqNullSafe(F.col("new_category"))
    return ranked("new").join(ranked("old"), "placeId", "left").select(
        "placeId", "old_category", "old_rank", "new_category", "new_rank",
        F.when(same, F.col("old_rank") - F.col("new_rank")).alias("rank_change"))
