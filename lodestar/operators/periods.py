"""Periods in which a place's details stayed the same, from its crawled versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.values import nan_to_null

DETAILS = ["title", "totalScore", "reviewsCount", "address", "categories"]
VERSION_COLUMNS = ["placeId", "scrapedAt", "runId", *DETAILS]
PERIOD_COLUMNS = ["placeId", *DETAILS, "valid_from", "valid_to"]


def place_versions(rows: DataFrame) -> DataFrame:
    """One version for each place and time: that of the greatest run, with its greatest details.

    Its own result and rows it has seen may be merged again in any order.
    """
    details = [F.max(nan_to_null(F.col(c)) if c == "totalScore" else c).alias(c) for c in DETAILS]
    runs = rows.groupBy("placeId", "scrapedAt", "runId").agg(*details)
    last = runs.groupBy("placeId", "scrapedAt").agg(F.max_by(F.struct("runId", *DETAILS), "runId").alias("v"))
    return last.select("placeId", "scrapedAt", "v.*").select(*VERSION_COLUMNS)


def place_periods(versions: DataFrame) -> DataFrame:
    """Successive versions with equal details as one period, open at the end for the last."""
    by_time = Window.partitionBy("placeId").orderBy("scrapedAt")
    details = F.struct(*DETAILS)
    before = F.lag(details).over(by_time)
    starts = versions.withColumn("same", details.eqNullSafe(before)).filter("not same")
    return starts.select("placeId", *DETAILS, F.col("scrapedAt").alias("valid_from"),
                         F.lead("scrapedAt").over(by_time).alias("valid_to"))
