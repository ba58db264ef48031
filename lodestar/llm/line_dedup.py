"""Drop the lines that a site repeats on a large share of its pages.

Navigation, notices and slogans are boilerplate of a site rather than of the
web, so a line is judged within its host: the number of the host's page texts
that hold it, divided by all its page texts.  Lines above the ratio go from
every page of that host; the same line stays on hosts where it is rare.  Equal
texts count once, so copies of a page do not make its lines boilerplate.

Lines are split at ``\\n`` and compared without outer white space; blank lines
are kept.  Pages with a null host form one host of their own.  On a small host
chance alone can lift a line above the ratio.  A line therefore has to exceed it
by one standard deviation, which shrinks as the host grows, and to stand in at
least ``min_holding`` different texts.

A page of nothing but boilerplate becomes empty.  Null text stays null, and all
other columns pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.sources.tables import read_table

MAX_SHARE = 0.05
MIN_HOLDING = 3
# Pages of one host are spread over this many join keys.
SALTS = 32


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _line_count(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1


def boilerplate_lines(pages: DataFrame, host: str, text: str, max_share: float = MAX_SHARE,
                      min_holding: int = MIN_HOLDING) -> DataFrame:
    """One row per host with ``lines``: the keys of its boilerplate lines.

    A host has at most (lines per page / ``max_share``) such lines, however
    many pages it has.
    """
    keys = F.array_distinct(F.transform(F.filter(F.split(F.col(text), "\n"), lambda x: F.trim(x) != ""), _line_key))
    texts = pages.select(F.col(host).alias("host"), F.xxhash64(text).alias("text_key"), keys.alias("keys"))
    different = texts.groupBy("host", "text_key").agg(F.first("keys").alias("keys"))
    lines = different.select("host", F.explode("keys").alias("line"))
    holding = lines.groupBy("host", "line").agg(F.count(F.lit(1)).alias("holding")).filter(F.col("holding") >= min_holding)
    totals = texts.select(F.col("host").alias("total_host"), "text_key").distinct().groupBy("total_host").agg(
        F.count(F.lit(1)).alias("total"))
    by_chance = max_share * F.col("total") + F.sqrt(max_share * (1 - max_share) * F.col("total"))
    return (holding.join(totals, F.col("host").eqNullSafe(F.col("total_host")))
            .filter(F.col("holding") > by_chance)
            .groupBy("host").agg(F.collect_list("line").alias("lines")))


def drop_boilerplate(pages: DataFrame, host: str, text: str, max_share: float = MAX_SHARE,
                     min_holding: int = MIN_HOLDING) -> DataFrame:
    """``pages`` with boilerplate lines removed from ``text``, and their number.

    Returns columns ``page`` (the input row), ``clean_text`` and ``dropped_lines``.
    """
    found = boilerplate_lines(pages, host, text, max_share, min_holding).select(
        F.col("host").alias("found_host"), "lines",
        F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("found_salt"))
    salted = pages.select(F.struct("*").alias("page"), F.col(host).alias("host"), F.col(text).alias("text"),
                          F.pmod(F.xxhash64(F.col(text)), F.lit(SALTS)).cast("int").alias("salt"))
    joined = salted.join(found, F.col("host").eqNullSafe(F.col("found_host")) & (F.col("salt") == F.col("found_salt")), "left")
    kept = F.filter(F.split("text", "\n"), lambda x: (F.trim(x) == "") | ~F.array_contains(F.col("lines"), _line_key(x)))
    cut = joined.withColumn("kept", F.when(F.col("lines").isNotNull(), kept))
    return cut.select("page", F.coalesce(F.array_join("kept", "\n"), "text").alias("clean_text"),
                      F.coalesce(_line_count(F.col("text")) - F.size("kept"), F.lit(0)).cast("long").alias("dropped_lines"))


def dedup_site_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that its source repeats."""
    return drop_boilerplate(read_table(spark, folder, "documents"), "source", "text").select(
        F.col("page.doc_id").alias("doc_id"), F.col("page.source").alias("source"),
        F.col("clean_text").alias("text"), "dropped_lines")
