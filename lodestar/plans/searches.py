"""Clean files and ranked reports of their own for every search of a crawl.

All searches are cleaned and ranked together, in one job each, and then moved to the
folders of the searches.  A run replaces the files of the searches it holds and leaves
those of all others.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar import storage
from lodestar.operators.cleaning import backfill_main_type, clean_places, derive_category
from lodestar.operators.normalize import cap_places_per_query, newest_first, normalize_places
from lodestar.operators.ranking import rank_places
from lodestar.plans.places import REPORT_COLUMNS
from lodestar.schemas import CLEAN_COLUMNS
from lodestar.sinks.files import sink_csv, sink_raw_json

SEARCH_REPORT_COLUMNS = ["searchString", *REPORT_COLUMNS]


def file_name(search: Column, names: dict[str, str]) -> Column:
    """The caller's name for a search, or its letters and digits with a few digits of its checksum."""
    words = F.trim(F.regexp_replace(F.lower(search), "[^a-z0-9]+", "-"), F.lit("-"))
    own = F.concat(F.substring(words, 1, 60), F.lit("-"), F.substring(F.sha2(search, 256), 1, 12))
    for text, name in names.items():
        own = F.when(search == text, name).otherwise(own)
    return own


def _checked_files(items: DataFrame) -> list[str]:
    """The file name of every search; two searches with one name fail."""
    rows = items.groupBy("file").agg(F.min("searchString").alias("first"), F.max("searchString").alias("last")).collect()
    for row in rows:
        if row["first"] != row["last"]:
            raise ValueError(f"searches {row['first']!r} and {row['last']!r} would share the file {row['file']!r}")
        if not row["file"] or set(row["file"]) & set("/\\:=%*?\"<>|{}[]#^\n") or row["file"][0] in "._":
            raise ValueError(f"not a file name: {row['file']!r}")
    return [row["file"] for row in rows]


def _deal_out(spark: SparkSession, files: list[str], folder: str, write) -> None:
    """Let ``write`` fill a folder with one part per file, and move the parts to ``folder``."""
    fresh = f"{folder}/_unfinished/{uuid.uuid4().hex}"
    write(fresh)
    for name in files:
        storage.take_place(spark, f"{fresh}/file={name}", f"{folder}/{name}")


def reports_per_search(items: DataFrame, output: str, names: dict[str, str] | None = None, skip: Sequence[str] = (),
                       max_places: int | None = None, max_reviews: int | None = 5, rating: float | None = None,
                       reviews: int | None = None) -> DataFrame:
    """Write ``raw``, ``clean`` and ``report`` files per search below ``output`` and return all reports.

    ``names`` maps searches to file names of the caller's choice.  With 'load' in ``skip``
    nothing is ranked and no report changes; the cleaned rows are returned.
    """
    if unknown := set(skip) - {"load"}:
        raise ValueError(f"cannot skip {', '.join(sorted(unknown))}; only load")
    spark = items.sparkSession
    named = items.withColumn("file", file_name(F.col("searchString"), names or {}))
    files = _checked_files(named) if max_places != 0 else []
    raw = normalize_places(cap_places_per_query(named, max_places), ("file", "searchString")).withColumn(
        "reviews", newest_first(F.col("reviews"), max_reviews))
    _deal_out(spark, files, f"{output}/raw",
              lambda path: sink_raw_json(raw.hint("rebalance", "file"), path, partition_by="file"))
    clean = storage.stored(clean_places(raw, rating, reviews, ["file", "searchString", *CLEAN_COLUMNS]), "clean-searches")
    _deal_out(spark, files, f"{output}/clean", lambda path: sink_csv(
        clean.select(*CLEAN_COLUMNS, "file").hint("rebalance", "file"), path, partition_by="file"))
    if "load" in skip:
        return clean.drop("file")
    places = derive_category(backfill_main_type(clean)).withColumn("ranked_in", F.struct("searchString", "category"))
    ranked = storage.stored(rank_places(places, "ranked_in").select("file", *SEARCH_REPORT_COLUMNS), "ranked-searches")
    in_order = ranked.select(*REPORT_COLUMNS, "file").orderBy("file", F.col("category").asc_nulls_first(), "rating_rank", "place_id")
    _deal_out(spark, files, f"{output}/report", lambda path: sink_csv(in_order, path, partition_by="file"))
    return ranked.drop("file")
