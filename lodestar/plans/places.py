"""The places flow: crawl items -> raw zone -> clean file -> tables -> ranked report.

Each stage stores its output, so a run can resume from any stored stage:
``clean_stage`` from a raw zone, ``load_and_rank`` from a clean file, and the
ranking from the ``places`` table.  Counts the stages log ride on the writes
as observed metrics instead of extra passes over the data.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lodestar import storage
from lodestar.operators.cleaning import (
    REQUIRED_RAW,
    backfill_main_type,
    clean_places,
    derive_category,
    fill_defaults,
    require_columns,
    typed_clean_places,
)
from lodestar.operators.normalize import cap_places_per_query, flat_places, newest_first, normalize_places
from lodestar.operators.ranking import preview_ranked, rank_places, sort_ranked
from lodestar.schemas import FLAT_EXPORT_FIELDS, RAW_PLACE
from lodestar.sinks.files import sink_csv, sink_csv_report, sink_raw_json
from lodestar.sinks.tables import table_ctas, table_replace
from lodestar.sources.files import scan_csv_text, scan_json_array, scan_jsonl
from lodestar.sources.tables import scan_table

log = logging.getLogger(__name__)

REPORT_COLUMNS = ["place_id", "name", "rating", "user_ratings_total", "category", "rating_rank"]

REPORT_SCHEMA = ("place_id string, name string, rating double, user_ratings_total bigint, category string, "
                 "rating_rank bigint")

# Stages of ``places_end_to_end`` that can be skipped, and the files it writes.
STAGES = ("raw", "clean", "load")
FILES = ("raw", "clean", "report")

WIDE_COLUMNS = ["place_id", "name", "main_type", "rating", "user_ratings_total",
                "latitude", "longitude", "address", "rating_rank"]


def _observation(stage: str) -> Observation:
    return Observation(f"{stage}_{uuid.uuid4().hex[:8]}")


def raw_zone(items: DataFrame, max_reviews: int | None = 5, cap: int | None = None) -> DataFrame:
    """Crawler items to raw place records with each place's newest reviews."""
    if cap is not None:
        items = cap_places_per_query(items, cap)
    raw = normalize_places(items)
    return raw.withColumn("reviews", newest_first(F.col("reviews"), max_reviews))


def write_raw_zone(items: DataFrame, path: str, max_reviews: int | None = 5,
                   cap: int | None = None, mode: str = "errorifexists") -> dict:
    """Normalise items into the raw zone (JSON Lines), returning the row count."""
    obs = _observation("raw")
    raw = raw_zone(items, max_reviews, cap).observe(obs, F.count(F.lit(1)).alias("rows"))
    sink_raw_json(raw, path, mode)
    counts = obs.get
    log.info("raw zone: %s", counts)
    return counts


def clean_stage(raw: DataFrame, csv_path: str | None = None, rating: float | None = None,
                reviews: int | None = None, columns: list[str] | None = None,
                mode: str = "errorifexists") -> tuple[DataFrame, dict]:
    """Clean raw places and write the clean CSV (with byte-order mark).

    Missing ratings and counts are counted before the fill and rows with a
    latitude after extraction; both counts are observed during the write.
    Returns the clean DataFrame and the counts (empty when nothing is written).
    """
    require_columns(raw, REQUIRED_RAW)
    if columns and "types" not in columns:
        raise ValueError("the clean file must keep 'types'; ranking derives each category from it")
    before = _observation("missing")
    raw = raw.observe(
        before,
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("rating").isNull() | F.isnan("rating")).alias("missing_rating"),
        F.count_if(F.col("user_ratings_total").isNull()).alias("missing_count"),
    )
    after = _observation("coordinates")
    clean = clean_places(raw, rating, reviews, columns=["place_id", "name", "rating", "user_ratings_total",
                                                       "latitude", "longitude", "address", "types"])
    clean = clean.observe(after, F.count("latitude").alias("with_latitude"))
    projected = clean.select(*[c for c in (columns or clean.columns) if c in clean.columns])
    if csv_path is None:
        return projected, {}
    sink_csv(projected, csv_path, bom=True, mode=mode)
    counts = {**before.get, **after.get}
    log.info("clean stage: %s", counts)
    return projected, counts


def load_places(typed: DataFrame, places_table: str) -> None:
    """Replace the places table with the typed rows plus main_type."""
    table_replace(backfill_main_type(typed), places_table)


def ranking_query(places: DataFrame, method: str = "dense") -> DataFrame:
    """Category-ranked report rows from the places table's rows."""
    ranked = rank_places(derive_category(places), key="category", method=method)
    return ranked.select(*REPORT_COLUMNS)


def load_and_rank(spark: SparkSession, clean_text: DataFrame, database: str,
                  report_path: str | None = None, method: str = "dense",
                  mode: str = "errorifexists", empty_is_null: bool = True) -> DataFrame:
    """Load the clean file into ``places``, rank into ``place_ranking``, export the report.

    ``clean_text`` is the clean file read as text (``scan_csv_text``).  Reruns
    replace both tables, and with ``mode="overwrite"`` the report; nothing is
    appended.  An empty text counts as NULL unless ``empty_is_null`` is off.  Returns
    the sorted report read from ``place_ranking``.  An exported report is sorted once:
    its rows stay on the executors' disks until ``place_ranking`` is replaced or the
    caller calls ``unpersist`` on it.
    """
    places_table, ranking_table = f"{database}.places", f"{database}.place_ranking"
    loaded = _observation("loaded")
    load_places(typed_clean_places(clean_text, empty_is_null).observe(loaded, F.count(F.lit(1)).alias("rows")), places_table)
    log.info("places table %s: %s", places_table, loaded.get)
    table_ctas(spark, ranking_query(spark.table(places_table), method), ranking_table)
    report = sort_ranked(scan_table(spark, ranking_table, REPORT_COLUMNS))
    if report_path is not None:
        storage.keep_on_disk(report)
        sink_csv(report, report_path, bom=True, mode=mode)
    return report


def ranked_report(items: DataFrame, max_reviews: int | None = 5, cap: int | None = None,
                  method: str = "dense") -> DataFrame:
    """Crawl items to the sorted ranked report without stored stages.

    The same operators as ``places_end_to_end``, chained without the stored
    stages; text fields are not round-tripped through the clean CSV.
    """
    clean = (raw_zone(items, max_reviews, cap)
             .transform(lambda raw: clean_places(raw))
             .transform(backfill_main_type)
             .transform(derive_category))
    return sort_ranked(rank_places(clean, key="category", method=method).select(*REPORT_COLUMNS))


def stored_report(spark: SparkSession, database: str) -> DataFrame:
    """The sorted report as last stored in ``place_ranking``; no rows before the first ranking."""
    if not spark.catalog.tableExists(f"{database}.place_ranking"):
        return spark.createDataFrame([], REPORT_SCHEMA)
    return sort_ranked(scan_table(spark, f"{database}.place_ranking", REPORT_COLUMNS))


def places_end_to_end(spark: SparkSession, items: DataFrame | None, work_dir: str | None, database: str | None,
                      max_reviews: int | None = 5, cap: int | None = None, skip: Sequence[str] = (),
                      rating: float | None = None, reviews: int | None = None,
                      columns: list[str] | None = None, files: dict[str, str] | None = None,
                      raw: DataFrame | None = None) -> DataFrame:
    """Crawl items to the ranked report, storing every stage under ``work_dir``.

    The raw zone, the clean file and the report are ``raw``, ``clean`` and ``report``
    in ``work_dir``, unless ``files`` names another place for one of them.  A rerun
    replaces them and the tables; a stop leaves the earlier output of the stage.

    ``skip`` names stages of ``STAGES`` to leave out.  A later stage then takes what
    is stored: without 'raw' no ``items`` are needed, and ``raw`` may give the raw
    zone's rows instead of its folder.  Without 'load' tables and report stay as they
    are, and the stored report is returned.  ``cap`` limits the places of each search
    string and ``max_reviews`` the reviews of each place.  ``rating``, ``reviews`` and
    ``columns`` override the fill values and columns of the clean file.  Without a
    ``work_dir`` nothing is stored and the report comes from ``ranked_report``.
    """
    if unknown := set(skip) - set(STAGES):
        raise ValueError(f"no stage {', '.join(sorted(unknown))}; there are {', '.join(STAGES)}")
    if unknown := set(files or ()) - set(FILES):
        raise ValueError(f"no file {', '.join(sorted(unknown))}; there are {', '.join(FILES)}")
    if work_dir is None:
        return ranked_report(items, max_reviews, cap)
    at = {name: f"{work_dir}/{name}" for name in FILES} | (files or {})
    if "raw" not in skip:
        with storage.replacing(spark, at["raw"]) as path:
            write_raw_zone(items, path, max_reviews, cap)
    if "clean" not in skip:
        stored_raw = scan_jsonl(spark, at["raw"], RAW_PLACE) if raw is None else raw
        with storage.replacing(spark, at["clean"]) as path:
            clean_stage(stored_raw, path, rating, reviews, columns)
    if "load" in skip:
        return stored_report(spark, database)
    clean = scan_csv_text(spark, at["clean"], bare_is_null=True)
    with storage.replacing(spark, at["report"]) as path:
        return load_and_rank(spark, clean, database, path, empty_is_null=False)


def rank_flat_export(spark: SparkSession, path: str, work_dir: str, database: str, rating: float | None = None,
                     reviews: int | None = None) -> DataFrame:
    """Clean, load and rank the crawler's flat export, a JSON array file, as ``places_end_to_end`` does its items.

    The clean file and the report are ``clean`` and ``report`` in ``work_dir``; a rerun replaces them.
    """
    clean = fill_defaults(flat_places(scan_json_array(spark, path, FLAT_EXPORT_FIELDS)), rating, reviews)
    with storage.replacing(spark, f"{work_dir}/clean") as folder:
        sink_csv(clean, folder, bom=True)
    text = scan_csv_text(spark, f"{work_dir}/clean", bare_is_null=True)
    with storage.replacing(spark, f"{work_dir}/report") as folder:
        return load_and_rank(spark, text, database, folder, empty_is_null=False)


def ranking_report_script(spark: SparkSession, clean_text: DataFrame, database: str,
                          report_path: str | None = None, preview_rows: int = 20,
                          mode: str = "errorifexists") -> tuple[DataFrame, DataFrame]:
    """Rank as the all-text SQL script does and export its gapped report.

    Every column stays text, so ratings and counts compare bytewise ('916'
    above '3776').  Stores the nine-column wide ranking (dense by main_type)
    as ``place_ranking`` and the gapped report by category as ``place_report``, so
    sorting does not rank again; returns that report, sorted,
    and the first ``preview_rows`` rows of the wide ranking.
    """
    places_table, ranking_table = f"{database}.places", f"{database}.place_ranking"
    table_replace(backfill_main_type(clean_text), places_table)
    places = spark.table(places_table)
    wide = rank_places(places, key="main_type", method="dense").select(*WIDE_COLUMNS)
    table_ctas(spark, wide, ranking_table)
    preview = preview_ranked(spark.table(ranking_table), preview_rows)
    for row in preview.collect():
        log.info("preview: %s", row.asDict())
    gapped = rank_places(derive_category(places), key="category", method="gapped").select(*REPORT_COLUMNS)
    table_ctas(spark, gapped, f"{database}.place_report")
    report = sort_ranked(spark.table(f"{database}.place_report"))
    if report_path is not None:
        sink_csv_report(report, report_path, mode)
    return report, preview
