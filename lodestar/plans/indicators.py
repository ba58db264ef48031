"""The indicators flow: land API pages, clean observations, integrate with the index.

``land_indicator`` turns page bodies into landed JSON Lines records,
``clean_indicator`` flattens and filters landed observations into a CSV, and
``integrate_indicators`` joins the development index to the FDI and GDP pivot
and stores the result in the lake, partitioned by year.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lodestar import storage
from lodestar.operators.envelope import page_records, unnest_page_envelope
from lodestar.operators.indicators import (
    INTEGRATED_COLUMNS,
    filter_countries,
    filter_year_range,
    flatten_observations,
    integrate,
)
from lodestar.schemas import OBSERVATION
from lodestar.sinks.files import sink_csv, sink_jsonl_text
from lodestar.sinks.tables import sink_lake
from lodestar.sources.files import scan_jsonl

log = logging.getLogger(__name__)


def checked_pages(pages: DataFrame) -> DataFrame:
    """Pages as they are, failing the job at a later page that is no ``[meta, records]`` array.

    A first page of that kind is how the API says that an indicator is unknown; it
    carries no records and the sources read nothing past it when told to
    (``skip_empty_first``, ``need_records_first``).
    """
    bad_later = (F.col("page") > 1) & page_records(F.col("body")).isNull()
    message = F.concat(F.lit("malformed page "), F.col("page").cast("string"),
                       F.lit(" of "), F.col("indicator_code"))
    return pages.withColumn("body", F.when(bad_later, F.raise_error(message)).otherwise(F.col("body")))


def land_indicator(pages: DataFrame, path: str | None = None,
                   mode: str = "errorifexists") -> tuple[DataFrame, int | None]:
    """Records of every fetched page, in page then array order, landed as JSON Lines.

    The pages are stored first, spread by indicator and page, so each is fetched
    once whatever is done with the records, and one indicator is parsed by many tasks.
    Returns the records (indicator_code, page, position, record) and, when
    ``path`` is given, the number of records written, counted during the write.
    """
    pages = storage.stored(pages.repartition("indicator_code", "page"), "pages")
    records = unnest_page_envelope(checked_pages(pages))
    if path is None:
        return records, None
    obs = Observation(f"landed_{uuid.uuid4().hex[:8]}")
    sink_jsonl_text(records.observe(obs, F.count(F.lit(1)).alias("records")), path, mode=mode)
    written = obs.get["records"]
    log.info("landed %d records at %s", written, path)
    return records, written


def clean_indicator(observations: DataFrame, csv_path: str | None = None, start: int | None = 1990,
                    end: int | None = 2024, countries: list[str] | None = None,
                    mode: str = "errorifexists") -> DataFrame:
    """Flatten landed observations, keep the year range and countries, write a flat CSV."""
    flat = filter_countries(filter_year_range(flatten_observations(observations), start, end), countries)
    if csv_path is not None:
        sink_csv(flat, csv_path, bom=False, mode=mode)
    return flat


def integrate_indicators(hdi_text: DataFrame, observations: DataFrame, lake_path: str | None = None,
                         start: int | None = 1990, end: int | None = 2024,
                         mode: str = "errorifexists") -> DataFrame:
    """The integrated country-year dataset, stored in the lake partitioned by Year."""
    integrated = integrate(hdi_text, observations, start, end)
    if lake_path is not None:
        sink_lake(integrated, lake_path, mode=mode)
    return integrated


def indicators_end_to_end(spark: SparkSession, pages: DataFrame, hdi_text: DataFrame, output: str,
                          start: int | None = 1990, end: int | None = 2024,
                          countries: list[str] | None = None) -> DataFrame:
    """Fetched pages and the index download to the integrated dataset, every stage stored.

    Below ``output`` go the landed records (``landed``), the flat observations
    (``observations``) and the dataset by year (``integrated``).  A rerun replaces them.
    """
    with storage.replacing(spark, f"{output}/landed") as path:
        land_indicator(pages, path)
    observations = scan_jsonl(spark, f"{output}/landed", OBSERVATION)
    with storage.replacing(spark, f"{output}/observations") as path:
        clean_indicator(observations, path, start, end, countries)
    with storage.replacing(spark, f"{output}/integrated") as path:
        integrate_indicators(hdi_text, observations, path, start, end)
    return spark.read.parquet(f"{output}/integrated").select(*INTEGRATED_COLUMNS)
