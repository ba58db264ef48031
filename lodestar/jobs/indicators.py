"""Jobs of the indicators flow: landing API pages, cleaning observations,
integrating them with the development index, and the dashboard datasets.

Each ``*_SQL`` constant states, in DuckDB SQL over the tables registered as
views, what the job of the same name returns; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar import storage
from lodestar.functions.values import hdi_level as level_of, safe_ratio
from lodestar.operators import envelope, indicators as ind, reports
from lodestar.plans import indicators as flow
from lodestar.schemas import OBSERVATION, REGIONAL_PRESET
from lodestar.sinks import files as sinks
from lodestar.sinks.tables import sink_lake as write_lake
from lodestar.sources.captured import replay_pages
from lodestar.sources.files import scan_csv_text
from lodestar.sources.paged_api import read_paged_api
from lodestar.sources.tables import read_table

# ----------------------------------------------------------- SQL building blocks

_TRIM = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"
_DECIMAL_RE = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _num(x: str) -> str:
    t = _TRIM.format(x=x)
    return f"CASE WHEN regexp_full_match({t}, {_DECIMAL_RE}) THEN CAST({t} AS DOUBLE) END"


def _year(x: str, trim: bool = True) -> str:
    t = _TRIM.format(x=x) if trim else x
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END"


def _code(x: str) -> str:
    return f"nullif(upper({_TRIM.format(x=x)}), '')"


_HDI_SQL = f"""
SELECT {_code('Country_Code')} AS Country_Code, Country_Name, {_year('Year')} AS Year,
       {_num('HDI_Value')} AS HDI_Value, {_num('Life_Expectancy')} AS Life_Expectancy,
       {_num('Education_Years')} AS Education_Years
FROM hdi_file
"""

_FLAT_SQL = f"""
SELECT countryiso3code AS Country_Code, country.id AS Country_ISO2, country.value AS Country_Name,
       {_year('date', trim=False)} AS Year, indicator.id AS Indicator_Code, value
FROM indicator_obs
"""

_PIVOT_SQL = f"""
SELECT Country_Code, Year,
       max(value) FILTER (WHERE code = 'NY.GDP.PCAP.CD') AS GDP_Per_Capita,
       max(value) FILTER (WHERE code = 'BX.KLT.DINV.CD.WD') AS FDI_Net_Inflows
FROM (SELECT {_code('countryiso3code')} AS Country_Code, {_year('date')} AS Year,
             indicator.id AS code, value FROM indicator_obs)
WHERE code IN ('NY.GDP.PCAP.CD', 'BX.KLT.DINV.CD.WD')
GROUP BY Country_Code, Year
"""

_LEVEL = ("CASE WHEN HDI_Value < 0.55 THEN 'Low' WHEN HDI_Value < 0.7 THEN 'Medium' "
          "WHEN HDI_Value >= 0.7 THEN 'High' END")

_INTEGRATED_SQL = f"""
SELECT h.Country_Code, h.Year, h.Country_Name, h.HDI_Value, h.Life_Expectancy, h.Education_Years,
       p.FDI_Net_Inflows, p.GDP_Per_Capita,
       p.FDI_Net_Inflows / nullif(h.HDI_Value, 0) AS FDI_to_HDI_Ratio,
       {_LEVEL.replace('HDI_Value', 'h.HDI_Value')} AS HDI_Level
FROM ({_HDI_SQL}) h JOIN ({_PIVOT_SQL}) p ON h.Country_Code = p.Country_Code AND h.Year = p.Year
WHERE h.HDI_Value IS NOT NULL AND p.FDI_Net_Inflows IS NOT NULL
"""


def _integrated(spark: SparkSession, folder: str, start: int | None = None,
                end: int | None = None) -> DataFrame:
    return ind.integrate(read_table(spark, folder, "hdi_file"),
                         read_table(spark, folder, "indicator_obs"), start, end)


# ------------------------------------------------------------ observations

def flatten_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Observation records as flat country, year, indicator and value rows."""
    return ind.flatten_observations(read_table(spark, folder, "indicator_obs"))


FLATTEN_OBSERVATIONS_SQL = _FLAT_SQL


def filter_year_range(spark: SparkSession, folder: str, start: int | None = 1990,
                      end: int | None = 2024) -> DataFrame:
    """Flat observations whose year lies in [start, end]."""
    return ind.filter_year_range(flatten_observations(spark, folder), start, end)


FILTER_YEAR_RANGE_SQL = f"SELECT * FROM ({_FLAT_SQL}) WHERE Year BETWEEN 1990 AND 2024"


def filter_countries(spark: SparkSession, folder: str,
                     codes: tuple[str, ...] = tuple(REGIONAL_PRESET)) -> DataFrame:
    """Flat observations of the listed countries (ISO2 or ISO3 code, exact)."""
    return ind.filter_countries(flatten_observations(spark, folder), list(codes))


_PRESET = ", ".join(f"'{c}'" for c in REGIONAL_PRESET)
FILTER_COUNTRIES_SQL = (f"SELECT * FROM ({_FLAT_SQL}) "
                        f"WHERE Country_ISO2 IN ({_PRESET}) OR Country_Code IN ({_PRESET})")


def pivot_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored code and year with GDP per capita and FDI columns."""
    return ind.pivot_indicators(flatten_observations(spark, folder)).select(
        "Country_Code", "Year", "GDP_Per_Capita", "FDI_Net_Inflows")


PIVOT_INDICATORS_SQL = f"""
SELECT Country_Code, Year,
       max(value) FILTER (WHERE Indicator_Code = 'NY.GDP.PCAP.CD') AS GDP_Per_Capita,
       max(value) FILTER (WHERE Indicator_Code = 'BX.KLT.DINV.CD.WD') AS FDI_Net_Inflows
FROM ({_FLAT_SQL}) WHERE Indicator_Code IN ('NY.GDP.PCAP.CD', 'BX.KLT.DINV.CD.WD')
GROUP BY Country_Code, Year
"""


def clean_indicator(spark: SparkSession, folder: str) -> DataFrame:
    """Landed observations flattened, kept for 1990-2024, written as a flat CSV."""
    out = storage.new_run_dir(spark, "clean_indicator") + "/flat"
    return flow.clean_indicator(read_table(spark, folder, "indicator_obs"), out, 1990, 2024, [],
                                mode="overwrite")


CLEAN_INDICATOR_SQL = FILTER_YEAR_RANGE_SQL

# --------------------------------------------------------------- the index

def cast_measures(spark: SparkSession, folder: str) -> DataFrame:
    """The index download with its measures as doubles."""
    return ind.cast_measures(read_table(spark, folder, "hdi_file"))


CAST_MEASURES_SQL = f"""
SELECT Country_Code, Country_Name, Year, {_num('HDI_Value')} AS HDI_Value,
       {_num('Life_Expectancy')} AS Life_Expectancy, {_num('Education_Years')} AS Education_Years
FROM hdi_file
"""


def normalize_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and normalised country code and year of every row of both sources."""
    return ind.normalize_keys(read_table(spark, folder, "hdi_file"),
                              read_table(spark, folder, "indicator_obs"))


NORMALIZE_KEYS_SQL = f"""
SELECT 'hdi' AS source, Country_Code AS raw_code, Year AS raw_year,
       {_code('Country_Code')} AS Country_Code, {_year('Year')} AS Year FROM hdi_file
UNION ALL
SELECT 'wdi', countryiso3code, date, {_code('countryiso3code')}, {_year('date')} FROM indicator_obs
"""


def drop_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised index rows that have an HDI value."""
    return ind.drop_missing(ind.normalize_hdi(read_table(spark, folder, "hdi_file")), ["HDI_Value"])


DROP_MISSING_SQL = f"SELECT * FROM ({_HDI_SQL}) WHERE HDI_Value IS NOT NULL"


def impute_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised index rows with missing measures filled by the country's mean."""
    return ind.impute_missing(ind.normalize_hdi(read_table(spark, folder, "hdi_file")))


IMPUTE_MISSING_SQL = f"""
WITH h AS ({_HDI_SQL})
SELECT Country_Code, Country_Name, Year,
       CASE WHEN Country_Code IS NULL THEN HDI_Value
            ELSE coalesce(HDI_Value, avg(HDI_Value) OVER (PARTITION BY Country_Code)) END AS HDI_Value,
       CASE WHEN Country_Code IS NULL THEN Life_Expectancy
            ELSE coalesce(Life_Expectancy, avg(Life_Expectancy) OVER (PARTITION BY Country_Code)) END
         AS Life_Expectancy,
       CASE WHEN Country_Code IS NULL THEN Education_Years
            ELSE coalesce(Education_Years, avg(Education_Years) OVER (PARTITION BY Country_Code)) END
         AS Education_Years
FROM h
"""


def hdi_level(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised index rows with their HDI level."""
    hdi = ind.normalize_hdi(read_table(spark, folder, "hdi_file"))
    return hdi.select("Country_Code", "Year", "HDI_Value", level_of(F.col("HDI_Value")).alias("HDI_Level"))


HDI_LEVEL_SQL = f"SELECT Country_Code, Year, HDI_Value, {_LEVEL} AS HDI_Level FROM ({_HDI_SQL})"

# ------------------------------------------------------------ integration

def join_country_year(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised index rows joined to the normalised indicator pivot, nothing dropped first."""
    hdi = ind.normalize_hdi(read_table(spark, folder, "hdi_file"))
    pivot = ind.normalized_indicator_pivot(read_table(spark, folder, "indicator_obs"))
    return ind.join_country_year(hdi, pivot).select(
        "Country_Code", "Year", "Country_Name", "HDI_Value", "FDI_Net_Inflows", "GDP_Per_Capita")


JOIN_COUNTRY_YEAR_SQL = f"""
SELECT h.Country_Code, h.Year, h.Country_Name, h.HDI_Value, p.FDI_Net_Inflows, p.GDP_Per_Capita
FROM ({_HDI_SQL}) h JOIN ({_PIVOT_SQL}) p ON h.Country_Code = p.Country_Code AND h.Year = p.Year
"""


def fdi_to_hdi_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Index rows joined to the country-year pivot, with FDI divided by HDI.

    Like ``join_country_year``, a key with a row of either indicator joins, so
    FDI (and the ratio) may be NULL.
    """
    hdi = ind.normalize_hdi(read_table(spark, folder, "hdi_file"))
    pivot = ind.normalized_indicator_pivot(read_table(spark, folder, "indicator_obs"))
    joined = ind.join_country_year(hdi, pivot)
    return joined.select("Country_Code", "Year", "HDI_Value", "FDI_Net_Inflows",
                         safe_ratio(F.col("FDI_Net_Inflows"), F.col("HDI_Value")).alias("FDI_to_HDI_Ratio"))


FDI_TO_HDI_RATIO_SQL = f"""
SELECT h.Country_Code, h.Year, h.HDI_Value, p.FDI_Net_Inflows,
       p.FDI_Net_Inflows / nullif(h.HDI_Value, 0) AS FDI_to_HDI_Ratio
FROM ({_HDI_SQL}) h JOIN ({_PIVOT_SQL}) p ON h.Country_Code = p.Country_Code AND h.Year = p.Year
"""


def integrate_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """The integrated 1990-2024 dataset, stored in the lake partitioned by Year and read back."""
    out = storage.new_run_dir(spark, "integrate_indicators") + "/integrated"
    flow.integrate_indicators(read_table(spark, folder, "hdi_file"),
                              read_table(spark, folder, "indicator_obs"), out, 1990, 2024, mode="overwrite")
    return spark.read.parquet(out).select(*ind.INTEGRATED_COLUMNS)


INTEGRATE_INDICATORS_SQL = f"SELECT * FROM ({_INTEGRATED_SQL}) WHERE Year BETWEEN 1990 AND 2024"


def sink_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Store the integrated dataset one folder per Year and read the folder back."""
    out = storage.new_run_dir(spark, "sink_lake") + "/integrated"
    write_lake(_integrated(spark, folder), out, mode="overwrite")
    return spark.read.parquet(out).select(*ind.INTEGRATED_COLUMNS)


SINK_LAKE_SQL = _INTEGRATED_SQL

# ------------------------------------------------------------- dashboard

def detail_table(spark: SparkSession, folder: str) -> DataFrame:
    """Detail rows of every country for 2000-2020."""
    return reports.detail_table(_integrated(spark, folder), [], 2000, 2020)


DETAIL_TABLE_SQL = f"""
SELECT Country_Name, Year, HDI_Value, FDI_Net_Inflows, HDI_Level
FROM ({_INTEGRATED_SQL}) WHERE Year BETWEEN 2000 AND 2020
"""


def export_detail_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the 2000-2020 detail table as a CSV with byte-order mark; read it back typed."""
    out = storage.new_run_dir(spark, "export_detail_csv") + "/detail"
    sinks.sink_csv(detail_table(spark, folder), out, bom=True, mode="overwrite")
    back = scan_csv_text(spark, out)

    def blank(c: str):
        return F.nullif(F.col(c), F.lit(""))

    return back.select(
        blank("Country_Name").alias("Country_Name"),
        blank("Year").cast("int").alias("Year"),
        blank("HDI_Value").cast("double").alias("HDI_Value"),
        blank("FDI_Net_Inflows").cast("double").alias("FDI_Net_Inflows"),
        blank("HDI_Level").alias("HDI_Level"),
    )


EXPORT_DETAIL_CSV_SQL = DETAIL_TABLE_SQL


def scatter_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """HDI and FDI points of every integrated row."""
    return reports.scatter_pairs(_integrated(spark, folder))


SCATTER_PAIRS_SQL = f"SELECT Country_Code, Year, HDI_Value, FDI_Net_Inflows FROM ({_INTEGRATED_SQL})"


def country_trend(spark: SparkSession, folder: str, code: str = "VNM") -> DataFrame:
    """One country's HDI and FDI by year."""
    return reports.country_trend(_integrated(spark, folder), code)


COUNTRY_TREND_SQL = (f"SELECT Year, HDI_Value, FDI_Net_Inflows FROM ({_INTEGRATED_SQL}) "
                     "WHERE Country_Code = 'VNM' ORDER BY Year")


def hdi_fdi_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of HDI and FDI over the integrated rows."""
    return reports.hdi_fdi_correlation(_integrated(spark, folder))


HDI_FDI_CORRELATION_SQL = f"""
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(HDI_Value) > 0 AND var_pop(FDI_Net_Inflows) > 0
            THEN corr(HDI_Value, FDI_Net_Inflows) END AS pearson_r
FROM ({_INTEGRATED_SQL})
"""


def hdi_level_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Integrated rows grouped by year and HDI level."""
    return reports.hdi_level_summary(_integrated(spark, folder))


HDI_LEVEL_SUMMARY_SQL = f"""
SELECT Year, HDI_Level, count(DISTINCT Country_Code) AS countries, count(*) AS rows,
       avg(HDI_Value) AS avg_hdi, avg(FDI_Net_Inflows) AS avg_fdi
FROM ({_INTEGRATED_SQL}) GROUP BY Year, HDI_Level
"""

# --------------------------------------------------------------- API pages

def unnest_page_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Every captured page body as one row per observation record."""
    return envelope.unnest_page_envelope(read_table(spark, folder, "indicator_pages"))


def count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per indicator and page: captured responses and records per page."""
    return envelope.page_counts(read_table(spark, folder, "indicator_pages"))


# Record count of a body that is a JSON array whose second element is an array.
_RECORDS_IN_BODY = """CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY'
     AND json_array_length(body) >= 2 AND json_type(body, '$[1]') = 'ARRAY'
   THEN CAST(json_array_length(body, '$[1]') AS BIGINT) ELSE 0 END"""

COUNT_ROWS_SQL = f"""
SELECT indicator_code, page, count(*) AS responses, max({_RECORDS_IN_BODY}) AS records
FROM indicator_pages GROUP BY indicator_code, page
"""


def sink_jsonl(spark: SparkSession, folder: str) -> DataFrame:
    """Write every captured record as one JSON line; return how many were written."""
    from pyspark.sql import Observation
    import uuid
    out = storage.new_run_dir(spark, "sink_jsonl") + "/records"
    obs = Observation(f"records_{uuid.uuid4().hex[:8]}")
    records = envelope.unnest_page_envelope(read_table(spark, folder, "indicator_pages"))
    sinks.sink_jsonl_text(records.observe(obs, F.count(F.lit(1)).alias("n")), out, mode="overwrite")
    written = obs.get["n"]
    return spark.range(1).select(F.lit(written).cast("bigint").alias("records_written"))


SINK_JSONL_SQL = f"SELECT CAST(sum({_RECORDS_IN_BODY}) AS BIGINT) AS records_written FROM indicator_pages"


def scan_paged_api(spark: SparkSession, folder: str, max_concurrency: int = 4) -> DataFrame:
    """Pages 1..count of every indicator in the captured responses, in at most ``max_concurrency`` runs of pages."""
    return replay_pages(read_table(spark, folder, "indicator_pages"), max_concurrency=max_concurrency)


# Pages that page 1 of their indicator announces: one when it gives no count or is no [meta, records] array.
SCAN_PAGED_API_SQL = """
SELECT DISTINCT p.indicator_code, p.page, p.body
FROM indicator_pages p JOIN (
  SELECT indicator_code, max(greatest(1, coalesce(CASE WHEN json_valid(body) AND json_array_length(body) >= 2
                                                  THEN TRY_CAST(body->0->>'pages' AS INTEGER) END, 1))) AS pages
  FROM indicator_pages WHERE page = 1 GROUP BY indicator_code) f
ON p.indicator_code = f.indicator_code AND p.page BETWEEN 1 AND f.pages
"""


def ingest_indicator(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Replay every indicator's captured pages and land their records as JSON Lines."""
    pages = replay_pages(read_table(spark, folder, "indicator_pages"), need_records_first=True)
    out = output or storage.new_run_dir(spark, "ingest_indicator")
    with storage.replacing(spark, f"{out}/landed") as path:
        records, _written = flow.land_indicator(pages, path)
    return records


def indicators_end_to_end(spark: SparkSession, folder: str, output: str | None = None, url: str | None = None,
                          max_concurrency: int = 4) -> DataFrame:
    """Fetch the GDP and FDI indicators, land and clean them, and join them to the index download.

    ``url`` is the address of the live API, with ``{indicator}``, ``{page}`` and
    ``{per_page}`` in it; without one the captured pages are replayed.
    """
    wanted = list(ind.PIVOT_MEASURES.values())
    if url is None:
        captured = read_table(spark, folder, "indicator_pages").where(F.col("indicator_code").isin(wanted))
        pages = replay_pages(captured, need_records_first=True)
    else:
        pages = read_paged_api(spark, url=url, indicators=",".join(wanted), max_concurrency=max_concurrency,
                               skip_empty_first="true")
    out = output or storage.new_run_dir(spark, "indicators_end_to_end")
    return flow.indicators_end_to_end(spark, pages, read_table(spark, folder, "hdi_file"), out)


def indicator_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Country-year values that a fresh download adds, removes or revises against the landed ones."""
    records = envelope.unnest_page_envelope(read_table(spark, folder, "indicator_pages"))
    fresh = records.select(F.from_json("record", OBSERVATION).alias("r")).select("r.*")
    return ind.indicator_revisions(read_table(spark, folder, "indicator_obs"), fresh)


# Records of the pages that page 1 of their indicator announces.
_FETCHED_SQL = f"""
SELECT r->>'countryiso3code' AS countryiso3code, r->>'date' AS date, {{'id': r->'indicator'->>'id'}} AS indicator,
       TRY_CAST(r->>'value' AS DOUBLE) AS value
FROM (SELECT unnest(json_extract(p.body, '$[1][*]')) AS r
      FROM (SELECT DISTINCT indicator_code, page, body FROM indicator_pages WHERE {_RECORDS_IN_BODY} > 0) p
      JOIN (SELECT indicator_code, max(coalesce(TRY_CAST(body->0->>'pages' AS INTEGER), 1)) AS pages
            FROM indicator_pages WHERE page = 1 AND {_RECORDS_IN_BODY} > 0 GROUP BY indicator_code) f
      ON p.indicator_code = f.indicator_code AND p.page <= f.pages)
"""

INDICATORS_END_TO_END_SQL = INTEGRATE_INDICATORS_SQL.replace("FROM indicator_obs", f"FROM ({_FETCHED_SQL})")


INDICATOR_REVISIONS_SQL = f"""
WITH page_records AS (
  SELECT unnest(json_extract(body, '$[1][*]')) AS r FROM indicator_pages WHERE {_RECORDS_IN_BODY} > 0),
fresh AS (
  SELECT {_code("r->>'countryiso3code'")} AS c, {_year("(r->>'date')")} AS y, r->'indicator'->>'id' AS i,
         max(TRY_CAST(r->>'value' AS DOUBLE)) AS v FROM page_records GROUP BY ALL),
landed AS (
  SELECT {_code('countryiso3code')} AS c, {_year('date')} AS y, indicator.id AS i,
         max(value) FILTER (WHERE NOT isnan(value)) AS v FROM indicator_obs GROUP BY ALL),
n AS (SELECT * FROM fresh WHERE c IS NOT NULL AND y IS NOT NULL AND i IS NOT NULL),
o AS (SELECT * FROM landed WHERE c IS NOT NULL AND y IS NOT NULL AND i IN (SELECT i FROM n))
SELECT coalesce(o.c, n.c) AS Country_Code, coalesce(o.y, n.y) AS Year, coalesce(o.i, n.i) AS Indicator_Code,
       o.v AS old_value, n.v AS new_value,
       CASE WHEN o.v IS NULL THEN 'added' WHEN n.v IS NULL THEN 'removed' ELSE 'revised' END AS change
FROM o FULL JOIN n ON o.c = n.c AND o.y = n.y AND o.i = n.i
WHERE o.v IS DISTINCT FROM n.v
"""


def indicator_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per country: years with HDI, years with FDI and years in the integrated table."""
    return ind.indicator_coverage(read_table(spark, folder, "hdi_file"), read_table(spark, folder, "indicator_obs"))


INDICATOR_COVERAGE_SQL = f"""
WITH h AS (SELECT * FROM ({_HDI_SQL}) WHERE Country_Code IS NOT NULL AND Year IS NOT NULL),
p AS (SELECT * FROM ({_PIVOT_SQL}) WHERE Country_Code IS NOT NULL AND Year IS NOT NULL),
hy AS (SELECT Country_Code, count(DISTINCT Year) AS n FROM h WHERE HDI_Value IS NOT NULL GROUP BY 1),
fy AS (SELECT Country_Code, count(DISTINCT Year) AS n FROM p WHERE FDI_Net_Inflows IS NOT NULL GROUP BY 1),
b AS (SELECT h.Country_Code, count(DISTINCT h.Year) AS n, min(h.Year) AS lo, max(h.Year) AS hi
      FROM h JOIN p ON h.Country_Code = p.Country_Code AND h.Year = p.Year
      WHERE h.HDI_Value IS NOT NULL AND p.FDI_Net_Inflows IS NOT NULL GROUP BY 1)
SELECT coalesce(hy.Country_Code, fy.Country_Code) AS Country_Code,
       coalesce(hy.n, 0) AS hdi_years, coalesce(fy.n, 0) AS fdi_years, coalesce(b.n, 0) AS integrated_years,
       b.lo AS first_year, b.hi AS last_year
FROM hy FULL JOIN fy ON hy.Country_Code = fy.Country_Code
LEFT JOIN b ON b.Country_Code = coalesce(hy.Country_Code, fy.Country_Code)
"""


def indicator_screening(spark: SparkSession, folder: str) -> DataFrame:
    """How closely every indicator that the API offers follows the development index."""
    records = envelope.unnest_page_envelope(read_table(spark, folder, "indicator_pages"))
    fetched = records.select(F.from_json("record", OBSERVATION).alias("r")).select("r.*")
    return ind.screen_indicators(fetched, read_table(spark, folder, "hdi_file"))


INDICATOR_SCREENING_SQL = f"""
WITH page_records AS (
  SELECT unnest(json_extract(body, '$[1][*]')) AS r FROM indicator_pages WHERE {_RECORDS_IN_BODY} > 0),
v AS (
  SELECT {_code("r->>'countryiso3code'")} AS c, {_year("(r->>'date')")} AS y, r->'indicator'->>'id' AS i,
         max(TRY_CAST(r->>'value' AS DOUBLE)) AS x FROM page_records GROUP BY ALL),
p AS (
  SELECT i, c, x, h.HDI_Value AS y, x - avg(x) OVER w AS x_within, h.HDI_Value - avg(h.HDI_Value) OVER w AS y_within
  FROM v JOIN ({_HDI_SQL}) h ON c = h.Country_Code AND y = h.Year
  WHERE i IS NOT NULL AND x IS NOT NULL AND h.HDI_Value IS NOT NULL
  WINDOW w AS (PARTITION BY i, c))
SELECT i AS Indicator_Code, count(DISTINCT c) AS countries, count(*) AS pairs,
       CASE WHEN least(var_pop(x) / avg(x * x), var_pop(y) / avg(y * y)) > 1e-24 THEN corr(x, y) END AS pearson_r,
       CASE WHEN least(var_pop(x_within) / avg(x * x), var_pop(y_within) / avg(y * y)) > 1e-24
            THEN corr(x_within, y_within) END AS within_r
FROM p GROUP BY i
"""
