"""Development indicators: flatten, filter, normalise, pivot, join and derive.

Observations arrive long (one row per country, indicator and year); the
development index arrives as an all-text download.  Both are keyed by a
normalised three-letter country code and an integer year before the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.functions.keys import country_code, year_from_text
from lodestar.functions.values import decimal_or_null, hdi_level, nan_to_null, safe_ratio
from lodestar.schemas import FDI_NET_INFLOWS, GDP_PER_CAPITA, HDI_MEASURES

FLAT_COLUMNS = ["Country_Code", "Country_ISO2", "Country_Name", "Year", "Indicator_Code", "value"]

# Pivot columns: output name -> indicator code.
PIVOT_MEASURES = {"GDP_Per_Capita": GDP_PER_CAPITA, "FDI_Net_Inflows": FDI_NET_INFLOWS}


def flatten_observations(obs: DataFrame) -> DataFrame:
    """Nested observation records to flat rows; text is neither trimmed nor re-cased.

    Year is the date as an integer when it is exactly a whole number, so a
    quarter such as '2020Q3' gives NULL.
    """
    return obs.select(
        F.col("countryiso3code").alias("Country_Code"),
        F.col("country")["id"].alias("Country_ISO2"),
        F.col("country")["value"].alias("Country_Name"),
        year_from_text(F.col("date"), trim=False).alias("Year"),
        F.col("indicator")["id"].alias("Indicator_Code"),
        F.col("value").cast("double").alias("value"),
    )


def filter_year_range(df: DataFrame, start: int | None = 1990, end: int | None = 2024,
                      year: str = "Year") -> DataFrame:
    """Keep rows with start <= year <= end; a missing bound does not filter.

    A NULL year is dropped whenever a bound is given.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(year) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(year) <= F.lit(end))
    return df.where(cond)


def filter_countries(df: DataFrame, codes: list[str] | None,
                     iso2: str = "Country_ISO2", iso3: str = "Country_Code") -> DataFrame:
    """Keep rows whose two- or three-letter code is listed; an empty list keeps all.

    Matching is exact.  The list is a literal IN set evaluated in each task.
    """
    if not codes:
        return df
    return df.where(F.col(iso2).isin(list(codes)) | F.col(iso3).isin(list(codes)))


def cast_measures(hdi: DataFrame, measures: list[str] = HDI_MEASURES) -> DataFrame:
    """Measure columns from text to double; non-numbers are NULL and no row fails."""
    return hdi.select(*[decimal_or_null(F.col(c)).alias(c) if c in measures else F.col(c)
                        for c in hdi.columns])


def normalize_hdi(hdi: DataFrame) -> DataFrame:
    """Index download with normalised keys and numeric measures."""
    return hdi.select(
        country_code(F.col("Country_Code")).alias("Country_Code"),
        F.col("Country_Name"),
        year_from_text(F.col("Year")).alias("Year"),
        *[decimal_or_null(F.col(c)).alias(c) for c in HDI_MEASURES],
    )


def normalize_keys(hdi: DataFrame, obs: DataFrame) -> DataFrame:
    """Both sources' raw and normalised keys, one row per input row, tagged by source."""
    def keyed(df: DataFrame, source: str, code: str, year: str) -> DataFrame:
        return df.select(
            F.lit(source).alias("source"),
            F.col(code).alias("raw_code"),
            F.col(year).alias("raw_year"),
            country_code(F.col(code)).alias("Country_Code"),
            year_from_text(F.col(year)).alias("Year"),
        )
    return keyed(hdi, "hdi", "Country_Code", "Year").unionByName(
        keyed(obs, "wdi", "countryiso3code", "date"))


def drop_missing(df: DataFrame, columns: list[str] = ("HDI_Value",)) -> DataFrame:
    """Remove rows lacking any of the key analytical values (0 is a value)."""
    return df.dropna(subset=list(columns))


def impute_missing(df: DataFrame, measures: list[str] = HDI_MEASURES,
                   key: str = "Country_Code", method: str = "country_mean",
                   value: float | None = None) -> DataFrame:
    """Fill missing measures: with the country's mean, or with a constant.

    ``method="country_mean"``: each NULL measure becomes the mean of that
    column over the rows with the same country code.  Means come from a
    grouped aggregation joined back on the code (partial aggregation, so a
    country with many rows never sits in one task before the shuffle).  Rows
    without a country code are not imputed and a country with no values stays
    NULL.  ``method="constant"``: each NULL measure becomes ``value``.  Keys
    are never imputed.
    """
    if method == "constant":
        return df.fillna({c: float(value) for c in measures})
    if method != "country_mean":
        raise ValueError(f"unknown method {method!r}")
    means = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        *[F.avg(c).alias(f"_mean_{c}") for c in measures])
    joined = df.join(means, on=key, how="left")
    return joined.select(*[
        F.coalesce(F.col(c), F.col(f"_mean_{c}")).alias(c) if c in measures else F.col(c)
        for c in df.columns
    ])


def pivot_indicators(long: DataFrame, code: str = "Country_Code", year: str = "Year",
                     indicator: str = "Indicator_Code", value: str = "value",
                     measures: dict[str, str] = PIVOT_MEASURES) -> DataFrame:
    """Long observations to one row per (code, year) with a column per measure.

    Each measure is the largest non-NULL value of its indicator; a key with a
    row of any listed indicator gets a row even if its values are NULL.  The
    conditional maxima are one partial aggregation, so repeated rows never
    reach the shuffle.
    """
    wanted = long.where(F.col(indicator).isin(list(measures.values())))
    return wanted.groupBy(code, year).agg(*[
        F.max(F.when(F.col(indicator) == F.lit(ind), F.col(value))).alias(name)
        for name, ind in measures.items()
    ])


def normalized_indicator_pivot(obs: DataFrame) -> DataFrame:
    """Pivot of observations keyed by normalised code and year."""
    long = obs.select(
        country_code(F.col("countryiso3code")).alias("Country_Code"),
        year_from_text(F.col("date")).alias("Year"),
        F.col("indicator")["id"].alias("Indicator_Code"),
        F.col("value").cast("double").alias("value"),
    )
    return pivot_indicators(long)


def join_country_year(hdi: DataFrame, pivot: DataFrame) -> DataFrame:
    """Inner equi-join on Country_Code and Year; NULL keys never match.

    Each HDI row pairs with the pivot row of its key, so repeated HDI rows each
    appear.  The pivot has one row per key; Spark chooses broadcast or
    shuffled join from measured sizes.
    """
    keys = ["Country_Code", "Year"]
    return hdi.where(F.col("Country_Code").isNotNull() & F.col("Year").isNotNull()).join(
        pivot.where(F.col("Country_Code").isNotNull() & F.col("Year").isNotNull()), on=keys,
        how="inner")


def with_ratio_and_level(df: DataFrame) -> DataFrame:
    """Add FDI_to_HDI_Ratio (NULL at HDI 0) and HDI_Level."""
    return (df.withColumn("FDI_to_HDI_Ratio", safe_ratio(F.col("FDI_Net_Inflows"), F.col("HDI_Value")))
            .withColumn("HDI_Level", hdi_level(F.col("HDI_Value"))))


INTEGRATED_COLUMNS = [
    "Country_Code", "Year", "Country_Name", "HDI_Value", "Life_Expectancy",
    "Education_Years", "FDI_Net_Inflows", "GDP_Per_Capita", "FDI_to_HDI_Ratio", "HDI_Level",
]


def integrate(hdi_text: DataFrame, obs: DataFrame, start: int | None = None,
              end: int | None = None, missing: str = "drop") -> DataFrame:
    """Index rows joined to the FDI and GDP pivot, with ratio and level.

    With ``missing="drop"`` rows lacking HDI_Value are dropped; with
    ``missing="impute"`` the index measures are first filled with each
    country's mean (``impute_missing``) and only rows still lacking HDI_Value
    are dropped.  Rows lacking FDI_Net_Inflows are always dropped before the
    join, and the optional year range is applied to both sides so the filter
    reaches both scans.
    """
    if missing not in ("drop", "impute"):
        raise ValueError(f"missing must be 'drop' or 'impute', not {missing!r}")
    hdi = normalize_hdi(hdi_text)
    if missing == "impute":
        hdi = impute_missing(hdi)
    hdi = drop_missing(hdi, ["HDI_Value"])
    pivot = drop_missing(normalized_indicator_pivot(obs), ["FDI_Net_Inflows"])
    if start is not None or end is not None:
        hdi = filter_year_range(hdi, start, end)
        pivot = filter_year_range(pivot, start, end)
    joined = join_country_year(hdi, pivot)
    return with_ratio_and_level(joined).select(*INTEGRATED_COLUMNS)


def indicator_coverage(hdi_text: DataFrame, obs: DataFrame) -> DataFrame:
    """Per country: years with an HDI value, years with FDI, and years integrated.

    Answers why a country is thin in the integrated table: which side lacks
    the years.  Three per-country aggregations of small outputs, joined on the
    country code.
    """
    hdi = normalize_hdi(hdi_text).where(F.col("Country_Code").isNotNull() & F.col("Year").isNotNull())
    pivot = normalized_indicator_pivot(obs).where(F.col("Country_Code").isNotNull() & F.col("Year").isNotNull())
    hdi_years = hdi.where(F.col("HDI_Value").isNotNull()).groupBy("Country_Code").agg(
        F.count_distinct("Year").alias("hdi_years"))
    fdi_years = pivot.where(F.col("FDI_Net_Inflows").isNotNull()).groupBy("Country_Code").agg(
        F.count_distinct("Year").alias("fdi_years"))
    both = join_country_year(hdi.where(F.col("HDI_Value").isNotNull()),
                             pivot.where(F.col("FDI_Net_Inflows").isNotNull()))
    both_years = both.groupBy("Country_Code").agg(
        F.count_distinct("Year").alias("integrated_years"),
        F.min("Year").alias("first_year"), F.max("Year").alias("last_year"))
    out = hdi_years.join(fdi_years, "Country_Code", "full").join(both_years, "Country_Code", "left")
    return out.select(
        "Country_Code",
        F.coalesce("hdi_years", F.lit(0)).cast("bigint").alias("hdi_years"),
        F.coalesce("fdi_years", F.lit(0)).cast("bigint").alias("fdi_years"),
        F.coalesce("integrated_years", F.lit(0)).cast("bigint").alias("integrated_years"),
        "first_year", "last_year",
    )


OBSERVATION_KEY = ["Country_Code", "Year", "Indicator_Code"]


def _largest_values(obs: DataFrame, name: str) -> DataFrame:
    """The largest value of every country, year and indicator that an observation names."""
    keyed = obs.select(country_code(F.col("countryiso3code")).alias("Country_Code"),
                       year_from_text(F.col("date")).alias("Year"),
                       F.col("indicator.id").alias("Indicator_Code"), nan_to_null(F.col("value")).alias("value"))
    return keyed.dropna(subset=OBSERVATION_KEY).groupBy(*OBSERVATION_KEY).agg(F.max("value").alias(name))


def indicator_revisions(landed: DataFrame, fresh: DataFrame) -> DataFrame:
    """Values that differ between landed and freshly downloaded observations.

    ``change`` is 'added', 'removed' or 'revised'.  Indicators of which the download
    holds nothing are not compared, since it did not ask for them.
    """
    old, new = _largest_values(landed, "old_value"), _largest_values(fresh, "new_value")
    old = old.join(new.select("Indicator_Code").distinct(), "Indicator_Code", "left_semi")
    change = (F.when(F.col("old_value").isNull(), "added").when(F.col("new_value").isNull(), "removed")
              .otherwise("revised"))
    return (old.join(new, OBSERVATION_KEY, "full").where(~F.col("old_value").eqNullSafe(F.col("new_value")))
            .select(*OBSERVATION_KEY, "old_value", "new_value", change.alias("change")))


def _correlation(x: str, y: str) -> Column:
    """Pearson correlation; NULL where a side only varies by rounding."""
    def varies(c: str) -> Column:
        whole = F.col(c.removesuffix("_within"))
        return F.var_pop(c) > 1e-24 * F.avg(whole * whole)

    return F.when(varies(x) & varies(y), F.try_divide(
        F.covar_pop(x, y), F.sqrt(F.var_pop(x)) * F.sqrt(F.var_pop(y))))


def screen_indicators(records: DataFrame, hdi_text: DataFrame) -> DataFrame:
    """How closely each indicator follows the development index.

    ``pearson_r`` compares all country-years; ``within_r`` compares their distances from
    the country's mean, so that lasting differences between countries don't count.
    """
    values = _largest_values(records, "x").dropna(subset=["x"])
    index = normalize_hdi(hdi_text).select("Country_Code", "Year", F.col("HDI_Value").alias("y")).dropna()
    pairs = values.join(index, ["Country_Code", "Year"])
    means = pairs.groupBy("Indicator_Code", "Country_Code").agg(F.avg("x").alias("x_mean"), F.avg("y").alias("y_mean"))
    centred = pairs.join(means, ["Indicator_Code", "Country_Code"]).withColumns(
        {"x_within": F.col("x") - F.col("x_mean"), "y_within": F.col("y") - F.col("y_mean")})
    return centred.groupBy("Indicator_Code").agg(
        F.count_distinct("Country_Code").alias("countries"), F.count(F.lit(1)).alias("pairs"),
        _correlation("x", "y").alias("pearson_r"), _correlation("x_within", "y_within").alias("within_r"))
