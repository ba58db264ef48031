"""Dashboard datasets over the integrated country-year table.

Each is a filter, projection or one aggregation of the integrated rows.  The
correlation and the level summary are partial aggregations, so the rows never
gather in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.functions.keys import country_code


def detail_table(integrated: DataFrame, countries: list[str] | None = None,
                 start: int | None = None, end: int | None = None) -> DataFrame:
    """Country name, year, HDI, FDI and level, filtered by names (exact) and years."""
    df = integrated
    if countries:
        df = df.where(F.col("Country_Name").isin(list(countries)))
    if start is not None:
        df = df.where(F.col("Year") >= start)
    if end is not None:
        df = df.where(F.col("Year") <= end)
    return df.select("Country_Name", "Year", "HDI_Value", "FDI_Net_Inflows", "HDI_Level")


def scatter_pairs(integrated: DataFrame) -> DataFrame:
    """HDI (x) and FDI (y) points behind the correlation plot; both never NULL."""
    return integrated.where(F.col("HDI_Value").isNotNull() & F.col("FDI_Net_Inflows").isNotNull()).select(
        "Country_Code", "Year", "HDI_Value", "FDI_Net_Inflows")


def country_trend(integrated: DataFrame, code: str) -> DataFrame:
    """One country's HDI and FDI by year, sorted by year; the code is normalised first."""
    wanted = country_code(F.lit(code))
    return (integrated.where(F.col("Country_Code") == wanted)
            .select("Year", "HDI_Value", "FDI_Net_Inflows").orderBy("Year"))


def hdi_fdi_correlation(integrated: DataFrame) -> DataFrame:
    """Row count and Pearson correlation of HDI and FDI; NULL below 2 rows or at zero variance."""
    pairs = integrated.where(F.col("HDI_Value").isNotNull() & F.col("FDI_Net_Inflows").isNotNull())
    # Built from the numerically stable population moments; ``corr`` itself
    # divides by zero under ANSI mode when a variance is 0.
    agg = pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("HDI_Value", "FDI_Net_Inflows").alias("cov"),
        F.var_pop("HDI_Value").alias("vx"),
        F.var_pop("FDI_Net_Inflows").alias("vy"),
    )
    denom = F.sqrt(F.col("vx")) * F.sqrt(F.col("vy"))
    r = F.try_divide(F.col("cov"), F.when(denom > 0, denom))
    return agg.select(F.col("n"), F.when(F.col("n") >= 2, r).alias("pearson_r"))


def hdi_level_summary(integrated: DataFrame) -> DataFrame:
    """Per year and HDI level: distinct countries, rows, mean HDI and mean FDI."""
    return integrated.groupBy("Year", "HDI_Level").agg(
        F.count_distinct("Country_Code").alias("countries"),
        F.count(F.lit(1)).alias("rows"),
        F.avg("HDI_Value").alias("avg_hdi"),
        F.avg("FDI_Net_Inflows").alias("avg_fdi"),
    )
