"""Indicators: flattening, filters, key normalisation, imputation, pivot, join, derived columns."""

from pyspark.sql import functions as F

from lodestar.operators import indicators as ind
from lodestar.operators.reports import country_trend, hdi_fdi_correlation
from lodestar.schemas import OBSERVATION

GDP, FDI = "NY.GDP.PCAP.CD", "BX.KLT.DINV.CD.WD"


def _obs(spark, rows):
    # Made-up observation records: (indicator, iso2, iso3, date, value).
    data = [((code, "label"), (iso2, "Name " + iso3), iso3, date, value) for code, iso2, iso3, date, value in rows]
    return spark.createDataFrame(data, OBSERVATION)


HDI_DDL = "Country_Code string, Country_Name string, Year string, HDI_Value string, " \
          "Life_Expectancy string, Education_Years string"


def test_flatten_and_year_range(spark):
    obs = _obs(spark, [(GDP, "VN", "VNM", "1989", 1.0), (GDP, "VN", "VNM", "1990", 2.0),
                       (GDP, "VN", "VNM", "2024", 3.0), (GDP, "VN", "VNM", "2025", 4.0),
                       (GDP, "VN", " vnm ", "2020Q3", 5.0)])
    flat = ind.flatten_observations(obs)
    assert flat.columns == ind.FLAT_COLUMNS
    assert sorted(r["Year"] for r in ind.filter_year_range(flat).collect()) == [1990, 2024]
    assert ind.filter_year_range(flat, None, None).count() == 5
    assert flat.where(F.col("Country_Code") == " vnm ").first()["Year"] is None


def test_filter_countries(spark):
    obs = _obs(spark, [(GDP, "VN", "VNM", "2000", 1.0), (GDP, "TH", "THA", "2000", 1.0),
                       (GDP, "MY", "MYS", "2000", 1.0)])
    flat = ind.flatten_observations(obs)
    assert ind.filter_countries(flat, []).count() == 3
    assert sorted(r["Country_Code"] for r in ind.filter_countries(flat, ["VN", "THA"]).collect()) == ["THA", "VNM"]


def test_normalize_hdi_and_impute(spark):
    hdi = spark.createDataFrame([(" vnm ", "Viet Nam", " 2000 ", "..", "70", "8"),
                                 ("VNM", "Viet Nam", "2001", "0.6", "..", "9"),
                                 ("VNM", "Viet Nam", "2002", "0.8", "72", ""),
                                 ("LAO", "Lao", "2000", "..", "..", ".."),
                                 (None, "note", None, "..", None, None)], HDI_DDL)
    norm = ind.normalize_hdi(hdi)
    rows = norm.collect()
    assert (rows[0]["Country_Code"], rows[0]["Year"], rows[0]["HDI_Value"]) == ("VNM", 2000, None)
    filled = {(r["Country_Code"], r["Year"]): r for r in ind.impute_missing(norm).collect()}
    assert abs(filled[("VNM", 2000)]["HDI_Value"] - 0.7) < 1e-12
    assert filled[("VNM", 2001)]["Life_Expectancy"] == 71.0
    assert filled[("LAO", 2000)]["HDI_Value"] is None
    assert filled[(None, None)]["HDI_Value"] is None
    assert ind.drop_missing(norm).count() == 2


def test_pivot_join_ratio_level(spark):
    obs = _obs(spark, [(GDP, "VN", "VNM", "2000", 10.0), (FDI, "VN", "VNM", "2000", -5.0),
                       (FDI, "VN", "VNM", "2000", -7.0), (FDI, "VN", "VNM", "2000", None),
                       (FDI, "VN", "VNM", "2001", 5.0), (GDP, "LA", "LAO", "2000", 1.0),
                       ("OTHER", "VN", "VNM", "2002", 1.0), (FDI, "TH", "THA", "2000", 3.0)])
    pivot = ind.normalized_indicator_pivot(obs)
    got = {(r["Country_Code"], r["Year"]): (r["GDP_Per_Capita"], r["FDI_Net_Inflows"]) for r in pivot.collect()}
    assert got == {("VNM", 2000): (10.0, -5.0), ("VNM", 2001): (None, 5.0), ("LAO", 2000): (1.0, None),
                   ("THA", 2000): (None, 3.0)}
    hdi = spark.createDataFrame([("VNM", "Viet Nam", "2000", "0.5", "1", "1"),
                                 ("VNM", "Viet Nam", "2000", "0.5", "1", "1"),
                                 ("VNM", "Viet Nam", "2001", "0", "1", "1"),
                                 ("THA", "Thailand", "2001", "0.7", "1", "1"),
                                 (None, "note", "2000", "0.9", "1", "1")], HDI_DDL)
    joined = ind.join_country_year(ind.normalize_hdi(hdi), pivot)
    assert joined.count() == 3
    integrated = ind.integrate(hdi, obs)
    rows = sorted(integrated.collect(), key=lambda r: (r["Year"], r["HDI_Value"]))
    assert [r["FDI_to_HDI_Ratio"] for r in rows] == [-10.0, -10.0, None]
    assert [r["HDI_Level"] for r in rows] == ["Low", "Low", "Low"]
    assert [r["Year"] for r in country_trend(integrated, " vnm ").collect()] == [2000, 2000, 2001]


def test_correlation_edge_cases(spark):
    one = spark.createDataFrame([(0.5, 1.0)], "HDI_Value double, FDI_Net_Inflows double")
    assert hdi_fdi_correlation(one).first().asDict() == {"n": 1, "pearson_r": None}
    flat = spark.createDataFrame([(0.5, 1.0), (0.5, 2.0)], "HDI_Value double, FDI_Net_Inflows double")
    assert hdi_fdi_correlation(flat).first()["pearson_r"] is None
    line = spark.createDataFrame([(0.1, 1.0), (0.2, 2.0), (0.3, 3.0)], "HDI_Value double, FDI_Net_Inflows double")
    assert abs(hdi_fdi_correlation(line).first()["pearson_r"] - 1.0) < 1e-9


def test_impute_with_a_constant(spark):
    hdi = spark.createDataFrame([("VNM", "Viet Nam", "2000", "..", "70", "8")], HDI_DDL)
    row = ind.impute_missing(ind.normalize_hdi(hdi), method="constant", value=0.5).first()
    assert row["HDI_Value"] == 0.5 and row["Life_Expectancy"] == 70.0


def test_integrate_can_impute_before_the_join(spark):
    obs = _obs(spark, [(FDI, "VN", "VNM", "2000", 5.0), (FDI, "VN", "VNM", "2001", 6.0)])
    hdi = spark.createDataFrame([("VNM", "Viet Nam", "2000", "..", "1", "1"),
                                 ("VNM", "Viet Nam", "2001", "0.5", "1", "1")], HDI_DDL)
    assert ind.integrate(hdi, obs).count() == 1
    filled = {r["Year"]: r["HDI_Value"] for r in ind.integrate(hdi, obs, missing="impute").collect()}
    assert filled == {2000: 0.5, 2001: 0.5}
