"""Column functions: list text, decimal parsing, keys, levels and ratios."""

from pyspark.sql import functions as F

from lodestar.functions import (
    country_code,
    decimal_or_null,
    hdi_level,
    python_list_literal,
    safe_ratio,
    strip_list_text,
    whole_number,
    year_from_text,
)


def _one(spark, rows, ddl, expr):
    df = spark.createDataFrame(rows, ddl)
    return [r[0] for r in df.select(expr.alias("out")).collect()]


def test_list_literal_quotes_like_python(spark):
    rows = [(["Tea", "Bar"],), (["Bar", "Tea"],), (["Men's club"],), (["x [y]"],), ([],), (None,),
            (["a\\b"],), (["it's \"q\""],), ([None, "x"],), (["Café ☕"],)]
    got = _one(spark, rows, "t array<string>", python_list_literal(F.col("t")))
    assert got == [repr(r[0]) if r[0] is not None else None for r in rows]


def test_strip_list_text_keeps_single_quotes_and_order(spark):
    rows = [("['Tea', 'Bar']",), ("['Bar', 'Tea']",), ('["Men\'s club"]',), ("['x [y]']",), ("[]",),
            ("",), (None,), ("  ['A']  ",)]
    got = _one(spark, rows, "t string", strip_list_text(F.col("t")))
    assert got == ["'Tea', 'Bar'", "'Bar', 'Tea'", "Men's club", "'x y'", "", "", None, "'A'"]


def test_decimal_or_null(spark):
    rows = [("..",), ("...",), ("",), (None,), ("0",), (" 0.5 ",), ("NaN",), ("Infinity",), ("1e3",),
            ("-2.5",), ("abc",), (".5",)]
    got = _one(spark, rows, "t string", decimal_or_null(F.col("t")))
    assert got == [None, None, None, None, 0.0, 0.5, None, None, 1000.0, -2.5, None, 0.5]


def test_whole_number_counts(spark):
    rows = [("120.0",), ("120",), ("",), ("NA",), (" 7 ",)]
    assert _one(spark, rows, "t string", whole_number(F.col("t"))) == [120, 120, None, None, 7]


def test_keys(spark):
    rows = [(" vnm ",), ("",), ("  ",), (None,), ("THA",)]
    assert _one(spark, rows, "t string", country_code(F.col("t"))) == ["VNM", None, None, None, "THA"]
    years = [(" 2020 ",), ("2020Q1",), ("2020",), ("",), (None,)]
    assert _one(spark, years, "t string", year_from_text(F.col("t"))) == [2020, None, 2020, None, None]
    assert _one(spark, years, "t string", year_from_text(F.col("t"), trim=False)) == [None, None, 2020, None, None]


def test_hdi_level_thresholds(spark):
    rows = [(0.549,), (0.550,), (0.699,), (0.700,), (None,)]
    assert _one(spark, rows, "v double", hdi_level(F.col("v"))) == ["Low", "Medium", "Medium", "High", None]


def test_safe_ratio(spark):
    rows = [(10.0, 0.0), (10.0, None), (None, 0.5), (-5.0, 0.5)]
    assert _one(spark, rows, "f double, h double", safe_ratio(F.col("f"), F.col("h"))) == [None, None, None, -10.0]


def test_scale_settings_grow_with_input():
    from lodestar.settings import scale_settings
    small = scale_settings(10 * 2**30, executors=10)
    large = scale_settings(100 * 2**40, executors=1000)
    assert int(small["spark.sql.shuffle.partitions"]) == 80
    assert int(large["spark.sql.shuffle.partitions"]) == 409600
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"
