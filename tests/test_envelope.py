"""Page bodies to records: odd bodies give no rows, record text keeps its numbers."""

import json

from lodestar.operators.envelope import page_counts, unnest_page_envelope

META = '{"page": 1, "pages": 2, "per_page": "2", "total": 3}'
# Made-up API responses, including broken ones.
BODIES = [
    ("ok", 1, f'[{META}, [{{"value": 91356429.7488, "date": "2020"}}, {{"value": null, "date": "2021"}}]]'),
    ("object", 1, '{"message": "no"}'),
    ("error", 1, '[{"message": [{"id": "120", "value": "Invalid value"}]}]'),
    ("null_records", 1, f"[{META}, null]"),
    ("empty_records", 1, f"[{META}, []]"),
    ("truncated", 1, f'[{META}, [{{"value": 1.5, "da'),
    ("not_json", 1, "<html>"),
    (None, 2, None),
]


def test_unnest_page_envelope(spark):
    pages = spark.createDataFrame(BODIES, "indicator_code string, page int, body string")
    rows = unnest_page_envelope(pages).collect()
    assert [(r["indicator_code"], r["position"]) for r in rows] == [("ok", 1), ("ok", 2)]
    assert json.loads(rows[0]["record"]) == {"value": 91356429.7488, "date": "2020"}
    assert "91356429.7488" in rows[0]["record"]
    counts = {r["indicator_code"]: (r["responses"], r["records"]) for r in page_counts(pages).collect()}
    assert counts["ok"] == (1, 2) and counts["truncated"] == (1, 0) and counts["empty_records"] == (1, 0)


def test_error_body_counts_no_records_without_ansi_mode(spark):
    from pyspark.sql import functions as F

    from lodestar.operators.envelope import record_count
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        # Made-up error body.
        body = spark.createDataFrame([('[{"message": ["bad"]}]',)], "body string")
        assert body.select(record_count(F.col("body"))).first()[0] == 0
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_unreadable_large_body_fails_instead_of_losing_records(spark):
    import pytest
    from pyspark.sql import functions as F
    # Made-up page, cut off after 17 MB.
    body = F.concat(F.lit('[{"page": 7}, [{"value": "'), F.repeat(F.lit("x"), F.lit(17 * 1024 * 1024)))
    pages = spark.range(1).select(F.lit("A").alias("indicator_code"), F.lit(7).alias("page"), body.alias("body"))
    with pytest.raises(Exception, match='"page": 7'):
        unnest_page_envelope(pages).collect()
