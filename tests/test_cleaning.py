"""Cleaning: defaults, coordinates, the misspelt longitude, projection and typing."""

import warnings

import pytest

from lodestar.operators.cleaning import (
    backfill_main_type,
    clean_places,
    derive_category,
    extract_coordinates,
    fill_defaults,
    repair_longitude,
    select_existing,
    typed_clean_places,
)
from lodestar.schemas import RAW_PLACE

# Made-up raw places.
RAW = [
    ("a", "A", None, None, (1.0, 2.0), "x", ["Cafe"], None),
    ("b", "B", float("nan"), 5, None, "y", ["Tea", "Bar"], []),
    ("c", "C", 0.0, 0, (1.0, None), "z", None, []),
]


def test_fill_defaults(spark):
    df = spark.createDataFrame(RAW, RAW_PLACE)
    got = {r["place_id"]: (r["rating"], r["user_ratings_total"]) for r in fill_defaults(df, 3.5).collect()}
    assert got == {"a": (3.5, 0), "b": (3.5, 5), "c": (0.0, 0)}
    zero = {r["place_id"]: r["rating"] for r in fill_defaults(df, 0.0, config_rating=4.0).collect()}
    assert zero["a"] == 0.0
    config = {r["place_id"]: r["user_ratings_total"] for r in fill_defaults(df, config_reviews=7).collect()}
    assert config["a"] == 7


def test_extract_coordinates(spark):
    df = extract_coordinates(spark.createDataFrame(RAW, RAW_PLACE))
    got = {r["place_id"]: (r["latitude"], r["longitude"]) for r in df.collect()}
    assert got == {"a": (1.0, 2.0), "b": (None, None), "c": (1.0, None)}


def test_repair_longitude(spark):
    df = spark.createDataFrame([("a", 1.0, 2.0, 9.0), ("b", 1.0, 2.0, None)],
                               "place_id string, latitude double, longitude double, longtitude double")
    out = repair_longitude(df)
    assert "longtitude" not in out.columns
    assert {r["place_id"]: r["longitude"] for r in out.collect()} == {"a": 9.0, "b": None}
    plain = df.drop("longtitude")
    assert repair_longitude(plain) is plain


def test_select_existing_warns_and_skips(spark):
    df = spark.createDataFrame([("a", "A")], "place_id string, name string")
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        out = select_existing(df, ["name", "nope", "place_id"])
    assert out.columns == ["name", "place_id"]
    assert any("nope" in str(w.message) for w in caught)


def test_clean_requires_columns(spark):
    df = spark.createDataFrame([("a",)], "place_id string")
    with pytest.raises(ValueError, match="rating, user_ratings_total, geometry"):
        clean_places(df)


def test_clean_places_keeps_rows_and_renders_types(spark):
    df = spark.createDataFrame(RAW, RAW_PLACE)
    out = clean_places(df)
    assert out.count() == 3
    assert {r["place_id"]: r["types"] for r in out.collect()} == {"a": "['Cafe']", "b": "['Tea', 'Bar']", "c": None}


def test_typed_clean_places(spark):
    # Made-up clean-file rows with the dirt the file can hold.
    rows = [("p1", "NA", "4.5", "120.0", "", "1.5", " 9 Road ", "['Cafe']"),
            ("p2", "", "", "", "", "", "", ""),
            ("p3", 'Say "hi", ok', "5", "3", "10.5", "-1", "x", "[]")]
    text = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in
                                 ["place_id", "name", "rating", "user_ratings_total", "latitude",
                                  "longitude", "address", "types"]))
    typed = {r["place_id"]: r for r in typed_clean_places(text).collect()}
    assert typed["p1"]["user_ratings_total"] == 120 and typed["p1"]["name"] == "NA"
    assert typed["p1"]["latitude"] is None and typed["p1"]["address"] == " 9 Road "
    assert all(typed["p2"][c] is None for c in ["name", "rating", "user_ratings_total", "types"])
    cats = {r["place_id"]: r["category"] for r in derive_category(backfill_main_type(typed_clean_places(text))).collect()}
    assert cats == {"p1": "'Cafe'", "p2": None, "p3": ""}


def test_backfill_keeps_existing_main_type(spark):
    df = spark.createDataFrame([("a", "['X']", "Kept"), ("b", "['Y']", ""), ("c", "['Z']", None)],
                               "place_id string, types string, main_type string")
    got = {r["place_id"]: r["main_type"] for r in backfill_main_type(df).collect()}
    assert got == {"a": "Kept", "b": "'Y'", "c": "'Z'"}


def test_extract_coordinates_from_text(spark):
    df = spark.createDataFrame([("a", None), ("b", '"x"'), ("c", '{"lat": 1}'), ("d", "{}")],
                               "place_id string, geometry string")
    got = {r["place_id"]: (r["latitude"], r["longitude"]) for r in extract_coordinates(df).collect()}
    assert got == {"a": (None, None), "b": (None, None), "c": (1.0, None), "d": (None, None)}


def test_clean_stage_keeps_types(spark):
    from lodestar.plans.places import clean_stage
    df = spark.createDataFrame(RAW, RAW_PLACE)
    with pytest.raises(ValueError, match="types"):
        clean_stage(df, None, columns=["place_id", "name"])
    out, counts = clean_stage(df, None, columns=["place_id", "types"])
    assert out.columns == ["place_id", "types"] and counts == {}
