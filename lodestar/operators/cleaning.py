"""Clean place records: fill measures, pull coordinates, type the clean file.

All operators here are projections; none of them shuffles.
"""

from __future__ import annotations

import logging
import warnings

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.functions.lists import python_list_literal, strip_list_text
from lodestar.functions.values import decimal_or_null, nan_to_null, whole_number
from lodestar.schemas import CLEAN_COLUMNS, COORDS

log = logging.getLogger(__name__)

# Values used for a missing rating and review count when nothing else is given.
DEFAULT_RATING = 0.0
DEFAULT_REVIEWS = 0

# Columns the cleaning step cannot work without.
REQUIRED_RAW = ["rating", "user_ratings_total", "geometry"]


def require_columns(df: DataFrame, columns: list[str]) -> None:
    """Raise ValueError naming every column of ``columns`` that ``df`` lacks."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks required columns: {', '.join(missing)}")


def fill_defaults(df: DataFrame, rating: float | None = None, reviews: int | None = None,
                  config_rating: float | None = None,
                  config_reviews: int | None = None) -> DataFrame:
    """Fill missing rating (NULL or NaN) and review count.

    A caller's value wins over the configured one, which wins over 0; a caller's
    0 counts as a value.  Existing zeros stay.
    """
    r = rating if rating is not None else (config_rating if config_rating is not None else DEFAULT_RATING)
    n = reviews if reviews is not None else (config_reviews if config_reviews is not None else DEFAULT_REVIEWS)
    return (
        df.withColumn("rating", F.coalesce(nan_to_null(F.col("rating").cast("double")), F.lit(float(r))))
        .withColumn("user_ratings_total",
                    F.coalesce(F.col("user_ratings_total").cast("bigint"), F.lit(int(n)).cast("bigint")))
    )


def extract_coordinates(df: DataFrame, geometry: str = "geometry") -> DataFrame:
    """Add latitude and longitude from the geometry struct.

    A NULL geometry gives both NULL; a missing field gives NULL for that
    coordinate only.  A geometry column of JSON text is parsed first.
    """
    geom = F.col(geometry)
    if dict(df.dtypes).get(geometry) == "string":
        # Geometry kept as JSON text: an object parses, anything else is NULL.
        geom = F.from_json(geom, COORDS)
    return df.withColumn("latitude", geom["lat"]).withColumn("longitude", geom["lng"])


def repair_longitude(df: DataFrame) -> DataFrame:
    """Let a misspelt ``longtitude`` column replace longitude in every row.

    When the column exists it wins everywhere, NULL included, and is dropped;
    otherwise the frame is returned unchanged.
    """
    if "longtitude" not in df.columns:
        return df
    return df.withColumn("longitude", F.col("longtitude").cast("double")).drop("longtitude")


def select_existing(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Keep the requested columns in order, warning about and skipping unknown ones.

    An empty or missing request means the eight clean-file columns.
    """
    wanted = list(columns) if columns else list(CLEAN_COLUMNS)
    unknown = [c for c in wanted if c not in df.columns]
    for c in unknown:
        message = f"column {c!r} is not in the data and is skipped"
        log.warning(message)
        warnings.warn(message, stacklevel=2)
    return df.select(*[c for c in wanted if c in df.columns])


def types_as_text(df: DataFrame, column: str = "types") -> DataFrame:
    """Render an array column of categories as the Python list text."""
    return df.withColumn(column, python_list_literal(F.col(column)))


def clean_places(raw: DataFrame, rating: float | None = None, reviews: int | None = None,
                 columns: list[str] | None = None) -> DataFrame:
    """Raw places to clean places: fill, extract coordinates, render types, project.

    Fails with ValueError, before any work, when rating, user_ratings_total or
    geometry is absent.
    """
    require_columns(raw, REQUIRED_RAW)
    df = fill_defaults(raw, rating, reviews)
    df = extract_coordinates(df)
    df = repair_longitude(df)
    if "types" in df.columns and dict(df.dtypes)["types"].startswith("array"):
        df = types_as_text(df)
    return select_existing(df, columns)


def typed_clean_places(text: DataFrame, empty_is_null: bool = True) -> DataFrame:
    """Type a clean place file read as text.

    An empty text is NULL in every column, or in the numeric ones only when
    ``empty_is_null`` is off; rating, latitude and longitude are
    decimals and user_ratings_total a whole number ('120.0' is 120).  Other
    text, such as 'NA' or outer spaces, is kept.
    """
    def blank(c: str):
        return F.nullif(F.col(c), F.lit(""))

    out = []
    for c in text.columns:
        if c in ("rating", "latitude", "longitude"):
            out.append(decimal_or_null(blank(c)).alias(c))
        elif c == "user_ratings_total":
            out.append(whole_number(blank(c)).alias(c))
        else:
            out.append((blank(c) if empty_is_null else F.col(c)).alias(c))
    return text.select(*out)


def backfill_main_type(df: DataFrame, types: str = "types") -> DataFrame:
    """Add main_type, filled from the category text where missing or empty.

    An existing non-empty main_type is kept.  The fill is the types text with
    brackets and double quotes removed (see ``strip_list_text``).
    """
    derived = strip_list_text(F.col(types))
    if "main_type" in df.columns:
        return df.withColumn("main_type", F.coalesce(F.nullif(F.col("main_type"), F.lit("")), derived))
    return df.withColumn("main_type", derived)


def derive_category(df: DataFrame, types: str = "types") -> DataFrame:
    """Add category: main_type, or the raw types text when main_type is NULL."""
    return df.withColumn("category", F.coalesce(F.col("main_type"), F.col(types)))
