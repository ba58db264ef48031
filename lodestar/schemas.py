"""Schemas of the records the jobs read and write, as Spark DDL strings.

Record types used both as top-level rows and inside arrays are defined once
as (name, type) fields; ``columns_ddl`` and ``struct_ddl`` render them.
"""

from __future__ import annotations


def columns_ddl(fields: list[tuple[str, str]]) -> str:
    """'a string, b double' for a DataFrame schema."""
    return ", ".join(f"{name} {kind}" for name, kind in fields)


def struct_ddl(fields: list[tuple[str, str]]) -> str:
    """'struct<a:string,b:double>' for a nested field."""
    return "struct<" + ",".join(f"{name}:{kind}" for name, kind in fields) + ">"


COORDS = "struct<lat:double,lng:double>"

CRAWLER_REVIEW = "struct<name:string,stars:bigint,text:string,publishedAtDate:string>"

PLACE_REVIEW = "struct<author_name:string,rating:bigint,text:string,time:string>"

# One item of a finished crawl, as exported by the crawler.
CRAWL_ITEM = (
    "placeId string, title string, totalScore double, reviewsCount bigint, "
    f"placeLocation {COORDS}, location {COORDS}, address string, "
    f"categories array<string>, reviews array<{CRAWLER_REVIEW}>, "
    "searchString string, runId string, scrapedAt timestamp"
)

# A normalised place record of the raw zone.
RAW_PLACE_FIELDS = [
    ("place_id", "string"), ("name", "string"), ("rating", "double"),
    ("user_ratings_total", "bigint"), ("geometry", COORDS), ("address", "string"),
    ("types", "array<string>"), ("reviews", f"array<{PLACE_REVIEW}>"),
]
RAW_PLACE = columns_ddl(RAW_PLACE_FIELDS)

# One record of the crawler's flat dataset export.
FLAT_EXPORT_FIELDS = [
    ("title", "string"), ("totalScore", "double"), ("reviewsCount", "bigint"), ("street", "string"), ("city", "string"),
    ("state", "string"), ("countryCode", "string"), ("website", "string"), ("phone", "string"),
    ("categoryName", "string"), ("url", "string"),
]

# The eight columns of the clean place file, in file order.
CLEAN_COLUMNS = [
    "place_id", "name", "rating", "user_ratings_total",
    "latitude", "longitude", "address", "types",
]

# Clean place file with numeric columns typed.
CLEAN_PLACE = (
    "place_id string, name string, rating double, user_ratings_total bigint, "
    "latitude double, longitude double, address string, types string"
)

# One observation record of the indicator API.
OBSERVATION = (
    "indicator struct<id:string,value:string>, country struct<id:string,value:string>, "
    "countryiso3code string, date string, value double"
)

# Columns of the human development index download.
HDI_COLUMNS = [
    "Country_Code", "Country_Name", "Year",
    "HDI_Value", "Life_Expectancy", "Education_Years",
]

HDI_MEASURES = ["HDI_Value", "Life_Expectancy", "Education_Years"]

# Indicator codes the integration uses.
GDP_PER_CAPITA = "NY.GDP.PCAP.CD"
FDI_NET_INFLOWS = "BX.KLT.DINV.CD.WD"

# The ten-country regional preset, as ISO3 codes.
REGIONAL_PRESET = ["BRN", "KHM", "IDN", "LAO", "MYS", "MMR", "PHL", "SGP", "THA", "VNM"]
