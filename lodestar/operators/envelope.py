"""API page bodies to observation records.

A page body is the JSON array ``[meta, records]``.  Bodies are parsed into
Spark's VARIANT type, which keeps every number exactly as written (a decimal
stays a decimal), so a record re-serialised with ``to_json`` has the same
content as its source; only key order and spacing may change.  Parsing uses
the ``try_`` forms, so a truncated or non-array body yields NULL instead of
failing the job.  Spark also gives NULL for a value too large for it to hold; a
body so long that this may be the cause fails the job instead of losing records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Bytes from which a body may be too large for a VARIANT value.
LARGE_BODY_BYTES = 16 * 1024 * 1024


def parsed_body(body: Column) -> Column:
    """The body as VARIANT; NULL when it is not valid JSON.

    Fails for an unreadable body of ``LARGE_BODY_BYTES`` or more; the error shows its
    beginning, which holds the page number.
    """
    parsed = F.try_parse_json(body)
    message = F.concat(F.lit("page body is malformed or too large to parse: "), F.left(body, F.lit(200)))
    lost = parsed.isNull() & (F.octet_length(body) >= LARGE_BODY_BYTES)
    return F.when(lost, F.raise_error(message).cast("variant")).otherwise(parsed)


def page_records(body: Column) -> Column:
    """The records array of a ``[meta, records]`` body; NULL for any other body."""
    return F.try_variant_get(parsed_body(body), "$[1]", "array<variant>")


def page_meta_pages(body: Column) -> Column:
    """``meta.pages`` of a page body as int; NULL when absent or not a number."""
    return F.try_variant_get(parsed_body(body), "$[0].pages", "int")


def record_count(body: Column) -> Column:
    """Number of records a page body carries; 0 for any other body."""
    return F.coalesce(F.array_size(page_records(body)), F.lit(0)).cast("bigint")


def unnest_page_envelope(pages: DataFrame, keep: tuple[str, ...] = ("indicator_code", "page")) -> DataFrame:
    """One row per record of every page, with its 1-based position in the page.

    Bodies that are not such an array (error objects, one-element arrays,
    null or empty records, truncated JSON) give no rows and no error.
    """
    exploded = pages.select(*keep, F.posexplode(page_records(F.col("body"))).alias("_pos", "_rec"))
    return exploded.select(*keep, (F.col("_pos") + 1).cast("int").alias("position"),
                           F.to_json(F.col("_rec")).alias("record"))


def page_counts(pages: DataFrame) -> DataFrame:
    """Per (indicator, page): captured responses and the records a page carries."""
    return pages.groupBy("indicator_code", "page").agg(
        F.count(F.lit(1)).alias("responses"),
        F.max(record_count(F.col("body"))).alias("records"),
    )
