"""Intermediate tables that must outlive an executor.

``stored`` writes a DataFrame to the folder all executors share and reads it
back, so the steps that follow neither recompute it nor depend on files of one
machine.  Every call writes to a new folder; the folders live below the
session's checkpoint folder and can be cleared once the results are saved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar import storage


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and return it as read back."""
    path = storage.new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_of(column: str = "text") -> Column:
    """The text column with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


# Bits of the map that ``maybe_listed`` sends to the tasks, and of one of its rows: 16 MB in rows of 4 KB.
_MAP_BITS, _ROW_BITS = 1 << 27, 1 << 15


def maybe_listed(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Add ``listed``: false only where ``key`` is surely not among ``ids``, a table of that one column.

    Most rows can then pass by an exact join and its shuffle.  The map has a fixed size; the
    more ids it holds, the more other rows are taken for listed.
    """
    place = F.pmod(F.xxhash64(key), F.lit(_MAP_BITS))
    maps = ids.select((place / _ROW_BITS).cast("int").alias("map_row"), (place % _ROW_BITS).alias("bit")).groupBy("map_row").agg(
        F.bitmap_construct_agg("bit").alias("bits"))
    byte = F.conv(F.hex(F.substring(F.col("bits"), (place % _ROW_BITS / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = df.withColumn("map_row", (place / _ROW_BITS).cast("int")).join(F.broadcast(maps), "map_row", "left")
    bit = F.call_function("getbit", F.coalesce(byte, F.lit(0)).cast("long"), (place % 8).cast("int"))
    return found.withColumn("listed", bit == 1).drop("map_row", "bits")
