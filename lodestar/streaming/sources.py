"""Streaming reads of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestar.storage import file_system


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Ask the file system that holds ``path``, which may be a remote one."""
    files, place = file_system(spark, path)
    return files.getFileStatus(place).isDirectory()


def stream_table(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read the Parquet files of table ``name`` in ``folder`` as a stream.

    The files are picked out of the folder by name (``<name>.parquet`` or the
    parts of a ``<name>.parquet`` folder), in arrival order; the schema is taken
    from the current files.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    if _is_folder(spark, path):
        reader = spark.readStream.schema(schema)
        source = path
    else:
        reader = spark.readStream.schema(schema).option("pathGlobFilter", f"{name}.parquet")
        source = folder
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)
