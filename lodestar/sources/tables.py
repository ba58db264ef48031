"""Read the stored Parquet tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads are lazy; Catalyst prunes unread columns and pushes filters into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def scan_table(spark: SparkSession, table: str, columns: list[str]) -> DataFrame:
    """Read chosen columns of a catalog table, in the order asked for."""
    return spark.table(table).select(*columns)
