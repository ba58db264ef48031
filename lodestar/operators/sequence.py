"""The previous row of each row within its key, without gathering a key in one task.

``lag().over(Window.partitionBy(key))`` sends every row of a key to one task.
Here rows are range-partitioned on (key, order), so a key with a large share
of all rows spreads over several partitions of bounded size.  ``lag`` runs
within each (partition, key) group, and the first row of a key in a
partition takes its previous row from the last row of the nearest non-empty
earlier partition when that row has the same key.  The table of partition
edges has one row per partition, a size bound that makes its broadcast safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar import storage


def _range_partitioned(df: DataFrame, n: int, sort: list[Column]) -> DataFrame:
    """Rows range-partitioned on ``sort``, tagged with their partition number.

    Both branches that read the result must see the same partitioning, and range
    bounds come from a sample that a second exchange could draw differently, so
    the rows are stored once.
    """
    ranged = df.repartitionByRange(n, *sort).withColumn("_pid", F.spark_partition_id())
    return storage.stored(ranged, "ranges")


def previous_in_key(df: DataFrame, key: str, order: list[Column], order_names: list[str],
                    values: list[str], partitions: int | None = None,
                    prefix: str = "previous_") -> DataFrame:
    """Add ``prefix + v`` for each of ``values``: its value in the previous row of the key.

    ``order`` are the sort expressions (ascending, NULLs first, over the
    columns ``order_names``); rows must be unique in (key, order), and the
    first row of each key gets NULLs.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = _range_partitioned(df, n, [F.col(key).asc(), *order])
    w = Window.partitionBy("_pid", key).orderBy(*order)
    local = ranged.select(
        "*", F.row_number().over(w).alias("_rn"),
        *[F.lag(v).over(w).alias(f"_lag_{v}") for v in values])
    fields = [key, *order_names, *[v for v in values if v not in order_names and v != key]]
    last = ranged.groupBy("_pid").agg(F.max(F.struct(*fields)).alias("_last"))
    edges = last.select("_pid", F.lag("_last").over(Window.orderBy("_pid")).alias("_edge"))
    joined = local.join(F.broadcast(edges), on="_pid", how="left")
    carried = (F.col("_rn") == 1) & F.col("_edge")[key].eqNullSafe(F.col(key))
    out = joined.select(
        *df.columns,
        *[F.when(F.col("_rn") > 1, F.col(f"_lag_{v}")).when(carried, F.col("_edge")[v]).alias(prefix + v)
          for v in values])
    return out


def ranks_in_key(df: DataFrame, key: str, order: list[Column], weight: str,
                 partitions: int | None = None) -> DataFrame:
    """Add ``_dense`` and ``_gapped``: ranks of each row within its key by ``order``.

    Rows must be unique in (key, order); ``weight`` is how many original rows a
    row stands for.  ``_dense`` is one plus the number of earlier rows of the
    key, ``_gapped`` one plus the total weight of earlier rows.  Rows are
    range-partitioned on (key, order), ranked within each (partition, key),
    and shifted by the counts and weights of the key in earlier partitions,
    taken from a table with at most one row per partition and key.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = _range_partitioned(df, n, [F.col(key).asc_nulls_first(), *order])
    w = Window.partitionBy("_pid", key).orderBy(*order)
    upto = F.sum(weight).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.select("*", F.row_number().over(w).alias("_local_dense"),
                          (upto - F.col(weight)).alias("_local_before"))
    stats = ranged.groupBy("_pid", key).agg(F.count(F.lit(1)).alias("_n"), F.sum(weight).alias("_w"))
    earlier = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        F.col("_pid").alias("_opid"), F.col(key).alias("_okey"),
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n_off"),
        F.coalesce(F.sum("_w").over(earlier), F.lit(0)).alias("_w_off"))
    cond = (local["_pid"] == offsets["_opid"]) & local[key].eqNullSafe(offsets["_okey"])
    joined = local.join(offsets, cond, "inner")
    return joined.select(
        *df.columns,
        (F.col("_n_off") + F.col("_local_dense")).cast("bigint").alias("_dense"),
        (F.col("_w_off") + F.col("_local_before") + 1).cast("bigint").alias("_gapped"))
