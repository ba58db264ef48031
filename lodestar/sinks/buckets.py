"""A catalog table split into hash buckets that are replaced one by one.

The table is partitioned by bucket and version.  New contents of some buckets are
written to files of their own and then added as their next versions with one ``ALTER
TABLE ADD PARTITION``; then the versions before them are dropped from the table.  The
catalog adds all of these partitions or none, and none if one exists already.  So a
stop leaves the old rows or the new ones, and of two writers that replace the same
bucket only one succeeds; the other takes up the new rows and tries again.

Only the partitions in use belong to the table, so reading costs the same after one
update and after thousands.  Files of earlier versions stay on disk until someone
removes them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar import storage

_BUCKETS = "lodestar.buckets"


class BucketTable:
    """Table ``name`` with ``columns``, split by the hash of ``key``.

    ``buckets`` counts when the table is made; later the number it was made with holds.
    """

    def __init__(self, name: str, columns: list[str], key: str, buckets: int):
        self.name, self.columns, self.key, self.buckets = name, list(columns), key, buckets

    def make(self, df: DataFrame) -> None:
        """Make the table, without rows, if there is none; its columns have the types they have in ``df``."""
        spark, rows = df.sparkSession, df.select(*self.columns)
        if not spark.catalog.tableExists(self.name):
            columns = rows.schema.toDDL().replace(" NOT NULL", "")
            spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}, bucket INT, version BIGINT) USING parquet "
                      f"PARTITIONED BY (bucket, version) LOCATION '{storage.new_run_dir(spark, 'buckets')}' "
                      f"TBLPROPERTIES ('{_BUCKETS}' = '{self.buckets}')")

    def with_bucket(self, df: DataFrame) -> DataFrame:
        """``df`` with the table's columns and the ``bucket`` of each row; makes the table if there is none."""
        self.make(df)
        spark, rows = df.sparkSession, df.select(*self.columns)
        buckets = int(spark.sql(f"SHOW TBLPROPERTIES {self.name} ('{_BUCKETS}')").first()["value"])
        return rows.withColumn("bucket", F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("int"))

    def _versions(self, spark: SparkSession) -> dict[int, list[int]]:
        """The versions of each bucket, newest last: one, unless a writer stopped before dropping the last."""
        found: dict[int, list[int]] = {}
        for row in spark.sql(f"SHOW PARTITIONS {self.name}").collect():
            bucket, version = (int(part.split("=")[1]) for part in row["partition"].split("/"))
            found.setdefault(bucket, []).append(version)
        return {bucket: sorted(versions) for bucket, versions in found.items()}

    def _rows(self, spark: SparkSession, versions: dict[int, list[int]], buckets: Iterable[int] | None) -> DataFrame:
        table = spark.table(self.name)
        if buckets is not None:
            table = table.where(F.col("bucket").isin(list(buckets)))
        for bucket, (*old, _) in versions.items():
            if old:
                table = table.where((F.col("bucket") != bucket) | ~F.col("version").isin(old))
        return table.select(*self.columns)

    def read(self, spark: SparkSession, buckets: Iterable[int] | None = None) -> DataFrame:
        """The current rows, of some buckets only if given; other buckets' files are not opened."""
        return self._rows(spark, self._versions(spark), buckets)

    def update(self, spark: SparkSession, buckets: Iterable[int], change: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the rows of ``buckets`` by what ``change`` makes of them.

        ``change`` is called again if another writer has replaced one of the buckets meanwhile.
        """
        buckets = list(buckets)
        while buckets:
            versions = self._versions(spark)
            path = storage.new_run_dir(spark, "buckets")
            rows = self.with_bucket(change(self._rows(spark, versions, buckets)))
            rows.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)
            files, _ = storage.file_system(spark, path)
            added = {b: versions.get(b, [0])[-1] + 1 for b in buckets}
            for bucket in buckets:  # a bucket that has become empty has no folder yet
                files.mkdirs(storage.file_system(spark, f"{path}/bucket={bucket}")[1])
            if self._added(spark, added, path):
                return

    def _added(self, spark: SparkSession, added: dict[int, int], path: str) -> bool:
        """Add the new versions and drop older ones; false if another writer came first."""
        parts = " ".join(f"PARTITION (bucket={b}, version={v}) LOCATION '{path}/bucket={b}'" for b, v in added.items())
        try:
            spark.sql(f"ALTER TABLE {self.name} ADD {parts}")
        except AnalysisException as error:
            if error.getCondition() != "PARTITIONS_ALREADY_EXIST":
                raise
            return False
        versions = self._versions(spark)
        # A version may have been free only because newer ones had replaced it.
        late = any(versions[b][-1] != v for b, v in added.items())
        out = list(added.items()) if late else [(b, v) for b in added for v in versions[b][:-1]]
        if out:
            parts = ", ".join(f"PARTITION (bucket={b}, version={v})" for b, v in out)
            spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {parts}")
        return not late


def buckets_of(rows: DataFrame) -> list[int]:
    """The distinct bucket numbers in ``rows``; there are at most as many as buckets."""
    return sorted(r["bucket"] for r in rows.select("bucket").distinct().collect())
