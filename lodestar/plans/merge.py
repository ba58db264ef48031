"""Upsert crawl runs into a place store holding each place's latest version.

An upsert reads only the buckets that the incoming places fall in, reduces them and the
incoming rows to the latest version per place, and replaces just these buckets.  The merge keeps
the greatest (scrapedAt, runId, ...) per place, so batches may come in any order,
late rows never replace newer versions, and a replayed batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lodestar.operators.merge import latest_versions
from lodestar.sinks.buckets import BucketTable, buckets_of

PLACE_STORE_COLUMNS = ["placeId", "title", "totalScore", "reviewsCount", "address",
                       "categories", "searchString", "runId", "scrapedAt"]

# Choose more for a store of many terabytes: a bucket is rewritten as a whole.
DEFAULT_BUCKETS = 64


class MergedTable:
    """A stored table whose rows are merged with every batch by ``merge``.

    ``merge`` works on each ``key`` by itself and gives the same rows when its own
    result or rows it has seen are merged again.  ``buckets`` counts when the table is
    made; later upserts use the stored number.
    """

    def __init__(self, table: str, columns: list[str], merge: Callable[[DataFrame], DataFrame],
                 key: str = "placeId", buckets: int = DEFAULT_BUCKETS):
        self.merge = merge
        self.table = BucketTable(table, columns, key, buckets)

    def touched(self, batch: DataFrame) -> list[int]:
        """The buckets that the batch's rows fall in."""
        return buckets_of(self.table.with_bucket(batch))

    def upsert(self, batch: DataFrame) -> None:
        rows = batch.select(*self.table.columns)
        self.table.update(batch.sparkSession, self.touched(rows), lambda held: self.merge(held.unionByName(rows)))

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark)


class PlaceStore(MergedTable):
    """A merged table that keeps the latest version of every ``key``."""

    def __init__(self, table: str, columns: list[str] = PLACE_STORE_COLUMNS, key: str = "placeId",
                 buckets: int = DEFAULT_BUCKETS):
        super().__init__(table, columns, lambda rows: latest_versions(rows, columns, key), key, buckets)


def upsert_place_store(spark: SparkSession, batch: DataFrame, table: str,
                       columns: list[str] = PLACE_STORE_COLUMNS, key: str = "placeId",
                       buckets: int = DEFAULT_BUCKETS) -> None:
    """Merge ``batch`` into catalog table ``table`` keyed by ``key``."""
    PlaceStore(table, columns, key, buckets).upsert(batch)
