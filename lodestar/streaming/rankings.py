"""Keep the category ranking of every place's latest version current on a stream.

Each micro-batch re-ranks only the categories it touched: the new categories of
the places it changed and the categories those places left, which may now be empty.
The place store is split into hash buckets of the place and the ranking table into
hash buckets of the category, and only the buckets concerned are read and replaced.  Ranks are recomputed with the skew-safe
``rank_places``, so a hot category costs an aggregation of its rows, not a
sort of them in one task.  Replaying a batch gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lodestar import storage
from lodestar.functions.lists import python_list_literal, strip_list_text
from lodestar.functions.values import nan_to_null
from lodestar.operators.ranking import rank_places
from lodestar.plans.merge import DEFAULT_BUCKETS, PlaceStore
from lodestar.sinks.buckets import BucketTable, buckets_of

RANKING_STORE_COLUMNS = ["placeId", "title", "totalScore", "reviewsCount", "categories", "runId", "scrapedAt"]

RANKING_COLUMNS = ["placeId", "title", "rating", "user_ratings_total", "category", "rating_rank"]


def ranking_rows(latest: DataFrame) -> DataFrame:
    """Latest versions as ranking input: measures filled with 0, category from the list text."""
    return latest.select(
        "placeId", "title",
        F.coalesce(nan_to_null(F.col("totalScore")), F.lit(0.0)).alias("rating"),
        F.coalesce(F.col("reviewsCount"), F.lit(0).cast("bigint")).alias("user_ratings_total"),
        strip_list_text(python_list_literal(F.col("categories"))).alias("category"),
    )


class RankingTable:
    """A catalog table of category ranks over the latest version of every place."""

    def __init__(self, store: PlaceStore, table: str, buckets: int = DEFAULT_BUCKETS):
        self.store = store
        self.table = BucketTable(table, RANKING_COLUMNS, "category", buckets)

    def update(self, batch: DataFrame) -> None:
        # The store is updated last: until then it shows where the batch's places were,
        # so a replay after a stop finds the categories that they left.
        spark = batch.sparkSession
        rows = batch.select(*self.store.table.columns)
        moved = rows.select("placeId").distinct()
        held = self.store.table.read(spark, self.store.touched(rows)).join(moved, "placeId", "left_semi")
        fresh = storage.stored(ranking_rows(self.store.merge(held.unionByName(rows))), "moved-places")
        places = fresh.unionByName(ranking_rows(held)).withColumn("rating_rank", F.lit(0).cast("bigint"))
        touched = buckets_of(self.table.with_bucket(places))
        self.table.update(spark, touched, lambda kept: rank_places(
            kept.join(moved, "placeId", "left_anti").drop("rating_rank").unionByName(fresh)))
        self.store.upsert(batch)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark)


def start_place_rankings(items: DataFrame, rankings: RankingTable, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Update ``rankings`` with every micro-batch of crawl items."""
    storage.shared_dir(items.sparkSession)
    writer = (items.writeStream.foreachBatch(lambda df, _epoch: rankings.update(df))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
