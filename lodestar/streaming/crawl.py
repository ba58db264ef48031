"""Streaming crawl stages: raw-zone landing, latest place versions, per-run counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lodestar.operators.normalize import fallback_geometry, newest_first, renamed_reviews
from lodestar.operators.reviews import review_versions
from lodestar.plans.merge import MergedTable, PlaceStore

# Timestamps keep their microseconds in JSON output.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

RAW_ZONE_COLUMNS = ["place_id", "name", "rating", "user_ratings_total", "latitude", "longitude",
                    "address", "types", "reviews", "scraped_at"]

RAW_ZONE_SCHEMA = (
    "place_id string, name string, rating double, user_ratings_total bigint, latitude double, "
    "longitude double, address string, types array<string>, "
    "reviews array<struct<author_name:string,rating:bigint,text:string,time:string>>, "
    "scraped_at timestamp"
)

LATEST_COLUMNS = ["placeId", "title", "totalScore", "reviewsCount", "categories", "runId", "scrapedAt"]

RUN_COUNT_COLUMNS = ["runId", "rows", "missing_rating", "missing_count", "with_latitude"]


def raw_zone_rows(items: DataFrame, max_reviews: int = 5) -> DataFrame:
    """Items normalised for the raw zone, each with its newest reviews (stateless)."""
    geom = fallback_geometry(F.col("placeLocation"), F.col("location"))
    return items.select(
        F.col("placeId").alias("place_id"),
        F.col("title").alias("name"),
        F.col("totalScore").alias("rating"),
        F.col("reviewsCount").alias("user_ratings_total"),
        geom["lat"].alias("latitude"),
        geom["lng"].alias("longitude"),
        F.col("address"),
        F.col("categories").alias("types"),
        newest_first(renamed_reviews(F.col("reviews")), max_reviews).alias("reviews"),
        F.col("scrapedAt").alias("scraped_at"),
    )


def start_raw_zone(items: DataFrame, raw_path: str, checkpoint: str, max_reviews: int = 5,
                   available_now: bool = True) -> StreamingQuery:
    """Append normalised items to the raw zone as JSON Lines (exactly once per row)."""
    writer = (raw_zone_rows(items, max_reviews).writeStream.format("json")
              .option("ignoreNullFields", "false").option("timestampFormat", TIMESTAMP_FORMAT)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(raw_path)


def read_raw_zone(spark: SparkSession, raw_path: str) -> DataFrame:
    """The raw zone as committed by the streaming sink."""
    return (spark.read.schema(RAW_ZONE_SCHEMA).option("timestampFormat", TIMESTAMP_FORMAT)
            .json(raw_path))


def start_latest_places(items: DataFrame, store: PlaceStore | MergedTable, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Upsert each micro-batch into ``store`` so every place keeps its latest version.

    A micro-batch replayed after a failure merges to the same store.
    """
    from lodestar import storage
    storage.shared_dir(items.sparkSession)
    writer = (items.writeStream.foreachBatch(lambda df, _epoch: store.upsert(df))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_review_freshness(items: DataFrame, versions: MergedTable, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Merge each micro-batch into ``versions``, the last two versions of every place."""
    return start_latest_places(review_versions(items), versions, checkpoint, available_now)


def run_counts(items: DataFrame, run: str = "runId") -> DataFrame:
    """Running per-run counts as a streaming aggregation with no watermark.

    No row is ever dropped as late: a row counts toward its run whenever it
    arrives.  State holds one row per run.
    """
    geom = fallback_geometry(F.col("placeLocation"), F.col("location"))
    return items.groupBy(run).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("totalScore").isNull() | F.isnan("totalScore")).alias("missing_rating"),
        F.count_if(F.col("reviewsCount").isNull()).alias("missing_count"),
        F.count(geom["lat"]).alias("with_latitude"),
    )


class RunCountTable:
    """A catalog table of per-run counts, one row per run.

    Every update brings the counts of all runs, so a stop while the table is being
    replaced is mended by the next update.
    """

    def __init__(self, table: str):
        self.table = table

    def replace(self, counts: DataFrame) -> None:
        counts.select(*RUN_COUNT_COLUMNS).write.mode("overwrite").format("parquet").saveAsTable(self.table)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.table).select(*RUN_COUNT_COLUMNS)


def start_run_quality(items: DataFrame, table: RunCountTable, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Keep ``table`` holding each run's running counts as the stream advances."""
    from lodestar import storage
    storage.shared_dir(items.sparkSession)
    writer = (run_counts(items).writeStream.outputMode("complete")
              .foreachBatch(lambda df, _epoch: table.replace(df))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
