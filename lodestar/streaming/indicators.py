"""Streaming landing of API page responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lodestar.operators.envelope import unnest_page_envelope

LANDED_SCHEMA = "indicator_code string, page int, position int, record string"


def start_page_landing(pages: DataFrame, path: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Append every record of every arriving page to a JSON Lines folder.

    Each line holds the record's JSON text with its indicator, page and
    position.  Bodies without records give no lines and never stop the stream.
    """
    writer = (unnest_page_envelope(pages).writeStream.format("json")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(path)


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LANDED_SCHEMA).json(path)
