"""Assign records to shards through a fixed set of virtual slots.

Every record is hashed to one of a few thousand virtual slots, for good.  The
bytes of each slot are added up, and a small table says which shard holds
which slot.  Balancing or growing the shards edits that table and moves whole
slots; records are never hashed anew.  Each edit is stored as a new version,
so a reader can keep using the version it started with.

Records with a null key share one slot; a record without text has one byte.
An empty table gives an empty assignment and a map that still covers all slots.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar import storage
from lodestar.llm.staging import stored, text_of
from lodestar.sources.tables import read_table

VIRTUAL_SLOTS = 8192


def with_virtual_slot(df: DataFrame, key: str, slots: int = VIRTUAL_SLOTS) -> DataFrame:
    """Add ``virtual_slot``, which depends on the key alone."""
    return df.withColumn("virtual_slot", F.pmod(F.xxhash64(F.col(key)), F.lit(slots)).cast("int"))


def slot_bytes(records: DataFrame) -> dict[int, int]:
    """Bytes per virtual slot; at most one entry for each slot."""
    return {r["virtual_slot"]: r["bytes"]
            for r in records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes")).collect()}


def balanced_map(weights: dict[int, int], shards: int, slots: int = VIRTUAL_SLOTS) -> dict[int, int]:
    """A first slot-to-shard map: heaviest slots first, each to the lightest shard."""
    heap = [(0, 0, s) for s in range(shards)]
    placed = {}
    for slot in sorted(range(slots), key=lambda s: (-weights.get(s, 0), s)):
        load, count, shard = heapq.heappop(heap)
        placed[slot] = shard
        heapq.heappush(heap, (load + weights.get(slot, 0), count + 1, shard))
    return placed


def rebalanced_map(current: dict[int, int], weights: dict[int, int], shards: int) -> dict[int, int]:
    """Edit a map for ``shards`` shards: slots leave only shards above the new mean.

    New shards are filled from the overfull ones, so growing by one shard moves
    slots into that shard alone.  A slot moves only if its new shard stays
    lighter than the one it leaves.
    """
    placed = {slot: shard for slot, shard in current.items() if shard < shards}
    homeless = [slot for slot in current if slot not in placed]
    load = dict.fromkeys(range(shards), 0)
    for slot, shard in placed.items():
        load[shard] += weights.get(slot, 0)
    for slot in sorted(homeless, key=lambda s: (-weights.get(s, 0), s)):
        shard = min(load, key=lambda s: (load[s], s))
        placed[slot] = shard
        load[shard] += weights.get(slot, 0)
    mean = sum(load.values()) / shards
    for slot in sorted(placed, key=lambda s: (-weights.get(s, 0), s)):
        source, size = placed[slot], weights.get(slot, 0)
        target = min(load, key=lambda s: (load[s], s))
        if size and load[source] - size >= mean and load[target] + size <= mean:
            placed[slot] = target
            load[source] -= size
            load[target] += size
    return placed


def save_map(spark: SparkSession, path: str, version: int, placed: dict[int, int]) -> None:
    """Store one version of the map; an existing version is never overwritten."""
    rows = [(slot, shard) for slot, shard in sorted(placed.items())]
    spark.createDataFrame(rows, "virtual_slot int, shard int").coalesce(1).write.parquet(f"{path}/version={version}")


def load_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{path}/version={version}")


def assign(records: DataFrame, slot_map: DataFrame, order: str) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's place in its shard, from 0 without gaps.

    Records are numbered within their virtual slot, and each virtual slot starts
    where the previous one of its shard ends, so no task sorts a whole shard.
    The joined table has one row for each virtual slot.
    """
    counts = records.groupBy("virtual_slot").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_map.join(counts, "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    inside = Window.partitionBy("virtual_slot").orderBy(order)
    return (records.withColumn("place", F.row_number().over(inside) - 1)
            .join(F.broadcast(starts), "virtual_slot")
            .withColumn("slot", (F.col("first") + F.col("place")).cast("long")).drop("first", "place"))


def shard_documents(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Spread all documents over ``shards`` shards of nearly equal bytes."""
    text = text_of()
    sized = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    records = stored(with_virtual_slot(sized, "doc_id"), "shard-records")
    versions = storage.new_run_dir(spark, "shard-map")
    save_map(spark, versions, 1, balanced_map(slot_bytes(records), shards))
    return assign(records, load_map(spark, versions, 1), "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
