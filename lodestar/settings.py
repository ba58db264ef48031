"""Session settings for running the jobs on a large cluster.

These are ordinary Spark configuration keys; pass them to ``spark-submit
--conf`` or to ``SparkSession.builder.config``.  They are sized from the
amount of input a run reads, so shuffles produce partitions that fit in
executor memory.
"""

from __future__ import annotations

# Bytes a shuffle partition should hold after adaptive coalescing.
ADVISORY_PARTITION_BYTES = 256 * 1024 * 1024


def scale_settings(input_bytes: int, executors: int, cores_per_executor: int = 4,
                   broadcast_bytes: int = 64 * 1024 * 1024) -> dict[str, str]:
    """Settings for a run reading about ``input_bytes`` on ``executors`` executors.

    * Adaptive execution coalesces small shuffle partitions, splits skewed
      ones in joins and rebalances writes; the initial partition count leaves
      room for it to coalesce down.
    * The broadcast threshold bounds the ranking's triple table and the
      indicator pivot, the only joined sides meant to be broadcast; anything
      measured above it is shuffled instead.
    * File splits of 256 MB keep scan tasks few but bounded in memory.
    """
    cores = max(1, executors * cores_per_executor)
    partitions = max(cores * 2, -(-input_bytes // ADVISORY_PARTITION_BYTES))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(ADVISORY_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(ADVISORY_PARTITION_BYTES),
        "spark.sql.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.parquet.compression.codec": "zstd",
        "spark.sql.session.timeZone": "UTC",
    }
