"""A Spark session configured for the academy jobs on a cluster.

Everything here is standard Spark configuration.  Adaptive execution
re-plans joins once it has measured their inputs: it broadcasts a side below
the (checked) broadcast threshold, splits skewed shuffle partitions, and
coalesces small ones toward the advisory size.  Input splits and shuffle
partitions aim at about 128 MB each, which fits executor memory without
spilling.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

TARGET_PARTITION_BYTES = 128 * 1024 * 1024

ACADEMY_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
    # Coalesce small shuffle outputs to the advisory size rather than keeping
    # the default parallelism, so small writes do not leave many tiny files.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    # Checkpoint files go once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming deduplication keeps every key seen; RocksDB holds that state
    # off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def shuffle_partitions(input_bytes: int, minimum: int = 200) -> int:
    """Shuffle partitions for a job reading ``input_bytes``: about 128 MB
    each before adaptive coalescing."""
    return max(minimum, -(-input_bytes // TARGET_PARTITION_BYTES))


def academy_session(app_name: str = "lectern", input_bytes: int | None = None) -> SparkSession:
    """Get or create a session with :data:`ACADEMY_CONF`; settings the cluster
    already made (such as ``spark.checkpoint.dir``) are kept."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in ACADEMY_CONF.items():
        builder = builder.config(key, value)
    if input_bytes is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions(input_bytes)))
    return builder.getOrCreate()
