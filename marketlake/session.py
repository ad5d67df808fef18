"""SparkSession creation and tuned configuration defaults."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Defaults. Cluster and `spark-submit` settings take precedence.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join, avoiding both sorts, when every partition of one side is this small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Unlike the default INT96, this encoding has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The streaming jobs never drop late rows, so store their unbounded state off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# These can only be set before the session starts.
STARTUP_SETTINGS = {
    # A pipeline run compiles more stages than fit in the default cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of each expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

INPUT_BYTES_PER_SHUFFLE_PARTITION = 128 * 2**20


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, use the one set by `spark-submit`."""
    builder = SparkSession.builder.appName("marketlake")
    builder = builder.config(map={**STARTUP_SETTINGS, **(overrides or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    submitted_conf = spark.sparkContext.getConf()
    for key, value in SETTINGS.items():
        if not submitted_conf.contains(key) and key not in (overrides or {}):
            spark.conf.set(key, value)
    return spark


def get_shuffle_settings(spark: SparkSession, input_bytes: int) -> dict[str, int]:
    """Return any `settings` overrides needed to keep shuffle partitions small for this input size.

    Adaptive query execution coalesces small partitions but cannot split aggregation partitions.
    """
    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    num_partitions = input_bytes // INPUT_BYTES_PER_SHUFFLE_PARTITION
    if spark.conf.get(key, None) or num_partitions <= int(
        spark.conf.get("spark.sql.shuffle.partitions")
    ):
        return {}
    return {key: num_partitions}


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM, sharing its disk and memory."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_bytes_per_task(spark: SparkSession) -> int:
    """Return the maximum input partition size in bytes."""
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)


@contextmanager
def settings(
    spark: SparkSession, values: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Override session settings within a `with` block and restore them on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
