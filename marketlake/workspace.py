"""Materialize intermediate tables in the cluster's shared directory.

A materialized table survives executor loss, truncates the lineage of an iterative job, and gives
the optimizer accurate size statistics, so it is broadcast only when it is actually small.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from marketlake.session import is_local_mode
from marketlake.sources import storage

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketlake-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return storage.join_path(
        get_shared_dir(spark), f"marketlake-{purpose}-{uuid.uuid4().hex}"
    )


class Snapshot:
    """A DataFrame materialized to its own directory, which is deleted when the application exits.

    Attributes:
        path: Directory containing the snapshot's Parquet files.
        rows: DataFrame that reads the materialized data.
        metrics: Values of the aggregates passed as keyword arguments, observed during the write.
    """

    def __init__(self, rows: DataFrame, **metrics: Column):
        spark = rows.sparkSession
        self.path = make_unique_path(spark, "snapshot")
        observation = Observation()
        if metrics:
            rows = rows.observe(
                observation, *(metric.alias(name) for name, metric in metrics.items())
            )
        rows.write.parquet(self.path)
        self._file_system, self._folder = storage.resolve(spark, self.path)
        self._file_system.deleteOnExit(self._folder)
        self.rows = spark.read.schema(rows.schema).parquet(self.path)
        self.metrics = observation.get if metrics else {}

    def discard(self) -> None:
        """Delete the snapshot directory early. Call only when `rows` will not be read again."""
        self._file_system.delete(self._folder, True)
        self._file_system.cancelDeleteOnExit(self._folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to a snapshot so it can be reused without recomputation."""
    return Snapshot(rows).rows
