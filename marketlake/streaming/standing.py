"""Large lookup tables for stream-static joins."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.joins import lookup
from marketlake.sources import storage
from marketlake.workspace import make_unique_path

# Batches with up to this many distinct keys push them down as a scan filter for data skipping.
MAX_PUSHED_KEYS = 1_000


class BucketedStaticTable:
    """A static table written once at stream startup, bucketed and sorted by `key`.

    Micro-batches never shuffle the full table. It is first filtered by the batch's join keys, so
    only matching rows take part in the join.
    """

    def __init__(self, rows: DataFrame, key: str):
        spark = rows.sparkSession
        table_name = f"marketlake_standing_{uuid.uuid4().hex}"
        path = make_unique_path(spark, "standing")
        num_buckets = int(
            spark.conf.get(
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
            )
            or spark.conf.get("spark.sql.shuffle.partitions")
        )
        writer = (
            rows.repartition(num_buckets, key)
            .write.bucketBy(num_buckets, key)
            .sortBy(key)
        )
        writer.saveAsTable(
            table_name, "parquet", path=storage.qualify_path(spark, path)
        )
        file_system, hadoop_path = storage.resolve(spark, path)
        file_system.deleteOnExit(hadoop_path)
        # Bucketing requires a catalog table. The DataFrame retains the bucket spec after the drop.
        self._rows = spark.table(table_name)
        self._key = key
        spark.sql(f"DROP TABLE {table_name}")

    def joined_to(
        self, batch_df: DataFrame, keys_from: DataFrame | None = None
    ) -> DataFrame:
        """Inner join this table with a batch whose join key may be skewed.

        The batch's keys are read several times. If `batch_df` is itself a join result, pass a
        materialized DataFrame as `keys_from` to avoid recomputing it.
        """
        keys_df = (
            (batch_df if keys_from is None else keys_from).select(self._key).distinct()
        )
        key_values = [key for (key,) in keys_df.take(MAX_PUSHED_KEYS + 1)]
        if len(key_values) <= MAX_PUSHED_KEYS:
            matched_df = self._rows.filter(F.col(self._key).isin(key_values))
        else:
            matched_df = self._rows.join(keys_df, self._key, "left_semi")
        return lookup(batch_df, matched_df, self._key)
