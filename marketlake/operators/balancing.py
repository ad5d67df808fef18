"""Partition balancing and skew mitigation for cases that Spark does not handle automatically."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work.

    Each Parquet row group is read by one task, so a small table leaves most cores idle. A scan with
    more partitions than cores is returned unchanged, which bounds the size of this shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() <= parallelism else df
    )


def collapse_duplicates(stream: DataFrame, count_column: str) -> DataFrame:
    """Deduplicate rows within each Arrow batch, storing their counts in `count_column`.

    Unlike their batch equivalents, streaming joins and deduplication do not pre-aggregate before
    the shuffle, so all copies of a row would go to the single task that holds its state.
    """

    def aggregate_batches(batches):
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            counts = groups.aggregate([([], "count_all")])
            yield from counts.rename_columns(
                [*batch.schema.names, count_column]
            ).to_batches()

    return stream.mapInArrow(
        aggregate_batches,
        StructType([*stream.schema, StructField(count_column, LongType())]),
    )


def expand_duplicates(df: DataFrame, *count_columns: str) -> DataFrame:
    """Repartition across all cores, then repeat each row by the product of its `count_columns`."""
    df = df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    for column in count_columns:
        df = df.withColumn(column, F.explode(F.sequence(F.lit(1), column)))
    return df.drop(*count_columns)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the micro-batch where it first appears."""
    return collapse_duplicates(stream, "_copies").drop("_copies").dropDuplicates()
