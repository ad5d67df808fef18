"""Compact the small files that repeated loads leave in a trusted table."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.object_keys import is_data_file
from marketlake.operators.joins import join_null_safe
from marketlake.sources import catalog, storage
from marketlake.sources.listing import list_files
from marketlake.sources.parquet import STREAM_LOG
from marketlake.sources.stored_table import (
    FILE_NUMBER,
    NULL_PARTITION_VALUE,
    StoredTable,
    IncompleteTableError,
    is_in_months,
)
from marketlake.sources.summaries import create_summary_df

TARGET_FILE_BYTES = 128 * 2**20


def compact_table(
    spark: SparkSession, path: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact each month partition to at most `ceil(size / target_bytes)` files, preserving rows.

    Pending changes are merged first, and partitions already within the limit are skipped. An
    unpartitioned table is treated as a single null-month partition. Safe to rerun if interrupted.
    Returns `files_before`, `bytes_before` and `files_after` for each `month`.
    """
    if storage.exists(spark, storage.join_path(path, STREAM_LOG)):
        raise IncompleteTableError(
            f"{path} belongs to a stream, whose log names each of its files"
        )
    table = StoredTable.at(spark, path)
    table.fold()
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"There is no table at {path}")
    stats_before = _get_file_stats_by_month(spark, path).collect()
    max_files = {
        month: -(-size_bytes // target_bytes) for month, _, size_bytes in stats_before
    }
    files_per_month = {
        month: max_files[month]
        for month, num_files, _ in stats_before
        if num_files > max_files[month]
    }
    if files_per_month:
        _rewrite_partitions(table, files_per_month)
    catalog.refresh_registered_tables(spark, path)
    stats_after = _get_file_stats_by_month(spark, path).select(
        "month", F.col("files").alias("files_after")
    )
    schema = "month STRING, files_before BIGINT, bytes_before BIGINT"
    return join_null_safe(
        create_summary_df(spark, stats_before, schema), stats_after, ["month"]
    )


def _get_file_stats_by_month(spark: SparkSession, path: str) -> DataFrame:
    partition_value = F.regexp_extract("path", "^[^/=]*=([^/]*)/", 1)
    month = F.when(
        ~partition_value.isin("", NULL_PARTITION_VALUE), partition_value
    ).alias("month")
    files = list_files(spark, path).filter(is_data_file("path", "size_bytes"))
    return files.groupBy(month).agg(F.count("*").alias("files"), F.sum("size_bytes"))


def _rewrite_partitions(
    table: StoredTable, files_per_month: dict[str | None, int]
) -> None:
    """Rewrite each given partition, distributing rows evenly across its target number of files."""
    df = table.spark.read.parquet(table.path, mergeSchema=True)
    month = F.lit(None).cast("string")
    if table.month_column:
        month = F.col(table.month_column).cast("string")
        df = df.withColumn(table.month_column, month).filter(
            is_in_months(month, files_per_month)
        )
    file_ranges = zip(
        files_per_month,
        files_per_month.values(),
        accumulate(files_per_month.values(), initial=0),
    )
    file_ranges = create_summary_df(
        table.spark, file_ranges, "_month STRING, _files INT, _first INT"
    )
    file_number = F.col("_first") + F.pmod(
        F.xxhash64(F.monotonically_increasing_id()), "_files"
    )
    # Safe to broadcast: the lookup has only one row per calendar month.
    assigned_df = join_null_safe(
        df.withColumn("_month", month), F.broadcast(file_ranges), ["_month"]
    )
    assigned_df = assigned_df.withColumn(FILE_NUMBER, file_number.cast("int")).drop(
        *file_ranges.columns
    )
    table.replace(
        assigned_df,
        list(files_per_month),
        files=sum(files_per_month.values()),
        expected_rows=df.count(),
    )
