"""Streaming sources for incoming files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators.cleaning import cast_to_declared_types
from marketlake.sources.csv_tables import READ_OPTIONS, build_string_schema
from marketlake.specs import TableSpec


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    spec: TableSpec,
    *,
    file_format: str = "csv",
    max_files_per_trigger: int = 1_000,
) -> DataFrame:
    """Stream raw rows from the CSV or Parquet files under `input_dir`, recursively.

    `max_files_per_trigger` splits a backlog into micro-batches. It also limits how many rows a hot
    key can send to the task that holds its state. A CSV value that cannot be cast to its declared
    type fails the stream.
    """
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=max_files_per_trigger
    )
    if file_format != "csv":
        return reader.load(input_dir, file_format, spec.schema)
    raw_df = reader.options(**READ_OPTIONS).csv(
        input_dir, build_string_schema(spec.columns)
    )
    return cast_to_declared_types(raw_df, spec.columns)
