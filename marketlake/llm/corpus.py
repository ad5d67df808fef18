"""Shared operator helpers for reading corpus tables and processing Arrow batches in Python."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.shipping import ship_library
from marketlake.sources import storage

Batches = Iterator[pa.RecordBatch]


def read_corpus_table(spark: SparkSession, corpus_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(storage.join_path(corpus_dir, f"{table}.parquet"))


def tokenizer_file(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / filename


def empty_if_null(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def select_texts(documents_df: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid column name collisions. Null text becomes empty."""
    return documents_df.select(
        F.col("doc_id").cast("bigint"), empty_if_null("text").alias("text")
    )


def row_as_struct() -> Column:
    """Pack all columns into a `row` struct so they cannot collide with intermediate columns."""
    return F.struct("*").alias("row")


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this library to the executors, then apply `func` with `mapInArrow`."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)
