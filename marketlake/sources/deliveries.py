"""Read incoming CSV files, which are mostly small and each have their own header.

These functions take DataFrames with `file_name`, `table_name` and `content` columns, as in the
`source_files` table. `read_deliveries` builds one from a directory tree.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField, StructType

from marketlake.functions.csv_text import data_records, fields_of, header_record
from marketlake.functions.object_keys import folder_at
from marketlake.functions.text import clean_name_of
from marketlake.operators.joins import union_by_name
from marketlake.session import get_bytes_per_task
from marketlake.sources.json_lines import write_json
from marketlake.sources.large_csv import split_on_record_boundaries, with_headers
from marketlake.sources.listing import FileSet

log = logging.getLogger(__name__)


def read_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Read all CSV files, regardless of name, under `root`, which has one directory per table.

    A file that is too large for one task is split into several rows with the same `path` and
    `size_bytes`. Each contains the header and a subset of the records.
    """
    small_files, split_dfs = _read_by_file_size(spark, FileSet(spark, root, ".csv"))
    return with_file_and_table_names(
        union_by_name([small_files, *map(with_headers, split_dfs)]).drop("piece")
    )


def read_splits(spark: SparkSession, files: FileSet) -> DataFrame:
    """Read raw CSV text as split by `split_on_record_boundaries`. A small file is a single split."""
    small_files, split_dfs = _read_by_file_size(spark, files)
    return union_by_name([small_files, *split_dfs])


def _read_by_file_size(
    spark: SparkSession, files: FileSet
) -> tuple[DataFrame, list[DataFrame]]:
    max_bytes = get_bytes_per_task(spark)
    scans = files.scans("text", lineSep="\n") if files.largest > max_bytes else []
    is_large = F.col("_metadata.file_size") > max_bytes
    split_dfs = [
        split_on_record_boundaries(lines.filter(is_large), path)
        for lines, path in scans
    ]
    return files.read(max_bytes).withColumn("piece", F.lit(1).cast("bigint")), split_dfs


def with_file_and_table_names(files: DataFrame) -> DataFrame:
    return files.withColumns(
        {
            "file_name": F.substring_index("path", "/", -1),
            "table_name": folder_at("path", 0),
        }
    )


def filter_csv_files(files: DataFrame) -> DataFrame:
    return files.filter(F.col("file_name").endswith(".csv"))


def with_header(files: DataFrame) -> DataFrame:
    """Return the CSV files with header `raw_names`, normalized `names` and a `collides` flag.

    All three are null for a file without records.
    """
    return (
        filter_csv_files(files)
        .withColumn("raw_names", fields_of(header_record("content")))
        .withColumn("names", F.transform("raw_names", clean_name_of))
        .withColumn(
            "collides", F.array_size(F.array_distinct("names")) < F.array_size("names")
        )
    )


def get_rejected_files(files: DataFrame) -> DataFrame:
    """Return the files rejected for having duplicate column names after normalization."""
    return (
        with_header(files)
        .filter("collides")
        .select("file_name", "raw_names")
        .distinct()
    )


def scan_records(files: DataFrame, schema: StructType) -> DataFrame:
    """Parse all records into `schema`, matching columns to each file's header by normalized name.

    Missing columns, empty fields and failed casts become null. `ragged` flags records whose field
    count differs from their header's. Files reported by `get_rejected_files` are skipped.
    """
    records = (
        with_header(files)
        .filter(~F.col("collides"))
        .select(
            "file_name", "names", F.explode(data_records("content")).alias("record")
        )
        .withColumn("fields", fields_of("record"))
    )
    return records.select(
        "file_name",
        *(_cast_field(field).alias(field.name) for field in schema),
        (F.size("fields") != F.size("names")).alias("ragged"),
    )


def get_field_by_name(name: str) -> Column:
    """Return the value in `fields` at `name`'s position in `names`, or null if empty or missing."""
    return F.nullif(F.get("fields", F.array_position("names", name) - 1), F.lit(""))


def _cast_field(field: StructField) -> Column:
    raw_value = get_field_by_name(field.name)
    if isinstance(field.dataType, IntegralType):
        raw_value = F.when(raw_value.rlike(r"\A[+-]?[0-9]+\z"), raw_value)
    return raw_value.try_cast(field.dataType)


def scan_folder(
    spark: SparkSession, path: str, schema: StructType, rejects_path: str
) -> DataFrame:
    """Run `scan_records` on the CSV files under `path`, reporting rejected files at `rejects_path`."""
    files = read_deliveries(spark, path)
    rejected_count = write_json(get_rejected_files(files), rejects_path).count()
    if rejected_count:
        log.warning(
            "Rejected %d files with colliding columns: see %s",
            rejected_count,
            rejects_path,
        )
    return scan_records(files, schema)
