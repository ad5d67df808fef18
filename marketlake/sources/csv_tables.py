"""Read and write tables as RFC 4180 CSV with lossless round trips.

Null is an empty field and an empty string is `""`. Surrounding whitespace, quotes, backslashes,
leading zeros and line breaks are preserved. File size affects read parallelism but not the result.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StructField, StructType

from marketlake.functions.csv_text import data_records, fields_of, header_record
from marketlake.functions.text import quoted
from marketlake.functions.values import is_cast_failure
from marketlake.operators.cleaning import cast_to_declared_types, normalize_column_names
from marketlake.session import get_bytes_per_task, settings
from marketlake.sources import storage
from marketlake.sources.large_csv import (
    needs_splitting,
    split_on_record_boundaries,
    with_headers,
)
from marketlake.specs import BIGINT, DOUBLE, INT, TEXT, TIMESTAMP, TableSpec

# Keep output files small: a file that may contain quoted line breaks is read fastest by one task.
RECORDS_PER_FILE = 1_000_000

# Long records can still produce large files. Those over this many partitions are read in parallel.
LARGE_FILE_PARTITIONS = 2

# Marks a directory written by `write_csv`, whose records are well-formed and LF-terminated.
_LF_FORMAT_MARKER = "_LF_RECORDS"

WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "maxRecordsPerFile": str(RECORDS_PER_FILE),
}
READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    # Fail if a file's header differs from the schema, rather than misalign its columns.
    "enforceSchema": "false",
    # By default `""` also reads as null. An unused sentinel limits nulls to unquoted empty fields.
    "nullValue": "\uffff\x00null",
}

# Candidate types for schema inference, narrowest first, with the pattern their values must match.
_TYPE_INFERENCE_PATTERNS = {
    INT: r"\A[+-]?[0-9]+\z",
    BIGINT: r"\A[+-]?[0-9]+\z",
    DOUBLE: r"\A([0-9eE.+-]+|NaN|-?Infinity)\z",
    BooleanType(): r"(?i)\A(true|false)\z",
    DateType(): r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    TIMESTAMP: r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite `path` with `rows` as CSV files, each with a header."""
    rows.write.options(**WRITE_OPTIONS).csv(path, mode="overwrite")
    storage.write_state_file(
        rows.sparkSession, storage.join_path(path, _LF_FORMAT_MARKER), {}
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a CSV file or directory. A value that does not conform to `schema` fails the job.

    Without a `schema`, types are inferred. This takes a second pass and parses postal code
    prefixes as numbers, dropping their leading zeros.
    """
    if schema is not None:
        column_types = {field.name: field.dataType for field in schema}
        return cast_to_declared_types(
            _read_text(spark, path, schema.names), column_types
        )
    raw_df = _read_text(
        spark, path, spark.read.options(**READ_OPTIONS).csv(path).columns
    )
    return cast_to_declared_types(raw_df, _infer_column_types(raw_df))


def read_csv_as_strings(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read all columns as strings, taking names from the header, or from `spec` if there is none."""
    header = _header(spark, path) or list(spec.columns)
    normalize_column_names(header)
    return _read_text(spark, path, header)


def scan_large_file(spark: SparkSession, path: str, task_bytes: int) -> DataFrame:
    """Read a single CSV file as string columns, with one task per `task_bytes` of input."""
    with settings(spark, {"spark.sql.files.maxPartitionBytes": task_bytes}):
        return _read_in_splits(
            spark.read.text(path, lineSep="\n"), _header(spark, path)
        )


def _header(spark: SparkSession, path: str) -> list[str]:
    first_line = spark.read.text(path).filter(F.col("value") != "").head()
    return next(csv.reader([first_line.value])) if first_line else []


def build_string_schema(header: Iterable[str]) -> StructType:
    return StructType([StructField(name, TEXT) for name in header])


def _read_text(spark: SparkSession, path: str, header: Sequence[str]) -> DataFrame:
    """Read CSV data as string columns, preserving quoted line breaks.

    Spark's multiline reader preserves them only with an explicit line separator, which is known
    only for `write_csv` output. All other files are read line by line, regardless of size.
    """
    reader = spark.read.options(**READ_OPTIONS).schema(build_string_schema(header))
    if storage.exists(
        spark, storage.join_path(path, _LF_FORMAT_MARKER)
    ) and not _has_large_file(spark, path):
        return reader.csv(path, lineSep="\n")
    lines = spark.read.text(path, lineSep="\n")
    if needs_splitting(lines):
        return _read_in_splits(lines, header)
    return reader.csv(path, multiLine=False)


def _has_large_file(spark: SparkSession, path: str) -> bool:
    max_bytes = LARGE_FILE_PARTITIONS * get_bytes_per_task(spark)
    if storage.get_data_size_bytes(spark, path) <= max_bytes:
        return False
    return (
        not spark.read.text(path)
        .filter(F.col("_metadata.file_size") > max_bytes)
        .isEmpty()
    )


def _read_in_splits(lines: DataFrame, header: Sequence[str]) -> DataFrame:
    """Split the files on record boundaries and parse each record with `from_csv`."""
    splits = with_headers(
        split_on_record_boundaries(lines, F.col("_metadata.file_path"))
    )
    header_mismatch = fields_of(F.lower(header_record("content"))) != F.lit(
        [name.lower() for name in header]
    )
    error_message = F.format_string(
        "CSV header does not conform to the schema in %s", "path"
    )
    records = data_records(
        F.when(header_mismatch, F.raise_error(error_message)).otherwise(
            F.col("content")
        )
    )
    fields = F.from_csv(
        "record", build_string_schema(header).toDDL(), READ_OPTIONS | {"lineSep": "\n"}
    )
    # Expanding the struct with `inline` parses each record once instead of once per column.
    return splits.select(F.explode(records).alias("record")).select(
        F.inline(F.array(fields))
    )


def _infer_column_types(df: DataFrame) -> dict:
    """Infer the narrowest type that fits all values of each column, skipping empty columns."""
    candidate_types = list(_TYPE_INFERENCE_PATTERNS)

    def build_type_checks(name: str) -> Column:
        value = F.nullif(quoted(name), F.lit(""))
        return F.array(
            *(
                F.bool_and(
                    F.when(
                        value.isNotNull(),
                        value.rlike(pattern) & ~is_cast_failure(name, data_type),
                    )
                )
                for data_type, pattern in _TYPE_INFERENCE_PATTERNS.items()
            )
        )

    type_matches = zip(
        df.columns,
        df.agg(*map(build_type_checks, df.columns)).head() if df.columns else (),
    )
    return {
        name: candidate_types[flags.index(True)]
        for name, flags in type_matches
        if any(flags)
    }
