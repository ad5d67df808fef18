"""Ingest delivered CSV files through the raw zone into trusted tables, reconciling record counts."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from marketlake.concurrency import run_each
from marketlake.functions.csv_text import (
    data_record_count,
    data_records,
    fields_of,
    header_record,
)
from marketlake.functions.numbers import zero_if_null
from marketlake.functions.text import quoted
from marketlake.functions.values import is_cast_failure
from marketlake.operators.cleaning import clean, has_non_blank_keys, stamp_ingestion
from marketlake.operators.joins import union_by_name
from marketlake.plans.lake import Lake
from marketlake.sources import catalog, storage
from marketlake.sources.deliveries import (
    get_field_by_name,
    with_file_and_table_names,
    read_splits,
    with_header,
)
from marketlake.sources.large_csv import with_headers
from marketlake.sources.listing import FileSet
from marketlake.sources.parquet import write_table
from marketlake.sources.stored_table import StoredTable
from marketlake.sources.summaries import create_summary_df
from marketlake.specs import MARKETPLACE_TABLES, TableSpec, get_raw_zone
from marketlake.workspace import Snapshot

SOURCE_FILE = "_source_file"

_REPORT_SCHEMA = "file_name STRING, outcome STRING, records BIGINT, number_total DOUBLE, text_chars BIGINT"
_METADATA_COLUMNS = (SOURCE_FILE, "_header", "_record", "_outcome", "ingested_at")


class ReconciliationError(RuntimeError):
    """Raised when a file's trusted and quarantined record counts do not sum to its source count."""


def ingest_deliveries(spark: SparkSession, folder: str, lake_root: str) -> DataFrame:
    """Overwrite the raw, trusted and quarantine tables from a folder with one subfolder per table.

    Files land as Parquet rows of `path`, `piece` and `content`, which preserves their exact text
    regardless of file name and avoids creating many small files. Each record gets the first
    matching outcome: `bad_header` (duplicate column names after normalization), `ragged` (wrong
    field count), `blank_key`, `bad_number` or `trusted`. Rejected records are written verbatim to
    `quarantine/{table}`.

    Returns the stored record count (`records`) per `file_name` and `outcome`. Trusted records also
    get control totals: `number_total` sums the declared numeric columns and `text_chars` sums the
    lengths of the declared text columns. Tables that have never been delivered are left unchanged.
    """
    lake = Lake(lake_root)
    delivered_tables = {
        *storage.list_dir(spark, folder),
        *storage.list_dir(spark, lake.quarantine),
    }
    specs = [spec for spec in MARKETPLACE_TABLES if spec.name in delivered_tables]
    reports = run_each(spark, lambda spec: _ingest(spark, folder, lake, spec), specs)
    return union_by_name([create_summary_df(spark, [], _REPORT_SCHEMA), *reports])


def _ingest(spark: SparkSession, folder: str, lake: Lake, spec: TableSpec) -> DataFrame:
    source_df = read_splits(
        spark, FileSet(spark, storage.join_path(folder, spec.name), ".csv")
    )
    raw_df = write_table(
        source_df, storage.join_path(lake.raw, get_raw_zone(spec.name), spec.name)
    )
    files = with_header(with_file_and_table_names(with_headers(raw_df)))
    snapshot = Snapshot(_validate_records(files, spec))

    is_trusted = F.col("_outcome") == "trusted"
    valid_df = snapshot.rows.filter(is_trusted).drop("_header", "_record", "_outcome")
    trusted_path = storage.join_path(lake.trusted, spec.name)
    trusted_df = StoredTable(spark, trusted_path).write(
        stamp_ingestion(clean(valid_df, spec))
    )
    catalog.refresh_registered_tables(spark, trusted_path)
    rejected_df = snapshot.rows.filter(~is_trusted).select(
        SOURCE_FILE, "_outcome", "_header", "_record"
    )
    quarantined_df = write_table(
        rejected_df.toDF("file_name", "outcome", "header", "record"),
        storage.join_path(lake.quarantine, spec.name),
    )
    snapshot.discard()

    report = union_by_name(
        [
            _compute_control_totals(trusted_df, spec),
            quarantined_df.groupBy("file_name", "outcome").agg(
                F.count("*").alias("records")
            ),
        ]
    )
    negated_source_counts = files.select(
        "file_name", (-data_record_count("content")).alias("records")
    )
    count_diffs = (
        union_by_name([report, negated_source_counts])
        .groupBy("file_name")
        .agg(F.sum("records").alias("surplus"))
    )
    if mismatch := count_diffs.filter(F.col("surplus") != 0).head():
        raise ReconciliationError(
            f"{mismatch.file_name} is off by {mismatch.surplus} records in {spec.name}"
        )
    return report


def _get_numeric_columns(spec: TableSpec) -> list[str]:
    return [
        name
        for name, data_type in spec.columns.items()
        if isinstance(data_type, NumericType)
    ]


def _validate_records(files: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse records into string columns with an `_outcome`, keeping raw text for rejected ones."""
    # Take extra columns only from files that can yield trusted records, so headerless files add none.
    has_key_columns = F.size(F.array_except(F.lit(list(spec.keys)), "names")) == 0
    valid_files = files.filter(has_key_columns & ~F.col("collides"))
    header_names = valid_files.select(F.explode("names")).distinct().collect()
    column_names = [
        *spec.columns,
        *sorted({name for (name,) in header_names} - set(spec.columns)),
    ]

    def get_output_name(name: str) -> str:
        return f"delivered_{name}" if not name or name in _METADATA_COLUMNS else name

    def is_invalid_number(name: str) -> Column:
        # A cast check is not enough: Spark also parses strings such as `NaN` and `inf` as numbers.
        return is_cast_failure(name, spec.columns[name]) | ~F.col(quoted(name)).rlike(
            r"[0-9.] *\z"
        )

    structure_outcome = F.when(F.col("collides"), "bad_header").when(
        F.size("fields") != F.size("names"), "ragged"
    )
    value_outcome = (
        F.when(~has_non_blank_keys(spec.keys), "blank_key")
        .when(
            reduce(
                operator.or_,
                map(is_invalid_number, _get_numeric_columns(spec)),
                F.lit(False),
            ),
            "bad_number",
        )
        .otherwise("trusted")
    )
    raw_text_columns = {
        name: F.when(F.col("_outcome") != "trusted", F.col(name))
        for name in ("_header", "_record")
    }
    return (
        files.withColumn("header", header_record("content"))
        .withColumn("record", F.explode(data_records("content")))
        .withColumn("fields", fields_of("record"))
        .select(
            *(
                get_field_by_name(name).alias(get_output_name(name))
                for name in column_names
            ),
            F.col("file_name").alias(SOURCE_FILE),
            F.col("header").alias("_header"),
            F.col("record").alias("_record"),
            structure_outcome.alias("_outcome"),
        )
        .withColumn("_outcome", F.coalesce("_outcome", value_outcome))
        .withColumns(raw_text_columns)
    )


def _compute_control_totals(trusted: DataFrame, spec: TableSpec) -> DataFrame:
    numeric_columns = _get_numeric_columns(spec)
    text_columns = [
        name for name in spec.columns if name not in (*numeric_columns, *spec.times)
    ]
    number_total = sum(
        (zero_if_null(F.sum(quoted(name))) for name in numeric_columns), F.lit(0.0)
    )
    text_chars = sum(
        zero_if_null(F.sum(F.length(quoted(name)))) for name in text_columns
    )
    return trusted.groupBy(F.col(SOURCE_FILE).alias("file_name")).agg(
        F.lit("trusted").alias("outcome"),
        F.count("*").alias("records"),
        number_total.alias("number_total"),
        text_chars.alias("text_chars"),
    )
