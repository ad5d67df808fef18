"""Pre-ingestion audits of delivered CSV files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.csv_text import data_record_count, data_records, fields_of
from marketlake.functions.times import WHOLE_SECONDS_PATTERN, parse_time
from marketlake.operators.balancing import spread
from marketlake.sources import storage
from marketlake.sources.deliveries import filter_csv_files, read_deliveries, with_header
from marketlake.sources.json_lines import write_json
from marketlake.sources.summaries import create_summary_df
from marketlake.specs import MARKETPLACE_TABLES
from marketlake.tables import Marketplace, Source
from marketlake.workspace import make_unique_path

log = logging.getLogger(__name__)


def read_csv_source(spark: SparkSession, root: str) -> Source:
    """Read the CSV files under `root` (one directory per table) as a source for these audits."""
    return {"source_files": read_deliveries(spark, root)}


def _get_file_stats(files_df: DataFrame) -> DataFrame:
    """Return one row per CSV file with its `size_bytes` and `row_count`."""
    counts_df = filter_csv_files(files_df).withColumn(
        "row_count", data_record_count("content")
    )
    if "path" not in files_df.columns:
        return counts_df.withColumn(
            "size_bytes", F.octet_length("content").cast("bigint")
        )
    grouped_by_file = counts_df.groupBy("path", "file_name", "table_name", "size_bytes")
    return grouped_by_file.agg(F.sum("row_count").alias("row_count"))


def file_manifest(
    spark: SparkSession, source: Source, *, path: str | None = None
) -> DataFrame:
    """Write the size and record count of every CSV file as a JSON manifest, and return it."""
    manifest_df = _get_file_stats(Marketplace(spark, source)["source_files"]).select(
        F.col("file_name").alias("filename"),
        "size_bytes",
        "row_count",
        F.current_timestamp().alias("loaded_at"),
    )
    return write_json(manifest_df, path or make_unique_path(spark, "manifest"))


def expected_tables_status(spark: SparkSession, root: str) -> DataFrame:
    """Count the files and records of each marketplace table under `root`.

    A table with no files is logged and reported as `skipped` without failing the audit.
    """
    expected_tables = [spec.name for spec in MARKETPLACE_TABLES]
    totals_df = (
        _get_file_stats(read_csv_source(spark, root)["source_files"])
        .filter(F.col("table_name").isin(expected_tables))
        .groupBy("table_name")
        .agg(F.count("*"), F.sum("row_count"))
    )
    stats = {
        table: ("loaded", n_files, n_rows)
        for table, n_files, n_rows in totals_df.collect()
    }
    for table in expected_tables:
        if table not in stats:
            log.warning(
                "Skipping %s: no CSV files under %s",
                table,
                storage.join_path(root, table),
            )
    return create_summary_df(
        spark,
        [(table, *stats.get(table, ("skipped", 0, 0))) for table in expected_tables],
        "table_name STRING, status STRING, files BIGINT, row_count BIGINT",
    )


def clean_column_names(spark: SparkSession, source: Source) -> DataFrame:
    """List each CSV file's header fields with their normalized names and flag collisions."""
    fields_df = (
        with_header(Marketplace(spark, source)["source_files"])
        .select("file_name", "raw_names", "names")
        .distinct()
        .select("*", F.posexplode("names").alias("index", "clean_name"))
    )
    other_names = F.array_remove("names", F.col("clean_name"))
    return fields_df.select(
        "file_name",
        (F.col("index") + 1).alias("position"),
        F.get("raw_names", "index").alias("raw_name"),
        "clean_name",
        (F.size(other_names) + 1 < F.size("names")).alias("collides"),
    )


def csv_infer_types(spark: SparkSession, source: Source) -> DataFrame:
    """Infer the narrowest type of each column across all CSV files and count values by type.

    The counts distinguish true string columns from those with only a few malformed values.
    """
    value = F.col("value")
    value_type = (
        F.when(value.rlike(r"\A-?[0-9]{1,18}\z"), "integer")
        .when(value.rlike(r"\A-?[0-9]+\.[0-9]+\z"), "decimal")
        .when(
            value.rlike(WHOLE_SECONDS_PATTERN) & parse_time("value").isNotNull(),
            "timestamp",
        )
        .when(value != "", "other")
    )
    values_df = (
        with_header(spread(Marketplace(spark, source)["source_files"]))
        .filter(~F.col("collides"))
        .select(
            "table_name",
            "names",
            F.explode_outer(data_records("content")).alias("record"),
        )
        .withColumn("fields", fields_of("record"))
        .select(
            "table_name",
            "fields",
            F.posexplode_outer("names").alias("index", "column_name"),
        )
        .withColumn("value", F.get("fields", "index"))
    )
    overflows_int = (F.col("kind") == "integer") & value.try_cast("int").isNull()
    aliases = {
        name: f"{name}_values" for name in ("integer", "decimal", "timestamp", "other")
    }
    counts_df = (
        values_df.withColumn("kind", value_type)
        .groupBy("table_name", "column_name")
        .agg(
            *(
                F.count_if(F.col("kind") == name).alias(alias)
                for name, alias in aliases.items()
            ),
            F.count("kind").alias("values"),
            F.count_if(overflows_int).alias("wide_integers"),
        )
    )
    n_values = F.col("values")
    n_integers = F.col("integer_values")
    data_type = (
        F.when(n_values == 0, "string")
        .when((n_integers == n_values) & (F.col("wide_integers") == 0), "int")
        .when(n_integers == n_values, "bigint")
        .when(n_integers + F.col("decimal_values") == n_values, "double")
        .when(F.col("timestamp_values") == n_values, "timestamp")
        .otherwise("string")
    )
    return counts_df.select(
        "table_name", "column_name", *aliases.values(), data_type.alias("data_type")
    )
