"""Register Parquet directories as tables in the Spark catalog."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.text import quoted
from marketlake.operators.joins import BALANCED, union_by_name
from marketlake.sources import storage
from marketlake.sources.stored_table import StoredTable

# Tables and views registered here are described by this prefix followed by the table's path.
_DESCRIPTION_PREFIX = "The marketlake table at "


def _quote_table_name(database: str, table: str) -> str:
    return f"{quoted(database)}.{quoted(table)}"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _get_table_description(spark: SparkSession, name: str) -> str | None:
    return (
        spark.catalog.getTable(name).description
        if spark.catalog.tableExists(name)
        else None
    )


def _unregister_table(spark: SparkSession, name: str) -> None:
    """Drop an external table or a view registered by this module, if it exists.

    Raises `ValueError` for any other entry, since dropping a managed table would delete its data.
    """
    if spark.catalog.tableExists(name):
        entry = spark.catalog.getTable(name)
        if entry.tableType == "VIEW" and (entry.description or "").startswith(
            _DESCRIPTION_PREFIX
        ):
            spark.sql(f"DROP VIEW {name}")
        elif entry.tableType == "EXTERNAL":
            spark.sql(f"DROP TABLE {name}")
        else:
            raise ValueError(f"{name} exists and is not an external table")


def _get_registrations_path(path: str) -> str:
    """Return the table's registration marker directory, kept outside `path` to survive overwrites."""
    parent, separator, table = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}_names/{table}"


def register_table(spark: SparkSession, database: str, table: str, path: str) -> None:
    """Register the current contents of `path` as `database.table`, without copying any data.

    If the table has uncompacted changes, it is registered as a view that merges them on read.
    """
    name = _quote_table_name(database, table)
    stored_table = StoredTable.at(spark, path)
    description = _DESCRIPTION_PREFIX + storage.qualify_path(spark, path)
    versioning = stored_table.versioning()

    def create_external_table(
        name: str, location: str, month_column: str | None
    ) -> None:
        _unregister_table(spark, name)
        columns_clause = f"({versioning.schema.toDDL()})" if versioning else ""
        partition_clause = (
            f"PARTITIONED BY ({quoted(month_column)})"
            if versioning and month_column
            else ""
        )
        spark.sql(
            f"CREATE TABLE {name} {columns_clause} USING parquet {partition_clause}"
            f" COMMENT {_quote_literal(description)}"
            f" LOCATION {_quote_literal(storage.qualify_path(spark, location))}"
        )
        if month_column:
            spark.catalog.recoverPartitions(name)

    backing_tables = [
        _quote_table_name(database, f"{table}__{suffix}")
        for suffix in ("stored", "changes")
    ]
    if stored_table.has_changes():
        create_external_table(backing_tables[0], path, stored_table.month_column)
        create_external_table(backing_tables[1], stored_table.changes_path, None)
        _unregister_table(spark, name)
        query = versioning.current_rows(*backing_tables)
        spark.sql(
            f"CREATE VIEW {name} COMMENT {_quote_literal(description)} AS {query}"
        )
    else:
        create_external_table(name, path, stored_table.month_column)
        for backing_table in backing_tables:
            if _get_table_description(spark, backing_table) == description:
                _unregister_table(spark, backing_table)
    storage.write_state_file(
        spark,
        storage.join_path(_get_registrations_path(path), f"{database}.{table}"),
        {},
    )


def refresh_registered_tables(spark: SparkSession, path: str) -> None:
    """Re-register every table that still points at `path`, so it reflects the rewritten data."""
    for registered_name in storage.list_dir(spark, _get_registrations_path(path)):
        database, _, table = registered_name.partition(".")
        description = _get_table_description(spark, _quote_table_name(database, table))
        if description == _DESCRIPTION_PREFIX + storage.qualify_path(spark, path):
            register_table(spark, database, table, path)


def write_bucketed(
    source: StoredTable,
    database: str,
    table: str,
    path: str,
    key: str,
    num_buckets: int,
) -> None:
    """Copy `source` to `path`, with one sorted file per bucket, and register it as `database.table`.

    `key` must not be skewed, and is tagged as balanced for `lookup`. Rewriting `source` makes the
    copy stale, so `refresh_registered_tables` then points the table back at `source`.
    """
    spark = source.spark
    identifier = _quote_table_name(database, table)
    _unregister_table(spark, identifier)
    tagged_df = source.read().withMetadata(key, {BALANCED: True})
    writer = (
        tagged_df.repartition(num_buckets, key)
        .write.bucketBy(num_buckets, key)
        .sortBy(key)
    )
    writer.saveAsTable(
        identifier, "parquet", "overwrite", path=storage.qualify_path(spark, path)
    )
    description = _quote_literal(
        _DESCRIPTION_PREFIX + storage.qualify_path(spark, source.path)
    )
    spark.sql(f"COMMENT ON TABLE {identifier} IS {description}")


def read_tables(
    spark: SparkSession, database: str, tables: Iterable[str]
) -> dict[str, DataFrame]:
    """Return the `tables` that exist in `database`, keyed by table name."""
    names = {table: _quote_table_name(database, table) for table in tables}
    return {
        table: spark.table(name)
        for table, name in names.items()
        if spark.catalog.tableExists(name)
    }


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create `database` if it does not exist. Dropping it later deletes `location`."""
    location_literal = _quote_literal(storage.qualify_path(spark, location))
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {location_literal}"
    )


def describe_tables(
    spark: SparkSession, database: str, tables: Iterable[str]
) -> DataFrame:
    """Return the catalog schema of `tables`, one row per column with its non-null count."""

    def describe_table(table: str) -> DataFrame:
        df = spark.table(_quote_table_name(database, table))
        column_stats = [
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(position).alias("position"),
                F.lit(data_type).alias("data_type"),
                F.count(quoted(name)).alias("filled_rows"),
            )
            for position, (name, data_type) in enumerate(df.dtypes, start=1)
        ]
        stats_df = df.agg(F.array(*column_stats).alias("columns"))
        return stats_df.select(F.lit(table).alias("table_name"), F.inline("columns"))

    return union_by_name(map(describe_table, tables))
