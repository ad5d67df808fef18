"""Raw to trusted: convert raw CSV tables to typed Parquet tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlake.concurrency import run_each
from marketlake.functions.times import year_month
from marketlake.operators.cleaning import (
    clean,
    has_non_blank_keys,
    has_cast_error,
    require_key_columns,
    stamp_ingestion,
    with_normalized_column_names,
)
from marketlake.plans.run import Run
from marketlake.reports.relations import PURCHASE_TIME
from marketlake.sources import catalog, storage
from marketlake.sources.csv_tables import read_csv_as_strings
from marketlake.sources.parquet import write_table
from marketlake.sources.stored_table import StoredTable
from marketlake.sources.summaries import create_summary_df
from marketlake.specs import (
    MARKETPLACE_TABLES,
    ORDERS,
    RAW_ZONES,
    TableSpec,
    get_raw_zone,
)
from marketlake.tables import Marketplace, Source
from marketlake.workspace import make_unique_path

log = logging.getLogger(__name__)

PURCHASE_MONTH = "purchase_month"


def find_raw_table(spark: SparkSession, raw_root: str, table: str) -> str | None:
    """Find a raw table's directory or `.csv` file, checking its expected zone before the others."""
    zones = dict.fromkeys([get_raw_zone(table), *RAW_ZONES])
    paths = (
        storage.join_path(raw_root, zone, table + suffix)
        for zone in zones
        for suffix in ("", ".csv")
    )
    return next((path for path in paths if storage.exists(spark, path)), None)


def write_trusted(
    raw_df: DataFrame,
    spec: TableSpec,
    path: str,
    ingested_at: datetime | None = None,
    by_month: bool = False,
) -> dict[str, int]:
    """Clean `raw_df`, write it to `path`, and return the row counts `before` and `after` cleaning.

    Rows with values that cannot be cast to their column types are quarantined with their raw values
    in the table's `_quarantine/bad_number` directory, and a warning is logged. `by_month` partitions
    orders by purchase month, as in `trusted_orders`.
    """
    spark = raw_df.sparkSession
    df = with_normalized_column_names(raw_df)
    observation = Observation()
    require_key_columns(df, spec)
    has_keys = has_non_blank_keys(spec.keys)
    is_malformed = has_cast_error(df, spec.columns)
    count_exprs = (
        F.count("*").alias("before"),
        F.count_if(has_keys).alias("keyed"),
        F.count_if(has_keys & is_malformed).alias("unfit"),
    )
    # Task retries before a shuffle would double-count, so partitioned writes count in a separate pass.
    input_df = df if by_month else df.observe(observation, *count_exprs)
    trusted_df = clean(input_df.filter(~is_malformed), spec)
    table = StoredTable(spark, path, PURCHASE_MONTH if by_month else None)
    table.write(
        stamp_ingestion(
            with_purchase_month(trusted_df) if by_month else trusted_df, ingested_at
        )
    )
    counts = df.agg(*count_exprs).head() if by_month else observation.get
    if counts["unfit"]:
        quarantine_path = storage.join_path(path, "_quarantine", "bad_number")
        write_table(df.filter(has_keys & is_malformed), quarantine_path)
        log.warning(
            "%d rows of %s have bad numbers: see %s",
            counts["unfit"],
            spec.name,
            quarantine_path,
        )
    catalog.refresh_registered_tables(spark, path)
    return {"before": counts["before"], "after": counts["keyed"] - counts["unfit"]}


def build_trusted(
    spark: SparkSession,
    raw_root: str,
    trusted_root: str,
    *,
    specs: Sequence[TableSpec] = MARKETPLACE_TABLES,
    skip_missing: bool = False,
    orders_by_month: bool = False,
    database: str | None = None,
    ingested_at: datetime | None = None,
    run: Run | None = None,
) -> DataFrame:
    """Overwrite `{trusted_root}/{table}` for each table and report how many rows were dropped.

    A missing raw table fails the job before anything is written, unless `skip_missing` is set.
    If `database` is given, the tables are registered in it. Previously registered tables are
    always refreshed. `orders_by_month` partitions the orders by purchase month.
    """
    run = run or Run()
    raw_paths = {
        spec.name: find_raw_table(spark, raw_root, spec.name) for spec in specs
    }
    missing = [table for table, path in raw_paths.items() if path is None]
    if missing and not skip_missing:
        raise FileNotFoundError(f"Not landed under {raw_root}: {', '.join(missing)}")
    for table in missing:
        log.warning("Skipping %s: not landed under %s", table, raw_root)

    def build_table(spec: TableSpec) -> tuple:
        path = storage.join_path(trusted_root, spec.name)

        def write() -> dict[str, int]:
            raw_df = read_csv_as_strings(spark, raw_paths[spec.name], spec)
            return write_trusted(
                raw_df, spec, path, ingested_at, orders_by_month and spec is ORDERS
            )

        counts = run.once(spark, path, write)
        return (
            spec.name,
            counts["before"],
            counts["after"],
            counts["before"] - counts["after"],
        )

    summary_rows = run_each(
        spark, build_table, [spec for spec in specs if spec.name not in missing]
    )
    if database:
        register_trusted(spark, trusted_root, database)
    schema = (
        "table_name STRING, rows_before BIGINT, rows_after BIGINT, rows_dropped BIGINT"
    )
    return create_summary_df(spark, summary_rows, schema)


def register_trusted(
    spark: SparkSession, trusted_root: str, database: str
) -> list[str]:
    """Register the marketplace tables under `trusted_root` in `database`. Returns their names."""
    entries = storage.list_dir(spark, trusted_root)
    tables = [spec.name for spec in MARKETPLACE_TABLES if spec.name in entries]
    # Use a separate database location so that dropping the database never deletes table data.
    catalog.create_database(
        spark, database, storage.join_path(trusted_root, "_catalog", database)
    )
    run_each(
        spark,
        lambda table: catalog.register_table(
            spark, database, table, storage.join_path(trusted_root, table)
        ),
        tables,
    )
    return tables


def with_purchase_month(orders: DataFrame) -> DataFrame:
    return orders.withColumn(PURCHASE_MONTH, year_month(PURCHASE_TIME))


def trusted_orders(
    spark: SparkSession, source: Source, *, path: str | None = None
) -> DataFrame:
    """Write cleaned orders partitioned by purchase month and return the stored table.

    This enables partition pruning by month, and compacting merged updates rewrites only the
    affected partitions. Orders without a purchase time get their own partition.
    """
    path = path or storage.join_path(
        make_unique_path(spark, "lake"), "trusted", "orders"
    )
    orders = stamp_ingestion(
        with_purchase_month(Marketplace(spark, source).whole("orders"))
    )
    return StoredTable(spark, path, PURCHASE_MONTH).write(orders)
