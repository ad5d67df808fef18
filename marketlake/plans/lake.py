"""Orchestrate the lake pipeline stages, either end to end or up to an intermediate layer.

If `lake_root` is omitted, a job creates a new lake in the cluster's shared directory.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.audits.zones import list_lake_layer, require_raw_zones
from marketlake.concurrency import run_each
from marketlake.operators.joins import union_by_name
from marketlake.plans.dashboard import unpivot_chart, dashboard_feed, trend_chart
from marketlake.plans.ingest import land_sources
from marketlake.plans.refined import (
    ANALYSED_TABLES,
    MONTHLY_ORDERS,
    REFINED_TABLES,
    build_refined,
)
from marketlake.plans.run import Run
from marketlake.plans.trusted import build_trusted, register_trusted, write_trusted
from marketlake.sources import storage
from marketlake.sources.catalog import describe_tables
from marketlake.sources.parquet import read_table
from marketlake.sources.stored_table import StoredTable
from marketlake.specs import MARKETPLACE_TABLES, ORDER_REVIEWS, TableSpec
from marketlake.tables import Marketplace, Source
from marketlake.workspace import make_unique_path

DEFAULT_DATABASE = "marketlake_trusted"


@dataclass(frozen=True)
class Lake:
    """Paths to the lake layers under a local or object store root."""

    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Lake:
        return cls(root or make_unique_path(spark, "lake"))

    @property
    def raw(self) -> str:
        return storage.join_path(self.root, "raw")

    @property
    def trusted(self) -> str:
        return storage.join_path(self.root, "trusted")

    @property
    def refined(self) -> str:
        return storage.join_path(self.root, "refined")

    @property
    def quarantine(self) -> str:
        return storage.join_path(self.root, "quarantine")


def run_lake(
    spark: SparkSession,
    source: Source,
    *,
    lake_root: str | None = None,
    orders_by_month: bool = False,
    database: str | None = None,
    run: Run | None = None,
) -> DataFrame:
    """Land, validate, clean and publish, then return row counts for the trusted and refined tables.

    Each stage starts only after all tables in the previous stage are complete, and every write
    overwrites its directory, so an interrupted run is safe to retry. Retrying with the same `run`
    skips the tables that were already completed.
    """
    lake = Lake.at(spark, lake_root)
    run = run or Run()
    land_sources(spark, source, lake.raw, run=run)
    require_raw_zones(spark, list_lake_layer(spark, lake.root, "raw"))
    build_trusted(
        spark,
        lake.raw,
        lake.trusted,
        orders_by_month=orders_by_month,
        database=database,
        run=run,
    )
    build_refined(spark, lake.trusted, lake.refined, run=run)
    return lake_inventory(spark, lake.root)


def lake_inventory(spark: SparkSession, lake_root: str) -> DataFrame:
    """Return the row count of each trusted and refined table, read from storage."""
    tables = [("trusted", spec.name) for spec in MARKETPLACE_TABLES]
    tables += [("refined", table.folder) for table in REFINED_TABLES]

    def count_rows(table: tuple[str, str]) -> DataFrame:
        layer, name = table
        df = StoredTable.at(spark, storage.join_path(lake_root, layer, name)).read()
        return df.agg(
            F.lit(layer).alias("layer"),
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
        )

    return union_by_name(run_each(spark, count_rows, tables))


def land_and_clean(
    spark: SparkSession,
    source: Source,
    *,
    lake_root: str | None = None,
    specs: Sequence[TableSpec] = MARKETPLACE_TABLES,
) -> DataFrame:
    """Load source tables into the trusted zone via raw CSV, and return their dropped row counts."""
    lake = Lake.at(spark, lake_root)
    land_sources(spark, source, lake.raw, only=[spec.name for spec in specs])
    return build_trusted(spark, lake.raw, lake.trusted, specs=specs)


def trusted_order_reviews(
    spark: SparkSession, source: Source, *, lake_root: str | None = None
) -> DataFrame:
    """Load only the reviews, with their multiline comments, into the trusted zone and return them."""
    lake = Lake.at(spark, lake_root)
    land_and_clean(spark, source, lake_root=lake.root, specs=[ORDER_REVIEWS])
    return read_table(spark, storage.join_path(lake.trusted, ORDER_REVIEWS.name))


def clean_source(
    spark: SparkSession,
    source: Source,
    trusted_root: str,
    specs: Sequence[TableSpec] = MARKETPLACE_TABLES,
) -> None:
    """Write trusted tables directly from a durable source that needs no raw copy."""
    marketplace = Marketplace(spark, source)
    run_each(
        spark,
        lambda spec: write_trusted(
            marketplace.raw(spec.name), spec, storage.join_path(trusted_root, spec.name)
        ),
        specs,
    )


def clean_and_register(
    spark: SparkSession,
    source: Source,
    *,
    lake_root: str | None = None,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Write a source's trusted tables, register them in the catalog, and return their schemas."""
    lake = Lake.at(spark, lake_root)
    clean_source(spark, source, lake.trusted)
    return describe_tables(
        spark, database, register_trusted(spark, lake.trusted, database)
    )


def clean_and_publish(
    spark: SparkSession,
    source: Source,
    *,
    lake_root: str | None = None,
    publish: Callable[[SparkSession, str, str], DataFrame] = build_refined,
) -> DataFrame:
    """Write a source's trusted tables, `publish` the refined tables, and return the run summary."""
    lake = Lake.at(spark, lake_root)
    clean_source(spark, source, lake.trusted, ANALYSED_TABLES)
    return publish(spark, lake.trusted, lake.refined)


def refresh_dashboard(
    spark: SparkSession, source: Source, *, lake_root: str | None = None
) -> DataFrame:
    """Run `clean_and_publish`, and return the updated dashboard feed."""
    lake = Lake.at(spark, lake_root)
    clean_and_publish(spark, source, lake_root=lake.root)
    return dashboard_feed(spark, lake.refined)


def refresh_trend_chart(
    spark: SparkSession, source: Source, *, lake_root: str | None = None
) -> DataFrame:
    """Publish the monthly category table, and return its trend chart data in long format."""
    lake = Lake.at(spark, lake_root)
    monthly_table = StoredTable(
        spark, storage.join_path(lake.refined, MONTHLY_ORDERS.folder)
    )
    monthly_table.write(MONTHLY_ORDERS.report(spark, source))
    return unpivot_chart(trend_chart(spark, lake.refined))
