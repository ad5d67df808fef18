"""Bucket the order tables by `order_id` so that downstream queries avoid shuffling on that key."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.concurrency import run_each
from marketlake.functions.numbers import zero_if_null
from marketlake.operators.joins import union_by_name
from marketlake.plans.lake import Lake, clean_source
from marketlake.plans.trusted import register_trusted
from marketlake.reports.relations import order_row_counts
from marketlake.sources import storage
from marketlake.sources.catalog import read_tables, write_bucketed
from marketlake.sources.stored_table import StoredTable
from marketlake.sources.summaries import create_summary_df
from marketlake.specs import MARKETPLACE_TABLES, SPECS
from marketlake.tables import Source

log = logging.getLogger(__name__)

BUCKET_KEY = "order_id"
DEFAULT_DATABASE = "marketlake_colocated"


def colocate_orders(
    spark: SparkSession,
    trusted_root: str,
    database: str,
    buckets: int,
    bucketed_root: str | None = None,
) -> DataFrame:
    """Register the trusted tables in `database`, using bucketed copies for the order tables.

    Each bucket is read by a single task. A skewed table, where one order has more rows than the
    average bucket, is therefore registered unbucketed so Spark can still split that key at runtime.
    Returns a `bucketed` flag per table. Modifying a table later points its catalog entry back to
    the trusted directory until this job is rerun. Copies go under `{trusted_root}/_bucketed` by
    default.
    """
    bucketed_root = bucketed_root or storage.join_path(
        trusted_root, "_bucketed", database
    )

    def bucket_if_eligible(table_name: str) -> bool:
        if BUCKET_KEY not in SPECS[table_name].keys:
            return False
        source = StoredTable.at(spark, storage.join_path(trusted_root, table_name))
        key_counts = source.read().groupBy(BUCKET_KEY).count()
        max_key_rows, total_rows = key_counts.agg(
            zero_if_null(F.max("count")), zero_if_null(F.sum("count"))
        ).head()
        if max_key_rows > -(-total_rows // buckets):
            log.warning(
                "Not bucketing %s: one order holds %d of its rows",
                table_name,
                max_key_rows,
            )
            return False
        path = storage.join_path(bucketed_root, table_name)
        write_bucketed(source, database, table_name, path, BUCKET_KEY, buckets)
        return True

    table_names = register_trusted(spark, trusted_root, database)
    results = zip(table_names, run_each(spark, bucket_if_eligible, table_names))
    return create_summary_df(spark, results, "table_name STRING, bucketed BOOLEAN")


def clean_and_colocate(
    spark: SparkSession,
    source: Source,
    *,
    lake_root: str | None = None,
    database: str = DEFAULT_DATABASE,
    buckets: int = 32,
) -> DataFrame:
    """Clean and colocate a source's four order tables, then profile them through the catalog.

    Returns each table's row count, distinct order count, maximum rows per order, row count when
    joined to orders, and whether it was bucketed.
    """
    lake = Lake.at(spark, lake_root)
    specs = [spec for spec in MARKETPLACE_TABLES if BUCKET_KEY in spec.keys]
    clean_source(spark, source, lake.trusted, specs)
    is_bucketed = dict(
        colocate_orders(spark, lake.trusted, database, buckets).collect()
    )
    tables = read_tables(spark, database, [spec.name for spec in specs])

    def compute_table_stats(table_name: str) -> DataFrame:
        key_counts = tables[table_name].groupBy(BUCKET_KEY).count()
        return key_counts.join(
            order_row_counts(tables["orders"]), BUCKET_KEY, "left"
        ).agg(
            F.lit(table_name).alias("table_name"),
            zero_if_null(F.sum("count")).alias("row_count"),
            F.count("*").alias("distinct_orders"),
            zero_if_null(F.max("count")).alias("largest_order"),
            zero_if_null(F.sum(F.col("count") * F.col("order_rows"))).alias(
                "joined_rows"
            ),
            F.lit(is_bucketed[table_name]).alias("bucketed"),
        )

    return union_by_name(map(compute_table_stats, tables))
