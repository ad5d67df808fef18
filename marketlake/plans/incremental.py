"""Apply re-extracted order versions to stored tables incrementally, avoiding a full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.numbers import zero_if_null
from marketlake.functions.times import year_month
from marketlake.operators.cleaning import clean, stamp_ingestion
from marketlake.operators.joins import join_null_safe, lookup, union_by_name
from marketlake.plans.refined import MONTHLY_ORDERS
from marketlake.plans.trusted import with_purchase_month
from marketlake.reports.categories import monthly_orders
from marketlake.reports.relations import PURCHASE_TIME, items_for_orders
from marketlake.sources import catalog, storage
from marketlake.sources.stored_table import StoredTable, is_in_months
from marketlake.specs import ORDER_UPDATES
from marketlake.tables import Marketplace, Source
from marketlake.workspace import materialize, make_unique_path

# Versions of an order are ranked by extraction time; the larger update ID breaks ties.
VERSION_COLUMNS = ("extracted_at", "update_id")


def get_latest_versions(updates: DataFrame) -> DataFrame:
    """Return the latest version of each order from cleaned updates."""
    latest = F.max_by(F.struct("*"), F.struct(*VERSION_COLUMNS))
    return updates.groupBy("order_id").agg(latest.alias("newest")).select("newest.*")


def merge_order_updates(
    spark: SparkSession, orders_path: str, updates: DataFrame
) -> DataFrame:
    """Upsert a batch of raw `updates` into trusted orders, partitioned or not, and return the table.

    An order's latest version replaces all its rows unless a newer version is already stored, so
    batches can be replayed or arrive out of order. Cost scales with the batch size; see
    `StoredTable.upsert`.
    """
    table = StoredTable.at(spark, orders_path)
    table.recover()
    if not storage.list_dir(spark, orders_path):
        raise FileNotFoundError(f"There is no orders table at {orders_path}")
    changes = get_latest_versions(clean(updates, ORDER_UPDATES))
    changes = stamp_ingestion(
        with_purchase_month(changes) if table.month_column else changes
    )
    table.upsert(changes, keys=["order_id"], version=VERSION_COLUMNS)
    catalog.refresh_registered_tables(spark, orders_path)
    return table.read()


def get_monthly_orders_table(spark: SparkSession, refined_root: str) -> StoredTable:
    return StoredTable(
        spark, storage.join_path(refined_root, MONTHLY_ORDERS.folder), "year_month"
    )


def refresh_monthly_orders(
    spark: SparkSession, source: Source, refined_root: str
) -> list[str]:
    """Recompute the published month partitions whose orders changed, and return those months.

    Uses the source's orders with any `order_updates` applied. The result is the same whether or
    not those updates have already been merged.
    """
    marketplace = Marketplace(spark, source)
    orders = marketplace["orders"]
    if "order_updates" in marketplace:
        columns = ["order_id", "customer_id", PURCHASE_TIME]
        versions = [marketplace["order_updates"]]
        if set(VERSION_COLUMNS) <= set(orders.columns):
            versions.append(orders.dropna(subset=VERSION_COLUMNS))
        latest_df = get_latest_versions(
            union_by_name(df.select(*columns, *VERSION_COLUMNS) for df in versions)
        )
        latest_df = materialize(latest_df.select(*columns))
        orders = union_by_name(
            [
                lookup(orders.select(*columns), latest_df, "order_id", "left_anti"),
                latest_df,
            ]
        )
    return _publish_changed_months(
        spark, source, orders, get_monthly_orders_table(spark, refined_root)
    )


def _publish_changed_months(
    spark: SparkSession, source: Source, orders: DataFrame, table: StoredTable
) -> list[str]:
    """Recompute the months whose order ID checksums differ from those in the table's state file.

    If the state file is missing, as after a full or interrupted run, the whole table is rebuilt.
    """
    month_expr = year_month(PURCHASE_TIME)
    state_path = storage.join_path(table.path, "_ORDERS")
    checksum = F.sum(F.xxhash64("order_id").cast("decimal(38, 0)")).cast("string")
    new_checksums = dict(
        orders.groupBy(month_expr).agg(checksum).toDF("month", "ids").dropna().collect()
    )
    table.recover()
    old_checksums = storage.read_state_file(spark, state_path)
    if old_checksums is None:
        table.write(monthly_orders(Marketplace(spark, source, orders=orders)))
        storage.write_state_file(spark, state_path, new_checksums)
        return sorted(new_checksums)

    changed_months = sorted(
        month
        for month in {*new_checksums, *old_checksums}
        if new_checksums.get(month) != old_checksums.get(month)
    )
    filtered_tables = {
        "orders": orders.filter(is_in_months(month_expr, changed_months))
    }
    # Prefiltering the items adds a join, which is only worthwhile if the filter is selective.
    if 2 * len(changed_months) < len(new_checksums):
        filtered_tables["order_items"] = items_for_orders(
            Marketplace(spark, source), filtered_tables["orders"]
        )
    storage.write_state_file(
        spark, state_path, old_checksums | dict.fromkeys(changed_months, "")
    )
    table.replace(
        monthly_orders(Marketplace(spark, source, **filtered_tables)), changed_months
    )
    storage.write_state_file(spark, state_path, new_checksums)
    return changed_months


def refresh_monthly_category_orders(
    spark: SparkSession, source: Source, *, refined_root: str | None = None
) -> DataFrame:
    """Refresh the monthly category table, and return the order counts before and after.

    If the table is not yet partitioned by month, it is first built from the source's orders
    without applying updates.
    """
    root = refined_root or storage.join_path(make_unique_path(spark, "lake"), "refined")
    table = get_monthly_orders_table(spark, root)
    table.recover()
    if not table.exists():
        _publish_changed_months(
            spark, source, Marketplace(spark, source)["orders"], table
        )
    counts_before = materialize(
        table.read().withColumnRenamed("total_orders", "orders_before")
    )
    refresh_monthly_orders(spark, source, root)
    join_keys = ["year_month", "category"]
    return join_null_safe(counts_before, table.read(), join_keys, "full").select(
        *join_keys,
        *(
            zero_if_null(count_col).alias(count_col)
            for count_col in ("orders_before", "total_orders")
        ),
    )
