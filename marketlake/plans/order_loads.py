"""Incrementally propagate batches of order updates through the trusted zone to the refined tables.

Every published report that depends on orders ranks aggregates that are additive across orders.
These aggregates are stored alongside the refined tables. Each batch subtracts the previous
contributions of its orders and adds the new ones, so only the affected orders' rows are joined
and shuffled.

The aggregates are valid for one fingerprint of the trusted tables. After an interruption or a write
by any other job, the next batch detects a mismatch and recomputes them from all orders.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.concurrency import run_each
from marketlake.operators.joins import union_by_name
from marketlake.operators.key_filter import KeyFilter
from marketlake.plans import refined
from marketlake.plans.dashboard import read_published_rows
from marketlake.plans.incremental import merge_order_updates
from marketlake.plans.lake import Lake
from marketlake.reports import categories, delivery, payments, sellers
from marketlake.reports.relations import DELIVERY_TIME, PURCHASE_TIME
from marketlake.sources import storage
from marketlake.sources.parquet import read_table, write_table
from marketlake.sources.stored_table import StoredTable
from marketlake.tables import Marketplace, Source, read_trusted_zone
from marketlake.workspace import materialize


@dataclass(frozen=True)
class _IncrementalAggregate:
    """A refined table computed in two stages: additive aggregation, then finalization.

    Attributes:
        keys: The grouping columns.
        count: The count column, which drops to 0 when no orders contribute to a group.
        parts: Returns grouping keys and measures that are additive over disjoint sets of orders.
        finish: Builds the published rows from the trusted tables and the aggregates.
    """

    table: refined.RefinedTable
    keys: tuple[str, ...]
    count: str
    parts: Callable[[Marketplace], DataFrame]
    finish: Callable[[Marketplace, DataFrame], DataFrame]


_INCREMENTAL_AGGREGATES = (
    _IncrementalAggregate(
        refined.STATE_TICKETS,
        ("customer_state",),
        "total_orders",
        payments.state_payments,
        lambda _, agg_df: payments.top_states_by_avg_ticket(agg_df),
    ),
    _IncrementalAggregate(
        refined.DELIVERY_SCORES,
        ("delivery_days",),
        "reviews",
        delivery.scored_deliveries,
        lambda _, agg_df: delivery.scores_by_bucket(agg_df),
    ),
    _IncrementalAggregate(
        refined.TOP_SELLERS,
        ("seller_id",),
        "total_orders",
        sellers.reviewed_sales,
        sellers.ranked_by_revenue,
    ),
    _IncrementalAggregate(
        refined.MONTHLY_ORDERS,
        ("year_month", "category"),
        "total_orders",
        categories.monthly_orders,
        lambda _, agg_df: agg_df,
    ),
)

# Columns the aggregates need from the tables that scale with order volume.
_AGGREGATE_INPUT_COLUMNS = {
    "orders": ["order_id", "customer_id", "order_status", PURCHASE_TIME, DELIVERY_TIME],
    "order_items": ["order_id", "product_id", "seller_id", "price"],
    "order_payments": ["order_id", "payment_value"],
    "order_reviews": ["order_id", "review_id", "review_score"],
    "customers": ["customer_id", "customer_state"],
}
_TABLE_NAMES = [spec.name for spec in refined.ANALYSED_TABLES]


def build_refined_with_sums(
    spark: SparkSession, trusted_root: str, refined_root: str
) -> DataFrame:
    """Run `build_refined` and store its aggregates so the first incremental load can reuse them."""

    def with_stored_aggregates(
        aggregate: _IncrementalAggregate,
    ) -> refined.RefinedTable:
        def build_report(spark: SparkSession, source: Source) -> DataFrame:
            market = Marketplace(spark, source)
            return aggregate.finish(
                market,
                _write_aggregates(aggregate, aggregate.parts(market), refined_root, 0),
            )

        return replace(aggregate.table, report=build_report)

    state_path = _get_aggregates_path(refined_root, "_STATE")
    fingerprint = _get_trusted_fingerprint(spark, trusted_root)
    overrides = {
        aggregate.table: with_stored_aggregates(aggregate)
        for aggregate in _INCREMENTAL_AGGREGATES
    }
    tables = [overrides.get(table, table) for table in refined.REFINED_TABLES]
    storage.write_state_file(spark, state_path, {})
    summary = refined.build_refined(spark, trusted_root, refined_root, only=tables)
    storage.write_state_file(spark, state_path, {"trusted": fingerprint, "slot": 0})
    return summary


def load_order_updates(
    spark: SparkSession, lake_root: str, updates: DataFrame
) -> DataFrame:
    """Merge one batch of raw `updates` into the lake and refresh the affected refined tables.

    The result matches a full rebuild, and tables that do not depend on orders are left untouched.
    Batches may arrive out of order or be replayed. To recover from an interrupted batch, rerun it
    or run any later one. Returns the full output of `read_published_rows`.
    """
    lake = Lake(lake_root)
    orders_path = storage.join_path(lake.trusted, "orders")
    state_path = _get_aggregates_path(lake.refined, "_STATE")
    StoredTable(spark, orders_path).recover()
    trusted = read_trusted_zone(spark, lake.trusted, _TABLE_NAMES)
    saved_state = storage.read_state_file(spark, state_path) or {
        "trusted": None,
        "slot": 0,
    }
    is_incremental = saved_state["trusted"] == _get_trusted_fingerprint(
        spark, lake.trusted
    )
    slot = 1 - saved_state["slot"]

    updates = materialize(
        Marketplace(spark, {"order_updates": updates})["order_updates"]
    )
    if is_incremental:
        order_filter = KeyFilter(updates, "order_id")
        orders_before = _read_current_orders(spark, orders_path, order_filter)
    storage.write_state_file(spark, state_path, {})
    trusted["orders"] = merge_order_updates(spark, orders_path, updates)
    market = Marketplace(spark, trusted)
    if is_incremental:
        orders_after = _read_current_orders(spark, orders_path, order_filter)
        customer_filter = KeyFilter(
            union_by_name([orders_before, orders_after]), "customer_id"
        )
        filtered_tables = _narrowed(spark, trusted, order_filter, customer_filter)
        old_market, new_market = (
            Marketplace(spark, filtered_tables, orders=df)
            for df in (orders_before, orders_after)
        )

    def publish(aggregate: _IncrementalAggregate) -> None:
        folder = aggregate.table.folder
        partials_df = aggregate.parts(new_market if is_incremental else market)
        if is_incremental:
            measure_cols = partials_df.drop(*aggregate.keys).columns
            retractions_df = aggregate.parts(old_market).withColumns(
                {name: -F.col(name) for name in measure_cols}
            )
            previous_df = read_table(
                spark,
                _get_aggregates_path(lake.refined, folder, str(saved_state["slot"])),
            )
            partials_df = union_by_name([previous_df, retractions_df, partials_df])
        agg_df = _write_aggregates(aggregate, partials_df, lake.refined, slot)
        StoredTable(spark, storage.join_path(lake.refined, folder)).write(
            aggregate.finish(market, agg_df)
        )

    run_each(spark, publish, _INCREMENTAL_AGGREGATES)
    storage.write_state_file(
        spark,
        state_path,
        {"trusted": _get_trusted_fingerprint(spark, lake.trusted), "slot": slot},
    )
    return read_published_rows(spark, lake.refined)


def _get_aggregates_path(refined_root: str, *names: str) -> str:
    return storage.join_path(refined_root, "_sums", *names)


def _write_aggregates(
    aggregate: _IncrementalAggregate,
    partials_df: DataFrame,
    refined_root: str,
    slot: int,
) -> DataFrame:
    measure_cols = partials_df.drop(*aggregate.keys).columns
    agg_df = partials_df.groupBy(*aggregate.keys).agg(
        *(F.sum(name).alias(name) for name in measure_cols)
    )
    path = _get_aggregates_path(refined_root, aggregate.table.folder, str(slot))
    return write_table(agg_df.filter(F.col(aggregate.count) > 0), path)


def _get_trusted_fingerprint(spark: SparkSession, trusted_root: str) -> list[list[int]]:
    """Return a file metadata fingerprint that changes whenever a trusted table is written."""

    def get_table_fingerprint(table: str) -> list[int]:
        path = storage.join_path(trusted_root, table)
        file_system, location = storage.resolve(spark, path)
        content_summary = file_system.getContentSummary(location)
        markers = file_system.globStatus(
            storage.resolve(spark, storage.join_path(path, "_SUCCESS"))[1]
        )
        modification_times = [marker.getModificationTime() for marker in markers or ()]
        return [
            content_summary.getFileCount(),
            content_summary.getLength(),
            *modification_times,
        ]

    return run_each(spark, get_table_fingerprint, _TABLE_NAMES)


def _read_current_orders(spark: SparkSession, path: str, ids: KeyFilter) -> DataFrame:
    return materialize(
        StoredTable.at(spark, path)
        .read(ids.pick)
        .select(_AGGREGATE_INPUT_COLUMNS["orders"])
    )


def _narrowed(
    spark: SparkSession,
    trusted: Mapping[str, DataFrame],
    ids: KeyFilter,
    accounts: KeyFilter,
) -> dict[str, DataFrame]:
    """Return the trusted tables with order details and customers filtered to the given keys."""
    key_filters = {
        "order_items": ids,
        "order_payments": ids,
        "order_reviews": ids,
        "customers": accounts,
    }

    def filter_table(table: str) -> DataFrame:
        return materialize(
            key_filters[table].pick(
                trusted[table].select(_AGGREGATE_INPUT_COLUMNS[table])
            )
        )

    return {
        **trusted,
        **dict(zip(key_filters, run_each(spark, filter_table, key_filters))),
    }
