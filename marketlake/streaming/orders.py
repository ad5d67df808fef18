"""Streaming jobs for orders, order items, payments and order updates.

Each job takes a raw streaming DataFrame and returns the running query. No job sets a watermark,
because orders can arrive months late and all of them must be counted. Static tables are reduced to
what the join needs and materialized once at startup, so batches do not recompute or shuffle them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake.functions.numbers import amount, mean_amount
from marketlake.functions.times import utc_date, year_month
from marketlake.operators.balancing import deduplicate_stream
from marketlake.operators.cleaning import clean, stamp_ingestion
from marketlake.reports.payments import totals_by_payment_type
from marketlake.reports.relations import (
    PURCHASE_TIME,
    customer_value_counts,
    order_categories,
    payment_totals,
)
from marketlake.specs import (
    DELIVERED,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_UPDATES,
    ORDERS,
)
from marketlake.streaming.sinks import Sink
from marketlake.streaming.standing import BucketedStaticTable
from marketlake.tables import Marketplace, Source

FIRST_SEEN_MONTH = "first_seen_month"


def keep_trusted_items(items: DataFrame, sink: Sink) -> StreamingQuery:
    """Clean incoming order items and append them to the trusted table."""
    return sink.append(stamp_ingestion(clean(items, ORDER_ITEMS)))


def keep_payment_totals(payments: DataFrame, sink: Sink) -> StreamingQuery:
    """Publish the running count, total and average value for each payment type."""
    return sink.publish(totals_by_payment_type(clean(payments, ORDER_PAYMENTS)))


def _clean_purchases(orders: DataFrame) -> DataFrame:
    return clean(orders, ORDERS).filter(F.col(PURCHASE_TIME).isNotNull())


def keep_monthly_category_orders(
    orders: DataFrame, source: Source, sink: Sink
) -> StreamingQuery:
    """Publish distinct order counts by month and category. Resent orders are counted once."""
    marketplace = Marketplace(orders.sparkSession, source)
    category_lookup = BucketedStaticTable(
        order_categories(marketplace).select("order_id", "category"), "order_id"
    )
    order_months = _clean_purchases(orders).select(
        "order_id", year_month(PURCHASE_TIME).alias("year_month")
    )
    group_keys = ["year_month", "category"]

    def compute_order_measures(batch_df: DataFrame) -> DataFrame:
        return category_lookup.joined_to(batch_df).select(
            *group_keys, F.lit(1).alias("total_orders")
        )

    return sink.accumulate(
        deduplicate_stream(order_months), group_keys, compute_order_measures
    )


def keep_daily_tickets(orders: DataFrame, source: Source, sink: Sink) -> StreamingQuery:
    """Publish payment volume and average payment by purchase date and customer state."""
    marketplace = Marketplace(orders.sparkSession, source)
    state_lookup = BucketedStaticTable(
        customer_value_counts(marketplace, "customer_state"), "customer_id"
    )
    payments = BucketedStaticTable(payment_totals(marketplace), "order_id")
    group_keys = ["purchase_date", "customer_state"]

    def compute_payment_measures(batch_df: DataFrame) -> DataFrame:
        measures = ("payments", "paid_values", "paid_cents")
        return payments.joined_to(
            state_lookup.joined_to(batch_df), keys_from=batch_df
        ).select(
            *group_keys,
            *((F.col(name) * F.col("accounts")).alias(name) for name in measures),
        )

    def finalize_payment_totals(totals_df: DataFrame) -> DataFrame:
        return totals_df.select(
            *group_keys,
            "payments",
            amount("paid_cents").alias("total_value"),
            mean_amount("paid_cents", "paid_values").alias("avg_ticket"),
        )

    purchases = _clean_purchases(orders).select(
        "order_id", "customer_id", utc_date(PURCHASE_TIME).alias("purchase_date")
    )
    return sink.accumulate(
        purchases, group_keys, compute_payment_measures, finalize_payment_totals
    )


def keep_order_state(updates: DataFrame, sink: Sink) -> StreamingQuery:
    """Maintain the latest status of each order, handling out-of-order and duplicate updates.

    Each batch writes only the orders it changed. These changes are periodically compacted into the
    table, which is partitioned by the month each order was first seen.
    """
    delivered_at = F.when(F.col("order_status") == DELIVERED, F.col("extracted_at"))
    cleaned_updates = clean(updates, ORDER_UPDATES)
    order_states = (
        deduplicate_stream(
            cleaned_updates.select(
                "order_id", "update_id", "extracted_at", "order_status"
            )
        )
        .groupBy("order_id")
        .agg(
            F.max(F.struct("extracted_at", "update_id", "order_status")).alias(
                "latest"
            ),
            F.count("*").alias("versions"),
            F.min(delivered_at).alias("first_delivered_at"),
            year_month(F.min("extracted_at")).alias(FIRST_SEEN_MONTH),
        )
        .select(
            "order_id",
            "latest.update_id",
            "latest.extracted_at",
            "latest.order_status",
            "versions",
            "first_delivered_at",
            FIRST_SEEN_MONTH,
        )
    )
    return sink.upsert(order_states, ["order_id"], FIRST_SEEN_MONTH)
