"""Order-level tables for downstream analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.numbers import amount, zero_if_null, ratio
from marketlake.operators.running import (
    WindowOrdering,
    preceding_max,
    next_value,
    row_number,
)
from marketlake.reports.relations import (
    item_totals,
    order_summaries,
    payment_totals,
    review_totals,
)
from marketlake.sources import storage
from marketlake.sources.parquet import write_table
from marketlake.tables import Marketplace, Source
from marketlake.workspace import make_unique_path


def order_facts(
    spark: SparkSession, source: Source, *, refined_root: str | None = None
) -> DataFrame:
    """Write and return the refined table `order_facts`, with one denormalised row per order.

    Items, payments and reviews are aggregated per order before joining. This avoids fan-out and
    leaves all four inputs already partitioned by the join key.
    """
    market = Marketplace(spark, source)
    facts = (
        order_summaries(market)
        .join(item_totals(market), "order_id", "left")
        .join(payment_totals(market), "order_id", "left")
        .join(review_totals(market), "order_id", "left")
        .select(
            "order_id",
            "customer_state",
            "is_delivered",
            "purchased_at",
            "delivered_at",
            "delivery_days",
            zero_if_null("units").alias("units"),
            amount("price_cents").alias("price_total"),
            amount("freight_cents").alias("freight_total"),
            zero_if_null("payments").alias("payments"),
            amount("paid_cents").alias("paid_total"),
            zero_if_null("reviews").alias("reviews"),
            ratio("score_sum", "scores").alias("avg_review_score"),
        )
    )
    root = refined_root or storage.join_path(make_unique_path(spark, "lake"), "refined")
    return write_table(facts, storage.join_path(root, "order_facts"))


def order_status_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build an SCD Type 2 history of each order's status from its extracted versions.

    Versions with the same extraction time are deduplicated, keeping the largest `update_id`.
    Reverting to an earlier status starts a new period.
    """
    versions = (
        Marketplace(spark, source)["order_updates"]
        .groupBy("order_id", F.col("extracted_at").alias("valid_from"))
        .agg(F.max_by("order_status", "update_id").alias("order_status"))
    )
    window = WindowOrdering(by=["order_id"], sort=["valid_from"])
    previous_version = preceding_max(F.struct("valid_from", "order_status"))
    status_changes = window.scan(
        window.split(versions), previous=previous_version
    ).filter(
        F.col("previous").isNull()
        | ~F.col("previous.order_status").eqNullSafe(F.col("order_status"))
    )
    return window.scan(
        status_changes, period_no=row_number(), valid_to=next_value("valid_from")
    ).select(
        "order_id",
        F.col("period_no").cast("int"),
        "order_status",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
