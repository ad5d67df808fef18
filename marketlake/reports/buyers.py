"""Buyer counts and retention. A buyer is a person with one or more customer accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.times import month_label, month_number, year_month
from marketlake.operators.joins import lookup
from marketlake.reports.relations import (
    PURCHASE_TIME,
    customers_with_buyer_id,
    orders_with_purchase_time,
    order_categories,
    with_buyer,
)
from marketlake.sources.parquet import write_table
from marketlake.tables import Marketplace, Source
from marketlake.workspace import make_unique_path

# 2^14 registers make a sketch of at most 16 KB with a standard error of 0.8%.
SKETCH_REGISTER_BITS = 14


def buyer_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly buyer retention, with cohorts defined by first purchase month."""
    market = Marketplace(spark, source)
    customer_months = orders_with_purchase_time(market).select(
        "customer_id", month_number(PURCHASE_TIME).alias("month")
    )
    buyer_months = (
        with_buyer(market, customer_months.distinct())
        .select("buyer_id", "month")
        .distinct()
    )
    # Deduplication leaves at most one row per buyer and month, which limits skew in the window.
    cohorts = (
        buyer_months.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("buyer_id"))
        )
        .groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since"))
        .agg(F.count("*").alias("buyers"))
        .withColumn("cohort_size", F.max("buyers").over(Window.partitionBy("cohort")))
    )
    return cohorts.select(
        month_label("cohort").alias("cohort_month"),
        "months_since",
        "buyers",
        "cohort_size",
        (F.col("buyers") / F.col("cohort_size")).alias("retention"),
    )


def monthly_buyer_sketches(spark: SparkSession, source: Source) -> DataFrame:
    """Build a HyperLogLog sketch of buyers for each `category` and `year_month`."""
    market = Marketplace(spark, source)
    orders = orders_with_purchase_time(market).withColumn(
        "year_month", year_month(PURCHASE_TIME)
    )
    purchases = lookup(orders, order_categories(market), "order_id")
    active_customers = purchases.select(
        "customer_id", "category", "year_month"
    ).distinct()
    # Pre-aggregate to one sketch per account so that shared accounts do not fan out the join.
    sketch = F.hll_sketch_agg("buyer_id", SKETCH_REGISTER_BITS).alias("sketch")
    return (
        lookup(
            active_customers,
            customers_with_buyer_id(market).groupBy("customer_id").agg(sketch),
            "customer_id",
        )
        .groupBy("category", "year_month")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )


def estimate_buyers_from_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct buyers per category by month, year and overall (`all`)."""
    periods = F.array("year_month", F.substring("year_month", 1, 4), F.lit("all"))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("category", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"))
    )


def approx_category_buyers(
    spark: SparkSession, source: Source, *, sketch_path: str | None = None
) -> DataFrame:
    """Store monthly buyer sketches and estimate distinct buyers for every period from them."""
    path = sketch_path or make_unique_path(spark, "buyer-sketches")
    return estimate_buyers_from_sketches(
        write_table(monthly_buyer_sketches(spark, source), path)
    )
