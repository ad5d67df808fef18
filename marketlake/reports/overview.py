"""Summary statistics for exploring a marketplace, mostly computed from a single table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.numbers import (
    amount,
    to_cents,
    mean_amount,
    ratio,
    rounded_ratio,
)
from marketlake.functions.text import is_not_blank
from marketlake.functions.times import delivery_bucket, year_month
from marketlake.operators.joins import union_by_name
from marketlake.operators.ranking import (
    filter_to_top_groups,
    pivot_fill,
    top_groups,
    top_k,
)
from marketlake.reports.categories import monthly_category_orders
from marketlake.reports.delivery import plausible_deliveries
from marketlake.reports.relations import (
    ANSWER_TIME,
    DELIVERY_TIME,
    PURCHASE_TIME,
    item_totals,
    order_sellers,
    payment_aggregates,
)
from marketlake.reports.sellers import MIN_RANKED_ORDERS
from marketlake.specs import MAX_NEGATIVE_SCORE, MARKETPLACE_TABLES
from marketlake.tables import Marketplace, Source


def table_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows in each trusted table."""
    market = Marketplace(spark, source)
    return union_by_name(
        market[spec.name].agg(
            F.lit(spec.name).alias("table_name"), F.count("*").alias("row_count")
        )
        for spec in MARKETPLACE_TABLES
    )


def orders_by_status(spark: SparkSession, source: Source) -> DataFrame:
    """Count order rows, and those with a delivery timestamp, per raw status value."""
    return (
        Marketplace(spark, source)["orders"]
        .groupBy("order_status")
        .agg(
            F.count("*").alias("order_rows"),
            F.count(DELIVERY_TIME).alias("with_delivery"),
        )
    )


def orders_by_month_and_status(spark: SparkSession, source: Source) -> DataFrame:
    """Count order rows per purchase month and status."""
    return (
        Marketplace(spark, source)["orders"]
        .groupBy(year_month(PURCHASE_TIME).alias("year_month"), "order_status")
        .agg(F.count("*").alias("order_rows"))
    )


def orders_by_payment_type(spark: SparkSession, source: Source) -> DataFrame:
    """Count payments and distinct orders per payment type."""
    return (
        Marketplace(spark, source)["order_payments"]
        .groupBy("payment_type")
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.count("*").alias("payments"),
        )
    )


def seller_turnover(spark: SparkSession, source: Source) -> DataFrame:
    """Sum item prices and freight per seller, over orders of any status."""
    return (
        Marketplace(spark, source)["order_items"]
        .filter(is_not_blank("seller_id"))
        .groupBy("seller_id")
        .agg(
            amount(F.sum(to_cents("price"))).alias("price_total"),
            amount(F.sum(to_cents("freight_value"))).alias("freight_total"),
        )
    )


def established_sellers(
    spark: SparkSession, source: Source, *, min_orders: int = MIN_RANKED_ORDERS
) -> DataFrame:
    """Return sellers with at least `min_orders` distinct orders of any status."""
    return (
        order_sellers(Marketplace(spark, source))
        .groupBy("seller_id")
        .agg(F.count("*").alias("total_orders"))
        .filter(F.col("total_orders") >= min_orders)
    )


def payment_by_installments(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the unrounded mean payment value per installment count."""
    return (
        Marketplace(spark, source)["order_payments"]
        .groupBy("payment_installments")
        .agg(*payment_aggregates())
        .select(
            "payment_installments",
            ratio("paid_cents", F.col("paid_values") * 100).alias("avg_value"),
        )
    )


def product_price_ranges(spark: SparkSession, source: Source) -> DataFrame:
    """Return the minimum and maximum sale price per product."""
    return (
        Marketplace(spark, source)["order_items"]
        .groupBy("product_id")
        .agg(F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    )


def seller_averages(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each seller's mean units per order and mean price, rounded for display."""
    return (
        order_sellers(Marketplace(spark, source))
        .groupBy("seller_id")
        .agg(
            rounded_ratio(F.sum("units"), F.count("*"), 1).alias("units_per_order"),
            mean_amount(F.sum("price_cents"), F.sum("priced_units")).alias("avg_price"),
        )
    )


def negative_reviews_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Count total and negative reviews by the month they were answered."""
    is_negative = F.col("review_score") <= MAX_NEGATIVE_SCORE
    return (
        Marketplace(spark, source)["order_reviews"]
        .groupBy(year_month(ANSWER_TIME).alias("year_month"))
        .agg(
            F.count("*").alias("reviews"),
            F.count_if(is_negative).alias("negative_reviews"),
        )
    )


def deliveries_by_bucket(spark: SparkSession, source: Source) -> DataFrame:
    """Count order rows per delivery-time bucket, including those without reviews."""
    return (
        plausible_deliveries(spark, source)
        .groupBy(delivery_bucket("delivery_days").alias("delivery_bucket"))
        .agg(F.count("*").alias("order_rows"))
    )


def installments_by_payment_type(spark: SparkSession, source: Source) -> DataFrame:
    """Count payments per installment count, pivoted on the raw payment type."""
    payments = Marketplace(spark, source)["order_payments"]
    counts = payments.groupBy("payment_installments", "payment_type").count()
    return pivot_fill(counts, "payment_installments", "payment_type", "count")


def largest_orders(spark: SparkSession, source: Source, *, k: int = 20) -> DataFrame:
    """Return the top `k` orders by total price."""
    orders = item_totals(Marketplace(spark, source))
    totals = orders.select(
        "order_id", "units", amount("price_cents").alias("price_total")
    )
    return top_k(totals, "price_total", k, ["order_id"])


def customers_by_city(spark: SparkSession, source: Source) -> DataFrame:
    """Count customer rows per state and raw city name, sorted by state, then descending count."""
    return (
        Marketplace(spark, source)["customers"]
        .groupBy("customer_state", "customer_city")
        .agg(F.count("*").alias("accounts"))
        .orderBy("customer_state", F.desc("accounts"), "customer_city")
    )


def leading_categories(spark: SparkSession, source: Source, *, n: int = 5) -> DataFrame:
    """Return the top `n` categories by the sum of their monthly order counts."""
    return top_groups(
        monthly_category_orders(spark, source), "category", "total_orders", n
    )


def leading_category_months(
    spark: SparkSession, source: Source, *, n: int = 5
) -> DataFrame:
    """Return monthly order counts, filtered to the `leading_categories`."""
    return filter_to_top_groups(
        monthly_category_orders(spark, source), "category", "total_orders", n
    )


def monthly_orders_preview(
    spark: SparkSession, source: Source, *, n: int = 50
) -> DataFrame:
    """Return the first `n` rows of `monthly_category_orders`, preserving its sort order."""
    return monthly_category_orders(spark, source).limit(n)
