"""Row-level views for analysts: the cleaned, filtered and joined rows behind the reports.

In joined views, `copies` is the number of identical rows that a plain inner join would produce.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.numbers import amount, to_cents, zero_if_null, ratio
from marketlake.functions.text import short_label
from marketlake.functions.times import (
    calendar_days,
    elapsed_days,
    iso_label,
    minute_label,
    parse_strict_time,
    utc_date,
    year_month,
)
from marketlake.operators.cleaning import (
    cast_timestamps,
    stamp_ingestion,
    with_normalized_column_names,
)
from marketlake.operators.joins import lookup
from marketlake.reports.relations import (
    ANSWER_TIME,
    DELIVERY_TIME,
    ESTIMATED_TIME,
    PURCHASE_TIME,
    categorised_items,
    orders_with_status,
)
from marketlake.specs import DELIVERED, ORDER_TIMESTAMP_COLUMNS
from marketlake.tables import Marketplace, Source


def seller_directory(spark: SparkSession, source: Source) -> DataFrame:
    """Return the trusted seller rows."""
    return Marketplace(spark, source)["sellers"]


def keyed_items(spark: SparkSession, source: Source) -> DataFrame:
    """Return the items that have both an `order_id` and a `product_id`."""
    return Marketplace(spark, source)["order_items"]


def typed_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return all raw orders, including those cleaning drops, with the five timestamp columns cast."""
    return cast_timestamps(
        with_normalized_column_names(Marketplace(spark, source).raw("orders")),
        ORDER_TIMESTAMP_COLUMNS,
    )


def stamped_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers in their trusted zone format, with the current ingestion timestamp."""
    return stamp_ingestion(Marketplace(spark, source)["customers"])


def orders_in_status(
    spark: SparkSession, source: Source, *, status: str = DELIVERED
) -> DataFrame:
    """Return the orders with the given status. Matching is case- and whitespace-sensitive."""
    return orders_with_status(Marketplace(spark, source), status)


def timed_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return the orders with non-null purchase and delivery timestamps."""
    orders = Marketplace(spark, source)["orders"]
    return orders.select("order_id", PURCHASE_TIME, DELIVERY_TIME).dropna()


def item_charges(spark: SparkSession, source: Source) -> DataFrame:
    """Return each item's price plus freight, treating nulls as zero."""
    return Marketplace(spark, source)["order_items"].select(
        "order_id",
        F.col("order_item_id").alias("position"),
        amount(
            zero_if_null(to_cents("price")) + zero_if_null(to_cents("freight_value"))
        ).alias("charge"),
    )


def _join_dimension(
    df: DataFrame, dim_df: DataFrame, key: str, *columns: str
) -> DataFrame:
    return lookup(
        df, dim_df.groupBy(key, *columns).agg(F.count("*").alias("copies")), key
    )


def orders_with_state(spark: SparkSession, source: Source) -> DataFrame:
    """Join each order row to its customer's state."""
    market = Marketplace(spark, source)
    orders = market["orders"].select("customer_id", "order_id", "order_status")
    return _join_dimension(orders, market["customers"], "customer_id", "customer_state")


def payments_with_status(spark: SparkSession, source: Source) -> DataFrame:
    """Join each payment to its order's status."""
    market = Marketplace(spark, source)
    payments = market["order_payments"].select(
        "order_id", "payment_type", "payment_value"
    )
    return _join_dimension(payments, market["orders"], "order_id", "order_status")


def items_with_status(spark: SparkSession, source: Source) -> DataFrame:
    """Join each item to its order's status."""
    market = Marketplace(spark, source)
    items = market["order_items"].select("order_id", "product_id", "seller_id", "price")
    return _join_dimension(items, market["orders"], "order_id", "order_status")


def reviews_with_status(spark: SparkSession, source: Source) -> DataFrame:
    """Join each review to its order's status."""
    market = Marketplace(spark, source)
    reviews = market["order_reviews"].select("order_id", "review_id", "review_score")
    return _join_dimension(reviews, market["orders"], "order_id", "order_status")


def items_with_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Join each item to its order's review scores, even if the order is missing from `orders`."""
    market = Marketplace(spark, source)
    items = market["order_items"].select("order_id", "product_id", "seller_id")
    return _join_dimension(items, market["order_reviews"], "order_id", "review_score")


def items_with_category(spark: SparkSession, source: Source) -> DataFrame:
    """Join each item to its product's English category name."""
    return categorised_items(Marketplace(spark, source)).select(
        "order_id", "product_id", "price", "category", F.col("listings").alias("copies")
    )


def items_with_seller(spark: SparkSession, source: Source) -> DataFrame:
    """Join each item to its seller's city and state."""
    market = Marketplace(spark, source)
    items = market["order_items"].select("seller_id", "order_id", "price")
    return _join_dimension(
        items, market["sellers"], "seller_id", "seller_city", "seller_state"
    )


def dated_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return each review's answer date, numeric score and score label, for charting."""
    return Marketplace(spark, source)["order_reviews"].select(
        "review_id",
        utc_date(ANSWER_TIME).alias("answer_date"),
        F.col("review_score").cast("double").alias("score"),
        F.col("review_score").cast("string").alias("score_label"),
    )


def seller_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Map each `seller_id` to its chart label, so that sellers can be looked up from a chart."""
    sellers = Marketplace(spark, source)["sellers"].select("seller_id").distinct()
    return sellers.withColumn("label", short_label("seller_id"))


def delivery_promises(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order row's promised lead time and delivery delay, in calendar days."""
    return Marketplace(spark, source)["orders"].select(
        "order_id",
        calendar_days(PURCHASE_TIME, ESTIMATED_TIME).alias("promised_days"),
        calendar_days(ESTIMATED_TIME, DELIVERY_TIME).alias("days_late"),
    )


def delivery_stages(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order row's seller handling and carrier transit time, in full 24-hour periods."""
    handover_column = "order_delivered_carrier_date"
    return Marketplace(spark, source)["orders"].select(
        "order_id",
        elapsed_days(PURCHASE_TIME, handover_column).alias("seller_days"),
        elapsed_days(handover_column, DELIVERY_TIME).alias("carrier_days"),
    )


def shipping_deadlines(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each item's shipping deadline, which cleaning leaves as a string. Null if incomplete."""
    return Marketplace(spark, source)["order_items"].select(
        "order_id",
        "seller_id",
        parse_strict_time("shipping_limit_date").alias("ship_by"),
    )


def purchase_time_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Format each order row's purchase time as a month key, a display label and an ISO string."""
    return Marketplace(spark, source)["orders"].select(
        "order_id",
        year_month(PURCHASE_TIME).alias("year_month"),
        minute_label(PURCHASE_TIME).alias("displayed"),
        iso_label(PURCHASE_TIME).alias("iso"),
    )


def freight_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Return each item's freight as a percentage of its price, or null if the price is zero."""
    return Marketplace(spark, source)["order_items"].select(
        "order_id",
        "product_id",
        ratio(to_cents("freight_value"), to_cents("price"), 100).alias("freight_pct"),
    )
