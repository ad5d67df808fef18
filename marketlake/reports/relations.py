"""Joins and aggregations shared by the reports.

Trusted tables retain duplicate rows and keys, which fan out in an inner join. To avoid this, the
helpers here pre-aggregate to one row per key with a row count. Reports multiply the counts, which
gives the same results as the plain join at a cost that stays linear however often a key repeats.
Spark prunes the aggregates that a report does not use.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.numbers import to_cents
from marketlake.functions.text import is_not_blank
from marketlake.functions.times import calendar_days
from marketlake.operators.joins import lookup
from marketlake.specs import DELIVERED, MAX_NEGATIVE_SCORE
from marketlake.tables import Marketplace

PURCHASE_TIME = "order_purchase_timestamp"
DELIVERY_TIME = "order_delivered_customer_date"
ESTIMATED_TIME = "order_estimated_delivery_date"
ANSWER_TIME = "review_answer_timestamp"


def weighted_count(count_col: str, weight_col: str) -> Column:
    """Count joined rows as the sum of `count_col` multiplied by `weight_col`."""
    return F.sum(F.col(count_col) * F.col(weight_col))


def weighted_sum(value_col: str, *weight_cols: str) -> Column:
    """Sum `value_col` over joined rows, weighting each row by the product of `weight_cols`.

    For a key that is hot in several tables, the product can overflow any integer type. Doubles
    avoid this overflow and are exact for integers up to 9e15, regardless of summation order.
    """
    return F.sum(
        math.prod(map(F.col, weight_cols), start=F.col(value_col).cast("double"))
    )


def orders_with_status(market: Marketplace, status: str | None) -> DataFrame:
    """Return order rows that match `status` exactly, or all rows if it is `None`."""
    orders = market["orders"]
    return orders if status is None else orders.filter(F.col("order_status") == status)


def orders_with_purchase_time(market: Marketplace) -> DataFrame:
    """Return order rows of any status with a non-null purchase timestamp."""
    return market["orders"].filter(F.col(PURCHASE_TIME).isNotNull())


def order_row_counts(orders: DataFrame) -> DataFrame:
    """Count rows per `order_id` as `order_rows`."""
    return orders.groupBy("order_id").agg(F.count("*").alias("order_rows"))


def customer_value_counts(market: Marketplace, column: str) -> DataFrame:
    """Count customer rows per `customer_id` and `column` value as `accounts`."""
    return (
        market["customers"]
        .groupBy("customer_id", column)
        .agg(F.count("*").alias("accounts"))
    )


def with_customer_state(
    market: Marketplace, orders: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join order rows to each distinct `customer_state` of their customer, with weight `accounts`."""
    return lookup(
        orders, customer_value_counts(market, "customer_state"), "customer_id", how
    )


def customers_with_buyer_id(market: Marketplace) -> DataFrame:
    """Return customer rows with a non-blank `buyer_id`, which identifies the account holder."""
    buyer_id = F.col("customer_unique_id").alias("buyer_id")
    return (
        market["customers"]
        .select("customer_id", buyer_id)
        .filter(is_not_blank("buyer_id"))
    )


def with_buyer(market: Marketplace, activity: DataFrame) -> DataFrame:
    """Join each row to every distinct `buyer_id` of its `customer_id`.

    A shared account can have many buyers, so aggregate `activity` to a few rows per account first
    to limit fan-out.
    """
    return lookup(activity, customers_with_buyer_id(market).distinct(), "customer_id")


def _earliest_times() -> list[Column]:
    return [
        F.min(PURCHASE_TIME).alias("purchased_at"),
        F.min(DELIVERY_TIME).alias("delivered_at"),
        F.min(ESTIMATED_TIME).alias("estimated_at"),
        calendar_days(F.min(PURCHASE_TIME), F.min(DELIVERY_TIME)).alias(
            "delivery_days"
        ),
    ]


def order_times(market: Marketplace) -> DataFrame:
    """Return one row per order with its earliest timestamps and the resulting `delivery_days`."""
    return market["orders"].groupBy("order_id").agg(*_earliest_times())


def order_summaries(market: Marketplace) -> DataFrame:
    """Return `order_times` plus the minimum `customer_state` and whether any row `is_delivered`."""
    states = (
        market["customers"]
        .groupBy("customer_id")
        .agg(F.min("customer_state").alias("state"))
    )
    return (
        lookup(market["orders"], states, "customer_id", "left")
        .groupBy("order_id")
        .agg(
            F.min("state").alias("customer_state"),
            F.bool_or(F.col("order_status").eqNullSafe(DELIVERED)).alias(
                "is_delivered"
            ),
            *_earliest_times(),
        )
    )


def product_categories(market: Marketplace) -> DataFrame:
    """Count joined catalogue rows per `product_id` and English `category` as `listings`.

    Products with no translation row are dropped. A null translation is a separate category.
    """
    if (precomputed := market.prepared("product_categories")) is not None:
        return precomputed
    translations = (
        market["category_translation"]
        .groupBy(
            "product_category_name",
            F.col("product_category_name_english").alias("category"),
        )
        .count()
    )
    return (
        lookup(market["products"], translations, "product_category_name")
        .groupBy("product_id", "category")
        .agg(F.sum("count").alias("listings"))
    )


def categorised_items(market: Marketplace) -> DataFrame:
    """Join item rows to each distinct `category` of their product, with weight `listings`."""
    return lookup(market["order_items"], product_categories(market), "product_id")


def order_categories(market: Marketplace) -> DataFrame:
    """Aggregate `units` and `price_cents` per `order_id` and `category`.

    The result has at most one row per order and translation, so joins on `order_id` are not skewed.
    """
    return (
        categorised_items(market)
        .groupBy("order_id", "category")
        .agg(
            F.sum("listings").alias("units"),
            F.sum(to_cents("price").cast("double") * F.col("listings")).alias(
                "price_cents"
            ),
        )
    )


def items_for_orders(market: Marketplace, orders: DataFrame) -> DataFrame:
    """Return the item rows that belong to `orders`."""
    order_ids = orders.select("order_id").distinct()
    return lookup(market["order_items"], order_ids, "order_id", "left_semi")


def order_sellers(market: Marketplace) -> DataFrame:
    """Aggregate `units`, `priced_units` and `price_cents` per order and non-blank `seller_id`."""
    return (
        market["order_items"]
        .filter(is_not_blank("seller_id"))
        .groupBy("order_id", "seller_id")
        .agg(
            F.count("*").alias("units"),
            F.count("price").alias("priced_units"),
            F.sum(to_cents("price")).alias("price_cents"),
        )
    )


def item_totals(market: Marketplace) -> DataFrame:
    """Aggregate `units`, `price_cents` and `freight_cents` per `order_id`."""
    return (
        market["order_items"]
        .groupBy("order_id")
        .agg(
            F.count("*").alias("units"),
            F.sum(to_cents("price")).alias("price_cents"),
            F.sum(to_cents("freight_value")).alias("freight_cents"),
        )
    )


def payment_aggregates() -> list[Column]:
    """Return the aggregates for `payments`, `paid_values` (non-null count) and `paid_cents`."""
    return [
        F.count("*").alias("payments"),
        F.count("payment_value").alias("paid_values"),
        F.sum(to_cents("payment_value")).alias("paid_cents"),
    ]


def payment_totals(market: Marketplace) -> DataFrame:
    """Compute `payment_aggregates` per `order_id`."""
    return market["order_payments"].groupBy("order_id").agg(*payment_aggregates())


def review_totals(
    market: Marketplace, max_score: int = MAX_NEGATIVE_SCORE
) -> DataFrame:
    """Aggregate `reviews`, `scores` (non-null count), `score_sum` and `negatives` per order."""
    precomputed = market.prepared("review_totals")
    if precomputed is not None and max_score == MAX_NEGATIVE_SCORE:
        return precomputed
    return (
        market["order_reviews"]
        .groupBy("order_id")
        .agg(
            F.count("*").alias("reviews"),
            F.count("review_score").alias("scores"),
            F.sum("review_score").alias("score_sum"),
            F.count_if(F.col("review_score") <= max_score).alias("negatives"),
        )
    )
