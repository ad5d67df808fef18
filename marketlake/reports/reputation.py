"""Point-in-time seller ratings as of each purchase."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.numbers import zero_if_null, ratio
from marketlake.functions.times import MICROS_PER_DAY
from marketlake.operators.joins import lookup, union_by_name
from marketlake.operators.running import WindowOrdering, running_sum
from marketlake.reports.relations import (
    ANSWER_TIME,
    order_sellers,
    order_times,
    review_totals,
)
from marketlake.tables import Marketplace, Source
from marketlake.workspace import Snapshot, materialize

# An order is a hot key if its seller and review counts both exceed this, e.g. a placeholder id.
HOT_ORDER_THRESHOLD = 64

_SUM_COLUMNS = ("prior_reviews", "prior_points", "recent_reviews", "recent_points")


def seller_rating_at_purchase(
    spark: SparkSession,
    source: Source,
    *,
    recent_days: int = 90,
    crowd: int = HOT_ORDER_THRESHOLD,
) -> DataFrame:
    """Compute each seller's all-time and recent rating as of each purchase.

    Reviews are replicated to every seller of their order. Hot orders, with more than `crowd`
    sellers and reviews, also get their own running sums to limit fan-out. If a seller has fewer
    purchases than a hot order has distinct review timestamps, its purchases look up those sums
    instead, so the cost per seller-order pair is the smaller of the two counts.
    """
    market = Marketplace(spark, source)
    sales = order_sellers(market).select("order_id", "seller_id")
    purchase_times = order_times(market).filter(F.col("purchased_at").isNotNull())
    purchases = lookup(sales, purchase_times, "order_id").select(
        "order_id", "seller_id", F.unix_micros("purchased_at").alias("at")
    )
    reviews = (
        market["order_reviews"]
        .filter(F.col("review_score").isNotNull() & F.col(ANSWER_TIME).isNotNull())
        .groupBy("order_id", F.unix_micros(ANSWER_TIME).alias("at"))
        .agg(F.count("*").alias("reviews"), F.sum("review_score").alias("points"))
    )

    hot_orders = _find_hot_orders(market, crowd)
    skewed_sales = (
        None
        if hot_orders is None
        else _filter_sales_with_fewer_purchases(sales, purchases, reviews, hot_orders)
    )
    regular_sales = (
        sales
        if skewed_sales is None
        else sales.join(skewed_sales, sales.columns, "left_anti")
    )
    review_sums = _with_prior_review_sums(
        purchases, lookup(regular_sales, reviews, "order_id"), "seller_id", recent_days
    )
    if skewed_sales is not None:
        hot_order_sellers, hot_order_reviews = (
            df.withColumnRenamed("order_id", "crowded")
            for df in (
                skewed_sales,
                lookup(reviews, hot_orders, "order_id", "left_semi"),
            )
        )
        replicated_purchases = lookup(purchases, hot_order_sellers, "seller_id")
        review_sums = (
            union_by_name(
                [
                    review_sums,
                    _with_prior_review_sums(
                        replicated_purchases, hot_order_reviews, "crowded", recent_days
                    ),
                ]
            )
            .groupBy(*purchases.columns)
            .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        )
    return review_sums.select(
        "order_id",
        "seller_id",
        F.timestamp_micros("at").alias("purchased_at"),
        "prior_reviews",
        ratio("prior_points", "prior_reviews").alias("prior_score"),
        "recent_reviews",
        ratio("recent_points", "recent_reviews").alias("recent_score"),
    )


def _find_hot_orders(market: Marketplace, crowd: int) -> DataFrame | None:
    """Return the orders whose review and distinct seller counts both exceed `crowd`.

    Return `None` if no order has more than `crowd` reviews.
    """
    candidate_ids = (
        review_totals(market).filter(F.col("reviews") > crowd).select("order_id")
    )
    candidates = Snapshot(candidate_ids, count=F.count("*"))
    if not candidates.metrics["count"]:
        return None
    return materialize(
        lookup(market["order_items"], candidates.rows, "order_id", "left_semi")
        .groupBy("order_id")
        .agg(F.count_distinct("seller_id").alias("sellers"))
        .filter(F.col("sellers") > crowd)
    )


def _filter_sales_with_fewer_purchases(
    sales: DataFrame, purchases: DataFrame, reviews: DataFrame, hot_orders: DataFrame
) -> DataFrame:
    """Return hot-order sales whose seller has fewer purchases than the order has `reviews` rows."""
    review_counts = (
        lookup(reviews, hot_orders, "order_id", "left_semi").groupBy("order_id").count()
    )
    purchase_counts = purchases.groupBy("seller_id").agg(
        F.count("*").alias("purchases")
    )
    sales_with_counts = lookup(
        lookup(sales, review_counts, "order_id"), purchase_counts, "seller_id", "left"
    )
    return materialize(
        sales_with_counts.filter(zero_if_null("purchases") < F.col("count")).select(
            *sales.columns
        )
    )


def _with_prior_review_sums(
    purchases: DataFrame, reviews: DataFrame, partition_key: str, recent_days: int
) -> DataFrame:
    """Add to each purchase the sums of earlier `reviews` with the same `partition_key` value.

    A review is added one microsecond after its timestamp and expires from the recent sums
    `recent_days` later. Running sums avoid a range join between purchases and earlier reviews.
    """

    def build_delta(offset_micros: int, prior_sign: int, recent_sign: int) -> Column:
        terms = [
            F.col(name) * sign
            for sign in (prior_sign, recent_sign)
            for name in ("reviews", "points")
        ]
        fields = (term.alias(name) for term, name in zip(terms, _SUM_COLUMNS))
        return F.struct((F.col("at") + 1 + offset_micros).alias("at"), *fields)

    add_delta = build_delta(0, 1, 1)
    expire_delta = build_delta(recent_days * MICROS_PER_DAY, 0, -1)
    deltas = (
        reviews.groupBy(partition_key, "at")
        .agg(F.sum("reviews").alias("reviews"), F.sum("points").alias("points"))
        .select(partition_key, F.inline(F.array(add_delta, expire_delta)))
    )
    # Deltas have a null order_id, so they sort before purchases with the same timestamp.
    window = WindowOrdering(by=[partition_key], sort=["at", "order_id", "seller_id"])
    events = window.split(union_by_name([purchases, deltas]))
    running_totals = window.scan(
        events, **{name: running_sum(name) for name in _SUM_COLUMNS}
    )
    return running_totals.filter(F.col("order_id").isNotNull())
