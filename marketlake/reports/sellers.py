"""Seller revenue and rating reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.numbers import amount, zero_if_null, ratio, rounded_ratio
from marketlake.operators.joins import lookup
from marketlake.operators.ranking import top_k
from marketlake.operators.running import WindowOrdering, preceding_max, running_sum
from marketlake.reports.relations import (
    order_row_counts,
    order_sellers,
    orders_with_status,
    review_totals,
    weighted_sum,
)
from marketlake.specs import DELIVERED
from marketlake.tables import Marketplace, Source
from marketlake.workspace import materialize

# Sellers with fewer orders than this are excluded from rankings.
MIN_RANKED_ORDERS = 50
TOP_SELLERS = 20


def top_sellers(
    spark: SparkSession,
    source: Source,
    *,
    status: str | None = DELIVERED,
    min_orders: int = MIN_RANKED_ORDERS,
    k: int = TOP_SELLERS,
) -> DataFrame:
    """Return the top `k` sellers by revenue on reviewed orders in `status`, with average scores.

    Metrics are aggregated over item-review pairs: a second review doubles an order's revenue, and
    orders without a review are excluded. Use `seller_scorecard` to count each item once.
    """
    market = Marketplace(spark, source)
    return ranked_by_revenue(market, reviewed_sales(market, status), min_orders, k)


def reviewed_sales(market: Marketplace, status: str | None = DELIVERED) -> DataFrame:
    """Aggregate the revenue, order and score totals used by `top_sellers`, per `seller_id`."""
    orders = order_row_counts(orders_with_status(market, status)).join(
        review_totals(market), "order_id"
    )
    score_aggs = (
        weighted_sum(name, "order_rows", "units").alias(name)
        for name in ("score_sum", "scores")
    )
    return (
        lookup(order_sellers(market), orders, "order_id")
        .groupBy("seller_id")
        .agg(
            weighted_sum("price_cents", "order_rows", "reviews").alias("price_cents"),
            F.count("price_cents").alias("priced_orders"),
            F.count("*").alias("total_orders"),
            *score_aggs,
        )
    )


def ranked_by_revenue(
    market: Marketplace,
    sums: DataFrame,
    min_orders: int = MIN_RANKED_ORDERS,
    k: int = TOP_SELLERS,
) -> DataFrame:
    seller_columns = ["seller_id", "seller_city", "seller_state"]
    eligible_totals = sums.filter(F.col("total_orders") >= min_orders)
    revenue = F.when(
        F.col("priced_orders") > 0, amount(F.col("price_cents") * F.col("count"))
    )
    sellers = lookup(
        market["sellers"].groupBy(*seller_columns).count(), eligible_totals, "seller_id"
    ).select(
        *seller_columns,
        revenue.alias("total_revenue"),
        "total_orders",
        rounded_ratio("score_sum", "scores", 3).alias("avg_review_score"),
    )
    return top_k(sellers, "total_revenue", k, seller_columns)


def _delivered_totals(market: Marketplace) -> DataFrame:
    """Aggregate delivered orders by seller, counting each item and each review once."""
    delivered_order_ids = (
        orders_with_status(market, DELIVERED).select("order_id").distinct()
    )
    orders = delivered_order_ids.join(review_totals(market), "order_id", "left")
    return (
        lookup(order_sellers(market), orders, "order_id")
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("total_orders"),
            *(
                zero_if_null(F.sum(metric)).alias(metric)
                for metric in (
                    "units",
                    "price_cents",
                    "scores",
                    "score_sum",
                    "negatives",
                )
            ),
        )
    )


def seller_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return each seller's revenue, volume, rating and revenue rank on delivered orders.

    Sellers with equal revenue share a rank.
    """
    sellers = materialize(_delivered_totals(Marketplace(spark, source)))
    ordering = WindowOrdering(by=[], sort=[F.desc("price_cents")])
    counts_by_revenue = ordering.split(sellers.groupBy("price_cents").count())
    ranks = ordering.scan(counts_by_revenue, reached=running_sum("count")).select(
        "price_cents", (F.col("reached") - F.col("count") + 1).alias("revenue_rank")
    )
    return lookup(sellers, ranks, "price_cents").select(
        "seller_id",
        "units",
        "total_orders",
        amount("price_cents").alias("revenue"),
        F.col("scores").alias("reviews"),
        F.col("negatives").alias("negative_reviews"),
        ratio("score_sum", "scores").alias("avg_review_score"),
        "revenue_rank",
    )


def seller_revenue_rating_frontier(
    spark: SparkSession, source: Source, *, min_orders: int = MIN_RANKED_ORDERS
) -> DataFrame:
    """Return the sellers on the Pareto frontier of revenue and rating.

    In descending revenue order, a seller is dominated if and only if a preceding seller has a
    greater (score, revenue) pair. A running maximum therefore replaces a pairwise comparison.
    """
    candidates = (
        _delivered_totals(Marketplace(spark, source))
        .filter((F.col("total_orders") >= min_orders) & (F.col("scores") > 0))
        .select(
            "seller_id",
            amount("price_cents").alias("revenue"),
            "total_orders",
            rounded_ratio("score_sum", "scores", 3).alias("avg_review_score"),
        )
    )
    score_and_revenue = F.struct("avg_review_score", "revenue")
    ordering = WindowOrdering(
        by=[], sort=[F.desc("revenue"), F.desc("avg_review_score"), "seller_id"]
    )
    return (
        ordering.scan(
            ordering.split(candidates), rival=preceding_max(score_and_revenue)
        )
        .filter(F.col("rival").isNull() | (F.col("rival") <= score_and_revenue))
        .select(*candidates.columns)
    )
