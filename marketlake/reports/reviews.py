"""Review reports by category and by order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.numbers import rounded_ratio
from marketlake.operators.joins import lookup
from marketlake.operators.ranking import top_k
from marketlake.reports.relations import (
    ANSWER_TIME,
    order_row_counts,
    product_categories,
    review_totals,
    weighted_count,
)
from marketlake.specs import MAX_NEGATIVE_SCORE
from marketlake.tables import Marketplace, Source

# Minimum sample size: with fewer reviews, a category's negative rate is mostly noise.
MIN_REPORTABLE_REVIEWS = 30


def _totals_by_category(market: Marketplace, order_metrics: DataFrame) -> DataFrame:
    """Sum order-level metrics by `category`, counting each order once per item.

    Pre-aggregating by product shuffles the items only once and avoids skew from hot products.
    """
    metric_columns = [name for name in order_metrics.columns if name != "order_id"]
    return (
        lookup(market["order_items"], order_metrics, "order_id")
        .groupBy("product_id")
        .agg(*(F.sum(name).alias(name) for name in metric_columns))
        .join(product_categories(market), "product_id")
        .groupBy("category")
        .agg(*(weighted_count(name, "listings").alias(name) for name in metric_columns))
    )


def negative_reviews_by_category(
    spark: SparkSession,
    source: Source,
    *,
    max_score: int = MAX_NEGATIVE_SCORE,
    min_reviews: int = MIN_REPORTABLE_REVIEWS,
    k: int = 15,
) -> DataFrame:
    """Return the top `k` categories by negative review rate.

    A review counts once per item in its order, even if the order is missing from `orders`.
    Reviews with a null score count toward the total but not as negative.
    """
    market = Marketplace(spark, source)
    categories = (
        _totals_by_category(market, review_totals(market, max_score))
        .filter(F.col("reviews") >= min_reviews)
        .select(
            "category",
            F.col("reviews").alias("total_reviews"),
            F.col("negatives").alias("negative_reviews"),
            rounded_ratio(F.col("negatives") * 100.0, "reviews", 2).alias(
                "negative_rate_pct"
            ),
        )
    )
    return top_k(categories, "negative_rate_pct", k, ["category"])


def rating_by_category(
    spark: SparkSession, source: Source, *, k: int = 10
) -> DataFrame:
    """Return the top `k` categories by average review score.

    A review counts once per item in its order. Reviews with no matching order are excluded.
    """
    market = Marketplace(spark, source)
    metrics = ("reviews", "scores", "score_sum")
    order_metrics = (
        review_totals(market)
        .join(order_row_counts(market["orders"]), "order_id")
        .select(
            "order_id",
            *((F.col(name) * F.col("order_rows")).alias(name) for name in metrics),
        )
    )
    categories = _totals_by_category(market, order_metrics).select(
        F.col("category").alias("categoria"),
        rounded_ratio("score_sum", "scores", 2).alias("calificacion_promedio"),
        F.col("reviews").alias("total_reviews"),
    )
    return top_k(categories, "calificacion_promedio", k, ["categoria"])


def latest_review_per_order(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate reviews to one per order, so that join fan-out does not inflate revenue.

    Keeps the most recently answered review, breaking ties by lowest `review_id`, then highest score.
    """
    reviews = Marketplace(spark, source)["order_reviews"]
    # Negate the descending fields so a single `min` selects the row, with partial aggregation.
    sort_key = F.struct(
        F.col(ANSWER_TIME).isNull().alias("unanswered"),
        (-F.unix_micros(ANSWER_TIME)).alias("recency"),
        "review_id",
        F.col("review_score").isNull().alias("unscored"),
        (-F.col("review_score").cast("bigint")).alias("height"),
    )
    return (
        reviews.groupBy("order_id")
        .agg(F.min(sort_key).alias("best"), F.count("*").alias("review_rows"))
        .select(
            "order_id",
            "best.review_id",
            (-F.col("best.height")).cast("int").alias("review_score"),
            F.timestamp_micros(-F.col("best.recency")).alias("answered_at"),
            "review_rows",
        )
    )
