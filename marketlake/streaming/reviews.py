"""Streaming jobs for reviews. Each takes raw streaming DataFrames and returns the running query."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake.functions.numbers import ratio
from marketlake.functions.times import (
    MICROS_PER_DAY,
    SECONDS_PER_DAY,
    calendar_days,
    day_number,
    elapsed_micros,
)
from marketlake.operators.balancing import (
    deduplicate_stream,
    collapse_duplicates,
    expand_duplicates,
)
from marketlake.operators.cleaning import clean
from marketlake.reports.relations import (
    ANSWER_TIME,
    DELIVERY_TIME,
    PURCHASE_TIME,
    order_categories,
)
from marketlake.reports.reviews import MIN_REPORTABLE_REVIEWS
from marketlake.specs import MAX_NEGATIVE_SCORE, ORDER_REVIEWS, ORDERS
from marketlake.streaming.sinks import Sink
from marketlake.streaming.standing import BucketedStaticTable
from marketlake.tables import Marketplace, Source

# Time bucket width, in match windows. At this width, one in four deliveries is stored twice.
_MAX_WAITS_PER_TIME_BUCKET = 4


def _clean_review_answers(reviews: DataFrame) -> DataFrame:
    return clean(reviews, ORDER_REVIEWS).select(
        "review_id", "order_id", "review_score", F.col(ANSWER_TIME).alias("answered_at")
    )


def keep_distinct_reviews(reviews: DataFrame, sink: Sink) -> StreamingQuery:
    """Append each review once, dropping duplicates no matter how late they arrive."""
    return sink.append(deduplicate_stream(_clean_review_answers(reviews)))


def keep_negative_review_windows(
    reviews: DataFrame, source: Source, sink: Sink, *, days: int = 7
) -> StreamingQuery:
    """Publish each category's negative review rate over sliding windows of `days` days.

    A window starts every midnight, and a review is counted once per item in its order. Totals are
    stored by day and category, then rolled up into the overlapping windows at publish time.
    """
    marketplace = Marketplace(reviews.sparkSession, source)
    category_lookup = BucketedStaticTable(
        order_categories(marketplace).drop("price_cents"), "order_id"
    )

    def compute_review_measures(batch_df: DataFrame) -> DataFrame:
        is_negative = F.col("review_score") <= MAX_NEGATIVE_SCORE
        return category_lookup.joined_to(batch_df).select(
            day_number("answered_at").cast("bigint").alias("day"),
            "category",
            F.col("units").alias("reviews"),
            F.when(is_negative, F.col("units")).otherwise(0).alias("negatives"),
        )

    def aggregate_sliding_windows(daily_totals: DataFrame) -> DataFrame:
        day_start = F.timestamp_seconds(F.col("day") * SECONDS_PER_DAY)
        return (
            daily_totals.groupBy(
                F.window(day_start, f"{days} days", "1 day"), "category"
            )
            .agg(
                F.sum("reviews").alias("total_reviews"),
                F.sum("negatives").alias("negative_reviews"),
            )
            .select(
                F.col("window.start").alias("window_start"),
                "category",
                "total_reviews",
                "negative_reviews",
                ratio("negative_reviews", "total_reviews", 100).alias(
                    "negative_rate_pct"
                ),
                (F.col("total_reviews") >= MIN_REPORTABLE_REVIEWS).alias("reportable"),
            )
        )

    answered_reviews = (
        _clean_review_answers(reviews)
        .filter(F.col("answered_at").isNotNull())
        .drop("review_id")
    )
    return sink.accumulate(
        answered_reviews,
        ["day", "category"],
        compute_review_measures,
        aggregate_sliding_windows,
    )


def keep_delivery_review_matches(
    orders: DataFrame, reviews: DataFrame, sink: Sink, *, within_days: int = 30
) -> StreamingQuery:
    """Join deliveries to reviews answered up to `within_days` days later and append the matches.

    Either side can arrive first and arbitrarily late, so both are kept in state, pruned to the
    required columns. State is keyed by order and time bucket, which spreads a hot order across
    tasks and compares each review only with deliveries that are close in time.
    """

    def to_time_bucket(day: Column) -> Column:
        return F.floor(day / (_MAX_WAITS_PER_TIME_BUCKET * max(within_days, 1)))

    delivery_day = day_number(DELIVERY_TIME)
    # A match window overlaps one or two buckets. Rows with a null delivery time have no bucket
    # and are dropped by the explode.
    time_buckets = F.sequence(
        to_time_bucket(delivery_day), to_time_bucket(delivery_day + within_days)
    )
    deliveries = clean(orders, ORDERS).select(
        "order_id",
        F.explode(time_buckets).alias("span"),
        F.col(DELIVERY_TIME).alias("delivered_at"),
        calendar_days(PURCHASE_TIME, DELIVERY_TIME).alias("delivery_days"),
    )
    answered_reviews = _clean_review_answers(reviews).filter(
        F.col("answered_at").isNotNull()
    )
    answered_reviews = answered_reviews.withColumn(
        "span", to_time_bucket(day_number("answered_at"))
    )
    delay_micros = elapsed_micros("delivered_at", "answered_at")
    matches = (
        collapse_duplicates(deliveries, "order_rows")
        .join(
            collapse_duplicates(answered_reviews, "review_rows"), ["order_id", "span"]
        )
        .filter(delay_micros.between(0, within_days * MICROS_PER_DAY))
    )
    return sink.append(
        expand_duplicates(matches, "order_rows", "review_rows").select(
            "order_id",
            "review_id",
            "delivered_at",
            "answered_at",
            "delivery_days",
            "review_score",
        )
    )
