"""Reports on delivery times, late deliveries, and their effect on review scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.numbers import zero_if_null, ratio, rounded_ratio
from marketlake.functions.times import (
    DELIVERY_BUCKET_ENDS,
    MICROS_PER_SECOND,
    calendar_days,
    day_number,
    delivery_bucket,
    elapsed_days,
    elapsed_micros,
    year_month,
)
from marketlake.operators.joins import lookup
from marketlake.operators.quantiles import weighted_percentiles
from marketlake.operators.ranking import top_k
from marketlake.reports.relations import (
    DELIVERY_TIME,
    PURCHASE_TIME,
    order_summaries,
    order_times,
    review_totals,
    weighted_sum,
    with_customer_state,
)
from marketlake.tables import Marketplace, Source


def order_delivery_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order row's purchase month, calendar and elapsed delivery days, and bucket."""
    days = calendar_days(PURCHASE_TIME, DELIVERY_TIME)
    return Marketplace(spark, source)["orders"].select(
        "order_id",
        year_month(PURCHASE_TIME).alias("year_month"),
        days.alias("calendar_days"),
        elapsed_days(PURCHASE_TIME, DELIVERY_TIME).alias("elapsed_days"),
        delivery_bucket(days).alias("delivery_bucket"),
    )


def plausible_deliveries(spark: SparkSession, source: Source) -> DataFrame:
    """Return `delivery_days` for each order row delivered on or after its purchase date."""
    return _plausible_deliveries(Marketplace(spark, source))


def _plausible_deliveries(market: Marketplace) -> DataFrame:
    return (
        market["orders"]
        .select(
            "order_id",
            calendar_days(PURCHASE_TIME, DELIVERY_TIME).alias("delivery_days"),
        )
        .filter(F.col("delivery_days") >= 0)
    )


def delivery_vs_score(
    spark: SparkSession,
    source: Source,
    *,
    bucket_ends: Sequence[int] = DELIVERY_BUCKET_ENDS,
) -> DataFrame:
    """Compute the mean review score per delivery-time bucket, measured in calendar days.

    `total_orders` counts order-review pairs, so an order that was reviewed twice counts twice.
    """
    return scores_by_bucket(scored_deliveries(Marketplace(spark, source)), bucket_ends)


def scored_deliveries(market: Marketplace) -> DataFrame:
    """Return `delivery_days` and review totals per reviewed order row with a plausible delivery."""
    reviewed_deliveries = lookup(
        _plausible_deliveries(market), review_totals(market), "order_id"
    )
    return reviewed_deliveries.select("delivery_days", "reviews", "scores", "score_sum")


def scores_by_bucket(
    totals: DataFrame, bucket_ends: Sequence[int] = DELIVERY_BUCKET_ENDS
) -> DataFrame:
    buckets = totals.groupBy(
        delivery_bucket("delivery_days", bucket_ends).alias("delivery_bucket")
    ).agg(
        F.sum("reviews").alias("total_orders"),
        rounded_ratio(F.sum("score_sum"), F.sum("scores"), 3).alias("avg_review_score"),
        F.min("delivery_days").alias("min_days"),
        F.max("delivery_days").alias("max_days"),
    )
    return buckets.orderBy("min_days")


def delivery_score_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the Pearson correlation of delivery days and review score over order-review pairs.

    Uses exact integer moments, so zero variance yields null rather than floating-point noise.
    """
    score = F.col("review_score").cast("bigint")
    score_moments = (
        Marketplace(spark, source)["order_reviews"]
        .filter(score.isNotNull())
        .groupBy("order_id")
        .agg(
            F.count("*").alias("n"),
            F.sum(score).alias("y"),
            F.sum(score * score).alias("yy"),
        )
    )
    moments_by_days = (
        lookup(plausible_deliveries(spark, source), score_moments, "order_id")
        .groupBy(F.col("delivery_days").alias("x"))
        .agg(
            *(
                F.sum(moment).cast("decimal(19,0)").alias(moment)
                for moment in ("n", "y", "yy")
            )
        )
    )
    x, n = F.col("x"), F.col("n")
    pair_count = F.sum(n)
    sum_x = F.sum(n * x)
    sum_y = F.sum("y")
    covariance = (pair_count * F.sum(F.col("y") * x) - sum_x * sum_y).cast("double")
    variance_x = (pair_count * F.sum(n * x * x) - sum_x * sum_x).cast("double")
    variance_y = (pair_count * F.sum("yy") - sum_y * sum_y).cast("double")
    return moments_by_days.agg(
        zero_if_null(pair_count).cast("bigint").alias("pairs"),
        ratio(covariance, F.sqrt(variance_x * variance_y)).alias("pearson_r"),
    )


def delivery_time_by_state(
    spark: SparkSession, source: Source, *, k: int = 10
) -> DataFrame:
    """Return the top `k` customer states by mean delivery time.

    Durations are measured in whole 24-hour periods. Negative durations are included.
    """
    market = Marketplace(spark, source)
    durations = market["orders"].select(
        "customer_id", elapsed_days(PURCHASE_TIME, DELIVERY_TIME).alias("days")
    )
    state_stats = (
        with_customer_state(market, durations.filter(F.col("days").isNotNull()))
        .groupBy(F.col("customer_state").alias("estado"))
        .agg(
            rounded_ratio(weighted_sum("days", "accounts"), F.sum("accounts"), 1).alias(
                "dias_promedio_entrega"
            ),
            F.sum("accounts").alias("total_ordenes"),
        )
    )
    return top_k(state_stats, "dias_promedio_entrega", k, ["estado"])


def approx_delivery_percentiles(
    spark: SparkSession, source: Source, *, accuracy: int = 1_000
) -> DataFrame:
    """Estimate p50, p90 and p99 delivery time in seconds per state, for delivery SLAs.

    Each percentile is an observed duration with a relative rank error of at most `2 / accuracy`
    within its state. Sketches are merged across tasks, so a large state does not cause task skew.
    """
    market = Marketplace(spark, source)
    micros = elapsed_micros(PURCHASE_TIME, DELIVERY_TIME)
    seconds = F.call_function("div", micros, F.lit(MICROS_PER_SECOND))
    durations = (
        market["orders"]
        .filter(micros >= 0)
        .select("customer_id", seconds.alias("seconds"))
    )
    return weighted_percentiles(
        with_customer_state(market, durations),
        by=["customer_state"],
        value="seconds",
        weight="accounts",
        shares={"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99},
        accuracy=accuracy,
    ).withColumnRenamed("count", "deliveries")


def late_delivery_by_lane(spark: SparkSession, source: Source) -> DataFrame:
    """Compute delivery times and late order counts per lane (seller state to customer state).

    An order counts once in each of its lanes, using its earliest timestamps.
    """
    market = Marketplace(spark, source)
    lane_keys = ["seller_state", "customer_state"]
    deliveries = (
        order_times(market)
        .filter((F.col("delivery_days") >= 0) & F.col("estimated_at").isNotNull())
        .withColumn("is_late", calendar_days("estimated_at", "delivered_at") > 0)
    )
    seller_states = market["sellers"].select("seller_id", "seller_state").distinct()
    origins = lookup(market["order_items"], seller_states, "seller_id")
    destinations = with_customer_state(market, market["orders"])
    histogram = (
        deliveries.join(
            origins.select("order_id", "seller_state").distinct(), "order_id"
        )
        .join(destinations.select("order_id", "customer_state").distinct(), "order_id")
        .groupBy(*lane_keys, "delivery_days")
        .agg(F.count("*").alias("orders"), F.count_if("is_late").alias("late"))
    )
    # Each window partition has one row per `delivery_days` value, regardless of order volume.
    lane_window = Window.partitionBy(*lane_keys)
    running_orders = F.sum("orders").over(lane_window.orderBy("delivery_days"))
    return (
        histogram.withColumn(
            "covers_90", running_orders * 10 >= F.sum("orders").over(lane_window) * 9
        )
        .groupBy(*lane_keys)
        .agg(
            F.sum("orders").alias("total_orders"),
            F.sum("late").alias("late_orders"),
            ratio(weighted_sum("delivery_days", "orders"), F.sum("orders")).alias(
                "avg_days"
            ),
            F.min(F.when(F.col("covers_90"), F.col("delivery_days"))).alias("p90_days"),
        )
    )


def daily_open_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Count open orders at the end of each day, per customer state.

    Each order emits a purchase event and a delivery event. The backlog is their running balance,
    so the cost does not grow with how long orders stay open.
    """
    orders = order_summaries(Marketplace(spark, source)).filter(
        F.col("delivery_days") >= 0
    )
    events = F.posexplode(
        F.array(day_number("purchased_at"), day_number("delivered_at"))
    )
    daily_counts = (
        orders.select("customer_state", events.alias("is_end", "day"))
        .groupBy("customer_state", "day")
        .agg(
            F.sum(1 - F.col("is_end")).alias("placed"),
            F.sum("is_end").alias("delivered"),
        )
    )
    state_window = Window.partitionBy("customer_state").orderBy("day")
    intervals = daily_counts.withColumns(
        {
            "open_orders": F.sum(F.col("placed") - F.col("delivered")).over(
                state_window
            ),
            "until": F.coalesce(F.lead("day").over(state_window) - 1, "day"),
        }
    )
    is_event_day = F.col("date") == F.col("day")
    return intervals.withColumn("date", F.explode(F.sequence("day", "until"))).select(
        "customer_state",
        F.date_from_unix_date("date").alias("calendar_date"),
        F.when(is_event_day, F.col("placed")).otherwise(0).alias("placed_orders"),
        F.when(is_event_day, F.col("delivered")).otherwise(0).alias("delivered_orders"),
        "open_orders",
    )
