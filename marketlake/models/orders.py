"""Order-level prediction models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.times import calendar_days, utc_date, utc_midnight
from marketlake.models.training import (
    TRAINING_ENDS,
    feature_vector,
    log_scale,
    predict_probability,
    predict_value,
    with_deviation,
    with_target_encoding,
)
from marketlake.operators.joins import lookup
from marketlake.reports.relations import (
    item_totals,
    order_sellers,
    order_summaries,
    order_times,
    review_totals,
)
from marketlake.tables import Marketplace, Source
from marketlake.workspace import materialize

# Cap delivery time at this many days so that outliers do not distort the fit.
_VERY_SLOW_DAYS = 60


def _get_completed_orders(orders: DataFrame, training_ends: str) -> DataFrame:
    is_training = F.col("purchased_at") < utc_midnight(training_ends)
    return orders.filter(F.col("delivery_days") >= 0).withColumn(
        "is_training", is_training
    )


def _target_encode_sellers_per_order(sales: DataFrame, **smoothing: float) -> DataFrame:
    """Apply `with_target_encoding` to order-seller rows and average the encodings per order."""
    materialized = materialize(sales.select("order_id", "deviation", *smoothing))
    encoded_columns = [f"{column}_record" for column in smoothing]
    return (
        with_target_encoding(materialized, **smoothing)
        .groupBy("order_id")
        .agg(*(F.avg(column).alias(column) for column in encoded_columns))
    )


def predict_negative_review(
    spark: SparkSession, source: Source, *, training_ends: str = TRAINING_ENDS
) -> DataFrame:
    """Predict the risk of a negative review for each order purchased on or after `training_ends`.

    Trains on earlier orders, using delivery time, lateness, order size and target-encoded sellers
    as features. Support can then contact the highest-risk customers first.
    """
    market = Marketplace(spark, source)
    examples = with_deviation(
        _get_completed_orders(order_times(market), training_ends)
        .join(review_totals(market).filter(F.col("scores") > 0), "order_id")
        .join(item_totals(market), "order_id", "left")
        .select(
            "order_id",
            "is_training",
            (F.col("negatives") > 0).cast("double").alias("label"),
            "delivery_days",
            calendar_days("estimated_at", "delivered_at").alias("days_late"),
            "units",
            "price_cents",
        )
    )
    sales = lookup(order_sellers(market), examples, "order_id")
    encoded = examples.join(
        _target_encode_sellers_per_order(sales, seller_id=20), "order_id", "left"
    )
    features = feature_vector(
        [
            F.least("delivery_days", F.lit(_VERY_SLOW_DAYS)),
            F.col("days_late") > 0,
            log_scale("days_late"),
            log_scale("units"),
            log_scale("price_cents"),
            F.col("seller_id_record"),
        ]
    )
    predictions = predict_probability(
        encoded.select("order_id", "is_training", "label", features.alias("features"))
    )
    return predictions.select(
        "order_id",
        (F.col("label") > 0).alias("is_negative"),
        F.col("prediction").alias("probability"),
    )


def predict_delivery_days(
    spark: SparkSession, source: Source, *, training_ends: str = TRAINING_ENDS
) -> DataFrame:
    """Predict the delivery time in days for each order purchased on or after `training_ends`.

    Uses only features known at purchase: the estimated delivery date, month, route and sellers.
    The label is log-transformed to predict the typical delivery time rather than the skewed mean.
    """
    market = Marketplace(spark, source)
    examples = with_deviation(
        _get_completed_orders(order_summaries(market), training_ends).select(
            "order_id",
            "delivery_days",
            "is_training",
            log_scale("delivery_days").alias("label"),
            F.col("customer_state").alias("state"),
            F.month(utc_date("purchased_at")).alias("month"),
            log_scale(calendar_days("purchased_at", "estimated_at")).alias("promise"),
        )
    )
    origins = (
        market["sellers"]
        .groupBy("seller_id")
        .agg(F.min("seller_state").alias("origin"))
    )
    sales = lookup(order_sellers(market), origins, "seller_id", "left")
    shipping_lane = F.concat("origin", F.lit(">"), "state")
    sales = lookup(sales, examples, "order_id").withColumn("lane", shipping_lane)
    encoded = with_target_encoding(examples, state=5, month=20).join(
        _target_encode_sellers_per_order(sales, seller_id=10, lane=5),
        "order_id",
        "left",
    )
    encodings = map(
        F.col, ("state_record", "month_record", "seller_id_record", "lane_record")
    )
    features = feature_vector([F.col("promise"), F.col("promise") > 0, *encodings])
    predictions = predict_value(
        encoded.select(*examples.columns, features.alias("features"))
    )
    days = F.expm1(F.coalesce("prediction", "promise"))
    return predictions.select("order_id", "delivery_days", days.alias("predicted_days"))
