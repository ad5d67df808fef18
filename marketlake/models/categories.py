"""Category demand forecasting and product category imputation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.numbers import zero_if_null, ratio
from marketlake.functions.text import is_not_blank
from marketlake.functions.times import month_label, month_number
from marketlake.operators.naive_bayes import predict_leave_one_out
from marketlake.reports.categories import orders_per_category, fill_missing_months
from marketlake.reports.relations import PURCHASE_TIME
from marketlake.specs import PRODUCT_MEASURE_COLUMNS
from marketlake.tables import Marketplace, Source
from marketlake.workspace import Snapshot

# Order count at which category and marketplace seasonality have equal weight.
_SEASON_SMOOTHING_ORDERS = 25

# Lower bound on the extrapolated trend, as a fraction of the current level.
_LOWEST_TREND = 0.1

# Log measures are quantized to integer steps of 1%, so sums and subtractions are exact.
_LOG_STEPS = 100


def forecast_category_orders(
    spark: SparkSession,
    source: Source,
    *,
    first_month: str = "2018-10",
    months: int = 3,
) -> DataFrame:
    """Return forecast and actual monthly order counts per category, starting at `first_month`.

    The forecast is level * trend * seasonality, all estimated from earlier months. The level is
    the category's trailing 12-month mean, and the trend is the marketplace's linear year-over-year
    growth. Seasonality is the calendar month's historical ratio of orders to level * trend, shrunk
    towards marketplace seasonality for small categories.

    Months are weighted by marketplace volume, so outlier dates have almost no effect and months
    with no sales have none.
    """
    year, month_of_year = map(int, first_month.split("-"))
    start = year * 12 + month_of_year - 1
    month = F.col("month")
    category_orders = F.col("total_orders")
    market_orders = F.col("everyone")
    is_past = month < start
    is_last_year = month.between(start - 12, start - 1)
    category_window = Window.partitionBy("category")
    season_window = Window.partitionBy("category", month % 12)

    def avg_last_year(value: Column) -> Column:
        return zero_if_null(F.avg(F.when(is_last_year, value)).over(category_window))

    def sum_by_season(value: Column) -> Column:
        return zero_if_null(
            F.sum(F.when(is_past, value * F.col("weight"))).over(season_window)
        )

    prior_year_orders = F.max(market_orders).over(
        category_window.orderBy("month").rangeBetween(-12, -12)
    )
    history = (
        _get_monthly_category_orders(
            Marketplace(spark, source), range(start, start + months)
        )
        .withColumn(
            "everyone", F.sum(category_orders).over(Window.partitionBy("month"))
        )
        .withColumn("yearly_gain", market_orders - prior_year_orders)
        .withColumn(
            "weight",
            ratio(
                market_orders, F.max(F.when(is_past, market_orders)).over(season_window)
            ),
        )
    )
    growth = zero_if_null(
        ratio(avg_last_year(F.col("yearly_gain")) / 12, avg_last_year(market_orders))
    )
    trend = F.greatest(
        1 + growth * (month - avg_last_year(month)), F.lit(_LOWEST_TREND)
    )
    baseline = history.withColumns(
        {
            "expected": avg_last_year(category_orders) * trend,
            "everyone_expected": avg_last_year(market_orders) * trend,
            "has_sold": F.bool_or(is_past & (category_orders > 0)).over(
                category_window
            ),
        }
    )
    market_seasonality = F.coalesce(
        ratio(sum_by_season(market_orders), sum_by_season(F.col("everyone_expected"))),
        F.lit(1.0),
    )
    seasonality = (
        sum_by_season(category_orders) + market_seasonality * _SEASON_SMOOTHING_ORDERS
    ) / (sum_by_season(F.col("expected")) + _SEASON_SMOOTHING_ORDERS)
    return (
        baseline.withColumn("forecast_orders", F.col("expected") * seasonality)
        .filter(F.col("has_sold") & ~is_past)
        .select(
            "category",
            month_label(month).alias("year_month"),
            category_orders.alias("actual_orders"),
            "forecast_orders",
        )
    )


def _get_monthly_category_orders(market: Marketplace, horizon: range) -> DataFrame:
    """Count monthly orders per non-null category over `horizon` and earlier months with sales."""
    monthly_orders = Snapshot(
        orders_per_category(market, month_number(PURCHASE_TIME)).filter(
            F.col("category").isNotNull() & (F.col("month") < horizon.stop)
        ),
        months=F.collect_set("month"),
    )
    calendar = F.lit(sorted({*monthly_orders.metrics["months"], *horizon}))
    return fill_missing_months(monthly_orders.rows, calendar)


def fill_missing_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Predict a category for every product from its weight, size and photo count.

    The model is Gaussian naive Bayes on log measures; null and non-positive measures are skipped.
    Scoring is leave-one-out: each product is excluded from its own category's statistics, so
    every categorised product also serves as a held-out test example.
    """
    category = F.col("product_category_name")

    def quantize_log(measure: str) -> Column:
        positive_value = F.when(F.col(measure) > 0, F.col(measure))
        return F.rint(F.ln(positive_value) * _LOG_STEPS).cast("bigint")

    products = (
        Marketplace(spark, source)["products"]
        .groupBy("product_id")
        .agg(
            F.min(F.when(is_not_blank(category), category)).alias("known_category"),
            *(
                F.max(quantize_log(measure)).alias(measure)
                for measure in PRODUCT_MEASURE_COLUMNS
            ),
        )
    )
    return predict_leave_one_out(
        products, "known_category", PRODUCT_MEASURE_COLUMNS
    ).select(
        "product_id", "known_category", F.col("prediction").alias("predicted_category")
    )
