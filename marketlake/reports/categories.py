"""Sales, trend and seasonality reports by product category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.numbers import amount, zero_if_null, ratio
from marketlake.functions.times import month_label, month_number, utc_date
from marketlake.operators.joins import union_by_name
from marketlake.operators.ranking import top_k
from marketlake.reports.relations import (
    PURCHASE_TIME,
    orders_with_purchase_time,
    order_categories,
    orders_with_status,
    product_categories,
    weighted_sum,
    weighted_count,
    with_customer_state,
)
from marketlake.specs import DELIVERED
from marketlake.tables import Marketplace, Source
from marketlake.workspace import Snapshot


def best_selling_categories(
    spark: SparkSession, source: Source, *, k: int = 10
) -> DataFrame:
    """Return the top `k` categories by units sold, regardless of order status."""
    market = Marketplace(spark, source)
    categories = (
        market["order_items"]
        .groupBy("product_id")
        .count()
        .join(product_categories(market), "product_id")
        .groupBy(F.col("category").alias("categoria"))
        .agg(weighted_count("count", "listings").alias("total_ventas"))
    )
    return top_k(categories, "total_ventas", k, ["categoria"])


def orders_per_category(market: Marketplace, month_expr: Column) -> DataFrame:
    """Count distinct orders per `category` and `month`.

    `month_expr` derives a month number from the purchase time.
    """
    order_months = (
        orders_with_purchase_time(market)
        .select("order_id", month_expr.alias("month"))
        .distinct()
    )
    return (
        order_months.join(order_categories(market), "order_id")
        .groupBy("month", "category")
        .agg(F.count("*").alias("total_orders"))
    )


def monthly_orders(market: Marketplace) -> DataFrame:
    """Return `total_orders` per `year_month` and `category`, unsorted."""
    return orders_per_category(market, month_number(PURCHASE_TIME)).select(
        month_label("month").alias("year_month"), "category", "total_orders"
    )


def monthly_category_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct orders by purchase month and category.

    An order is counted in each of its categories, so counts are not additive across categories.
    """
    monthly_counts = monthly_orders(Marketplace(spark, source))
    return monthly_counts.orderBy("year_month", F.desc("total_orders"), "category")


def top_category_trend(spark: SparkSession, source: Source, *, n: int = 5) -> DataFrame:
    """Pivot the monthly order counts of the top `n` categories into columns named by rank.

    `name_1` is the top category and `top_1` is its order count. Unused ranks are null.
    """
    series = (
        monthly_orders(Marketplace(spark, source))
        .filter(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            F.sum("total_orders").alias("total"),
            F.collect_list(F.struct("year_month", "total_orders")).alias("months"),
        )
    )
    # Each series has at most one entry per calendar month, so the top `n` fit in a single row.
    rank_struct = F.struct((-F.col("total")).alias("rank"), "category", "months")
    top_categories = top_k(series, "total", n, ["category"]).agg(
        F.sort_array(F.collect_list(rank_struct)).alias("leaders")
    )
    months = F.sort_array(F.array_distinct(F.flatten("leaders.months")["year_month"]))
    entries_by_rank = {rank: F.get("leaders", rank - 1) for rank in range(1, n + 1)}

    def get_order_count(entry: Column) -> Column:
        order_count = F.try_element_at(
            F.map_from_entries(entry["months"]), "year_month"
        )
        return F.when(entry.isNotNull(), zero_if_null(order_count).cast("double"))

    return top_categories.withColumn("year_month", F.explode(months)).select(
        "year_month",
        *(
            entry["category"].alias(f"name_{rank}")
            for rank, entry in entries_by_rank.items()
        ),
        *(
            get_order_count(entry).alias(f"top_{rank}")
            for rank, entry in entries_by_rank.items()
        ),
    )


def seasonality_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each category's order share and peaks by month of year, across all years."""
    monthly_counts = orders_per_category(
        Marketplace(spark, source), F.month(utc_date(PURCHASE_TIME))
    )
    category_window = Window.partitionBy("category")
    return monthly_counts.withColumns(
        {
            "share": F.col("total_orders")
            / F.sum("total_orders").over(category_window),
            "is_peak": F.col("total_orders")
            == F.max("total_orders").over(category_window),
        }
    )


def fill_missing_months(monthly_counts: DataFrame, calendar: Column) -> DataFrame:
    """Zero-fill `orders_per_category` output so each category has every month in `calendar`."""
    month_spine = (
        monthly_counts.select("category")
        .distinct()
        .withColumn("month", F.explode(calendar))
    )
    return (
        union_by_name([monthly_counts, month_spine])
        .groupBy("category", "month")
        .agg(zero_if_null(F.sum("total_orders")).alias("total_orders"))
    )


def dense_monthly_orders(market: Marketplace) -> DataFrame:
    """Return `total_orders` per category and `month` number, zero-filled over the full range."""
    snapshot = Snapshot(
        orders_per_category(market, month_number(PURCHASE_TIME)),
        first=F.min("month"),
        last=F.max("month"),
    )
    first_month, last_month = (
        F.lit(snapshot.metrics[bound]).cast("int") for bound in ("first", "last")
    )
    return fill_missing_months(snapshot.rows, F.sequence(first_month, last_month))


def category_month_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Compute month-over-month and year-over-year order growth per category on a gap-free series."""
    category_window = Window.partitionBy("category").orderBy("month")

    def compute_growth(lag_months: int) -> Column:
        previous_orders = F.lag("total_orders", lag_months).over(category_window)
        return ratio(F.col("total_orders") - previous_orders, previous_orders)

    return dense_monthly_orders(Marketplace(spark, source)).select(
        "category",
        month_label("month").alias("year_month"),
        "total_orders",
        compute_growth(1).alias("month_growth"),
        compute_growth(12).alias("year_growth"),
        F.sum("total_orders").over(category_window).alias("running_orders"),
    )


def revenue_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate delivered units, orders and revenue by year, state and category, with all subtotals.

    `level` is the grouping ID, a bitmask of the rolled-up dimensions: 4 for year, 2 for state and
    1 for category.

    A distinct count in a cube would shuffle every order ID eight times. Instead, one row per order
    is flagged for each subtotal, so the subtotals are plain sums of the finest-grained aggregates.
    """
    market = Marketplace(spark, source)
    year_col = "purchase_year"
    state_col = "customer_state"
    dimensions = [year_col, state_col, "category"]

    def is_first_order_row(*keys: str) -> Column:
        """Flag one row per order and `keys`. Inputs are pre-aggregated, so windows stay small."""
        return (
            F.row_number().over(
                Window.partitionBy("order_id", *keys).orderBy("order_id")
            )
            == 1
        )

    orders = (
        with_customer_state(market, orders_with_status(market, DELIVERED))
        .groupBy("order_id", F.year(utc_date(PURCHASE_TIME)).alias(year_col), state_col)
        .agg(F.sum("accounts").alias("links"))
        .withColumn("over_both", is_first_order_row())
        .withColumn("over_states", is_first_order_row(year_col))
        .withColumn("over_years", is_first_order_row(state_col))
    )
    baskets = order_categories(market).withColumn(
        "over_categories", is_first_order_row()
    )
    flags_by_level = [
        order_flag & category_flag
        for order_flag in (
            F.lit(True),
            *map(F.col, ("over_states", "over_years", "over_both")),
        )
        for category_flag in (F.lit(True), F.col("over_categories"))
    ]
    base_aggregates = (
        orders.join(baskets, "order_id")
        .groupBy(*dimensions)
        .agg(
            weighted_count("units", "links").alias("units"),
            F.array(*map(F.count_if, flags_by_level)).alias("orders"),
            weighted_sum("price_cents", "links").alias("price_cents"),
        )
    )
    level = F.grouping_id().cast("int")
    orders_by_level = F.array(
        *(F.sum(F.get("orders", i)) for i in range(len(flags_by_level)))
    )
    return (
        base_aggregates.cube(*dimensions)
        .agg(
            level.alias("level"),
            F.sum("units").alias("units"),
            F.get(orders_by_level, level).alias("total_orders"),
            amount(zero_if_null(F.sum("price_cents"))).alias("revenue"),
        )
        .select("level", *dimensions, "units", "total_orders", "revenue")
    )
