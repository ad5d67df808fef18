"""Refined to dashboard: build the sorted, labelled rows that the front end renders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.text import short_label
from marketlake.operators.joins import union_by_name
from marketlake.operators.ranking import pivot_fill, top_groups
from marketlake.plans import refined

PREVIEW_ROWS = 50

# Source columns for (label, series, value, row_total) in each refined table.
_DISPLAY_COLUMNS = {
    refined.STATE_TICKETS: ("customer_state", None, "avg_ticket", "total_orders"),
    refined.NEGATIVE_REVIEWS: ("category", None, "negative_rate_pct", "total_reviews"),
    refined.DELIVERY_SCORES: (
        "delivery_bucket",
        None,
        "avg_review_score",
        "total_orders",
    ),
    refined.TOP_SELLERS: ("seller_id", None, "total_revenue", "total_orders"),
    refined.MONTHLY_ORDERS: ("year_month", "category", "total_orders", "total_orders"),
}


def _get_display_columns(table: refined.RefinedTable) -> list[Column]:
    label_col, series_col, value_col, row_total_col = _DISPLAY_COLUMNS[table]
    return [
        F.col(label_col).alias("label"),
        (F.col(series_col) if series_col else F.lit(None))
        .cast("string")
        .alias("series"),
        F.col(value_col).cast("double").alias("value"),
        F.col(row_total_col).alias("row_total"),
    ]


def read_published_rows(spark: SparkSession, refined_root: str) -> DataFrame:
    """Union the five refined tables as `folder`, `label`, `series`, `value` and `row_total`."""
    return union_by_name(
        table.read(spark, refined_root).select(
            F.lit(table.folder).alias("folder"), *_get_display_columns(table)
        )
        for table in refined.REFINED_TABLES
    )


def dashboard_feed(spark: SparkSession, refined_root: str) -> DataFrame:
    """Return the `tab`, `position`, `label`, `series` and `value` of each dashboard row.

    The monthly tab is limited to a preview of its table; `trend_chart` provides its chart data.
    """

    def build_tab(table: refined.RefinedTable) -> DataFrame:
        df = table.read(spark, refined_root)
        if table is refined.MONTHLY_ORDERS:
            df = df.limit(PREVIEW_ROWS)
        row_struct = F.struct("*").alias(table.folder)
        df = df.select(
            F.lit(table.folder).alias("tab"), *_get_display_columns(table), row_struct
        )
        if table is refined.TOP_SELLERS:
            df = df.withColumn("label", short_label("label"))
        return df

    tabs = union_by_name(map(build_tab, refined.REFINED_TABLES))
    # Within a tab, the other tabs' sort keys are null and do not affect the ordering.
    sort_keys = [
        key
        for table in refined.REFINED_TABLES
        for key in table.sort_keys(f"{table.folder}.")
    ]
    position = F.row_number().over(Window.partitionBy("tab").orderBy(*sort_keys))
    return tabs.select(
        "tab", position.alias("position"), "label", "series", "value"
    ).orderBy("tab", "position")


def pivot_top_categories(monthly_orders: DataFrame, n: int = 5) -> DataFrame:
    """Pivot monthly order counts into columns for the top `n` categories, sorted by name."""
    top_categories = top_groups(monthly_orders, "category", "total_orders", n)
    category_names = sorted(row.category for row in top_categories.collect())
    pivoted_df = pivot_fill(
        monthly_orders, "year_month", "category", "total_orders", category_names
    )
    return pivoted_df.orderBy("year_month")


def trend_chart(spark: SparkSession, refined_root: str, *, n: int = 5) -> DataFrame:
    """Apply `pivot_top_categories` to the published monthly orders table."""
    return pivot_top_categories(refined.MONTHLY_ORDERS.read(spark, refined_root), n)


def unpivot_chart(chart: DataFrame) -> DataFrame:
    """Unpivot a `trend_chart` to `year_month`, `position`, `column_name` and `total_orders`."""
    category_names = chart.columns[1:]
    positional_names = [f"cell_{position}" for position in range(len(category_names))]
    values = F.array(*positional_names).cast("array<double>")
    return (
        chart.toDF("year_month", *positional_names)
        .select("year_month", F.posexplode(values).alias("index", "total_orders"))
        .select(
            "year_month",
            (F.col("index") + 1).alias("position"),
            F.get(F.lit(category_names).cast("array<string>"), "index").alias(
                "column_name"
            ),
            "total_orders",
        )
    )
