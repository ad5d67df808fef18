"""Reports on best-selling products and revenue concentration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.numbers import amount, to_cents, zero_if_null
from marketlake.operators.joins import join_null_safe, lookup
from marketlake.operators.ranking import top_k_per_group
from marketlake.operators.running import (
    WindowOrdering,
    group_sum,
    row_number,
    running_sum,
)
from marketlake.reports.relations import orders_with_status, product_categories
from marketlake.specs import DELIVERED
from marketlake.tables import Marketplace, Source

_SKETCH_CAPACITY_FACTOR = 8

# The tree aggregation merges up to 16 million sketches into one.
_MERGE_FAN_IN, _MERGE_LEVELS = 256, 3


def top_products_per_category(
    spark: SparkSession, source: Source, *, k: int = 10
) -> DataFrame:
    """Return the top `k` products by units sold in each category, with their share of its units."""
    market = Marketplace(spark, source)
    product_sales = (
        market["order_items"]
        .groupBy("product_id")
        .agg(
            F.count("*").alias("sold"),
            zero_if_null(F.sum(to_cents("price"))).alias("price_cents"),
        )
        .join(product_categories(market), "product_id")
        .select(
            "category",
            "product_id",
            (F.col("sold") * F.col("listings")).alias("units"),
            amount(F.col("price_cents").cast("double") * F.col("listings")).alias(
                "revenue"
            ),
        )
    )
    category_totals = product_sales.groupBy("category").agg(
        F.sum("units").alias("category_units")
    )
    top_products = top_k_per_group(
        product_sales, ["category"], "units", k, ["product_id"]
    )
    return join_null_safe(top_products, category_totals, ["category"]).select(
        "category",
        "position",
        "product_id",
        "units",
        "revenue",
        (F.col("units") / F.col("category_units")).alias("unit_share"),
    )


def product_revenue_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Rank products by revenue from delivered orders, with their cumulative revenue share."""
    market = Marketplace(spark, source)
    delivered_ids = orders_with_status(market, DELIVERED).select("order_id").distinct()
    product_revenue = (
        lookup(market["order_items"], delivered_ids, "order_id", "left_semi")
        .groupBy("product_id")
        .agg(F.sum(to_cents("price")).alias("price_cents"))
        .filter(F.col("price_cents") > 0)
    )
    window = WindowOrdering(by=[], sort=[F.desc("price_cents"), "product_id"])
    ranked = window.scan(
        window.split(product_revenue),
        position=row_number(),
        reached=running_sum("price_cents"),
        overall=group_sum("price_cents"),
    )
    return ranked.select(
        "product_id",
        amount("price_cents").alias("revenue"),
        "position",
        (F.col("reached") / F.col("overall")).alias("running_share"),
    )


def approx_best_selling_products(
    spark: SparkSession, source: Source, *, one_in: int = 5_000
) -> DataFrame:
    """Return products with at least `1 / one_in` of all units sold (`one_in` at most 50,000).

    Fixed-size frequent-items sketches find the candidates with no false negatives. One sketch is
    built per input partition, and they are merged by tree aggregation. A second pass counts only
    the candidates, so neither memory use nor shuffle size grows with the catalogue.
    """
    items = Marketplace(spark, source)["order_items"].select("product_id")
    # At this capacity, the sketch error is less than half the requested share.
    sketch_capacity = _SKETCH_CAPACITY_FACTOR * one_in
    max_candidates = 2 * one_in
    sketches = (
        items.withColumn("part", F.spark_partition_id())
        .groupBy("part")
        .agg(
            F.expr(
                f"approx_top_k_accumulate(product_id, {sketch_capacity:d}) AS summary"
            )
        )
    )
    for _ in range(_MERGE_LEVELS):
        sketches = sketches.groupBy(F.expr(f"part DIV {_MERGE_FAN_IN} AS part")).agg(
            F.expr(f"approx_top_k_combine(summary, {sketch_capacity:d}) AS summary")
        )
    top_ids = F.expr(f"approx_top_k_estimate(summary, {max_candidates:d}).item")
    candidates = F.broadcast(
        sketches.select(F.explode(top_ids).alias("candidate")).distinct()
    )
    counts = (
        items.join(candidates, F.col("product_id") == F.col("candidate"), "left")
        .groupBy(F.col("candidate").alias("product_id"))
        .agg(F.count("*").alias("units"))
    )
    return (
        counts.agg(
            F.collect_list(F.struct("product_id", "units")).alias("counts"),
            F.sum("units").alias("total_units"),
        )
        .select(F.inline("counts"), "total_units")
        .filter(
            F.col("product_id").isNotNull()
            & (F.col("units") * one_in >= F.col("total_units"))
        )
    )
