"""Market basket analysis and per-buyer category recommendations."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.times import utc_midnight
from marketlake.models.training import TRAINING_ENDS
from marketlake.operators.cooccurrence import CooccurrenceGraph
from marketlake.operators.joins import lookup, union_by_name
from marketlake.operators.ranking import top_k, top_k_per_group
from marketlake.reports.relations import (
    PURCHASE_TIME,
    categorised_items,
    order_categories,
    with_buyer,
)
from marketlake.sources.summaries import create_summary_df
from marketlake.tables import Marketplace, Source
from marketlake.workspace import Snapshot, materialize

_SET_COLUMNS = (
    "categories STRING, set_size INT, total_orders BIGINT, support DOUBLE, lift DOUBLE"
)

# Smoothing pseudo-counts. The affinity of peers (buyers with the same favourite category) is worth
# _PEER_ORDERS of a buyer's own orders, and overall popularity is worth _POPULAR_ORDERS peer orders.
_PEER_ORDERS = 10
_POPULAR_ORDERS = 100


def product_copurchase_rank(
    spark: SparkSession, source: Source, *, damping: float = 0.85
) -> DataFrame:
    """Rank products by weighted PageRank on the co-purchase graph."""
    graph = CooccurrenceGraph(
        Marketplace(spark, source)["order_items"], "product_id", "order_id"
    )
    return (
        graph.nodes.join(graph.neighbour_counts(), "node")
        .join(graph.page_rank(damping), "node")
        .select("product_id", "neighbours", "score")
    )


def frequent_category_sets(
    spark: SparkSession, source: Source, *, min_orders: int = 5, one_in: int = 1_000
) -> DataFrame:
    """Find category sets with at least `min_orders` orders and support of at least 1 / `one_in`.

    `lift` is the ratio of a set's support to that expected if its categories were independent.
    Every frequent set of two or more categories is returned, including subsets of larger sets.
    """
    baskets = Snapshot(
        categorised_items(Marketplace(spark, source))
        .filter(F.col("category").isNotNull())
        .groupBy("order_id")
        .agg(F.collect_set("category").alias("items"))
        .select("items"),
        count=F.count("*"),
    )
    n_baskets = baskets.metrics["count"]
    min_count = max(min_orders, -(-n_baskets // one_in), 1)
    if min_count > n_baskets:
        return create_summary_df(spark, [], _SET_COLUMNS)
    # Subtract half an order so that rounding in minSupport cannot shift the threshold.
    itemsets = materialize(
        FPGrowth(minSupport=(min_count - 0.5) / n_baskets)
        .fit(baskets.rows)
        .freqItemsets
    )
    baskets.discard()

    support = F.col("freq") / n_baskets
    category_support = itemsets.filter(F.size("items") == 1).select(
        F.get("items", 0).alias("category"), support.alias("alone")
    )
    itemset_members = itemsets.filter(F.size("items") > 1).withColumn(
        "category", F.explode("items")
    )
    return (
        lookup(itemset_members, category_support, "category")
        .groupBy("items", "freq")
        .agg(F.product("alone").alias("by_chance"))
        .select(
            F.array_join(F.sort_array("items"), "|").alias("categories"),
            F.size("items").alias("set_size"),
            F.col("freq").alias("total_orders"),
            support.alias("support"),
            (support / F.col("by_chance")).alias("lift"),
        )
    )


def recommend_categories(
    spark: SparkSession,
    source: Source,
    *,
    k: int = 3,
    training_ends: str = TRAINING_ENDS,
) -> DataFrame:
    """Recommend the top `k` categories for each buyer, based on purchases before `training_ends`.

    A category's score is the buyer's order count in it plus its weighted affinity among buyers
    with the same favourite category. Outside a buyer's history, only the `k` highest-affinity
    categories can rank in the top `k`, which avoids a cross join with the whole catalogue.
    """
    market = Marketplace(spark, source)
    training_orders = market["orders"].filter(
        F.col(PURCHASE_TIME) < utc_midnight(training_ends)
    )
    categories = order_categories(market).filter(F.col("category").isNotNull())
    customer_counts = (
        lookup(
            training_orders.select("customer_id", "order_id").distinct(),
            categories,
            "order_id",
        )
        .groupBy("customer_id", "category")
        .count()
    )
    # Break ties by hash to avoid alphabetical bias.
    sort_key = F.struct("orders", F.xxhash64("buyer_id", "category"))
    favourite = F.max_by("category", sort_key).over(Window.partitionBy("buyer_id"))
    history = materialize(
        with_buyer(market, customer_counts)
        .groupBy("buyer_id", "category")
        .agg(F.sum("count").alias("orders"))
        .withColumn("favourite", favourite)
    )
    affinity = materialize(_compute_category_affinity(history, k))
    top_affinity = top_k_per_group(
        affinity, ["favourite"], "appeal", k, ["category"]
    ).drop("position")
    buyers = history.filter(F.col("category") == F.col("favourite")).select(
        "buyer_id", "favourite"
    )
    candidates = union_by_name(
        [
            lookup(history, affinity, ["favourite", "category"]),
            lookup(buyers, top_affinity, "favourite").withColumn("orders", F.lit(0)),
        ]
    )
    scores = candidates.groupBy("buyer_id", "category").agg(
        F.max(F.col("orders") + F.col("appeal") * _PEER_ORDERS).alias("score")
    )
    return top_k_per_group(scores, ["buyer_id"], "score", k, ["category"]).select(
        "buyer_id", "position", "category"
    )


def _compute_category_affinity(history: DataFrame, k: int) -> DataFrame:
    """Compute the smoothed order share of each `category` among buyers with the same `favourite`.

    One order in each buyer's favourite category is excluded from the counts.
    """
    buyer_counts = Snapshot(history.groupBy("category").count(), total=F.sum("count"))
    top_categories = [
        row.category
        for row in top_k(buyer_counts.rows, "count", k, ["category"]).collect()
    ]
    extra_orders = F.col("orders") - (F.col("category") == F.col("favourite")).cast(
        "int"
    )
    fallbacks = buyer_counts.rows.select(
        F.col("category").alias("favourite"),
        F.explode(F.lit(top_categories).cast("array<string>")).alias("category"),
        F.lit(0).alias("further"),
    )
    popularity = F.col("count") / F.lit(buyer_counts.metrics["total"])
    total_extra = F.sum("further").over(Window.partitionBy("favourite"))
    affinity = (F.col("further") + popularity * _POPULAR_ORDERS) / (
        total_extra + _POPULAR_ORDERS
    )
    return (
        union_by_name([history.withColumn("further", extra_orders), fallbacks])
        .groupBy("favourite", "category")
        .agg(F.sum("further").alias("further"))
        .join(buyer_counts.rows, "category")
        .select("favourite", "category", affinity.alias("appeal"))
    )
