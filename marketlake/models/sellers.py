"""Category-adjusted seller ratings, seller segmentation and competitor groups."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.numbers import ratio
from marketlake.functions.text import is_not_blank
from marketlake.models.training import SEED, feature_vector
from marketlake.operators.components import find_connected_components
from marketlake.operators.joins import lookup
from marketlake.operators.two_way_effects import fit_two_way_effects
from marketlake.reports.relations import categorised_items, order_sellers, review_totals
from marketlake.tables import Marketplace, Source
from marketlake.workspace import Snapshot


def adjusted_seller_ratings(
    spark: SparkSession, source: Source, *, penalty: float = 10
) -> DataFrame:
    """Return each seller's mean review score, both raw and adjusted for category effects.

    A review counts once per seller and category in its order. `penalty` shrinks the estimates for
    sellers and categories with few reviews towards the overall mean.
    """
    market = Marketplace(spark, source)
    reviews = (
        market["order_reviews"]
        .select("review_id", "order_id", "review_score")
        .dropna()
        .distinct()
        .groupBy("order_id")
        .agg(F.count("*").alias("n"), F.sum("review_score").alias("total"))
    )
    sales = categorised_items(market).filter(is_not_blank("seller_id"))
    sales = sales.select("order_id", "seller_id", "category").distinct()
    scores = lookup(sales, reviews, "order_id")
    return fit_two_way_effects(scores, "seller_id", "category", penalty).toDF(
        "seller_id", "observations", "raw_score", "adjusted_score"
    )


def segment_sellers(
    spark: SparkSession, source: Source, *, segments: int = 5
) -> DataFrame:
    """Cluster sellers into `segments` by order volume, average price and rating, using k-means."""
    market = Marketplace(spark, source)
    sellers = (
        lookup(order_sellers(market), review_totals(market), "order_id", "left")
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("total_orders"),
            ratio(F.sum("price_cents"), F.sum("priced_units") * 100).alias("avg_price"),
            ratio(F.sum("score_sum"), F.sum("scores")).alias("avg_review_score"),
        )
        .filter((F.col("avg_price") > 0) & F.col("avg_review_score").isNotNull())
    )
    features = [F.ln("total_orders"), F.ln("avg_price"), F.col("avg_review_score")]
    snapshot = Snapshot(
        sellers,
        **{f"mean_{i}": F.avg(feature) for i, feature in enumerate(features)},
        **{f"spread_{i}": F.stddev_pop(feature) for i, feature in enumerate(features)},
    )
    # Spark's k-means needs at least two distinct points.
    if not any(snapshot.metrics[f"spread_{i}"] for i in range(len(features))):
        return snapshot.rows.withColumn("segment", F.lit(0))
    standardised = [
        ratio(
            feature - snapshot.metrics[f"mean_{i}"],
            F.lit(snapshot.metrics[f"spread_{i}"]),
        )
        for i, feature in enumerate(features)
    ]
    points = snapshot.rows.withColumn("features", feature_vector(standardised))
    model = KMeans(
        k=segments, seed=SEED, maxIter=60, tol=5e-3, predictionCol="segment"
    ).fit(points)
    return model.transform(points).drop("features")


def seller_catalog_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group competing sellers into connected components, linked by products they both sell."""
    sales = Marketplace(spark, source)["order_items"].filter(is_not_blank("seller_id"))
    sellers = find_connected_components(sales, "seller_id", "product_id")
    group_sizes = sellers.groupBy("component").agg(F.count("*").alias("group_size"))
    return lookup(sellers, group_sizes, "component").select(
        "seller_id", F.col("component").alias("group_id"), "group_size"
    )
