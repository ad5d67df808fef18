"""Reports on zip prefix locations and the effect of distance on deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.geo import great_circle_km, is_valid_coordinate
from marketlake.functions.numbers import to_cents, zero_if_null, ratio
from marketlake.functions.times import calendar_days
from marketlake.operators.balancing import spread
from marketlake.operators.geometric_median import geometric_median
from marketlake.operators.joins import lookup
from marketlake.operators.quantiles import exact_median
from marketlake.operators.spatial import locate_points
from marketlake.reports.relations import (
    DELIVERY_TIME,
    PURCHASE_TIME,
    weighted_sum,
    weighted_count,
)
from marketlake.sources.geojson import parse_features
from marketlake.tables import Marketplace, Source
from marketlake.workspace import materialize


def _select_geolocation(market: Marketplace) -> DataFrame:
    return market["geolocation"].select(
        F.col("geolocation_zip_code_prefix").alias("zip_prefix"),
        *(
            F.col(f"geolocation_{name}").alias(name)
            for name in ("lat", "lng", "city", "state")
        ),
    )


def _get_distinct_points(market: Marketplace) -> DataFrame:
    valid_points = _select_geolocation(market).filter(is_valid_coordinate("lat", "lng"))
    return valid_points.select("zip_prefix", "lat", "lng").distinct()


def _value_if_field(field: str, value: Column) -> Column:
    return F.when(F.col("field") == field, value)


def zip_prefix_locations(market: Marketplace) -> DataFrame:
    """Return the number of distinct `points` and their median `lat` and `lng` per `zip_prefix`."""
    coordinates = _get_distinct_points(market).unpivot(
        "zip_prefix", ["lat", "lng"], "field", "degrees"
    )
    return (
        exact_median(coordinates, ["zip_prefix", "field"], "degrees")
        .groupBy("zip_prefix")
        .agg(
            F.max("count").alias("points"),
            *(
                F.max(_value_if_field(axis, F.col("median"))).alias(axis)
                for axis in ("lat", "lng")
            ),
        )
    )


def zip_centroids(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the noisy geolocation table to one row per zip prefix, giving a unique join key.

    Coordinates use the median, which is robust to outliers. City and state use the most frequent
    spelling.
    """
    market = Marketplace(spark, source)
    spelling_counts = (
        _select_geolocation(market)
        .unpivot("zip_prefix", ["city", "state"], "field", "spelling")
        .groupBy("zip_prefix", "field", "spelling")
        .count()
    )
    sort_key = F.when(
        F.col("spelling").isNotNull(), F.struct(-F.col("count"), "spelling")
    )
    canonical_names = spelling_counts.groupBy("zip_prefix").agg(
        F.sum(_value_if_field("city", F.col("count"))).alias("row_count"),
        *(
            F.min(_value_if_field(name, sort_key))["spelling"].alias(name)
            for name in ("city", "state")
        ),
    )
    return canonical_names.join(
        zip_prefix_locations(market), "zip_prefix", "left"
    ).select(
        "zip_prefix",
        "row_count",
        zero_if_null("points").alias("points"),
        "lat",
        "lng",
        "city",
        "state",
    )


def zip_geometric_median(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the geometric median of each zip prefix's points, measuring distance in degrees."""
    points = _get_distinct_points(Marketplace(spark, source)).toDF(
        "zip_prefix", "x", "y"
    )
    return geometric_median(points, "zip_prefix").withColumnsRenamed(
        {"x": "lat", "y": "lng"}
    )


def _build_sites(
    accounts: DataFrame, locations: DataFrame, role: str
) -> tuple[DataFrame, DataFrame]:
    """Return the site key per customer or seller id, and each site's locations with row counts.

    A site key is a hash of all of an id's zip prefixes and their row counts. Orders are joined to
    this key only, so an id with thousands of prefixes does not cause join fan-out.
    """
    id_col = f"{role}_id"
    site_col = f"{role}_site"
    count_col = f"{role}_rows"
    prefix = F.col(f"{role}_zip_code_prefix").alias("zip_prefix")
    prefix_counts = accounts.groupBy(id_col, prefix).agg(F.count("*").alias(count_col))
    site_keys = prefix_counts.groupBy(id_col).agg(
        F.bit_xor(F.xxhash64("zip_prefix", count_col)).alias(site_col)
    )
    site_prefixes = prefix_counts.join(site_keys, id_col).drop(id_col).distinct()
    coordinates = (F.col(axis).alias(f"{role}_{axis}") for axis in ("lat", "lng"))
    return site_keys, lookup(site_prefixes, locations, "zip_prefix").select(
        site_col, count_col, *coordinates
    )


def _aggregate_shipments_by_site_pair(
    market: Marketplace, customers: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Sum shipped `units`, delivery `days` and `freight` per seller site and customer site."""
    orders = market["orders"].withColumn(
        "days", calendar_days(PURCHASE_TIME, DELIVERY_TIME)
    )
    destinations = (
        lookup(orders.filter(F.col("days") >= 0), customers, "customer_id")
        .groupBy("order_id", "customer_site")
        .agg(F.count("*").alias("orders"), F.sum("days").alias("days"))
    )
    origins = (
        lookup(market["order_items"], sellers, "seller_id")
        .groupBy("order_id", "seller_site")
        .agg(
            F.count("*").alias("items"),
            F.count("freight_value").alias("freighted"),
            F.sum(to_cents("freight_value")).alias("freight"),
        )
    )
    return (
        lookup(origins, destinations, "order_id")
        .groupBy("seller_site", "customer_site")
        .agg(
            weighted_count("items", "orders").alias("units"),
            weighted_sum("days", "items").alias("days"),
            weighted_sum("freighted", "orders").alias("freighted"),
            weighted_sum("freight", "orders").alias("freight"),
        )
    )


def delivery_by_distance(
    spark: SparkSession, source: Source, *, band_km: int = 250
) -> DataFrame:
    """Compute mean delivery time and freight per unit by seller-to-customer distance band."""
    market = Marketplace(spark, source)
    locations = materialize(zip_prefix_locations(market))
    customers, customer_locations = _build_sites(
        market["customers"], locations, "customer"
    )
    sellers, seller_locations = _build_sites(market["sellers"], locations, "seller")
    routes = lookup(
        _aggregate_shipments_by_site_pair(market, customers, sellers),
        seller_locations,
        "seller_site",
    )
    routes = lookup(routes, customer_locations, "customer_site").withColumns(
        {
            "km": great_circle_km(
                "seller_lat", "seller_lng", "customer_lat", "customer_lng"
            ),
            "copies": F.col("seller_rows") * F.col("customer_rows"),
        }
    )
    band = F.floor(F.col("km") / band_km) * band_km
    units = weighted_count("units", "copies")
    freight_cents = weighted_sum("freight", "copies")
    freight_count = weighted_sum("freighted", "copies")
    return routes.groupBy(band.cast("int").alias("band_km")).agg(
        units.alias("units"),
        ratio(weighted_sum("km", "units", "copies"), units).alias("avg_km"),
        ratio(weighted_sum("days", "copies"), units).alias("avg_days"),
        ratio(freight_cents, freight_count * 100).alias("avg_freight"),
    )


def locate_points_in_states(spark: SparkSession, source: Source) -> DataFrame:
    """Count geolocation rows by their declared state and the state containing their coordinates."""
    market = Marketplace(spark, source)
    points = spread(
        _select_geolocation(market).filter(is_valid_coordinate("lat", "lng"))
    )
    return (
        locate_points(
            points, "lat", "lng", parse_features(market.boundary_files()), "code"
        )
        .groupBy(
            F.col("state").alias("stated_state"), F.col("code").alias("located_state")
        )
        .agg(F.count("*").alias("points"))
    )
