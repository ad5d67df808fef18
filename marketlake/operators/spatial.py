"""Point-in-polygon lookup implemented as an equi-join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.operators.joins import lookup
from marketlake.workspace import materialize

BANDS_PER_DEGREE = 16


def _band(lat: Column) -> Column:
    return F.floor(lat * BANDS_PER_DEGREE)


def _extract_edges(features: DataFrame, label_col: str) -> DataFrame:
    """Return each non-horizontal edge with its polygon and ring. Ring 0 is the exterior ring."""
    rings = features.select(label_col, F.explode("polygons").alias("rings")).select(
        label_col,
        F.xxhash64("rings").alias("polygon"),
        F.posexplode("rings").alias("ring", "corners"),
    )
    next_vertices = F.concat(
        F.slice("corners", 2, F.size("corners")), F.slice("corners", 1, 1)
    )
    ring_edges = F.zip_with(
        "corners",
        next_vertices,
        lambda a, b: F.struct(
            F.get(a, 0).alias("x1"),
            F.get(a, 1).alias("y1"),
            F.get(b, 0).alias("x2"),
            F.get(b, 1).alias("y2"),
        ),
    )
    # Deduplicate rings so that a repeated polygon's edges are not counted twice.
    edges = rings.distinct().select(label_col, "polygon", "ring", F.inline(ring_edges))
    return edges.filter(F.col("y1") != F.col("y2"))


def _build_band_index(features: DataFrame, label_col: str) -> DataFrame:
    """Index polygons by latitude band, keeping only the edges that intersect each band."""
    south = F.greatest(F.least("y1", "y2"), F.lit(-90))
    north = F.least(F.greatest("y1", "y2"), F.lit(90))
    rings = (
        _extract_edges(features, label_col)
        .filter(south <= north)
        .withColumn("_band", F.explode(F.sequence(_band(south), _band(north))))
        .groupBy("_band", label_col, "polygon", "ring")
        .agg(
            F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("edges"),
            F.min(F.least("x1", "x2")).alias("west"),
            F.max(F.greatest("x1", "x2")).alias("east"),
        )
    )
    is_exterior = F.col("ring") == 0
    polygons = rings.groupBy("_band", F.col(label_col).alias("label"), "polygon").agg(
        F.min("west").alias("west"),
        F.max("east").alias("east"),
        F.flatten(F.collect_list(F.when(is_exterior, F.col("edges")))).alias("outline"),
        F.collect_list(F.when(~is_exterior, F.col("edges"))).alias("holes"),
    )
    shape = F.struct("label", "west", "east", "outline", "holes")
    return polygons.groupBy("_band").agg(F.collect_list(shape).alias("_shapes"))


def locate_points(
    points: DataFrame, lat_col: str, lng_col: str, features: DataFrame, label_col: str
) -> DataFrame:
    """Add the smallest `label_col` among the `features` whose `polygons` contain each point, or null.

    Uses ray casting on planar coordinates: a point is inside a ring if an eastward ray from it
    crosses an odd number of edges. The ray can only cross edges at the point's latitude, so each
    point joins to one row of the latitude band index and is tested against only a few edges.
    """
    x, y = F.col(lng_col), F.col(lat_col)

    def ray_crosses(edge: Column) -> Column:
        x_at_y = edge.x1 + (y - edge.y1) * (edge.x2 - edge.x1) / (edge.y2 - edge.y1)
        return ((edge.y1 > y) != (edge.y2 > y)) & (x < x_at_y)

    def is_in_ring(ring: Column) -> Column:
        return F.size(F.filter(ring, ray_crosses)) % 2 == 1

    def is_in_polygon(shape: Column) -> Column:
        in_bounds = x.between(shape.west, shape.east)
        return (
            in_bounds & is_in_ring(shape.outline) & ~F.exists(shape.holes, is_in_ring)
        )

    band_index = materialize(_build_band_index(features, label_col))
    return (
        lookup(points.withColumn("_band", _band(y)), band_index, "_band", "left")
        .withColumn(label_col, F.array_min(F.filter("_shapes", is_in_polygon)["label"]))
        .drop("_band", "_shapes")
    )
