"""Distributed geometric median: the point that minimizes the total distance to a group's points."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.functions.numbers import zero_if_null
from marketlake.operators.joins import lookup, union_by_name
from marketlake.workspace import Snapshot, materialize

MAX_ITERATIONS = 500

# Initial estimates are computed locally in each task, on salt buckets of about this many points.
SALT_BUCKET_SIZE = 2_000
_ITERATIONS_PER_BUCKET = 60
_ESTIMATE_SCHEMA = "spread DOUBLE, x DOUBLE, y DOUBLE"

# Points within this distance of the estimate, relative to the group's spread, count as coincident.
_COINCIDENCE_TOLERANCE = 1e-9

# Coincidence threshold relative to coordinate magnitude, near the limit of double precision.
_RELATIVE_PRECISION = 1e-14


def geometric_median(
    points: DataFrame,
    key: str,
    tolerance: float = 0.005,
    piece_size: int = SALT_BUCKET_SIZE,
) -> DataFrame:
    """Compute the geometric median of distinct `x`, `y` points for each non-null `key`.

    Returns each group's point count (`points`), median (`x`, `y`) and `total_distance`.

    Each iteration is one join and one aggregation, so a group of any size is distributed across
    tasks. The same aggregates give a lower bound on the minimum total distance, and a group
    converges as soon as its total is within the relative `tolerance` of that bound.
    """
    points = materialize(
        points.select(key, F.col("x").alias("px"), F.col("y").alias("py"))
    )
    estimates = _compute_initial_estimates(points, key, piece_size)
    converged_dfs = []
    for _ in range(MAX_ITERATIONS):
        snapshot = Snapshot(
            _step(_aggregate_gradient_terms(points, estimates, key), key, tolerance),
            open_groups=F.count_if(~F.col("settled")),
        )
        converged_dfs.append(snapshot.rows.filter("settled"))
        if snapshot.metrics["open_groups"] == 0:
            return union_by_name(converged_dfs).select(
                key, "points", "x", "y", "total_distance"
            )
        estimates = snapshot.rows.filter(~F.col("settled")).select(
            key, F.col("next_x").alias("x"), F.col("next_y").alias("y"), "spread"
        )
    raise RuntimeError(f"The geometric median did not settle in {MAX_ITERATIONS} steps")


def _compute_initial_estimates(
    points: DataFrame, key: str, piece_size: int
) -> DataFrame:
    """Salt each group into buckets and average their medians. This warm start saves most iterations."""

    def compute_bucket_medians(batches):
        for batch in batches:
            sizes = batch["points"].value_lengths().to_numpy()
            flat_points = batch["points"].flatten()
            coords = (
                flat_points.field("px").to_numpy()
                + 1j * flat_points.field("py").to_numpy()
            )
            starts = np.cumsum(sizes) - sizes
            medians = np.add.reduceat(coords, starts) / sizes
            for _ in range(_ITERATIONS_PER_BUCKET):
                offsets = coords - np.repeat(medians, sizes)
                weights = 1 / np.maximum(abs(offsets), 1e-100)
                weighted_sums = np.add.reduceat(offsets * weights, starts)
                medians += weighted_sums / np.add.reduceat(weights, starts)
            columns = {key: batch[key], "spread": batch["spread"]}
            yield pa.record_batch({**columns, "x": medians.real, "y": medians.imag})

    group_stats = points.groupBy(key).agg(
        F.ceil(F.count("*") / piece_size).alias("pieces"),
        F.hypot(F.stddev_pop("px"), F.stddev_pop("py")).alias("spread"),
    )
    schema = StructType([points.schema[key], *StructType.fromDDL(_ESTIMATE_SCHEMA)])
    return materialize(
        lookup(points, materialize(group_stats), key)
        .groupBy(key, "spread", F.pmod(F.xxhash64("px", "py"), "pieces").alias("piece"))
        .agg(F.collect_list(F.struct("px", "py")).alias("points"))
        .mapInArrow(compute_bucket_medians, schema)
        .groupBy(key, "spread")
        .agg(F.avg("x").alias("x"), F.avg("y").alias("y"))
    )


def _coordinate_precision() -> Column:
    return (F.abs("x") + F.abs("y")) * _RELATIVE_PRECISION


def _inverse_distance_weight(distance: Column) -> Column:
    threshold = F.greatest(
        F.col("spread") * _COINCIDENCE_TOLERANCE, _coordinate_precision()
    )
    return F.when(distance > threshold, 1 / distance).otherwise(0.0)


def _aggregate_gradient_terms(
    points: DataFrame, estimates: DataFrame, key: str
) -> DataFrame:
    """Find the point nearest each group's estimate and sum the gradient terms of the other points.

    Points that coincide with the estimate are treated as one point with weight `near_points`.
    """
    dx = F.col("dx")
    dy = F.col("dy")
    distance = F.col("distance")
    aggregates = (
        lookup(points, estimates, key)
        .withColumns({"dx": F.col("px") - F.col("x"), "dy": F.col("py") - F.col("y")})
        .withColumn("distance", F.sqrt(dx * dx + dy * dy))
        .withColumn("closeness", _inverse_distance_weight(distance))
        .groupBy(key, "x", "y", "spread")
        .agg(
            F.count("*").alias("points"),
            F.sum(distance).alias("total_distance"),
            F.sum("closeness").alias("stiffness"),
            F.sum(dx * F.col("closeness")).alias("pull_x"),
            F.sum(dy * F.col("closeness")).alias("pull_y"),
            F.avg(dx).alias("mean_dx"),
            F.avg(dy).alias("mean_dy"),
            F.min_by(dx, distance).alias("near_dx"),
            F.min_by(dy, distance).alias("near_dy"),
            F.min(distance).alias("near_distance"),
            F.greatest(F.count_if(F.col("closeness") == 0), F.lit(1)).alias(
                "near_points"
            ),
        )
    )
    nearest_weight = _inverse_distance_weight(F.col("near_distance"))
    return aggregates.withColumns(
        {
            "stiffness": F.col("stiffness") - nearest_weight,
            "pull_x": F.col("pull_x") - F.col("near_dx") * nearest_weight,
            "pull_y": F.col("pull_y") - F.col("near_dy") * nearest_weight,
        }
    )


def _distance_lower_bound() -> Column:
    """Return a lower bound on the minimum total distance.

    Given one vector per point, each with norm at most 1 and together summing to zero, the sum of
    their dot products with the points is a lower bound. The unit vectors towards the points are
    adjusted to meet these constraints: the nearest point's vector cancels as much of the others'
    sum (`pull_x`, `pull_y`) as possible, and the residual is distributed across all points.
    """
    pull_x = F.col("pull_x")
    pull_y = F.col("pull_y")
    num_points = F.col("points")
    scale = F.greatest(F.hypot(pull_x, pull_y) / F.col("near_points"), F.lit(1.0))
    others_term = F.col("total_distance") - F.col("near_distance")
    nearest_term = -(pull_x * F.col("near_dx") + pull_y * F.col("near_dy")) / scale
    residual_term = (1 - 1 / scale) * (
        pull_x * F.col("mean_dx") + pull_y * F.col("mean_dy")
    )
    return (others_term + nearest_term - residual_term) / (
        1 + (scale - 1) * F.col("near_points") / num_points
    )


def _step(gradient_terms: DataFrame, key: str, tolerance: float) -> DataFrame:
    """Run one modified Weiszfeld iteration that treats the distance to the nearest point exactly.

    The standard update converges slowly when the median is an input point, and stalls on any input
    point it reaches. This variant moves onto or off the nearest point based on the others' gradient.
    """
    near_dx = F.col("near_dx")
    near_dy = F.col("near_dy")
    weight_sum = F.col("stiffness")
    direction_x = F.col("pull_x") - near_dx * weight_sum
    direction_y = F.col("pull_y") - near_dy * weight_sum
    shrink_factor = 1 - 1 / F.greatest(
        F.hypot(direction_x, direction_y) / F.col("near_points"), F.lit(1.0)
    )
    step_size = zero_if_null(F.try_divide(shrink_factor, weight_sum))
    threshold = (
        _distance_lower_bound() * (1 + tolerance)
        + 4 * F.col("points") * _coordinate_precision()
    )
    return gradient_terms.select(
        key,
        "points",
        "x",
        "y",
        "spread",
        "total_distance",
        (F.col("total_distance") <= threshold).alias("settled"),
        (F.col("x") + near_dx + direction_x * step_size).alias("next_x"),
        (F.col("y") + near_dy + direction_y * step_size).alias("next_y"),
    )
