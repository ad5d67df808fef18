"""Medians and percentiles of groups too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.running import WindowOrdering, group_sum, running_sum


def exact_median(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Return the `count`, `total` and exact `median` for each group that has non-null values.

    The built-in median holds all values of a group in the memory of one task. This builds a
    histogram instead and finds the middle values from its cumulative counts.
    """
    histogram = df.filter(F.col(value).isNotNull()).groupBy(*by, value).count()
    ordering = WindowOrdering(by, [value])
    ranked_df = ordering.scan(
        ordering.split(histogram), last=running_sum("count"), size=group_sum("count")
    )

    def value_at_rank(rank):
        contains_rank = rank.between(F.col("last") - F.col("count") + 1, F.col("last"))
        return F.max(F.when(contains_rank, F.col(value)))

    lower = value_at_rank(F.shiftright(F.col("size") + 1, 1))
    upper = value_at_rank(F.shiftright("size", 1) + 1)
    return ranked_df.groupBy(*by).agg(
        F.sum("count").alias("count"),
        F.sum(F.col(value) * F.col("count")).alias("total"),
        ((lower + upper) / 2).alias("median"),
    )


def weighted_percentiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    weight: str,
    shares: Mapping[str, float],
    accuracy: int,
) -> DataFrame:
    """Return each group's total weight as `count` and one approximate percentile per `shares` entry.

    Spark's quantile sketch does not support weights, and repeating each row `weight` times would
    recreate the join fan-out that weights avoid. Instead, rows of equal weight share a sketch.
    Each sketch is queried at `accuracy` evenly spaced quantiles, which are then merged per group
    by the weight they represent. The rank error is at most `2 / accuracy` of `count`.
    """
    probabilities = ", ".join(f"{(i + 0.5) / accuracy}D" for i in range(accuracy))
    sketches = df.groupBy(*by, weight).agg(
        F.percentile_approx(value, F.expr(f"array({probabilities})"), accuracy).alias(
            "_steps"
        ),
        F.sum(weight).alias("_mass"),
    )
    histogram = (
        sketches.select(*by, F.explode("_steps").alias(value), "_mass")
        .groupBy(*by, value)
        .agg(F.sum(F.col("_mass").cast("decimal(19,0)")).alias("_mass"))
    )
    window = Window.partitionBy(*by)
    cumulative_share = F.sum("_mass").over(window.orderBy(value)) / F.sum("_mass").over(
        window
    )
    return (
        histogram.withColumn("_reached", cumulative_share)
        .groupBy(*by)
        .agg(
            (F.sum("_mass") / accuracy).cast("bigint").alias("count"),
            *(
                F.min(F.when(F.col("_reached") >= share, F.col(value))).alias(name)
                for name, share in shares.items()
            ),
        )
    )
