"""Ridge regression on one high-cardinality and one low-cardinality factor."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.operators.joins import join_null_safe
from marketlake.sources.summaries import create_summary_df
from marketlake.workspace import Snapshot, materialize

_RESIDUAL_TOLERANCE = 1e-7


def fit_two_way_effects(
    df: DataFrame, entity_col: str, group_col: str, penalty: float
) -> DataFrame:
    """Fit `value = global mean + entity effect + group effect` with an L2 penalty on the effects.

    Each row aggregates `n` observations that sum to `total`. `entity_col` is the high-cardinality
    factor and `group_col`, a nullable string column, is the low-cardinality one. Returns each
    entity's `count`, `mean` and `adjusted` mean (the global mean plus its effect).

    Given the group effects, the entity effects have a closed form. Substituting it leaves a linear
    system with one unknown per group, solved by the conjugate gradient method. Each iteration is
    a single scan that returns one value per group.
    """
    cells = Snapshot(
        df.groupBy(entity_col, group_col).agg(
            F.sum("n").alias("n"), F.sum("total").alias("total")
        ),
        overall=F.try_divide(F.sum("total"), F.sum("n")),
    )
    global_mean = cells.metrics["overall"] or 0.0
    groups = [group for (group,) in cells.rows.select(group_col).distinct().collect()]
    group_indices = create_summary_df(
        df.sparkSession, enumerate(groups), f"slot INT, {group_col} STRING"
    )
    entity_stats = materialize(
        join_null_safe(cells.rows, group_indices, [group_col])
        .withColumn("excess", F.col("total") - F.col("n") * global_mean)
        .groupBy(entity_col)
        .agg(
            F.sum("n").alias("count"),
            (F.sum("total") / F.sum("n")).alias("mean"),
            F.sum("excess").alias("own_excess"),
            F.collect_list(F.struct("slot", "n", "excess")).alias("cells"),
        )
    )
    cells.discard()
    n = F.col("n")
    regularized_count = F.col("count") + penalty

    def sum_weighted_effects(group_effects: np.ndarray) -> Column:
        effects_array = F.lit(group_effects)
        return F.aggregate(
            "cells",
            F.lit(0.0),
            lambda acc, cell: acc + cell.n * F.get(effects_array, cell.slot),
        )

    def sum_by_group(entity_effect: Column, *exprs: Column) -> np.ndarray:
        sums = (
            entity_stats.withColumn("own_effect", entity_effect)
            .select("own_effect", "count", F.inline_outer("cells"))
            .groupBy("slot")
            .agg(*map(F.sum, exprs))
        )
        return np.array(sorted(sums.collect())).reshape(-1, len(exprs) + 1).T[1:]

    def matvec(group_effects: np.ndarray) -> np.ndarray:
        (absorbed,) = sum_by_group(
            sum_weighted_effects(group_effects) / regularized_count,
            n * F.col("own_effect"),
        )
        return (group_counts + penalty) * group_effects - absorbed

    group_counts, diagonal, rhs = sum_by_group(
        F.col("own_excess") / regularized_count,
        n,
        n - n * (n / regularized_count),
        F.col("excess") - n * F.col("own_effect"),
    )
    group_effects = _solve_conjugate_gradient(matvec, rhs, diagonal + penalty)
    adjusted_mean = (
        global_mean
        + (F.col("own_excess") - sum_weighted_effects(group_effects))
        / regularized_count
    )
    return entity_stats.select(
        entity_col, "count", "mean", adjusted_mean.alias("adjusted")
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / diagonal
    rho = residual @ direction
    tolerance = _RESIDUAL_TOLERANCE * max(np.linalg.norm(rhs), 1.0)
    while np.linalg.norm(residual) > tolerance:
        product = matvec(direction)
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        previous_rho = rho
        rho = residual @ (residual / diagonal)
        direction = residual / diagonal + rho / previous_rho * direction
    return solution
