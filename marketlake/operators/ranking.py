"""Top-k reports and pivots with deterministic tie-breaking."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain, count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.numbers import zero_if_null
from marketlake.workspace import materialize


def top_k(
    df: DataFrame, measure_col: str, k: int, tiebreakers: Sequence[str]
) -> DataFrame:
    """Return the top `k` rows by `measure_col` (nulls last), then ascending `tiebreakers` (nulls first)."""
    return df.orderBy(F.desc(measure_col), *tiebreakers).limit(k)


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    measure_col: str,
    k: int,
    tiebreakers: Sequence[str],
) -> DataFrame:
    """Return the `top_k` rows of each group, with their rank as `position`.

    Spark applies the rank filter both before and after the shuffle, so each task shuffles at most
    `k` rows per group.
    """
    window = Window.partitionBy(*by).orderBy(F.desc(measure_col), *tiebreakers)
    return df.withColumn("position", F.row_number().over(window)).filter(
        F.col("position") <= k
    )


def top_groups(df: DataFrame, key: str, value_col: str, n: int) -> DataFrame:
    """Return the `n` non-null keys with the largest sum of `value_col`, along with that sum."""
    totals = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.sum(value_col).alias(value_col))
    )
    return top_k(totals, value_col, n, [key])


def filter_to_top_groups(df: DataFrame, key: str, value_col: str, n: int) -> DataFrame:
    """Keep only the rows whose key is in `top_groups`."""
    top_keys = top_groups(df, key, value_col, n).select(key)
    return df.join(F.broadcast(top_keys), key, "left_semi").select(*df.columns)


def pivot_fill(
    df: DataFrame,
    index_col: str,
    pivot_col: str,
    value_col: str,
    labels: Sequence[str | None] | None = None,
) -> DataFrame:
    """Pivot to the mean of `value_col` per `index_col` and label, filling empty cells with 0.

    `labels` defaults to the sorted distinct values of `pivot_col`. If it is provided, index values
    with no matching label are dropped. Output columns are named after their labels, using `null`
    for null and `empty` for the empty string. Spark column names are case-insensitive, so
    colliding names get a numeric suffix, as in `card_2`.
    """
    if labels is None:
        df = materialize(df)
        labels = [
            label
            for (label,) in df.select(pivot_col).distinct().orderBy(pivot_col).collect()
        ]
    if not labels:
        return df.select(index_col).limit(0)
    conditions = [F.col(pivot_col).eqNullSafe(label) for label in labels]
    agg_exprs = [
        zero_if_null(F.avg(F.when(condition, F.col(value_col))))
        for condition in conditions
    ]
    pivoted_df = (
        df.filter(F.array_max(F.array(*conditions))).groupBy(index_col).agg(*agg_exprs)
    )
    return pivoted_df.toDF(*_make_unique_column_names([index_col, *labels]))


def _make_unique_column_names(labels: Sequence[str | None]) -> list[str]:
    names: dict[str, str] = {}
    for label in labels:
        base_name = "null" if label is None else label or "empty"
        candidates = chain(
            [base_name], (f"{base_name}_{suffix}" for suffix in count(2))
        )
        name = next(
            candidate for candidate in candidates if candidate.lower() not in names
        )
        names[name.lower()] = name
    return list(names.values())
