"""Join and union helpers, including a join for skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.text import quoted

# Column metadata flag for a join key that was profiled and found not to be skewed.
BALANCED = "balanced"


def lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `fact_df` to a `lookup_df` with few rows per key, spreading skewed keys across tasks.

    Adaptive query execution (AQE) splits a skewed join partition only if both inputs come directly
    from a shuffle and no downstream step relies on the join's partitioning. Aggregating by the join
    key just before or after the join silently disables this optimization. Wrapping the key in an
    identity expression forces dedicated shuffles for the join. This adds no cost when `lookup_df`
    is small enough for Spark to broadcast.

    Keys marked `BALANCED` skip this workaround, so they still benefit from bucketing.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if any(
        field.name in join_keys and BALANCED in field.metadata
        for field in fact_df.schema
    ):
        return fact_df.join(lookup_df, join_keys, how)
    identity_exprs = {
        key: F.expr(f"greatest({quoted(key)}, {quoted(key)})") for key in join_keys
    }
    joined_df = fact_df.withColumns(identity_exprs).join(
        lookup_df.withColumns(identity_exprs), join_keys, how
    )
    return joined_df.withColumns(identity_exprs)


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, so null keys match as they do in a `groupBy`."""
    right_aliases = {key: f"_other_{key}" for key in on}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    joined_df = left.join(right.withColumnsRenamed(right_aliases), conditions, how)
    if how == "full":
        joined_df = joined_df.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined_df.drop(*right_aliases.values())


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
