"""Scalable window functions, such as running totals and lead values, for groups of any size.

A standard window function shuffles each group to one task, and an unpartitioned window does so
with the whole table. This module first range-partitions rows into blocks of similar size. Windows
run within each block, and per-block summaries carry results across block boundaries:

    ordering = WindowOrdering(by=["seller_id"], sort=[F.col("day")])
    ordering.scan(ordering.split(sales), sold=running_sum("units"))
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketlake.functions.numbers import zero_if_null
from marketlake.operators.joins import join_null_safe
from marketlake.workspace import materialize

BLOCK = "_block"


@dataclass(frozen=True)
class WindowMeasure:
    """A window function evaluated in three phases.

    Attributes:
        summary: Aggregates a group's rows within one block.
        carry: Combines the group's block summaries, given a window over its blocks.
        finish: Combines the carry with the block's rows, given a window over those rows.
    """

    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, WindowSpec], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_sum(value: Column | str) -> WindowMeasure:
    """Return the cumulative sum through the current row, or 0 if all values so far are null."""
    return WindowMeasure(
        F.sum(value),
        lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        lambda carry, window: zero_if_null(carry)
        + zero_if_null(F.sum(value).over(_cumulative_frame(window))),
    )


def row_number() -> WindowMeasure:
    return running_sum(F.lit(1))


def group_sum(value: Column | str) -> WindowMeasure:
    """Return the sum over each row's entire group."""
    return WindowMeasure(
        F.sum(value),
        lambda summary, window: F.sum(summary).over(_unbounded_frame(window)),
        lambda carry, window: F.coalesce(
            carry, F.sum(value).over(_unbounded_frame(window))
        ),
    )


def preceding_max(value: Column | str) -> WindowMeasure:
    """Return the maximum over the preceding rows, or null for the first row of a group."""
    return WindowMeasure(
        F.max(value),
        lambda summary, window: F.max(summary).over(_preceding_frame(window)),
        lambda carry, window: F.greatest(
            carry, F.max(value).over(_preceding_frame(window))
        ),
    )


def next_value(value: Column | str) -> WindowMeasure:
    """Return the next row's `value`, like `lead`. It must be the ascending, non-null sort column."""
    return WindowMeasure(
        F.min(value),
        lambda summary, window: F.lead(summary).over(window),
        lambda carry, window: F.coalesce(F.lead(value).over(window), carry),
    )


@dataclass(frozen=True)
class WindowOrdering:
    """Grouping and sort columns for a window. If `by` is empty, the whole table is one group.

    Rows that tie on `by` and `sort` share a block, so pre-aggregate large runs of ties to avoid skew.
    """

    by: Sequence[str]
    sort: Sequence[Column | str]

    def split(self, df: DataFrame) -> DataFrame:
        """Range-partition into blocks, materializing the result because the boundaries are sampled."""
        partitioned_df = df.repartitionByRange(*self.by, *self.sort)
        return materialize(partitioned_df.withColumn(BLOCK, F.spark_partition_id()))

    def scan(self, blocks: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one column per measure to the output of `split`, which may be filtered first."""
        block_keys = [*self.by, BLOCK]
        carry_cols = {name: f"_carry_{name}" for name in measures}
        group_window = Window.partitionBy(*self.by).orderBy(BLOCK)
        block_window = Window.partitionBy(*block_keys).orderBy(*self.sort)

        summaries = blocks.groupBy(*block_keys).agg(
            *(m.summary.alias(n) for n, m in measures.items())
        )
        carry_df = summaries.select(
            *block_keys,
            *(
                m.carry(F.col(n), group_window).alias(carry_cols[n])
                for n, m in measures.items()
            ),
            (F.count("*").over(_unbounded_frame(group_window)) > 1).alias(
                "_spans_blocks"
            ),
        )
        # Only a block's first and last groups can span blocks, so at most two rows per block are broadcast.
        carry_df = F.broadcast(carry_df.filter("_spans_blocks").drop("_spans_blocks"))
        results = {
            n: m.finish(F.col(carry_cols[n]), block_window) for n, m in measures.items()
        }
        return (
            join_null_safe(blocks, carry_df, block_keys, "left")
            .withColumns(results)
            .drop(*carry_cols.values())
        )
