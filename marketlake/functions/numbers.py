"""Exact arithmetic on monetary amounts and counts.

Amounts arrive as doubles, whose sums depend on row order. They are summed as integer cents
instead, so results are deterministic regardless of partitioning. Means are rounded from the exact
quotient.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.text import as_column, quoted


def to_cents(column: str) -> Column:
    """Convert an amount to integer cents, rounding half away from zero.

    Only amounts with fractional cents are cast to decimal, which is several times slower.
    """
    value = quoted(column)
    return F.expr(f"""CASE WHEN rint({value} * 100) / 100 = {value}
            THEN try_cast(rint({value} * 100) AS BIGINT)
            ELSE try_cast(try_cast({value} AS DECIMAL(20, 2)) * 100 AS BIGINT) END""")


def amount(total_cents: Column | str) -> Column:
    """Convert cents to currency units."""
    return as_column(total_cents) / 100


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def ratio(
    numerator: Column | str, denominator: Column | str, scale: float = 1
) -> Column:
    """Return the unrounded quotient multiplied by `scale`, or null if the denominator is zero."""
    return F.try_divide(as_column(numerator) * scale, denominator)


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, decimals: int
) -> Column:
    """Divide two integers, rounding half away from zero. Return null on division by zero.

    The result is exact for operands of up to 19 digits; larger ones fall back to floating point.
    """
    operands = as_column(numerator), as_column(denominator)
    exact = F.try_divide(*(operand.try_cast("decimal(19,0)") for operand in operands))
    return F.coalesce(
        F.round(exact, decimals).cast("double"),
        F.round(F.try_divide(*operands), decimals),
    )


def mean_amount(total_cents: Column | str, count: Column | str) -> Column:
    """Return the mean of `count` amounts totalling `total_cents`, rounded to the nearest cent."""
    return rounded_ratio(total_cents, as_column(count) * 100, 2)


def to_kilobytes(size_bytes: Column | str) -> Column:
    """Convert bytes to kilobytes (1024 bytes), rounding half to even at one decimal place."""
    size_kb = as_column(size_bytes).cast("decimal(19,0)") / F.lit(1024).cast(
        "decimal(10,0)"
    )
    return F.bround(size_kb, 1).cast("double")
