"""Casts for string columns that distinguish malformed values from missing ones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, TimestampType

from marketlake.functions.text import quoted


def try_cast_column(column: str, data_type: DataType) -> Column:
    """Cast a string column, or return null. Integral types accept `05` and `5.0`, but not `4.5`."""
    return F.expr(_build_cast_sql(column, data_type))


def is_cast_failure(column: str, data_type: DataType) -> Column:
    """Check whether a value is non-empty but cannot be cast to `data_type`. Never returns null."""
    return F.expr(
        f"coalesce({quoted(column)} != '', false) AND {_build_cast_sql(column, data_type)} IS NULL"
    )


def strict_cast_column(column: str, data_type: DataType) -> Column:
    """Like `try_cast_column`, but fail the job if a non-empty value cannot be cast."""
    raw_value = F.col(quoted(column))
    error_prefix = (
        f"Column {column} holds a value that is no {data_type.simpleString()}: "
    )
    error_message = F.concat(F.lit(error_prefix), raw_value)
    return F.coalesce(
        try_cast_column(column, data_type),
        F.when(raw_value != "", F.raise_error(error_message)),
    )


def _build_cast_sql(column: str, data_type: DataType) -> str:
    column_sql = quoted(column)
    target_type = data_type.simpleString()
    direct_cast = f"try_cast({column_sql} AS {target_type})"
    if isinstance(data_type, IntegralType):
        integer_part = f"regexp_extract({column_sql}, '^(-?[0-9]+)[.]0+$')"
        return f"coalesce({direct_cast}, try_cast({integer_part} AS {target_type}))"
    if isinstance(data_type, TimestampType):
        # Treat timestamps without an explicit offset as UTC.
        utc_casts = (
            f"try_cast({column_sql} || '{suffix}' AS timestamp)"
            for suffix in ("Z", " 00:00:00Z")
        )
        return f"coalesce({', '.join(utc_casts)}, {direct_cast})"
    return direct_cast
