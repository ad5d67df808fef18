"""Cleaning rules that transform raw tables into trusted tables."""

from __future__ import annotations

import operator
from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from marketlake.functions.text import blank_reason, clean_name, is_not_blank, quoted
from marketlake.functions.times import parse_time
from marketlake.functions.values import is_cast_failure, strict_cast_column
from marketlake.specs import TEXT, TableSpec


class ColumnCollisionError(ValueError):
    """Raised when two columns of a table have the same name after normalization."""


class MissingKeyColumnError(ValueError):
    """Raised when a table is missing a required key column."""


def normalize_column_names(names: Sequence[str]) -> list[str]:
    normalized = [clean_name(name) for name in names]
    duplicates = sorted(
        name for name, count in Counter(normalized).items() if count > 1
    )
    if duplicates:
        raise ColumnCollisionError(
            f"Columns {list(names)} collide on {', '.join(duplicates)}"
        )
    return normalized


def with_normalized_column_names(df: DataFrame) -> DataFrame:
    normalized = normalize_column_names(df.columns)
    return df if normalized == df.columns else df.toDF(*normalized)


def require_key_columns(df: DataFrame, spec: TableSpec) -> None:
    if missing := [key for key in spec.keys if key not in df.columns]:
        raise MissingKeyColumnError(
            f"Table {spec.name} has no column {missing[0]}, only {df.columns}"
        )


def has_non_blank_keys(keys: Sequence[str]) -> Column:
    """Return a condition that is true when none of `keys` is blank, or `keys` is empty."""
    return reduce(
        operator.and_, (is_not_blank(quoted(key)) for key in keys), F.lit(True)
    )


def drop_blank_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a blank key. Does not trim keys or deduplicate rows."""
    return df.filter(has_non_blank_keys(keys))


def get_rejected_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows `drop_blank_keys` drops, with the first blank key column and the reason."""
    null_string = F.lit(None).cast("string")
    return df.filter(~has_non_blank_keys(keys)).withColumns(
        {
            "key_column": F.coalesce(
                *(F.when(~has_non_blank_keys([key]), key) for key in keys), null_string
            ),
            "reason": F.coalesce(
                *(blank_reason(quoted(key)) for key in keys), null_string
            ),
        }
    )


def _get_columns_to_cast(
    df: DataFrame, types: Mapping[str, DataType]
) -> dict[str, DataType]:
    string_cols = (field.name for field in df.schema if field.dataType == TEXT)
    return {name: types[name] for name in string_cols if types.get(name, TEXT) != TEXT}


def has_cast_error(df: DataFrame, types: Mapping[str, DataType]) -> Column:
    """Return a condition that is true for rows that would fail `cast_to_declared_types`."""
    cast_failures = (
        is_cast_failure(name, dtype)
        for name, dtype in _get_columns_to_cast(df, types).items()
    )
    return reduce(operator.or_, cast_failures, F.lit(False))


def cast_to_declared_types(df: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Cast string columns to `types`. Empty strings become null; other invalid values fail the job."""
    casts = {
        name: strict_cast_column(name, dtype)
        for name, dtype in _get_columns_to_cast(df, types).items()
    }
    return df.withColumns(casts) if casts else df


def cast_timestamps(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast `columns` to UTC timestamps, skipping missing columns. Unparsable values become null."""
    dtypes = dict(df.dtypes)
    cols_to_parse = [
        name for name in columns if dtypes.get(name, "timestamp") != "timestamp"
    ]
    non_string_cols = [name for name in cols_to_parse if dtypes[name] != "string"]
    if non_string_cols:
        df = df.withColumns(
            {name: F.col(quoted(name)).cast("string") for name in non_string_cols}
        )
    return (
        df.withColumns({name: parse_time(name) for name in cols_to_parse})
        if cols_to_parse
        else df
    )


def stamp_ingestion(df: DataFrame, ingested_at: datetime | None = None) -> DataFrame:
    """Add the ingestion timestamp. Pass `ingested_at` to make a run reproducible."""
    return df.withColumn(
        "ingested_at",
        F.current_timestamp() if ingested_at is None else F.lit(ingested_at),
    )


def clean(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Normalize column names, drop rows with a blank key and cast columns to their declared types.

    Idempotent, and supports both batch and streaming DataFrames.
    """
    df = with_normalized_column_names(df)
    require_key_columns(df, spec)
    valid_df = drop_blank_keys(df, spec.keys)
    return cast_timestamps(cast_to_declared_types(valid_df, spec.columns), spec.times)
