"""Helpers for comparing Spark results with DuckDB queries over the same export."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from marketlake.specs import SPECS


def open_export(export_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in a Parquet export."""
    connection = duckdb.connect()
    for spec in SPECS.values():
        path = Path(export_dir) / spec.parquet_name
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern)).create_view(path.stem)
    return connection


def _normalize_types(table: pa.Table) -> pa.Table:
    """Cast to timezone-naive microsecond timestamps, a single string type and nullable fields."""

    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(data_type):
            return pa.timestamp("us")
        return pa.string() if pa.types.is_large_string(data_type) else data_type

    return table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )


def _sort_key(row: tuple) -> list:
    return [
        (
            value is not None,
            float(f"{value:.9g}") if isinstance(value, float) else value,
        )
        for value in row
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
    return left == right


def assert_matches_sql(
    result_df: DataFrame,
    connection: duckdb.DuckDBPyConnection,
    query: str,
    *,
    unstated: tuple[str, ...] = (),
    ordered: bool = False,
) -> None:
    """Assert that the schema and rows match `query`. `unstated` columns need only be non-null."""
    actual = _normalize_types(result_df.toArrow())
    expected = _normalize_types(connection.sql(query).to_arrow_table())
    assert [actual[name].null_count for name in unstated] == [0] * len(unstated)
    actual = actual.drop_columns(list(unstated))
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\n--- expected\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    actual_rows, expected_rows = (
        list(zip(*table.to_pydict().values())) for table in (actual, expected)
    )
    if not ordered:
        actual_rows, expected_rows = sorted(actual_rows, key=_sort_key), sorted(
            expected_rows, key=_sort_key
        )
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows)
        if not all(map(_values_equal, *pair))
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[:3]}"
