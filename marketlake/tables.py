"""Source table access for reports and jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from marketlake.concurrency import run_each
from marketlake.functions.text import quoted
from marketlake.operators.cleaning import (
    clean,
    require_key_columns,
    with_normalized_column_names,
)
from marketlake.sources import storage
from marketlake.sources.csv_tables import read_csv_as_strings
from marketlake.sources.parquet import read_table
from marketlake.sources.stored_table import StoredTable
from marketlake.sources.summaries import create_summary_df
from marketlake.specs import SPECS, STATE_BOUNDARIES, TableSpec

Source = str | Mapping[str, DataFrame]
"""DataFrames keyed by table name, or an export directory with one file or subdirectory per table."""


class Marketplace:
    """The tables of a single source. Indexing by table name returns that table's cleaned rows."""

    def __init__(self, spark: SparkSession, source: Source, **overrides: DataFrame):
        """Wrap `source`, with `overrides` replacing any source tables of the same name."""
        self.spark = spark
        is_directory = not isinstance(source, Mapping)
        self._folder = source if is_directory else None
        self._frames = overrides if is_directory else {**source, **overrides}

    def __contains__(self, table: str) -> bool:
        return (
            table in self._frames or self._find(SPECS[table].file_patterns) is not None
        )

    def __getitem__(self, table: str) -> DataFrame:
        raw_df, spec = self.raw(table), SPECS[table]
        return clean(
            raw_df if table in self._frames else _align_to_schema(raw_df, spec), spec
        )

    def whole(self, table: str) -> DataFrame:
        """Return the cleaned table with all source columns, including undeclared ones."""
        return clean(self.raw(table), SPECS[table])

    def boundary_files(self) -> DataFrame:
        """Return the `file_name` and `content` of each state boundary file, if there are any.

        Reads from `source_files` if that table exists, otherwise from the export's `.geojson` file.
        """
        if "source_files" in self:
            files_df = self["source_files"].filter(
                F.col("table_name") == STATE_BOUNDARIES
            )
            return files_df.select("file_name", "content")
        path = self._find(["*.geojson"])
        if path is None:
            return create_summary_df(self.spark, [], "file_name STRING, content STRING")
        geojson_df = self.spark.read.text(path, wholetext=True)
        return geojson_df.select("_metadata.file_name", F.col("value").alias("content"))

    def raw(self, table: str) -> DataFrame:
        """Return the uncleaned table with all rows and columns. CSV columns are read as strings."""
        if table in self._frames:
            return self._frames[table]
        spec = SPECS[table]
        path = self._find(spec.file_patterns)
        if path is None:
            raise FileNotFoundError(
                f"{self._folder or 'The source'} holds no table {table}"
            )
        if path.endswith(".csv"):
            return read_csv_as_strings(self.spark, path, spec)
        return read_table(self.spark, path)

    def prepared(self, name: str) -> DataFrame | None:
        """Return the precomputed intermediate DataFrame `name`, if the source provides it."""
        return self._frames.get(name)

    def _find(self, patterns: Iterable[str]) -> str | None:
        for pattern in patterns if self._folder else ():
            matches = storage.glob_paths(
                self.spark, storage.join_path(self._folder, pattern)
            )
            if len(matches) > 1:
                raise ValueError(
                    f"More than one file matches {pattern}: {', '.join(matches)}"
                )
            if matches:
                return matches[0]
        return None


def _align_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the columns declared in `spec`, filling missing ones with nulls.

    Columns with a mismatched type, other than those in `spec.times`, are cast to string so that
    cleaning parses them like CSV input.
    """
    df = with_normalized_column_names(df)
    actual_types = {field.name: field.dataType for field in df.schema}
    if list(actual_types.items()) == list(spec.columns.items()):
        return df
    require_key_columns(df, spec)

    def align_column(name: str, data_type: DataType) -> Column:
        if name not in actual_types:
            return F.lit(None).cast(data_type)
        is_compatible = actual_types[name] == data_type or name in spec.times
        return (
            F.col(quoted(name)) if is_compatible else F.col(quoted(name)).cast("string")
        )

    return df.select(
        *(
            align_column(name, data_type).alias(name)
            for name, data_type in spec.columns.items()
        )
    )


def read_trusted_zone(
    spark: SparkSession, trusted_root: str, tables: Iterable[str] | None = None
) -> dict[str, DataFrame]:
    """Read `tables` from `trusted_root` as a report source. Defaults to all known tables present."""
    if tables is None:
        tables = [
            name for name in storage.list_dir(spark, trusted_root) if name in SPECS
        ]

    def read_trusted_table(table: str) -> tuple[str, DataFrame]:
        return (
            table,
            StoredTable.at(spark, storage.join_path(trusted_root, table)).read(),
        )

    return dict(run_each(spark, read_trusted_table, tables))
