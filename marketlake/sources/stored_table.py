"""Incremental, merge-on-read updates to a Parquet table, optionally partitioned by month.

Upserts only append new row versions to a change log in the table's hidden `_changes` folder, and
reads return the latest version of each key. Once the change log is large enough, it is compacted
into the affected month partitions, which amortizes the rewrite cost over many loads.

Overwriting partitions is not atomic, and their old rows are lost once it starts. New rows are
therefore staged in a hidden folder next to the table, from which the next job can complete an
interrupted overwrite. Concurrent writers are not supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marketlake.functions.text import quoted
from marketlake.operators.joins import lookup, union_by_name
from marketlake.sources import storage
from marketlake.sources.parquet import read_table, write_table
from marketlake.sources.summaries import create_summary_df

NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
FILE_NUMBER = "_file_number"

# The change log is compacted once it exceeds both this size and this fraction of the table.
MAX_CHANGE_BYTES = 256 * 2**20
MAX_CHANGE_SHARE = 0.2

# Until then, its small files are merged once there are this many more than its size requires.
MAX_SMALL_FILES = 1_000
_SMALL_FILE_BYTES = 4 * 2**20

Month = str | None

_CURRENT_ROWS_SQL = """
    WITH newest AS (
        SELECT row.*
        FROM (SELECT max_by(struct({columns}), {age}) AS row FROM {changes} GROUP BY {keys})
    )
    SELECT {columns} FROM {stored} AS old
    LEFT ANTI JOIN newest AS new ON {same_key} AND NOT {old_is_newer}
    UNION ALL
    SELECT {columns} FROM newest AS new
    LEFT ANTI JOIN (SELECT * FROM {stored} WHERE {is_versioned}) AS old
    ON {same_key} AND {old_is_newer}
"""


class IncompleteTableError(RuntimeError):
    """Raised when a write to the table is in progress or was interrupted."""


def collect_distinct_months(months: DataFrame) -> list[Month]:
    """Collect the distinct values of a single month column, which has low cardinality."""
    return [month for (month,) in months.distinct().collect()]


def is_in_months(month: Column, months: Collection[Month]) -> Column:
    matches_non_null = month.isin([value for value in months if value is not None])
    return matches_non_null | month.isNull() if None in months else matches_non_null


def _require_row_count(rows: DataFrame, expected: int, location: str) -> None:
    if rows.count() != expected:
        raise RuntimeError(
            f"{location} does not hold the {expected} rows that it should"
        )


@dataclass(frozen=True)
class VersioningMetadata:
    """Upsert metadata stored alongside a table so that no data file has to be opened for it."""

    schema: StructType
    keys: Sequence[str]
    version: Sequence[str]

    def current_rows(self, stored: str, changes: str) -> str:
        """Build the SQL that merges the relation `changes` with the base relation `stored`."""

        def format_columns(names: Sequence[str], prefix: str = "") -> str:
            return ", ".join(prefix + quoted(name) for name in names)

        # As in `lookup`, wrapping the join key in an expression lets Spark split a skewed key.
        key_conditions = (
            f"old.{key} = greatest(new.{key}, new.{key})"
            for key in map(quoted, self.keys)
        )
        old_version, new_version = (
            f"struct({format_columns(self.version, prefix)})"
            for prefix in ("old.", "new.")
        )
        return _CURRENT_ROWS_SQL.format(
            stored=stored,
            changes=changes,
            columns=format_columns(self.schema.names),
            keys=format_columns(self.keys),
            age=f"struct({format_columns(self.version)})",
            same_key=" AND ".join(key_conditions),
            old_is_newer=f"({old_version} > {new_version})",
            is_versioned=f"{quoted(self.version[0])} IS NOT NULL",
        )


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table at `path`, optionally partitioned by a `yyyy-MM` `month_column`."""

    spark: SparkSession
    path: str
    month_column: str | None = None

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> StoredTable:
        """Return the table at `path`, detecting its partition column."""
        for _, manifest in cls(spark, path).pending_loads():
            return cls(spark, path, manifest["month_column"])
        partition_paths = storage.glob_paths(spark, storage.join_path(path, "*=*"))
        month_column = (
            partition_paths[0].rpartition("/")[2].partition("=")[0]
            if partition_paths
            else None
        )
        return cls(spark, path, month_column)

    @property
    def changes_path(self) -> str:
        return storage.join_path(self.path, "_changes", "rows")

    def exists(self) -> bool:
        if self.month_column:
            return bool(storage.glob_paths(self.spark, self._month_folder("*")))
        return storage.exists(self.spark, self.path)

    def versioning(self) -> VersioningMetadata | None:
        metadata = storage.read_state_file(
            self.spark, storage.join_path(self.path, "_changes", "_TABLE")
        )
        if metadata is None:
            return None
        return VersioningMetadata(
            StructType.fromJson(metadata["schema"]),
            metadata["keys"],
            metadata["version"],
        )

    def has_changes(self) -> bool:
        """Return whether there are uncompacted changes. A truncated state file counts as one."""
        has_state_file = storage.exists(self.spark, self._state)
        return has_state_file and storage.read_state_file(self.spark, self._state) != {
            "folded": True
        }

    def pending_loads(self) -> list[tuple[str, dict]]:
        """Return the staging path and manifest of each partially applied overwrite."""
        manifest_paths = storage.glob_paths(
            self.spark, storage.join_path(self._loads, "*", "pending")
        )
        loads = (
            (path.removesuffix("/pending"), storage.read_state_file(self.spark, path))
            for path in manifest_paths
        )
        return [
            (staging_path, manifest) for staging_path, manifest in loads if manifest
        ]

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> DataFrame:
        """Read the current rows with changes merged in. Columns missing from a load read as null.

        `key_filter` runs before the changes are joined, so it must filter on key columns only.
        """
        versioning = self.versioning()
        has_changes = self.has_changes()
        is_uncommitted = storage.exists(
            self.spark, storage.join_path(self.path, "_temporary")
        )
        has_unreadable_changes = has_changes and (
            not versioning or self._changes.pending_loads()
        )
        if is_uncommitted or has_unreadable_changes or self.pending_loads():
            raise IncompleteTableError(
                f"{self.path} is not completely written: let its job finish"
            )
        base_df = key_filter(self._stored(versioning))
        if not has_changes:
            return base_df
        changes_df = key_filter(
            read_table(self.spark, self.changes_path, versioning.schema)
        )
        query = versioning.current_rows("{stored}", "{changes}")
        return self.spark.sql(query, stored=base_df, changes=changes_df)

    def write(self, rows: DataFrame) -> DataFrame:
        """Overwrite the whole table, regardless of its state, and return the written table."""
        for staging_path, _ in self.pending_loads():
            storage.write_state_file(
                self.spark, storage.join_path(staging_path, "pending"), {}
            )
        written_df = write_table(rows, self.path, partition_by=self.month_column)
        if self.month_column and not self.exists():
            self._empty_month(rows, None)
        return written_df

    def upsert(
        self, changes: DataFrame, keys: Sequence[str], version: Sequence[str]
    ) -> None:
        """Upsert `changes` on the non-null `keys`, replacing all matching rows or inserting.

        A change applies only if its non-null `version` columns are not older than the existing
        row's; an unversioned row is treated as the oldest. The operation is idempotent. Base rows
        are not read or rewritten until the change log is due for compaction by `fold`.
        """
        self.recover()
        if not self.exists():
            self.write(create_summary_df(self.spark, [], changes.schema.toDDL()))
        versioning = self.versioning()
        fields = {
            field.name: field
            for field in (*self._stored(versioning).schema, *changes.schema)
        }
        merged_schema = StructType(list(fields.values())).toNullable()
        if versioning is None or versioning.schema != merged_schema:
            metadata = {
                "schema": merged_schema.jsonValue(),
                "keys": keys,
                "version": version,
            }
            storage.write_state_file(
                self.spark, storage.join_path(self.path, "_changes", "_TABLE"), metadata
            )
        changes.write.parquet(self.changes_path, mode="append", compression="snappy")
        storage.write_state_file(self.spark, self._state, {"folded": False})

        file_system, hadoop_path = storage.resolve(self.spark, self.changes_path)
        summary = file_system.getContentSummary(hadoop_path)
        change_bytes = summary.getLength()
        if (
            change_bytes > MAX_CHANGE_BYTES
            and change_bytes > MAX_CHANGE_SHARE * self._size()
        ):
            self.fold()
        elif (
            summary.getFileCount() > MAX_SMALL_FILES + change_bytes // _SMALL_FILE_BYTES
        ):
            self._changes.replace(
                read_table(self.spark, self.changes_path, merged_schema)
            )

    def fold(self) -> None:
        """Compact the change log into the base files, making it visible to any Parquet reader."""
        self.recover()
        if not self.has_changes():
            return
        if not self.month_column:
            self.replace(self.read())
            return
        versioning = self.versioning()
        month_column = self.month_column
        changes_df = read_table(self.spark, self.changes_path, versioning.schema)
        matched_df = lookup(
            self._stored(versioning), changes_df, versioning.keys, "left_semi"
        )
        self.replace(
            self.read(),
            collect_distinct_months(
                union_by_name([changes_df, matched_df]).select(month_column)
            ),
        )
        # The base files now contain these versions, so a failure before or during cleanup is safe.
        write_table(
            create_summary_df(self.spark, [], versioning.schema.toDDL()),
            self.changes_path,
        )
        storage.write_state_file(self.spark, self._state, {"folded": True})

    def replace(
        self,
        rows: DataFrame,
        months: Collection[Month] | None = None,
        *,
        files: int | None = None,
        expected_rows: int | None = None,
    ) -> None:
        """Overwrite the `months` partitions, or an entire unpartitioned table, with `rows`.

        `files` sets the number of output files, and each row's `FILE_NUMBER` selects its file. With
        `expected_rows`, each copy's row count is validated before the previous copy is discarded.
        """
        self.recover()
        if self.month_column and not months:
            return
        staging_path = storage.join_path(self._loads, uuid.uuid4().hex)
        observation = Observation()
        if self.month_column:
            month = F.col(self.month_column)
            # Wrap each month in an array so that `collect_set` keeps the null month.
            non_empty_months = F.flatten(F.collect_set(F.array(month))).alias("filled")
            rows = rows.filter(is_in_months(month, months)).observe(
                observation, non_empty_months
            )
        staged_df = write_table(rows, storage.join_path(staging_path, "rows"))
        if expected_rows is not None:
            _require_row_count(staged_df, expected_rows, staging_path)
        empty_months = (
            list(set(months) - set(observation.get["filled"]))
            if self.month_column
            else []
        )
        manifest = {
            "month_column": self.month_column,
            "emptied": empty_months,
            "files": files,
        }
        storage.write_state_file(
            self.spark, storage.join_path(staging_path, "pending"), manifest
        )
        self._apply(staging_path, staged_df, manifest)
        if expected_rows is not None:
            written_df = self._stored(self.versioning())
            if self.month_column:
                written_df = written_df.filter(is_in_months(month, months))
            _require_row_count(
                written_df,
                expected_rows,
                f"{self.path}, as written from {staging_path},",
            )
        file_system, hadoop_path = storage.resolve(self.spark, staging_path)
        file_system.delete(hadoop_path, True)

    def recover(self) -> None:
        """Complete any interrupted overwrite from its staged data."""
        for table in (self, self._changes):
            for staging_path, manifest in table.pending_loads():
                staged_df = read_table(
                    self.spark, storage.join_path(staging_path, "rows")
                )
                StoredTable(self.spark, table.path, manifest["month_column"])._apply(
                    staging_path, staged_df, manifest
                )

    @property
    def _changes(self) -> StoredTable:
        return StoredTable(self.spark, self.changes_path)

    @property
    def _state(self) -> str:
        return storage.join_path(self.path, "_changes", "_STATE")

    @property
    def _loads(self) -> str:
        parent, separator, name = self.path.rstrip("/").rpartition("/")
        return f"{parent}{separator}_loads/{name}"

    def _stored(self, versioning: VersioningMetadata | None) -> DataFrame:
        if versioning:
            return read_table(self.spark, self.path, versioning.schema)
        base_df = read_table(self.spark, self.path)
        if not self.month_column:
            return base_df
        month_field = StructField(self.month_column, StringType())
        return read_table(
            self.spark, self.path, StructType([*base_df.schema[:-1], month_field])
        )

    def _size(self) -> int:
        return storage.get_data_size_bytes(self.spark, self.path)

    def _apply(self, staging_path: str, rows: DataFrame, manifest: dict) -> None:
        partition_columns = [self.month_column] if self.month_column else []
        if manifest["files"]:
            rows = rows.repartitionById(manifest["files"], FILE_NUMBER).drop(
                FILE_NUMBER
            )
            writer = rows.write.option("maxRecordsPerFile", 0)
        else:
            writer = rows.hint("rebalance", *partition_columns).write
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path,
            mode="overwrite",
            partitionBy=partition_columns,
            compression="snappy",
        )
        for month in manifest["emptied"]:
            self._empty_month(rows, month)
        storage.write_state_file(
            self.spark, storage.join_path(staging_path, "pending"), {}
        )

    def _empty_month(self, template_df: DataFrame, month: Month) -> None:
        """Write an empty partition that keeps the schema, which a partitioned write cannot do."""
        write_table(
            template_df.drop(self.month_column).limit(0), self._month_folder(month)
        )

    def _month_folder(self, month: Month) -> str:
        return storage.join_path(
            self.path, f"{self.month_column}={month or NULL_PARTITION_VALUE}"
        )
