"""Streaming sinks. Every write mode recovers from a restart without losing or duplicating rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marketlake.operators.joins import union_by_name
from marketlake.session import settings
from marketlake.sources import storage
from marketlake.sources.parquet import read_table, write_table
from marketlake.sources.stored_table import StoredTable
from marketlake.workspace import Snapshot

Transform = Callable[[DataFrame], DataFrame]

_BATCH_ID_COLUMN = "_batch_id"


def read_upserted(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of a table maintained by `Sink.upsert`."""
    return StoredTable.at(spark, path).read().drop(_BATCH_ID_COLUMN)


@dataclass(frozen=True)
class Sink:
    """A Parquet table maintained by a single streaming query.

    Attributes:
        path: Output directory of the table.
        checkpoint: Shared directory for the query's progress and state. Restarting with the same
            checkpoint resumes where the query stopped.
        interval: Processing-time trigger interval, such as `5 minutes`. If unset, the query
            processes all available data and then stops.
        state_partitions: Number of state store partitions, fixed when the query first starts.
            Defaults to the session's shuffle partition count.
    """

    path: str
    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None

    def append(self, rows: DataFrame) -> StreamingQuery:
        """Append each row exactly once. Readers see only files from committed batches."""
        writer = rows.writeStream.format("parquet").options(
            path=self.path, compression="snappy"
        )
        return self._start(rows, writer.outputMode("append"))

    def publish(self, aggregated_df: DataFrame) -> StreamingQuery:
        """Overwrite the table with a small streaming aggregate after each batch."""

        def overwrite_table(batch_df: DataFrame, _batch_id: int) -> None:
            write_table(batch_df, self.path)

        return self._start(
            aggregated_df,
            aggregated_df.writeStream.outputMode("complete").foreachBatch(
                overwrite_table
            ),
        )

    def accumulate(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        compute_measures: Transform,
        finalize: Transform | None = None,
    ) -> StreamingQuery:
        """Publish running totals of `compute_measures` by `keys`, applying `finalize` if given.

        Use this when a join precedes an aggregation. A stateful stream sends a hot join key to a
        single task, whereas `compute_measures` runs as a batch job, where Spark can split skewed
        partitions. Each batch reads the previous totals and writes its own to a different path,
        so replaying a batch is idempotent.
        """

        def get_totals_path(batch_id: int) -> str:
            return storage.join_path(self.checkpoint, "sums", str(batch_id % 2))

        def accumulate_batch(batch_df: DataFrame, batch_id: int) -> None:
            snapshot = Snapshot(batch_df)
            # The micro-batch's session has AQE disabled, so re-read the batch in the caller's session.
            measure_dfs = [
                compute_measures(
                    read_table(rows.sparkSession, snapshot.path, batch_df.schema)
                )
            ]
            if batch_id > 0:
                measure_dfs.append(
                    read_table(rows.sparkSession, get_totals_path(batch_id - 1))
                )
            sum_exprs = [
                F.sum(name).alias(name)
                for name in measure_dfs[0].columns
                if name not in keys
            ]
            totals_df = write_table(
                union_by_name(measure_dfs).groupBy(*keys).agg(*sum_exprs),
                get_totals_path(batch_id),
            )
            write_table(finalize(totals_df) if finalize else totals_df, self.path)
            snapshot.discard()

        return self._start(rows, rows.writeStream.foreachBatch(accumulate_batch))

    def upsert(
        self, aggregated_df: DataFrame, keys: Sequence[str], month_column: str
    ) -> StreamingQuery:
        """Upsert each batch's changed groups into a large table. Read it with `read_upserted`."""
        table = StoredTable(aggregated_df.sparkSession, self.path, month_column)

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            table.upsert(
                batch_df.withColumn(_BATCH_ID_COLUMN, F.lit(batch_id).cast("bigint")),
                keys,
                [_BATCH_ID_COLUMN],
            )

        return self._start(
            aggregated_df,
            aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        )

    def _start(self, rows: DataFrame, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", self.checkpoint).trigger(**trigger)
        if self.state_partitions is None:
            return writer.start()
        # A query copies the session config when it starts, so a temporary override is enough.
        with settings(
            rows.sparkSession, {"spark.sql.shuffle.partitions": self.state_partitions}
        ):
            return writer.start()
