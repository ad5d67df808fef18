"""Parallel reads of a very large CSV file whose fields contain line breaks.

Spark reads a multiline CSV file in a single task, because a task that starts mid-file cannot tell
whether it is inside a quoted field. This module reads the file as chunks of lines and evaluates
each chunk for both starting quote states. One summary row per chunk then determines the actual
state. If a chunk starts inside quotes, the rest of that record is appended to the chunk where the
record began.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.csv_text import (
    BYTE_ORDER_MARK,
    first_record_length,
    header_record,
    has_unclosed_quote,
)
from marketlake.functions.numbers import zero_if_null
from marketlake.operators.joins import lookup
from marketlake.workspace import Snapshot, materialize

LINES_PER_CHUNK = 1_000

_CHUNK_KEYS = ("path", "block", "chunk")


class UnclosedQuoteError(ValueError):
    """Raised when a file ends inside a quoted field, which would absorb all later records."""


def needs_splitting(lines_df: DataFrame) -> bool:
    """Return whether any LF-delimited line cannot be read as exactly one CSV record."""
    value = F.col("value")
    is_irregular = has_unclosed_quote(F.concat(value, F.lit("\n"))) | value.like(
        "%\r_%"
    )
    # Spark's single-line reader would treat a whitespace-only line as empty.
    is_blank = (value != "\r") & value.rlike(r"\A[\x00- ]+\z")
    return not lines_df.filter(is_irregular | is_blank).isEmpty()


def split_on_record_boundaries(lines_df: DataFrame, path: Column) -> DataFrame:
    """Split the files in a scan of LF-delimited lines into pieces of complete records.

    Returns the file's `path` and `size_bytes`, the 1-based `piece` number, and its `content`.
    Concatenating a file's pieces in order reproduces its text exactly.
    """
    chunks_df = materialize(_group_lines_into_chunks(lines_df, path))
    plan = Snapshot(
        _plan_splits(chunks_df),
        unclosed=F.min(F.when(F.col("is_unclosed"), F.col("path"))),
    )
    if plan.metrics["unclosed"]:
        raise UnclosedQuoteError(
            f"{plan.metrics['unclosed']} ends inside a quoted field"
        )

    text = F.when(
        F.col("lacks_line_end"), F.left("text", F.length("text") - 1)
    ).otherwise(F.col("text"))
    planned_df = (
        chunks_df.select(*_CHUNK_KEYS, "text")
        .join(plan.rows, list(_CHUNK_KEYS))
        .withColumn("text", text)
    )
    continuation = F.struct("block", "chunk", F.left("text", "skipped").alias("text"))
    continuations_df = (
        planned_df.filter(F.col("skipped") > 0)
        .groupBy("path", F.col("previous_piece").alias("piece"))
        .agg(
            F.array_join(F.sort_array(F.collect_list(continuation))["text"], "").alias(
                "ending"
            )
        )
    )
    content = F.concat_ws("", "mark", F.substr("text", F.col("skipped") + 1), "ending")
    return (
        planned_df.filter(F.col("piece") > F.col("previous_piece"))
        .join(materialize(continuations_df), ["path", "piece"], "left")
        .select("path", "size_bytes", "piece", content.alias("content"))
    )


def with_headers(pieces: DataFrame) -> DataFrame:
    """Prepend the file's header to each later piece so that it parses as standalone CSV."""
    header_candidate = F.struct("piece", header_record("content").alias("record"))
    headers_df = (
        pieces.filter(header_candidate["record"].isNotNull())
        .groupBy("path")
        .agg(F.min(header_candidate).alias("header"))
    )
    header_prefix = F.when(
        F.col("piece") > F.col("header.piece"), F.col("header.record")
    )
    joined_df = lookup(pieces, materialize(headers_df), "path", "left")
    return joined_df.withColumn(
        "content", F.concat_ws("\r\n", header_prefix, "content")
    ).drop("header")


def _group_lines_into_chunks(lines_df: DataFrame, path: Column) -> DataFrame:
    """Group consecutive lines into `text` chunks, with the end quote state for each start state."""
    text = F.col("text")
    text_in_quotes = F.concat(F.lit('"'), text)
    sorted_lines = F.sort_array(F.collect_list(F.struct("line", "value")))["value"]
    return (
        lines_df.select(
            path.alias("path"),
            F.col("_metadata.file_size").alias("size_bytes"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("line"),
            "value",
        )
        .groupBy(
            "path",
            "size_bytes",
            "block",
            F.expr(f"line DIV {LINES_PER_CHUNK} AS chunk"),
        )
        .agg(F.concat(F.array_join(sorted_lines, "\n"), F.lit("\n")).alias("text"))
        .withColumns(
            {
                "bytes": F.octet_length(text),
                "opens": has_unclosed_quote(text),
                "stays_open": has_unclosed_quote(text_in_quotes),
                "rest_of_record": first_record_length(text_in_quotes) - 1,
            }
        )
    )


def _plan_splits(chunks_df: DataFrame) -> DataFrame:
    """Compute the `piece` each chunk starts and the length `skipped` to complete the previous one.

    Some chunks end in the same quote state regardless of their starting state. After the most
    recent such chunk, each chunk with `opens` set toggles the state.
    """
    file_window = Window.partitionBy("path").orderBy("block", "chunk")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    opens_quote = F.col("opens")
    stays_open = F.col("stays_open")
    starts_in_quotes = F.col("is_inside")
    toggles_at_reset = F.last(
        F.when(opens_quote == stays_open, F.col("turns")), ignorenulls=True
    ).over(preceding_window)
    starts_piece = ~starts_in_quotes | F.col("rest_of_record").isNotNull()
    is_first, is_last = (
        offset_fn("chunk").over(file_window).isNull() for offset_fn in (F.lag, F.lead)
    )
    # Reading by line drops the 3-byte BOM and adds a trailing newline if it was missing.
    size_diff = F.col("size_bytes") - F.sum("bytes").over(Window.partitionBy("path"))
    return (
        chunks_df.withColumn(
            "turns", zero_if_null(F.count_if(opens_quote).over(preceding_window))
        )
        .withColumn(
            "is_inside", (F.col("turns") - zero_if_null(toggles_at_reset)) % 2 == 1
        )
        .select(
            *_CHUNK_KEYS,
            "size_bytes",
            F.count_if(starts_piece).over(file_window).alias("piece"),
            zero_if_null(F.count_if(starts_piece).over(preceding_window)).alias(
                "previous_piece"
            ),
            F.when(starts_in_quotes, F.coalesce("rest_of_record", "bytes"))
            .otherwise(0)
            .alias("skipped"),
            F.when(is_first & size_diff.isin(2, 3), BYTE_ORDER_MARK).alias("mark"),
            (is_last & size_diff.isin(-1, 2)).alias("lacks_line_end"),
            (
                is_last & F.when(starts_in_quotes, stays_open).otherwise(opens_quote)
            ).alias("is_unclosed"),
        )
    )
