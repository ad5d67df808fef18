"""Exact text deduplication that keeps heavy hitters out of the shuffle to avoid skew.

Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space. A
Misra-Gries summary with `max_counters` entries finds every digest that occurs in more than
`1 / (max_counters + 1)` of the rows. These heavy hitters are counted exactly and their canonical
ids are broadcast, so their duplicates are resolved map-side. All other digests are shuffled, and
none of them can exceed that fraction of the rows.

In both operators, null text equals empty text, texts are hashed in full regardless of length,
rows with an id take precedence over duplicates with a null id, and empty input returns no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.corpus import Batches, map_batches, empty_if_null, row_as_struct
from marketlake.workspace import Snapshot, materialize

MAX_COUNTERS = 20_000

# Matches runs of ASCII whitespace except a single space, which is already normalised.
_IRREGULAR_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def label_exact_duplicates(
    documents_df: DataFrame, max_counters: int = MAX_COUNTERS
) -> DataFrame:
    """Return each row's `doc_id`, its group's `keep_id` and `group_size`, `kept` and `digest`.

    The smallest id in each group is kept. Identical rows all count towards the group size and get
    the same labels. Other columns are ignored.
    """
    digests = _compute_digests(documents_df)
    joined_df = digests.rows.join(
        F.broadcast(_find_heavy_hitters(digests, max_counters)), "digest", "left"
    )
    is_heavy_hitter = F.col("group_size").isNotNull()
    digest_window = Window.partitionBy("digest")
    long_tail_df = joined_df.filter(~is_heavy_hitter).withColumns(
        {
            "keep_id": F.min("doc_id").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    labelled_df = joined_df.filter(is_heavy_hitter).unionByName(long_tail_df)
    return labelled_df.select(
        "doc_id", "keep_id", "group_size", is_canonical.alias("kept"), "digest"
    )


def drop_exact_duplicates(
    documents_df: DataFrame, max_counters: int = MAX_COUNTERS
) -> DataFrame:
    """Deduplicate by text, keeping exactly one row with the smallest id and all its columns."""
    heavy_hitters_df = F.broadcast(
        _find_heavy_hitters(_compute_digests(documents_df), max_counters)
    )
    is_candidate = F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(
        F.col("keep_id")
    )
    digest_window = Window.partitionBy("digest").orderBy(F.asc_nulls_last("doc_id"))
    return (
        documents_df.select(row_as_struct(), "doc_id", _text_digest())
        .join(heavy_hitters_df, "digest", "left")
        .filter(is_candidate)
        .withColumn("place", F.row_number().over(digest_window))
        .filter(F.col("place") == 1)
        .select("row.*")
    )


def find_heavy_hitter_candidates(digests_df: DataFrame, max_counters: int) -> DataFrame:
    """Return up to `max_counters` digests, including all in over 1/(max_counters + 1) of the rows.

    Partition summaries are merged by summing counts and keeping the largest (Agarwal et al., 2012).
    """

    def summarise_partition(batches: Batches) -> Batches:
        summary = []
        for batch in batches:
            batch_counts = pa.table(
                {"digest": batch["digest"], "count": np.ones(len(batch), np.int64)}
            )
            groups = pa.concat_tables([*summary, batch_counts]).group_by(
                "digest", use_threads=False
            )
            totals = groups.aggregate([("count", "sum")])
            counts = totals["count_sum"].to_numpy()
            if len(counts) > max_counters:
                counts = (
                    counts - np.partition(counts, -max_counters - 1)[-max_counters - 1]
                )
            summary = [
                pa.table({"digest": totals["digest"], "count": counts}).filter(
                    counts > 0
                )
            ]
        for table in summary:
            yield from table.to_batches()

    summaries_df = map_batches(
        digests_df.select("digest"), summarise_partition, "digest BINARY, count BIGINT"
    )
    merged_df = summaries_df.groupBy("digest").agg(F.sum("count").alias("count"))
    return (
        merged_df.orderBy(F.desc("count"), "digest")
        .limit(max_counters)
        .select("digest")
    )


def _text_digest() -> Column:
    normalised = F.regexp_replace(empty_if_null("text"), _IRREGULAR_SPACE, " ")
    return F.unhex(F.sha2(normalised, 256)).alias("digest")


def _compute_digests(documents_df: DataFrame) -> Snapshot:
    return Snapshot(documents_df.select("doc_id", _text_digest()), count=F.count("*"))


def _find_heavy_hitters(digests: Snapshot, max_counters: int) -> DataFrame:
    """Return the exact `keep_id` and `group_size` of candidates above the frequency threshold."""
    candidates_df = F.broadcast(
        find_heavy_hitter_candidates(digests.rows, max_counters)
    )
    return materialize(
        digests.rows.join(candidates_df, "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter(
            F.col("group_size") > max(1, digests.metrics["count"] // (max_counters + 1))
        )
    )
