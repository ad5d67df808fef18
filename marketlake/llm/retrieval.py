"""Exact BM25 search over a tokenised corpus, using some of its documents (seeds) as queries.

Term counts are computed once per document and stored in evenly sized partitions, one per core. Each
batch of seeds is broadcast to all partitions. Every task indexes one bounded shard at a time and
keeps the top hits per seed, and the results of all tasks are merged by seed. Compaction rewrites
the partitions without documents that are no longer needed, so later searches read less data.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    iter_chunk_slices,
    concat_ranges,
    run_starts,
    unpack,
)
from marketlake.llm.bm25 import (
    DOCUMENT_BATCH_SIZE,
    InvertedIndex,
    Queries,
    CorpusStatistics,
    TermCounts,
)
from marketlake.llm.corpus import Batches, map_batches
from marketlake.session import settings
from marketlake.workspace import Snapshot

ID_BATCH_BYTES = 2**19
# Without this, each job's shuffle files stay on disk until the application runs garbage collection.
SHUFFLE_CLEANUP_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}

# Each document counts as at least this many tokens, which caps the number of documents per shard.
_MIN_DOCUMENT_LOAD = 512
_SEED_BATCH_SIZE = 256
# A partition returns its expected share of a seed's top hits plus this many standard deviations.
_MARGIN_STDDEVS = 6
# Groups are hash-partitioned, so each task needs several of them to avoid skew.
_MERGES_PER_PART = 8
# Compact the partitions once only this fraction of their tokens is still needed.
_COMPACTION_RATIO = 2 / 3

# Read each stored partition in a single task and pass it to Python in small batches.
_NO_FILE_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": 2**40,
    "spark.sql.files.openCostInBytes": 2**40,
    "spark.sql.parquet.columnarReaderBatchSize": 1024,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 1024,
}
# Parquet buffers a whole row group in memory on both write and read.
_SMALL_ROW_GROUP_CONF = {"parquet.block.size": 2**23}


@dataclass(frozen=True)
class SearchResult:
    """A seed's `size` in tokens and its `hits`: (score, number, size) rows by descending score."""

    size: int
    hits: np.ndarray


SearchResults = dict[int, SearchResult]
ResultSelector = Callable[[SearchResults], SearchResults]


class CorpusIndex:
    """Searchable term counts of `documents`, whose token `ids` are non-empty and stored as `dtype`.

    `doc_numbers` maps each document's `key` to a zero-based `number`.
    """

    def __init__(
        self,
        documents: DataFrame,
        doc_numbers: DataFrame,
        dtype: np.dtype,
        statistics: CorpusStatistics,
        shard_tokens: int,
    ):
        def count_terms(batches: Batches) -> Batches:
            for batch, term_counts in iter_term_counts(batches, dtype):
                yield pa.record_batch(
                    {
                        "key": batch["key"],
                        "size": term_counts.lengths,
                        "topic": statistics.topics(term_counts),
                        "terms": to_binary_array(term_counts.terms, term_counts.bounds),
                        "counts": to_binary_array(
                            term_counts.counts, term_counts.bounds
                        ),
                    }
                )

        self._spark = documents.sparkSession
        self._dtype = dtype
        self._statistics = statistics
        self._shard_tokens = shard_tokens
        self._parts = self._spark.sparkContext.defaultParallelism
        schema = "key BIGINT, size BIGINT, topic BIGINT, terms BINARY, counts BINARY"
        terms_df = map_batches(
            documents.select("key", "ids"), count_terms, schema
        ).join(doc_numbers, "key")
        partitioned_df = terms_df.drop("key").repartition(self._parts, "number")
        # Put documents with many terms first, as their scores let many of the others be pruned.
        partitioned_df = partitioned_df.sortWithinPartitions(F.length("terms").desc())
        with settings(self._spark, SHUFFLE_CLEANUP_CONF | _SMALL_ROW_GROUP_CONF):
            self._stored = Snapshot(
                partitioned_df, tokens=F.coalesce(F.sum("size"), F.lit(0))
            )
        self._tokens = self._stored.metrics["tokens"]

    def search(
        self,
        seeds: list[int],
        candidate_mask: np.ndarray,
        top_k: int,
        selector: ResultSelector = dict,
    ) -> SearchResults:
        """Return the `top_k` hits for each seed among the documents set in `candidate_mask`.

        Ties go to the lower document number. Sharding and partitioning do not affect the result: if
        a partition may have truncated a top hit, the search is retried with `top_k` per partition.

        `selector` runs in one task on the results of all seeds. Only its output is collected.
        """
        expected_hits = top_k / self._parts
        partition_limit = min(
            top_k, math.ceil(expected_hits + _MARGIN_STDDEVS * math.sqrt(expected_hits))
        )
        results = self._proven_answers(
            seeds, candidate_mask, top_k, partition_limit, selector
        )
        return results or self._proven_answers(
            seeds, candidate_mask, top_k, top_k, selector
        )

    def shrink(
        self, seeds: list[int], candidate_mask: np.ndarray, remaining_tokens: int
    ) -> None:
        """Declare that later searches need only `seeds` and the documents in `candidate_mask`.

        These total about `remaining_tokens`. The other documents are dropped once the savings on
        reads outweigh the cost of the rewrite.
        """
        removable_tokens = self._tokens - remaining_tokens
        if (
            remaining_tokens > self._tokens * _COMPACTION_RATIO
            or removable_tokens < self._parts * self._shard_tokens
        ):
            return
        keep_mask = candidate_mask.copy()
        keep_mask[seeds] = True
        bitmap_bc = self._spark.sparkContext.broadcast(
            np.packbits(keep_mask, bitorder="little")
        )
        old_snapshot = self._stored
        schema = self._stored.rows.schema.toDDL()
        retained_df = map_batches(
            old_snapshot.rows,
            lambda batches: _filter_by_bitmap(batches, bitmap_bc.value),
            schema,
        )
        with settings(self._spark, _NO_FILE_SPLIT_CONF | _SMALL_ROW_GROUP_CONF):
            self._stored, self._tokens = Snapshot(retained_df), remaining_tokens
        bitmap_bc.destroy()
        old_snapshot.discard()

    def discard(self) -> None:
        """Release the stored term counts after the last search."""
        self._stored.discard()

    def _proven_answers(
        self,
        seeds: list[int],
        candidate_mask: np.ndarray,
        top_k: int,
        partition_limit: int,
        selector: ResultSelector,
    ) -> SearchResults:
        """Search with at most `partition_limit` hits per seed from each partition.

        Return the selected results, or an empty dict if any seed's top hits may be incomplete.
        """
        dtype = self._dtype
        statistics = self._statistics
        shard_tokens = self._shard_tokens
        terms_df = self._stored.rows
        seeds_df = terms_df.filter(f"number IN ({', '.join(map(str, seeds))})").drop(
            "counts"
        )
        with settings(self._spark, _NO_FILE_SPLIT_CONF):
            seed_table = seeds_df.toArrow()
        seed_metadata = list(
            zip(seed_table["number"].to_pylist(), seed_table["size"].to_pylist())
        )
        query_data = *unpack(seed_table["terms"], dtype), seed_table["topic"].to_numpy()
        bitmap = np.packbits(candidate_mask, bitorder="little")
        request_bc = self._spark.sparkContext.broadcast((query_data, bitmap))
        selector_bc = self._spark.sparkContext.broadcast(selector)

        def search_partition(batches: Batches) -> Batches:
            (terms, query_offsets, topics), bitmap = request_bc.value
            queries = Queries(terms, query_offsets, topics, statistics)
            top_hits = _TopKHits(len(topics), partition_limit)
            for shard in _iter_shards(
                _filter_by_bitmap(batches, bitmap), dtype, shard_tokens
            ):
                doc_numbers = shard["number"].to_numpy()
                sizes = shard["size"].to_numpy()
                counts, doc_offsets = unpack(shard["counts"], np.float32)
                term_counts = TermCounts(
                    unpack(shard["terms"], dtype)[0], counts, doc_offsets, sizes
                )
                index = InvertedIndex(term_counts, statistics)
                for query_indices, doc_indices, scores in index.blocks(
                    queries, top_hits.floors
                ):
                    top_hits.add(
                        query_indices,
                        scores,
                        doc_numbers[doc_indices],
                        sizes[doc_indices],
                    )
            yield from map(_hits_to_batch, top_hits.lists())

        def merge_hits(partial_hits: pa.Table) -> pa.Table:
            hits_by_query = {}
            for query, hits in zip(
                partial_hits["query"].to_pylist(), _hits(partial_hits)
            ):
                hits_by_query.setdefault(query, []).append(hits)
            merged = {
                query: _merge_top_hits(hit_lists, top_k, partition_limit)
                for query, hit_lists in hits_by_query.items()
            }
            return pa.table(
                _hits_to_batch(
                    {query: hits for query, hits in merged.items() if hits is not None}
                )
            )

        def apply_selector(batches: Batches) -> Batches:
            results = _collect_search_results(batches, seed_metadata)
            if len(results) == len(seed_metadata):
                selected = selector_bc.value(results)
                yield _hits_to_batch(
                    {
                        query: selected[seed].hits
                        for query, (seed, _) in enumerate(seed_metadata)
                    }
                )

        schema = "query BIGINT, hits BINARY"
        hits_df = map_batches(terms_df.drop("topic"), search_partition, schema)
        grouped_hits = hits_df.groupBy(
            (F.col("query") % (_MERGES_PER_PART * self._parts)).alias("group")
        )
        merged_df = grouped_hits.applyInArrow(merge_hits, schema)
        with settings(self._spark, SHUFFLE_CLEANUP_CONF | _NO_FILE_SPLIT_CONF):
            # The single partition holds at most `top_k` hits per seed, regardless of corpus size.
            result_table = map_batches(
                merged_df.repartition(1), apply_selector, schema
            ).toArrow()
        request_bc.destroy()
        selector_bc.destroy()
        return _collect_search_results(result_table.to_batches(), seed_metadata)


def iter_term_counts(
    batches: Batches, dtype: np.dtype
) -> Iterator[tuple[pa.RecordBatch, TermCounts]]:
    """Yield small chunks of rows, each with the term counts of its `ids`."""
    for batch in batches:
        for row_slice in iter_chunk_slices(batch["ids"], ID_BATCH_BYTES):
            yield batch[row_slice], TermCounts.of(
                *unpack(batch["ids"][row_slice], dtype)
            )


def _filter_by_bitmap(batches: Batches, bitmap: np.ndarray) -> Batches:
    for batch in batches:
        byte, bit = np.divmod(batch["number"].to_numpy(), 8)
        yield batch.filter((bitmap[byte] >> bit & 1).astype(bool))


def _iter_shards(
    batches: Batches, dtype: np.dtype, shard_tokens: int
) -> Iterator[pa.Table]:
    """Yield shards of about `shard_tokens` tokens, counting distinct tokens per document."""
    pending, current_shard, total_load = [], 0, 0
    for batch in filter(len, batches):
        sizes = np.diff(unpack(batch["terms"], dtype)[1])
        cumulative_load = total_load + lengths_to_offsets(
            np.maximum(sizes, _MIN_DOCUMENT_LOAD)
        )
        shard_ids = cumulative_load[:-1] // shard_tokens
        total_load = cumulative_load[-1]
        for start, end in pairwise([*run_starts(shard_ids).tolist(), len(batch)]):
            if shard_ids[start] != current_shard:
                yield pa.Table.from_batches(pending)
                pending, current_shard = [], shard_ids[start]
            pending.append(batch[start:end])
    if pending:
        yield pa.Table.from_batches(pending)
    pa.default_memory_pool().release_unused()


class _TopKHits:
    """Tracks the `top_k` highest-scoring hits per query, breaking ties by lower document number.

    Attributes:
        floors: Per-query score threshold below which a hit can no longer enter the top k.
    """

    def __init__(self, n_queries: int, top_k: int):
        # Trimming costs more than appending, so let each buffer grow well past `top_k` first.
        self._depth = top_k
        self._crowded = top_k + top_k // 2
        self._hits = np.zeros((3, n_queries, self._crowded + DOCUMENT_BATCH_SIZE))
        self._lengths = np.zeros(n_queries, np.intp)
        self.floors = np.zeros(n_queries)

    def add(
        self,
        query_indices: np.ndarray,
        scores: np.ndarray,
        doc_numbers: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        """Add hits from `scores`, which has one row per query and one column per document."""
        is_candidate = scores >= self.floors[query_indices, None]
        if len(
            overflow_rows := np.flatnonzero(
                is_candidate.sum(axis=1, dtype=np.uint16) > self._depth
            )
        ):
            overflow_scores = scores[overflow_rows]
            kth_scores = np.partition(overflow_scores, -self._depth)[:, -self._depth]
            self.floors[query_indices[overflow_rows]], is_candidate[overflow_rows] = (
                kth_scores,
                overflow_scores >= kth_scores[:, None],
            )
        flat_indices = np.flatnonzero(is_candidate)
        rows = flat_indices // len(doc_numbers)
        columns = flat_indices - rows * len(doc_numbers)
        counts = np.bincount(rows, minlength=len(query_indices))
        write_indices = concat_ranges(
            query_indices * self._hits.shape[2] + self._lengths[query_indices], counts
        )
        new_hits = (
            scores.take(flat_indices),
            doc_numbers.take(columns),
            sizes.take(columns),
        )
        for buffer, values in zip(self._hits.reshape(3, -1), new_hits):
            buffer[write_indices] = values
        self._lengths[query_indices] += counts
        self._trim(query_indices[self._lengths[query_indices] > self._crowded])

    def lists(self) -> Iterator[dict[int, np.ndarray]]:
        """Yield unsorted hits keyed by query, one batch of queries at a time."""
        for start in range(0, len(self.floors), _SEED_BATCH_SIZE):
            query_indices = np.arange(
                start, min(start + _SEED_BATCH_SIZE, len(self.floors))
            )
            self._trim(query_indices[self._lengths[query_indices] > self._depth])
            yield {
                query: self._hits[:, query, : self._lengths[query]].T
                for query in query_indices.tolist()
            }

    def _trim(self, query_indices: np.ndarray) -> None:
        if not len(query_indices):
            return
        top_k = self._depth
        lengths = self._lengths[query_indices, None]
        scores, doc_numbers = (
            buffer[query_indices, : lengths.max()] for buffer in self._hits[:2]
        )
        scores[np.arange(lengths.max()) >= lengths] = -np.inf
        kth_scores = np.sort(scores)[:, [-top_k]]
        sort_keys = np.where(
            scores == kth_scores, doc_numbers, np.copysign(np.inf, kth_scores - scores)
        )
        top_indices = np.flatnonzero(
            sort_keys <= np.sort(sort_keys)[:, [top_k - 1]]
        ).reshape(-1, top_k)
        top_indices += (
            query_indices * self._hits.shape[2]
            - np.arange(len(query_indices)) * lengths.max()
        )[:, None]
        for buffer in self._hits:
            buffer[query_indices, :top_k] = buffer.take(top_indices)
        self._lengths[query_indices], self.floors[query_indices] = (
            top_k,
            kth_scores[:, 0],
        )


def _merge_top_hits(
    hit_lists: list[np.ndarray], top_k: int, partition_limit: int
) -> np.ndarray | None:
    """Return the sorted `top_k` hits, or None if `partition_limit` may have cut one off."""
    hits = np.concatenate(hit_lists)
    order = np.argsort(-hits[:, 0])
    # Complex numbers sort by real part, then imaginary part, so this pass only reorders ties.
    order = order[(1j * hits[order, 1] - hits[order, 0]).argsort(kind="stable")[:top_k]]
    source_indices = np.repeat(
        np.arange(len(hit_lists)), [len(hit_list) for hit_list in hit_lists]
    )
    is_exhausted = np.bincount(source_indices[order[: top_k - 1]]) == partition_limit
    return None if is_exhausted.any() else hits.take(order, axis=0)


def _hits_to_batch(hits: dict[int, np.ndarray]) -> pa.RecordBatch:
    values = np.concatenate([np.empty((0, 3)), *hits.values()]).ravel()
    packed_hits = to_binary_array(
        values, lengths_to_offsets([query_hits.size for query_hits in hits.values()])
    )
    return pa.record_batch(
        {"query": pa.array(list(hits), pa.int64()), "hits": packed_hits}
    )


def _hits(batch: pa.Table | pa.RecordBatch) -> Iterator[np.ndarray]:
    return (np.frombuffer(hits.as_buffer()).reshape(-1, 3) for hits in batch["hits"])


def _collect_search_results(
    batches: Iterable[pa.RecordBatch], seed_metadata: list[tuple[int, int]]
) -> SearchResults:
    """Return results keyed by seed. `seed_metadata` holds each query's seed number and size."""
    results = {}
    for batch in batches:
        for query, hits in zip(batch["query"].to_pylist(), _hits(batch)):
            seed, size = seed_metadata[query]
            results[seed] = SearchResult(size, hits)
    return results
