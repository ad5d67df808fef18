"""Retrieval-based sequence packing that places related documents in the same context window.

1. Tokenise each document and count its terms once, using corpus-wide BM25 statistics.
2. Fill windows in lanes, each with one active seed document. The seeds of all lanes query every
   index shard in one batch to retrieve their top unused neighbours across the corpus.
3. In each lane, open a window with the seed and append its top neighbours that are still unused
   until the window is full. The last neighbour is split, and its remainder seeds the lane's next
   window. A seed that exhausts its neighbour list is queried again in the next batch.
4. Open only as many windows as the corpus can fill. Remainders that cannot open a window return to
   the unused pool, so only one window in the whole corpus needs padding.

Each seed is scored against every unused document that could enter its neighbour list, so the cost
is quadratic in corpus size. The neighbour lists for a batch of seeds stay on the executors. The
driver holds one flag per document and collects only the neighbours that are actually packed.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlake.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    iter_chunk_slices,
    concat_ranges,
    unpack,
)
from marketlake.llm.bm25 import CorpusStatistics
from marketlake.llm.corpus import Batches, map_batches, select_texts
from marketlake.llm.retrieval import (
    ID_BATCH_BYTES,
    SearchResult,
    SearchResults,
    CorpusIndex,
    iter_term_counts,
)
from marketlake.llm.tokenizing import text_encoder
from marketlake.operators.joins import union_by_name
from marketlake.operators.running import WindowOrdering, row_number
from marketlake.session import settings
from marketlake.sources.summaries import create_summary_df
from marketlake.workspace import Snapshot, materialize

SHARD_TOKENS = 2**21
LANES = 2048
LIST_LENGTH = 512

_RUNS_PER_PAGE = 2**17
_RUNS_PER_BATCH = 2**12
# Prevent Spark from converting small Arrow tables to rows embedded in the driver's query plan.
_ARROW_RELATION_CONF = {"spark.sql.execution.arrow.localRelationThreshold": 0}
_RUN_SCHEMA = "number BIGINT, start BIGINT, length BIGINT, lane BIGINT, position BIGINT, score DOUBLE"
_PIECE_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, sequence_id BIGINT,"
    " offset BIGINT, seed_score DOUBLE, ids BINARY"
)


def pack_by_retrieval(
    documents: DataFrame,
    tokenizer_path: str | Path,
    end_id: int,
    window: int = 2048,
    shard_tokens: int = SHARD_TOKENS,
    lanes: int = LANES,
    list_length: int = LIST_LENGTH,
) -> DataFrame:
    """Pack documents into sequences of at most `window` tokens, returning one row per piece.

    Each document is encoded as its token ids followed by `end_id`, and each token belongs to
    exactly one piece. `start` and `length` locate the piece within the `doc_tokens` tokens of
    `doc_id`; `sequence_id` and `offset` locate it in its sequence. `seed_score` is its BM25 score
    against the sequence's seed, or null for the seed itself. `ids` holds little-endian uint32s.

    Null or empty text encodes to just `end_id`, and long documents span as many windows as needed.
    Score ties are broken by ascending `doc_id`. Rows with null or duplicate ids are packed too.
    Other columns are ignored, and empty input produces no rows.

    Each task indexes `shard_tokens` tokens at a time, and each search retrieves `list_length`
    neighbours for each of `lanes` seeds. These settings bound memory usage without excluding any
    document from a seed's candidates.
    """
    if min(window, shard_tokens, lanes, list_length) < 1:
        raise ValueError("window, shard_tokens, lanes and list_length must be positive")
    definition = Path(tokenizer_path).read_text("utf-8")
    vocab_size = text_encoder(definition).vocabulary
    dtype = text_encoder(definition).dtype

    def encode_batches(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice, ids, offsets in text_encoder(definition).encode(
                batch["text"], end_id
            ):
                columns = [
                    batch["doc_id"][row_slice],
                    np.diff(offsets),
                    to_binary_array(ids, offsets),
                ]
                yield pa.record_batch(columns, ["doc_id", "doc_tokens", "ids"])

    tokens_df = map_batches(
        select_texts(documents),
        encode_batches,
        "doc_id BIGINT, doc_tokens BIGINT, ids BINARY",
    )
    encoded = Snapshot(
        tokens_df.withColumns(
            {"key": F.monotonically_increasing_id(), "checksum": F.xxhash64("ids")}
        ),
        documents=F.count("*"),
        tokens=F.coalesce(F.sum("doc_tokens"), F.lit(0)),
    )
    statistics = CorpusStatistics.of(
        _compute_document_frequencies(encoded.rows, dtype, vocab_size),
        **encoded.metrics,
    )

    spark = documents.sparkSession
    doc_numbers_df = _assign_document_numbers(encoded.rows)
    index = CorpusIndex(encoded.rows, doc_numbers_df, dtype, statistics, shard_tokens)
    runs = _PackingState(window, lanes, **encoded.metrics).runs(index, list_length)
    page_dfs = list(_materialize_pages(spark, runs))
    index.discard()
    keyed_runs_df = doc_numbers_df.join(
        union_by_name([create_summary_df(spark, [], _RUN_SCHEMA), *page_dfs]), "number"
    )
    runs_df = encoded.rows.drop("checksum").join(keyed_runs_df, "key")
    return _split_runs_into_pieces(runs_df, dtype, window)


def build_padded_sequences(
    pieces_df: DataFrame, pad_id: int, window: int = 2048
) -> DataFrame:
    """Assemble pieces into training sequences with `sequence_id`, `n_tokens` and `ids` columns.

    Each sequence is padded to `window` tokens unless its length is a power of two.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.aggregate(
            sorted_pieces, F.lit(b""), lambda acc, piece: F.concat(acc, piece.ids)
        ).alias("ids"),
    )
    padded_ids = F.rpad("ids", 4 * window, F.lit(pad_id.to_bytes(4, "little")))
    is_power_of_two = F.bit_count("n_tokens") == 1
    return sequences_df.withColumn(
        "ids", F.when(is_power_of_two, F.col("ids")).otherwise(padded_ids)
    )


def _sum_by_term(df: DataFrame, vocab_size: int) -> np.ndarray:
    """Sum `amount` by `term` into a dense array, collecting at most `vocab_size` rows."""
    terms, amounts = df.groupBy("term").agg(F.sum("amount")).toArrow().columns
    sums = np.zeros(vocab_size, np.int64)
    sums[terms.to_numpy()] = amounts.to_numpy()
    return sums


def _compute_document_frequencies(
    encoded_df: DataFrame, dtype: np.dtype, vocab_size: int
) -> np.ndarray:
    """Count the documents that contain each token id."""

    def count_documents_per_term(batches: Batches) -> Batches:
        doc_freqs = np.zeros(vocab_size, np.int64)
        for _, term_counts in iter_term_counts(batches, dtype):
            doc_freqs += np.bincount(term_counts.terms, minlength=vocab_size)
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "amount": doc_freqs[doc_freqs > 0]}
        )

    counts_df = map_batches(
        encoded_df.select("ids"), count_documents_per_term, "term BIGINT, amount BIGINT"
    )
    return _sum_by_term(counts_df, vocab_size)


def _assign_document_numbers(encoded_df: DataFrame) -> DataFrame:
    """Map each document's `key` to a zero-based `number`, ordered by `doc_id`."""
    ordering = WindowOrdering(
        by=[], sort=[F.col("doc_id").asc_nulls_last(), "checksum", "key"]
    )
    ranked_df = ordering.scan(
        ordering.split(encoded_df.select("doc_id", "checksum", "key")),
        rank=row_number(),
    )
    return materialize(ranked_df.select("key", (F.col("rank") - 1).alias("number")))


@dataclass
class _Lane:
    """Consecutive windows holding `position` tokens, with the `seed` of the open or next window."""

    number: int
    position: int = 0
    seed: int | None = None

    def append(
        self, doc_number: int, start: int, length: int, score: float | None
    ) -> tuple:
        self.position += length
        return doc_number, start, length, self.number, self.position - length, score


class _PackingState:
    """Tracks each lane's progress and the documents still to be packed."""

    def __init__(self, window: int, num_lanes: int, documents: int, tokens: int):
        self.window = window
        self.lanes = [_Lane(lane_number) for lane_number in range(num_lanes)]
        self.unused = np.ones(documents, bool)
        self.cut_at = {}
        self.tokens = tokens
        self.fillable = tokens // window
        self.open_lanes = set()

    def runs(self, index: CorpusIndex, list_length: int) -> Iterator[tuple]:
        """Yield each run of document tokens with its lane position. Only seeds can span windows."""
        while self.unused.any() or self.cut_at:
            seeds = [seed for _, seed in self._turns()]
            remaining_tokens = self.tokens - sum(lane.position for lane in self.lanes)
            index.shrink(seeds, self.unused, remaining_tokens)
            yield from self._fill(
                index.search(seeds, self.unused, list_length, self._taken)
            )

    def _turns(self) -> list[tuple[_Lane, int]]:
        unused_docs = _iter_nonzero_indices(self.unused)
        seeds = (
            next(unused_docs, None) if lane.seed is None else lane.seed
            for lane in self.lanes
        )
        return [
            (lane, seed) for lane, seed in zip(self.lanes, seeds) if seed is not None
        ]

    def _may_open(self, length: int) -> bool:
        return length <= self.fillable * self.window or not self.open_lanes

    def _taken(self, results: SearchResults) -> SearchResults:
        """Prune search results to the hits that get packed, without changing the packing."""
        packed_docs_by_lane = defaultdict(list)
        # Simulate packing on a copy so that a retried task starts from the same state.
        for doc_number, _, _, lane, _, score in deepcopy(self)._fill(results):
            if score is not None:
                packed_docs_by_lane[lane].append(doc_number)
        pruned_results = {}
        for lane, seed in self._turns():
            seed_size = results[seed].size
            hits = results[seed].hits
            pruned_results[seed] = SearchResult(
                seed_size, hits[np.isin(hits[:, 1], packed_docs_by_lane[lane.number])]
            )
        return pruned_results

    def _fill(self, results: SearchResults) -> Iterator[tuple]:
        """Fill each lane's window from its seed's search result, yielding the packed runs."""
        window = self.window
        unused = self.unused
        split_offsets = self.cut_at
        open_lanes = self.open_lanes
        released_seeds = []
        for lane, seed in self._turns():
            result = results[seed]
            if lane.number not in open_lanes:
                if lane.seed is None and not unused[seed]:
                    continue
                length = result.size - split_offsets.get(seed, 0)
                if not self._may_open(length):
                    if lane.seed is not None:
                        released_seeds.append(seed)
                    lane.seed = None
                    continue
                yield lane.append(seed, split_offsets.pop(seed, 0), length, None)
                unused[seed] = False
                self.fillable -= math.ceil(length / window)

            open_lanes.discard(lane.number)
            free_slots, lane.seed = -lane.position % window, None
            for score, doc_number, doc_size in result.hits[
                unused[result.hits[:, 1].astype(np.intp)]
            ]:
                if not free_slots:
                    break
                doc_number = int(doc_number)
                start = split_offsets.pop(doc_number, 0)
                length = min(free_slots, int(doc_size) - start)
                yield lane.append(doc_number, start, length, float(score))
                unused[doc_number], free_slots = False, free_slots - length
                if start + length < doc_size:
                    split_offsets[doc_number] = start + length
                    if self._may_open(int(doc_size) - split_offsets[doc_number]):
                        lane.seed = doc_number
                    else:
                        unused[doc_number] = True
            if free_slots:
                lane.seed = seed
                open_lanes.add(lane.number)
        unused[released_seeds] = True


def _materialize_pages(
    spark: SparkSession, runs: Iterator[tuple]
) -> Iterator[DataFrame]:
    """Materialise `runs` as one DataFrame per page, buffering each page in compact Arrow arrays."""
    schema = StructType.fromDDL(_RUN_SCHEMA)
    struct_type = pa.struct(to_arrow_schema(schema))
    arrays = (pa.array(batch, struct_type) for batch in batched(runs, _RUNS_PER_BATCH))
    for page in batched(arrays, _RUNS_PER_PAGE // _RUNS_PER_BATCH):
        with settings(spark, _ARROW_RELATION_CONF):
            page_df = spark.createDataFrame(
                pa.Table.from_struct_array(pa.concat_arrays(page)), schema
            )
        yield materialize(page_df)


def _iter_nonzero_indices(mask: np.ndarray) -> Iterator[int]:
    for start in range(0, len(mask), _RUNS_PER_PAGE):
        yield from (
            start + np.flatnonzero(mask[start : start + _RUNS_PER_PAGE])
        ).tolist()


def _split_runs_into_pieces(
    runs_df: DataFrame, dtype: np.dtype, window: int
) -> DataFrame:
    """Slice each run's token ids from its document and split them at window boundaries."""

    def split_runs(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in (
                batch[row_slice]
                for row_slice in iter_chunk_slices(batch["ids"], ID_BATCH_BYTES)
            ):
                ids, offsets = unpack(chunk["ids"], dtype)
                run_starts = chunk["position"].to_numpy()
                run_ends = run_starts + np.diff(offsets)
                piece_counts = (run_ends - 1) // window - run_starts // window + 1
                run_indices = np.repeat(np.arange(len(chunk)), piece_counts)
                window_indices = concat_ranges(run_starts // window, piece_counts)
                positions = np.maximum(run_starts[run_indices], window_indices * window)
                lengths = (
                    np.minimum(run_ends[run_indices], (window_indices + 1) * window)
                    - positions
                )
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"].take(run_indices),
                        "start": chunk["start"].to_numpy()[run_indices]
                        + positions
                        - run_starts[run_indices],
                        "length": lengths,
                        "doc_tokens": chunk["doc_tokens"].take(run_indices),
                        "sequence_id": (chunk["lane"].to_numpy()[run_indices] << 32)
                        + window_indices,
                        "offset": positions % window,
                        "seed_score": chunk["score"].take(run_indices),
                        "ids": to_binary_array(
                            ids.astype("<u4"), lengths_to_offsets(lengths)
                        ),
                    }
                )

    bytes_per_token = dtype.itemsize
    run_token_ids = F.substr(
        "ids", F.col("start") * bytes_per_token + 1, F.col("length") * bytes_per_token
    )
    return map_batches(
        runs_df.withColumn("ids", run_token_ids), split_runs, _PIECE_SCHEMA
    )
