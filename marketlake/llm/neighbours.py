"""Exact k-nearest-neighbour search by inner product, using a join of int8 matrix blocks.

Queries and candidates are packed into blocks and quantised to int8. Multiplying two blocks
estimates all pairwise inner products, and the quantisation errors bound each estimate's error.
A pair is pruned if its upper bound is below its query's k-th largest lower bound. The remaining
pairs are rescored in double precision and merged with top-k heaps, first within each task and then
across tasks. Because the bounds always hold, the result matches a brute-force search.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from marketlake.llm.arrays import to_list_array
from marketlake.llm.corpus import Batches, map_batches
from marketlake.shipping import ship_library

BLOCK_COMPONENTS = 2**18

# Query blocks are larger because every candidate block is replicated once per query block.
_QUERY_BLOCK_FACTOR = 4
_BLOCKS_PER_TASK = 64
_TILE_PAIRS = 2**19
# Minimum length charged per vector, which caps the number of rows in a block.
_MIN_VECTOR_LENGTH = 64
# Added to each relative quantisation error to account for double-precision rounding.
_ROUNDING_TOLERANCE = 1e-9


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's top `k` candidates by inner product, or all of them if there are fewer.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. The result has
    `query_id`, a 1-based `rank`, `vec_id` and the exact `score`. Ties go to the smaller id.
    A query never matches its own id or a vector of a different length. Rows with a null id are
    dropped, as are null vectors, zero vectors and vectors with a null or non-finite component.
    For rows with the same id and length, the lexicographically greatest vector is used. Empty
    input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be positive")
    ship_library(queries.sparkSession)
    is_float = all(
        df.schema["embedding"].dataType.elementType == FloatType()
        for df in (queries, candidates)
    )
    element_type, dtype = ("float", np.float32) if is_float else ("double", np.float64)
    query_blocks, n_query_blocks = _build_vector_blocks(
        queries, element_type, block_components * _QUERY_BLOCK_FACTOR
    )
    candidate_blocks, n_candidate_blocks = _build_vector_blocks(
        candidates, element_type, block_components
    )
    target_strips = math.ceil(
        queries.sparkSession.sparkContext.defaultParallelism / n_query_blocks
    )
    n_strips = max(
        min(target_strips, n_candidate_blocks),
        math.ceil(n_candidate_blocks / _BLOCKS_PER_TASK),
    )

    def search_partition(batches: Batches) -> Batches:
        for (length, _, _), rows in groupby(_rows(batches), itemgetter(0, 1, 2)):
            record_dtype = _record(length, dtype)
            blocks = (
                (is_query, np.frombuffer(data, record_dtype))
                for *_, is_query, data in rows
            )
            is_query, first_block = next(blocks)
            if is_query:
                yield _search_strip(first_block, (block for _, block in blocks), k)

    def merge_top_k(batches: Batches) -> Batches:
        query_ids, top_k = [], []
        for query_id, rows in groupby(_rows(batches), itemgetter(0)):
            entries = (
                (s, -i) for _, vec_ids, scores in rows for i, s in zip(vec_ids, scores)
            )
            query_ids.append(query_id)
            top_k.append(heapq.nlargest(k, entries))
            if len(query_ids) * k >= _TILE_PAIRS:
                yield _heaps_to_batch(query_ids, top_k)
                query_ids, top_k = [], []
        yield _heaps_to_batch(query_ids, top_k)

    def explode_range(count: int):
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1)))

    # Each task receives one query block, followed by one strip (subset) of the candidate blocks.
    task_keys = ["length", "query_block", "strip"]
    task_blocks = query_blocks.select(
        "length", "block", explode_range(n_strips), F.lit(True), "data"
    ).union(
        candidate_blocks.select(
            "length",
            explode_range(n_query_blocks),
            F.col("block") % n_strips,
            F.lit(False),
            "data",
        )
    )
    task_blocks = task_blocks.toDF(*task_keys, "is_query", "data").repartition(
        *task_keys
    )
    schema = "query_id BIGINT, vec_id ARRAY<BIGINT>, score ARRAY<DOUBLE>"
    partial_top_k = map_batches(
        task_blocks.sortWithinPartitions(*task_keys, F.desc("is_query")),
        search_partition,
        schema,
    )
    by_query = partial_top_k.repartition("query_id").sortWithinPartitions("query_id")
    return (
        map_batches(by_query, merge_top_k, schema)
        .select("query_id", F.posexplode(F.arrays_zip("vec_id", "score")))
        .select("query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", "col.score")
    )


def _rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(value.as_py() for value in row)


def _record(length: int, dtype: type) -> np.dtype:
    """Return the dtype of a vector record, where `codes * scale` is within `error` of `vector`."""
    scalar_fields = [(name, "<f8") for name in ("scale", "norm", "error")]
    vector_field = ("vector", dtype, (length,))
    return np.dtype(
        [("id", "<i8"), *scalar_fields, vector_field, ("codes", "i1", (length,))],
        align=True,
    )


def _build_vector_blocks(
    df: DataFrame, element_type: str, block_components: int
) -> tuple[DataFrame, int]:
    """Return valid vectors packed as one `data` row per (`length`, `block`), and the block count."""
    vectors = df.select(
        F.col("vec_id").cast("bigint"),
        F.col("embedding").cast(f"array<{element_type}>"),
    ).filter(
        F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda value: F.abs(value) < math.inf)
        & F.exists("embedding", lambda value: value != 0)
    )
    effective_length = F.greatest(F.size("embedding"), F.lit(_MIN_VECTOR_LENGTH))
    n_blocks = (df.agg(F.sum(effective_length)).head()[0] or 0) // block_components + 1

    def pack_block(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        length, block = key
        values = (
            rows["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(rows), -1)
        )
        records = quantise(rows["vec_id"].to_numpy(), values)
        return pa.table(
            {"length": [length], "block": [block], "data": [records.tobytes()]}
        )

    keys = {
        "length": F.size("embedding"),
        "block": F.pmod(F.xxhash64("vec_id"), n_blocks),
    }
    blocks = vectors.withColumns(keys).groupBy(*keys)
    return (
        blocks.applyInArrow(pack_block, "length INT, block BIGINT, data BINARY"),
        n_blocks,
    )


def quantise(ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Quantise vectors to int8, returning one record per distinct id in ascending id order."""
    order = np.lexsort((*vectors.T[::-1], ids))
    order = order[np.append(ids[order][1:] != ids[order][:-1], True)]
    records = np.zeros(len(order), _record(vectors.shape[1], vectors.dtype.type))
    records["id"], records["vector"] = ids[order], vectors[order]
    vectors_f64 = vectors[order].astype(np.float64)
    max_abs = np.abs(vectors_f64).max(axis=1)
    scaled = vectors_f64 / max_abs[:, None] * 127
    records["codes"], records["scale"] = np.rint(scaled), max_abs / 127
    records["norm"] = records["scale"] * np.linalg.norm(scaled, axis=1)
    residual_norms = records["scale"] * np.linalg.norm(
        scaled - records["codes"], axis=1
    )
    records["error"] = residual_norms + _ROUNDING_TOLERANCE * records["norm"]
    return records


def product_bounds(
    queries: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on each pair's inner product, using Cauchy-Schwarz."""
    # NumPy has no fast int8 matmul, so use a float type that represents every partial sum exactly.
    matmul_dtype = (
        np.float32 if queries["codes"].shape[1] * 127**2 <= 2**24 else np.float64
    )
    estimates = np.outer(queries["scale"], candidates["scale"])
    estimates *= (
        queries["codes"].astype(matmul_dtype)
        @ candidates["codes"].astype(matmul_dtype).T
    )
    query_factors = np.column_stack(
        [queries["norm"] + queries["error"], queries["error"]]
    )
    margins = query_factors @ np.stack([candidates["error"], candidates["norm"]])
    margins += np.finfo(np.float64).tiny
    return estimates - margins, estimates + margins


def _search_strip(
    queries: np.ndarray, blocks: Iterable[np.ndarray], k: int
) -> pa.RecordBatch:
    """Find each query's top `k` candidates in `blocks`, using one min-heap per query."""
    heaps: list[list[tuple[float, int]]] = [[] for _ in queries]
    for candidates in blocks:
        tile_height = max(1, _TILE_PAIRS // len(candidates))
        candidate_columns = np.ascontiguousarray(candidates["vector"].T, np.float64)
        for start in range(0, len(queries), tile_height):
            tile_heaps = heaps[start : start + tile_height]
            thresholds = np.array(
                [heap[0][0] if len(heap) == k else -np.inf for heap in tile_heaps]
            )
            matches = _search_tile(
                queries[start : start + tile_height],
                thresholds,
                candidates,
                candidate_columns,
                k,
            )
            for row, vec_id, score in matches:
                push = heapq.heappush if len(tile_heaps[row]) < k else heapq.heappushpop
                push(tile_heaps[row], (score, -vec_id))
    return _heaps_to_batch(queries["id"].tolist(), heaps)


def _search_tile(
    queries: np.ndarray,
    thresholds: np.ndarray,
    candidates: np.ndarray,
    candidate_columns: np.ndarray,
    k: int,
) -> Iterator[tuple[int, int, float]]:
    """Return up to `k` (query index, candidate id, score) per query at or above its threshold."""
    lower, upper = product_bounds(queries, candidates)
    is_self_match = queries["id"][:, None] == candidates["id"]
    if len(candidates) > k:
        lower[is_self_match] = -np.inf
        thresholds = np.fmax(thresholds, np.partition(lower, -k, axis=1)[:, -k])
    query_idx, candidate_idx = np.nonzero(
        ~((upper < thresholds[:, None]) | is_self_match)
    )

    # Sum in component order so that identical vectors get identical scores in every tile.
    scores = np.zeros(len(query_idx))
    for query_values, candidate_values in zip(
        queries["vector"].T.astype(np.float64), candidate_columns
    ):
        scores += query_values[query_idx] * candidate_values[candidate_idx]
    order = np.lexsort((candidate_idx, -scores, query_idx))
    ranks = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
    top_k = order[(ranks < k) & (scores[order] >= thresholds[query_idx])]
    return zip(
        query_idx[top_k].tolist(),
        candidates["id"][candidate_idx[top_k]].tolist(),
        scores[top_k].tolist(),
    )


def _heaps_to_batch(
    query_ids: list[int], heaps: list[list[tuple[float, int]]]
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "query_id": pa.array(query_ids, pa.int64()),
            "vec_id": to_list_array(
                [[-entry[1] for entry in heap] for heap in heaps], np.int64
            ),
            "score": to_list_array(
                [[entry[0] for entry in heap] for heap in heaps], np.float64
            ),
        }
    )
