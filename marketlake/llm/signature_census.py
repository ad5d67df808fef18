"""Select each document's rarest sketch signatures by corpus-wide frequency.

There are about as many signatures as words, too many for one row each. Instead, each batch of
documents pre-aggregates its counts, emits one packed row per signature range (`counter`), and gets
back each signature's global frequency bucket. A signature is therefore shuffled once per batch, no
matter how many documents share it. Batches are assigned by document id alone, so a retried task
writes and reads the same data.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
    run_starts,
    unpack,
)
from marketlake.llm.parity_sketch import Similarity
from marketlake.shipping import ship_library

# Per-document overhead on top of the text size, which caps the number of documents per batch.
_BYTES_PER_DOCUMENT = 1024
_PROBE_SCHEMA = (
    "doc_id BIGINT, n_shingles BIGINT, signatures ARRAY<BIGINT>, anchor BIGINT, typicality FLOAT,"
    " text BINARY"
)


def select_rarest_signatures(
    texts_df: DataFrame, similarity: Similarity, batch_bytes: int
) -> DataFrame:
    """Return `doc_id` and `n_shingles` per document, plus probe columns if it may have a match.

    The probe columns are `text`, the selected `signatures` and `anchor`, which is null if no match
    is possible. `typicality`, the signatures' mean frequency bucket, peaks at a cluster's centre.
    """
    ship_library(texts_df.sparkSession)
    total_bytes = (
        texts_df.agg(F.sum(F.octet_length("text") + _BYTES_PER_DOCUMENT)).head()[0] or 0
    )
    n_batches = total_bytes // batch_bytes + 1

    def count_signatures(key: tuple[pa.Scalar, ...], batch: pa.Table) -> pa.Table:
        _, bands = _sketch_texts(_texts_by_id(batch), similarity)
        signatures = np.sort(_flatten_signatures(bands))
        starts = run_starts(signatures)
        unique_signatures = signatures[starts]
        counts = np.diff(starts, append=len(signatures))
        range_ids = ((unique_signatures >> 32) * n_batches >> 32).astype(np.int64)
        offsets = np.append(run_starts(range_ids), len(range_ids))
        return pa.table(
            {
                "counter": range_ids[offsets[:-1]],
                "asker": np.full(len(offsets) - 1, key[0].as_py()),
                "tails": to_binary_array(unique_signatures.astype(np.uint32), offsets),
                "counts": to_binary_array(
                    np.minimum(counts, 2**16 - 1).astype(np.uint16), offsets
                ),
            }
        )

    def select_for_batch(batch: pa.Table, frequencies: pa.Table) -> pa.Table:
        frequency_buckets, _ = unpack(frequencies.sort_by("counter")["commonness"])
        return _choose_signatures(_texts_by_id(batch), frequency_buckets, similarity)

    batches = texts_df.select(
        F.pmod(F.xxhash64("doc_id"), n_batches).alias("batch"),
        "doc_id",
        F.col("text").cast("binary"),
    ).groupBy("batch")
    partial_counts_df = batches.applyInArrow(
        count_signatures, "counter BIGINT, asker BIGINT, tails BINARY, counts BINARY"
    )
    frequencies_df = partial_counts_df.groupBy("counter").applyInArrow(
        _compute_frequency_buckets, "counter BIGINT, asker BIGINT, commonness BINARY"
    )
    return batches.cogroup(frequencies_df.groupBy("asker")).applyInArrow(
        select_for_batch, _PROBE_SCHEMA
    )


def _texts_by_id(batch: pa.Table) -> dict[int, bytes]:
    return dict(sorted(zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())))


def _sketch_texts(
    texts: dict[int, bytes], similarity: Similarity
) -> tuple[list[int], list[list[np.ndarray]]]:
    """Return each text's shingle set size and its signatures grouped by band."""
    sizes, bands = [], []
    for sketch, size in map(similarity.sketch_and_size, texts.values()):
        sizes.append(size)
        bands.append(similarity.signatures(sketch, size))
    return sizes, bands


def _flatten_signatures(bands: list[list[np.ndarray]]) -> np.ndarray:
    return np.concatenate(
        [np.empty(0, np.uint64), *(band for doc_bands in bands for band in doc_bands)]
    )


def _compute_frequency_buckets(questions: pa.Table) -> pa.Table:
    """Sum the partial counts in `questions` and assign each signature a frequency bucket.

    The bucket is 0 for a single occurrence and increases by 1 for each factor of four. Signatures
    that collide on their low 32 bits are counted together, which can only add candidates.
    """
    low_bits, offsets = unpack(questions["tails"], np.uint32)
    counts, _ = unpack(questions["counts"], np.uint16)
    _, inverse = np.unique(low_bits, return_inverse=True)
    frequency_buckets = np.searchsorted(
        4 ** np.arange(24), np.bincount(inverse, counts).astype(np.int64)
    )
    packed = to_binary_array(frequency_buckets.astype(np.uint8)[inverse], offsets)
    return questions.select(["counter", "asker"]).append_column("commonness", packed)


def _choose_signatures(
    texts: dict[int, bytes], frequency_buckets: np.ndarray, similarity: Similarity
) -> pa.Table:
    """Select the rarest signatures and an anchor for each text.

    `frequency_buckets` is aligned with the distinct signatures of all texts, in ascending order.
    The `anchor` is the first of a document's most frequent selected signatures. Documents that
    share many candidates tend to have the same anchor.
    """
    sizes, bands = _sketch_texts(texts, similarity)
    frequency_buckets = frequency_buckets[
        np.unique(_flatten_signatures(bands), return_inverse=True)[1]
    ]
    spans = pairwise(
        lengths_to_offsets(
            [len(band) for doc_bands in bands for band in doc_bands]
        ).tolist()
    )
    selected_by_doc, anchors, typicality = [], [], []
    for size, doc_bands in zip(sizes, bands):
        selected_by_band, anchor_candidates = [], []
        for signatures, (start, end) in zip(doc_bands, spans):
            buckets = frequency_buckets[start:end]
            n_required = similarity.allowance(size) + 1
            n_singletons = len(buckets) - np.count_nonzero(buckets)
            if n_singletons < min(n_required, len(buckets)):
                rarest_indices = np.lexsort((signatures, buckets))[
                    n_singletons:n_required
                ]
                selected_by_band.append(signatures[rarest_indices])
                anchor_index = rarest_indices[buckets[rarest_indices].argmax()]
                anchor_candidates.append(
                    (
                        -int(buckets[anchor_index]),
                        int(signatures.view(np.int64)[anchor_index]),
                    )
                )
        selected_by_doc.append(_flatten_signatures([selected_by_band]))
        anchors.append(min(anchor_candidates)[1] if anchor_candidates else None)
        typicality.append(buckets.mean() if anchor_candidates else None)
    candidate_texts = [
        text if len(selected) else None
        for text, selected in zip(texts.values(), selected_by_doc)
    ]
    return pa.table(
        {
            "doc_id": pa.array(texts.keys(), pa.int64()),
            "n_shingles": pa.array(sizes, pa.int64()),
            "signatures": to_list_array(selected_by_doc, np.int64),
            "anchor": pa.array(anchors, pa.int64()),
            "typicality": pa.array(typicality, pa.float32()),
            "text": pa.array(candidate_texts, pa.binary()),
        }
    )
