"""Store token ids as compressed binary blocks, in document order.

A store is a Parquet directory with one row per block, so that Spark commits it as a whole on any
file system. `block` holds the range-coded ids (see `range_coder`). The other columns index it:

    part         the partition index, which orders the files in the store
    part_start   the token offset of this block within its partition
    n_ids        the number of token ids in this block
    doc_ids      the documents in this block; a document never spans blocks
    doc_tokens   the token count of each document
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
    unpack,
)
from marketlake.llm.corpus import Batches, map_batches, select_texts
from marketlake.llm.range_coder import CorruptBlockError, decode_block, encode_block
from marketlake.llm.tokenizing import TextEncoder, text_encoder

BLOCK_IDS = 2**22

_BLOCK_SCHEMA = "part_start BIGINT, n_ids BIGINT, doc_ids ARRAY<BIGINT>, doc_tokens ARRAY<BIGINT>, block BINARY"
_DOCUMENT_SCHEMA = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_path: str | Path,
    end_id: int,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Tokenise each text, append `end_id` and write the ids to a new directory in `doc_id` order.

    A block is flushed after the document that brings it to `block_ids` ids, so a very long text
    produces a larger block. A null or empty text is stored as just `end_id`. Rows with a null
    `doc_id` come first, and rows with a duplicate `doc_id` are all stored, ordered by text. Other
    columns are ignored, and an empty input produces an empty store.
    """
    definition = Path(tokenizer_path).read_text("utf-8")

    def encode_blocks(batches: Batches) -> Batches:
        encoder, part_start = text_encoder(definition), 0
        for block in _iter_token_blocks(batches, encoder, end_id, block_ids):
            ids, offsets = unpack(block["ids"], encoder.dtype)
            doc_ids = pa.ListArray.from_arrays(
                [0, len(block)], block["doc_id"].combine_chunks()
            )
            yield pa.record_batch(
                {
                    "part_start": [part_start],
                    "n_ids": [len(ids)],
                    "doc_ids": doc_ids,
                    "doc_tokens": to_list_array([np.diff(offsets)], np.int64),
                    "block": [encode_block(ids, encoder.vocabulary)],
                }
            )
            part_start += len(ids)

    sorted_df = (
        select_texts(documents)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    blocks_df = map_batches(sorted_df, encode_blocks, _BLOCK_SCHEMA).withColumn(
        "part", F.spark_partition_id()
    )
    # By default, Parquet would buffer 100 of these large rows before its first page size check.
    writer = blocks_df.write.option("parquet.page.size.row.check.min", 1)
    writer.parquet(path)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` are little-endian unsigned 32-bit integers. A corrupt block fails the job.
    """

    def decode_blocks(batches: Batches) -> Batches:
        for batch in batches:
            for start, doc_ids, doc_tokens, block in zip(*batch.columns):
                ids = decode_block(block.as_py())
                offsets = lengths_to_offsets(doc_tokens.values)
                if offsets[-1] != len(ids):
                    raise CorruptBlockError(
                        "A block does not hold as many ids as its index says"
                    )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.values,
                        "start": start.as_py() + offsets[:-1],
                        "n_tokens": doc_tokens.values,
                        "ids": to_binary_array(ids, offsets),
                    }
                )

    blocks_df = spark.read.schema(f"{_BLOCK_SCHEMA}, part INT").parquet(path)
    # One row per file in the store, which keeps both the window and the broadcast small.
    partition_sizes_df = blocks_df.groupBy("part").agg(F.sum("n_ids").alias("size"))
    partition_offset = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    indexed_df = blocks_df.join(
        F.broadcast(
            partition_sizes_df.select("part", partition_offset.alias("before"))
        ),
        "part",
    ).select(
        (F.col("before") + F.col("part_start")).alias("start"),
        "doc_ids",
        "doc_tokens",
        "block",
    )
    return map_batches(indexed_df, decode_blocks, _DOCUMENT_SCHEMA)


def _iter_token_blocks(
    batches: Batches, encoder: TextEncoder, end_id: int, block_ids: int
) -> Iterator[pa.Table]:
    """Yield one table per block with the `doc_id` and `ids` of its documents."""
    pending, remaining_capacity = [], block_ids
    for batch in batches:
        for row_slice, ids, offsets in encoder.encode(batch["text"], end_id):
            encoded = pa.table(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "ids": to_binary_array(ids, offsets),
                }
            )
            start = 0
            while (
                end := np.searchsorted(offsets, offsets[start] + remaining_capacity)
            ) < len(offsets):
                yield pa.concat_tables([*pending, encoded[start:end]])
                pending = []
                remaining_capacity = block_ids
                start = end
            if start < len(encoded):
                pending.append(encoded[start:])
                remaining_capacity -= offsets[-1] - offsets[start]
    if pending:
        yield pa.concat_tables(pending)
