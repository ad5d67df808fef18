"""Lossless round-trip tests for range-coded blocks and the token store."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlake.llm.corpus import tokenizer_file
from marketlake.llm.jobs import BYTE_TOKENIZER
from marketlake.llm.range_coder import (
    MAX_VOCABULARY,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from marketlake.llm.token_store import read_token_store, write_token_store
from marketlake.session import settings as session_settings
from tests.llm.samples import EDGE_CASE_DOCUMENT_TEXTS, generate_text, table


def bits_per_id(ids, vocab_size=50_000):
    block = encode_block(ids, vocab_size)
    assert np.array_equal(decode_block(block), ids)
    return 8 * len(block) / max(len(ids), 1)


@settings(deadline=None, max_examples=25)
@given(
    st.sampled_from([1, 2, 300, 70_000, MAX_VOCABULARY]),
    st.integers(0, 3_000),
    st.integers(0),
)
def test_arbitrary_blocks_round_trip(vocab_size, count, seed):
    ids = (np.random.default_rng(seed).zipf(1.3, count) - 1) % vocab_size
    bits_per_id(ids, vocab_size)
    bits_per_id(vocab_size - 1 - ids, vocab_size)


def test_each_context_order_improves_compression():
    rng, count = np.random.default_rng(0), 300_000
    assert 15.6 < bits_per_id(rng.integers(0, 50_000, count)) < 16.8
    # Order 0: 16 random IDs. Orders 1 and 2: add IDs determined by the previous one or two.
    first, second = rng.integers(0, 16, (2, count))
    assert bits_per_id(first) < 4.6
    assert bits_per_id(np.column_stack([first, first + 100]).ravel()) < 3
    assert (
        bits_per_id(
            np.column_stack([first, second + 16, (first ^ second) + 32]).ravel()
        )
        < 4.2
    )


def test_rejects_corrupt_blocks_and_out_of_vocabulary_ids():
    block = encode_block(np.arange(900), 1_000)
    # These blocks are corrupted on purpose.
    flipped = [
        block[:n] + bytes([block[n] ^ 1]) + block[n + 1 :]
        for n in range(0, len(block), 37)
    ]
    tampered_body = block[:16] + bytes(4) + block[20:-4]
    tampered_with_valid_crc = tampered_body + zlib.crc32(tampered_body).to_bytes(
        4, "little"
    )
    for corrupt_block in [b"", block[:-1], tampered_with_valid_crc, *flipped]:
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)
    with pytest.raises(ValueError, match="outside"):
        encode_block(np.array([5]), 5)


def test_documents_round_trip_in_order_across_files_and_blocks(spark, tmp_path):
    texts = [
        *EDGE_CASE_DOCUMENT_TEXTS,
        generate_text(0, 50_000),
        *(generate_text(seed, seed) for seed in range(80)),
    ]
    rows = [(i * 37 % 101 - 9, text) for i, text in enumerate(texts)]
    rows += [(None, "no id"), (200, "twice"), (200, "twice"), (200, "again")]
    path = str(tmp_path / "store")
    tokenizer_path = tokenizer_file(BYTE_TOKENIZER)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        write_token_store(
            table(spark, rows), path, tokenizer_path, end_id=0, block_ids=500
        )
    num_partitions, num_blocks = (
        spark.read.parquet(path).agg(F.count_distinct("part"), F.count("*")).head()
    )
    assert 1 < num_partitions < num_blocks

    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    expected = []
    offset = 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((doc_id, offset, len(ids), np.array(ids, "<u4").tobytes()))
        offset += len(ids)
    assert (
        sorted(read_token_store(spark, path).collect(), key=lambda row: row.start)
        == expected
    )

    truncated_df = spark.read.parquet(path).withColumn(
        "block", F.substring("block", 1, 30)
    )
    truncated_df.write.parquet(str(tmp_path / "cut"))
    with pytest.raises(PythonException, match="checksum"):
        read_token_store(spark, str(tmp_path / "cut")).collect()


def test_empty_input_writes_empty_store(spark, tmp_path):
    path = str(tmp_path / "store")
    write_token_store(table(spark, []), path, tokenizer_file(BYTE_TOKENIZER), end_id=0)
    assert read_token_store(spark, path).collect() == []
