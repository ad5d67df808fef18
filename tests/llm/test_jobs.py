"""Tests for the corpus jobs against DuckDB or the tokenizer libraries, plus pipeline tests."""

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from marketlake.expected import expected_sql
from marketlake.llm import jobs
from marketlake.llm.__main__ import main
from marketlake.llm.corpus import tokenizer_file
from marketlake.llm.token_store import read_token_store
from tests.comparison import assert_matches_sql, open_export
from tests.llm.samples import apply_random_edits, generate_text, table


def open_corpus(corpus_dir):
    connection = open_export(corpus_dir)
    for table_name in ("documents", "embeddings", "pages"):
        connection.read_parquet(f"{corpus_dir}/{table_name}.parquet").create_view(
            table_name
        )
    return connection


@pytest.fixture(scope="module")
def texts(medium_export):
    documents = pq.read_table(f"{medium_export}/documents.parquet").to_pylist()
    return sorted((row["doc_id"], row["text"] or "") for row in documents)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "job",
    [
        jobs.nearest_embeddings,
        jobs.near_copy_groups,
        jobs.exact_copy_groups,
        jobs.page_verdicts,
    ],
)
def test_job_matches_reference_sql(spark, medium_export, job):
    with open_corpus(medium_export) as connection:
        assert_matches_sql(job(spark, medium_export), connection, expected_sql(job))


def test_sentencepiece_round_trip_digests_match_reference(spark, medium_export, texts):
    tokenizer = SentencePieceProcessor(model_file=str(tokenizer_file(jobs.PIECE_MODEL)))
    encoded = [
        (doc_id, tokenizer.encode(text, add_eos=True), text) for doc_id, text in texts
    ]
    assert sorted(jobs.piece_round_trip(spark, medium_export).collect()) == [
        (
            i,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(tokenizer.decode(ids)),
            len(t.encode()),
        )
        for i, ids, t in encoded
    ]


def test_stored_token_checksums(spark, medium_export, texts):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(jobs.BYTE_TOKENIZER)))
    expected = []
    offset = 0
    for doc_id, text in texts:
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert sorted(jobs.stored_tokens(spark, medium_export).collect()) == expected


def test_packed_piece_checksums(spark, medium_export, texts):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(jobs.WORD_TOKENIZER)))
    ids = {
        i: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for i, text in texts
    }
    total_tokens = sum(map(len, ids.values()))
    pieces = jobs.packed_documents(spark, medium_export).collect()
    for doc_id, start, length, checksum, *_ in pieces:
        assert checksum == zlib.crc32(
            np.array(ids[doc_id][start : start + length], "<u4")
        )
    assert sum(piece.length for piece in pieces) == total_tokens
    assert len({piece.sequence_id for piece in pieces}) * 2_048 < 1.01 * total_tokens


def test_detects_license_notices(spark, medium_export, texts):
    detected = dict(
        jobs.document_licenses(spark, medium_export)["doc_id", "licenses"].collect()
    )
    for spdx_id, notice in [
        ("MIT", "under the MIT License."),
        ("CC-BY-NC-4.0", "under CC BY-NC 4.0."),
    ]:
        matching_ids = [doc_id for doc_id, text in texts if f"sed {notice}" in text]
        assert matching_ids and all(
            spdx_id in detected[doc_id] for doc_id in matching_ids
        )


def test_cli_writes_job_output_and_token_store(spark, small_export, tmp_path):
    output_dir = str(tmp_path / "index")
    store_dir = str(tmp_path / "store")
    main(
        [
            "stored_tokens",
            "--corpus",
            small_export,
            "--output",
            output_dir,
            "--store",
            store_dir,
        ],
        spark,
    )
    assert (
        spark.read.parquet(output_dir).count()
        == read_token_store(spark, store_dir).count()
        > 0
    )
    main(["chat_transcripts", "--corpus", small_export, "--output", output_dir], spark)
    assert spark.read.parquet(output_dir).head().text.startswith("<s>[")


def write_corpus(spark, corpus_dir, documents):
    table(spark, documents).write.parquet(str(corpus_dir / "documents.parquet"))
    table(spark, [], "doc_id BIGINT, toxic INT").write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return str(corpus_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    text = generate_text(0, 200)
    long_text = generate_text(1, 30_000)
    # The insults are synthetic. Their document is filtered out before near-dedup can select it.
    rows = [
        (1, f"{text} you stupid clown"),
        (2, text),
        (3, text.replace(" ", "\n")),
        (2, text),
    ]
    rows += [
        (4, apply_random_edits(text, 0, 2)),
        (5, long_text),
        (6, None),
        (7, ""),
        (None, "no id"),
    ]
    pieces = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows)).collect()
    assert sorted(str(p.doc_id) for p in pieces if p.start == 0) == [
        "2",
        "5",
        "6",
        "None",
    ]


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
