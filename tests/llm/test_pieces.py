"""Tests for SentencePiece encoding against the reference library's token IDs and offsets."""

from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from marketlake.llm.corpus import tokenizer_file
from marketlake.llm.jobs import PIECE_MODEL
from marketlake.llm.pieces import (
    PieceModel,
    decode_ids,
    encode_with_offsets,
    parse_protobuf_fields,
    serialize_protobuf_fields,
)
from tests.llm.samples import EDGE_CASE_DOCUMENT_TEXTS, generate_text, table

CHARACTERS = [
    *"aAe  \n\t\x00\x01\u00a0\u200b\u0301\u0323ﬁ½Ｗｶﾞ㌔¨▁日😀한\u1100\u1161",
    "<Ｗ>",
]
TEXTS = st.lists(st.sampled_from(CHARACTERS), max_size=20).map("".join) | st.text()


@cache
def variant(rule, squeezes, space_last=False, byte_fallback=True):
    """Build a model and reference tokenizer with a custom normaliser and one user-defined symbol."""
    fields = list(parse_protobuf_fields(tokenizer_file(PIECE_MODEL).read_bytes()))
    specs = {
        number: dict(parse_protobuf_fields(value))
        for number, value in fields
        if number > 1
    }
    if rule:
        normalizer_spec = SentencePieceNormalizer(
            rule_name=rule
        ).serialized_normalizer_spec()
        specs[3][2] = dict(parse_protobuf_fields(normalizer_spec))[2]
    specs[3][4] = int(squeezes)
    specs[2] |= {24: int(space_last), 35: int(byte_fallback)}
    pieces = [
        (1, piece)
        for n, piece in fields
        if n == 1 and (byte_fallback or b"<0x" not in piece)
    ]
    pieces.append((1, serialize_protobuf_fields([(1, "<Ｗ>".encode()), (3, 4)])))
    model_proto = serialize_protobuf_fields(
        [
            *pieces,
            *((n, serialize_protobuf_fields(s.items())) for n, s in specs.items()),
        ]
    )
    return PieceModel(model_proto), SentencePieceProcessor(model_proto=model_proto)


@pytest.mark.parametrize(
    "options",
    [
        (None, False),
        ("nmt_nfkc", True),
        ("nfkc_cf", False),
        ("nfkc", True, True, False),
    ],
)
@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_token_ids_and_offsets_match_reference(options, text):
    model, tokenizer = variant(*options)
    ids, begins, ends = (
        array.tolist() for array in model.encode(text.encode(), add_end=False)
    )
    expected = tokenizer.encode_as_offset_mapping(text.encode())
    assert ids == tokenizer.encode(text)
    assert list(zip(begins, ends)) == list(expected["offsets"])


def test_encodes_and_decodes_documents_without_truncation(spark):
    model_path = tokenizer_file(PIECE_MODEL)
    tokenizer = SentencePieceProcessor(model_file=str(model_path))
    rows = [
        *enumerate([*EDGE_CASE_DOCUMENT_TEXTS, generate_text(0, 100_000)]),
        (None, "no id"),
        (4, "One"),
    ]
    actual = decode_ids(
        encode_with_offsets(table(spark, rows), model_path), model_path
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        source = (dict(rows)[row.doc_id] or "").encode()
        assert row.ids == tokenizer.encode(source.decode(), add_eos=True)
        assert row.decoded == tokenizer.decode(row.ids)
        assert (
            b"".join(source[a:b] for a, b in zip(row.begins, row.ends, strict=True))
            == source
        )


def test_invalid_token_ids_decode_to_null(spark):
    rows = [(0, None), (1, [5, None]), (2, [32_000]), (3, [-1]), (4, []), (5, [2])]
    encoded_df = table(spark, rows, "doc_id BIGINT, x ARRAY<INT>").selectExpr(
        "doc_id", "x AS ids"
    )
    actual = (
        decode_ids(encoded_df, tokenizer_file(PIECE_MODEL)).orderBy("doc_id").collect()
    )
    assert [row.decoded for row in actual] == [None, None, None, None, "", ""]


def test_empty_input_returns_no_rows(spark):
    model_path = tokenizer_file(PIECE_MODEL)
    assert (
        decode_ids(
            encode_with_offsets(table(spark, []), model_path), model_path
        ).collect()
        == []
    )
