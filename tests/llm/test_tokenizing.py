"""Tests that fragment-based encoding matches the reference tokenizer's IDs for the full text."""

import json
from functools import cache
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketlake.llm import tokenizing
from marketlake.llm.corpus import tokenizer_file
from marketlake.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from marketlake.llm.tokenizing import TextEncoder
from tests.llm.samples import EDGE_CASE_DOCUMENT_TEXTS, generate_text

EDGE_CASE_CHARACTERS = [*"ab sSt1.,'!é \n\n\t\r\x0b\x1c\x85   　́Σ日"]
EDGE_CASE_CHARACTERS += "<|endoftext|>", "'ll"
EDGE_CASE_TEXT = st.lists(st.sampled_from(EDGE_CASE_CHARACTERS), max_size=25).map(
    "".join
)
TEXTS = st.lists(EDGE_CASE_TEXT | st.text(), max_size=8)


@cache
def encoders(name):
    definition = tokenizer_file(name).read_text("utf-8")
    return TextEncoder(definition), Tokenizer.from_str(definition)


def assert_same_ids(encoder, tokenizer, texts):
    batches = encoder.encode(pa.array(texts, pa.string()), end_id=7)
    actual = [
        ids[a:b].tolist() for _, ids, offsets in batches for a, b in pairwise(offsets)
    ]
    assert actual == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(deadline=None, max_examples=400)
@given(TEXTS)
def test_token_ids_match_reference_for_arbitrary_text(name, texts):
    assert_same_ids(*encoders(name), texts)


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_whitespace_before_special_token_is_not_split(name):
    texts = [
        "\n\n<|endoftext|>",
        "one.\n\n<|endoftext|>\n\ntwo",
        "a  <|endoftext|>",
        "a\n\n<b>",
    ]
    assert_same_ids(*encoders(name), texts)


def test_token_ids_match_reference_with_small_batches_and_full_cache(monkeypatch):
    monkeypatch.setattr(tokenizing, "TEXT_BYTES_AT_ONCE", 500)
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 1_000)
    monkeypatch.setattr(tokenizing, "_MEMORY_SLOTS", 128)
    texts = [
        *EDGE_CASE_DOCUMENT_TEXTS[1:],
        *(generate_text(seed, 60, 300) for seed in range(20)),
        "",
    ]
    definition = tokenizer_file(WORD_TOKENIZER).read_text("utf-8")
    assert_same_ids(TextEncoder(definition), Tokenizer.from_str(definition), texts)


@pytest.mark.parametrize("change", [{"add_prefix_space": True}, {"use_regex": False}])
def test_falls_back_to_full_text_when_tokenizer_needs_cross_word_context(change):
    definition = json.loads(tokenizer_file(BYTE_TOKENIZER).read_text("utf-8"))
    definition["pre_tokenizer"] |= change
    definition = json.dumps(definition)
    assert_same_ids(
        TextEncoder(definition),
        Tokenizer.from_str(definition),
        EDGE_CASE_DOCUMENT_TEXTS[1:],
    )
