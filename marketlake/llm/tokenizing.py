"""Tokenise texts with the `tokenizers` library, caching the token ids of each distinct word.

The library spends most of its time preprocessing words it has already seen. If a tokenizer provably
never looks across certain boundaries, the text is split there, only uncached fragments are encoded,
and the ids are reassembled. Any other tokenizer receives whole texts. In both cases the ids match
those of `encode(text, add_special_tokens=False)`.
"""

from __future__ import annotations

import json
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from marketlake.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    iter_chunk_slices,
    unpack,
)

TEXT_BYTES_AT_ONCE = 4 * 2**20
REMEMBERED_BYTES = 32 * 2**20

_MEMORY_SLOTS = 2**22
_FRAGMENTS_PER_CALL = 256

# Pipeline steps that, with these settings, give the same result on a text and on its fragments.
_LOCAL_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WIDE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)
_GAP, _SOLID, _LETTER, _STOP = 1, 2, 4, 8
_BYTE_KINDS = bytes(
    _GAP * (byte in b" \n")
    + _SOLID * (byte > 0x20 and byte not in _WIDE_SPACE_LEADS)
    + _LETTER * (chr(byte) in string.ascii_letters)
    + _STOP * (byte in b".,")
    for byte in range(256)
)


class TextEncoder:
    """A tokenizer with a bounded cache of encoded fragments.

    Attributes:
        vocabulary: The vocabulary size.
        dtype: The smallest little-endian type that fits every token id.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._splits_words = _splits_words(config)
        self._byte_kinds = _byte_kinds(config.get("added_tokens", []))
        self.vocabulary = self._tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if self.vocabulary <= 2**16 else "<u4")
        # Each fragment hashes to a slot, which holds its index in the cache, or 0 if empty.
        self._slots = np.zeros(_MEMORY_SLOTS, np.int32)
        self._known = self._known_ids = pa.array([b""])

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Encode `texts` in chunks, yielding each chunk's row slice, token ids and offsets."""
        for row_slice in iter_chunk_slices(texts, TEXT_BYTES_AT_ONCE):
            ids, offsets = self._encode_portion(texts[row_slice])
            if end_id is not None:
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
            yield row_slice, ids, offsets

    def _encode_portion(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = unpack(texts)
        if self._splits_words:
            is_split_point = _find_safe_split_points(data, self._byte_kinds)
        else:
            is_split_point = np.zeros(len(data) + 1, bool)
        # Don't split at a text's last byte: what follows is the next text, not a word of this one.
        is_split_point[text_offsets - 1] = False
        is_split_point[text_offsets] = True
        split_points = np.flatnonzero(is_split_point)
        fragments = to_binary_array(data, split_points).dictionary_encode()
        ids, offsets = unpack(
            self._ids_of(fragments.dictionary).take(fragments.indices), self.dtype
        )
        return ids, offsets[np.searchsorted(split_points, text_offsets)]

    def _ids_of(self, unique_fragments: pa.BinaryArray) -> pa.BinaryArray:
        hashes = np.fromiter(
            map(hash, unique_fragments.to_numpy(False)), np.int64, len(unique_fragments)
        )
        slots = hashes % _MEMORY_SLOTS
        cache_indices = self._slots[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._known.take(cache_indices), unique_fragments)
        )
        cached_ids = self._known_ids.take(cache_indices)
        uncached_fragments = unique_fragments.take(misses)
        ids = pa.concat_arrays([cached_ids, *self._from_library(uncached_fragments)])
        order = np.arange(len(unique_fragments))
        order[misses] = len(unique_fragments) + np.arange(len(misses))

        cacheable = misses[cache_indices[misses] == 0]
        if (
            len(cacheable)
            and self._known.nbytes + self._known_ids.nbytes < REMEMBERED_BYTES
        ):
            self._slots[slots[cacheable]] = len(self._known) + np.arange(len(cacheable))
            self._known = pa.concat_arrays(
                [self._known, unique_fragments.take(cacheable)]
            )
            self._known_ids = pa.concat_arrays(
                [self._known_ids, ids.take(order[cacheable])]
            )
        return ids.take(order)

    def _from_library(self, fragments: pa.BinaryArray) -> Iterator[pa.BinaryArray]:
        fragments = fragments.cast(pa.string())
        for start in range(0, len(fragments), _FRAGMENTS_PER_CALL):
            batch = (
                fragments[start : start + _FRAGMENTS_PER_CALL].to_numpy(False).tolist()
            )
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoding.word_ids, np.intp), minlength=len(batch)
            )
            yield to_binary_array(
                np.array(encoding.ids, self.dtype), lengths_to_offsets(lengths)
            )


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """Return the encoder for a tokenizer's JSON definition, cached per process."""
    return TextEncoder(definition)


def _byte_kinds(added_tokens: list[dict]) -> bytes:
    """Build a byte class table in which the first byte of an added token never starts a word.

    This keeps the whitespace before an added token from being split.
    """
    lead_bytes = b"".join(token["content"].encode()[:1] for token in added_tokens)
    return bytes(
        flags & ~(_SOLID * (byte in lead_bytes))
        for byte, flags in enumerate(_BYTE_KINDS)
    )


def _find_safe_split_points(data: np.ndarray, byte_kinds: bytes) -> np.ndarray:
    """Flag the last space or newline before a word, and any full stop or comma after a letter."""
    flags = np.frombuffer(data.tobytes().translate(byte_kinds), np.uint8)
    transitions = (flags[:-1] * 2) & flags[1:]
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[: len(transitions)] = (transitions & _SOLID) != 0
    is_split_point[1 : len(transitions) + 1] |= (transitions & _STOP) != 0
    return is_split_point


def _splits_words(definition: dict) -> bool:
    """Check that the tokenizer is known to split at every point `_find_safe_split_points` flags."""

    def get_steps(stage: str, sequence_key: str) -> list[dict]:
        step = definition.get(stage)
        return step.get(sequence_key, [step]) if step else []

    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(spec.items() <= step.items() for spec in specs)

    normalizers = get_steps("normalizer", "normalizers")
    splitter, *remaining_steps = get_steps("pre_tokenizer", "pretokenizers") or [{}]
    keeps_spaces = splitter.get("type") == "ByteLevel"
    return (
        matches_any(splitter, _WORD_SPLITTERS)
        and all(
            matches_any(step, _LOCAL_STEPS) for step in normalizers + remaining_steps
        )
        and not (keeps_spaces and normalizers)
        and not any(
            set(token["content"]) & set(" \n.,")
            or any(token[option] for option in ("lstrip", "rstrip", "single_word"))
            for token in definition["added_tokens"]
        )
    )
