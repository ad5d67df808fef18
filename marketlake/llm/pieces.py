"""SentencePiece encoding with byte offsets into the original text.

This module normalises text with the model's precompiled character map and records the source byte
offset of each normalised character. SentencePiece then only segments the normalised text, and each
piece is mapped back through that alignment. This allows byte-level annotations on the original
text, such as PII spans, to be projected onto tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from marketlake.llm.arrays import to_list_array, iter_chunk_slices
from marketlake.llm.character_map import CharacterMap
from marketlake.llm.corpus import Batches, map_batches, select_texts
from marketlake.shipping import ship_library

_TEXT_BATCH_BYTES = 2**19
_DECODE_BATCH_SIZE = 256
_SPACE, _SPACE_MARK = ord(" "), ord("▁")

# Protobuf field numbers in ModelProto, SentencePiece, TrainerSpec and NormalizerSpec, respectively.
_PIECE, _TRAINER, _NORMALISER = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE, _USER_DEFINED = 1, 3, 4
_SPACE_AS_SUFFIX = 24
_CHARACTER_MAP, _ADD_DUMMY_PREFIX, _REMOVE_EXTRA_SPACES = 2, 3, 4


def encode_with_offsets(
    documents: DataFrame, model_path: str | Path, add_end: bool = True
) -> DataFrame:
    """Encode each row, returning `doc_id`, SentencePiece `ids`, and `begins` and `ends` offsets.

    Offsets are byte positions in the original UTF-8 text. When one character produces several
    pieces, as in byte fallback, the last piece gets its span and the others get empty spans. The
    EOS token has an empty span at the end of the text. Null or empty text produces only the EOS
    token, and long text is never truncated. Null and duplicate document ids are preserved, other
    columns are ignored, and empty input produces no rows.
    """
    content = Path(model_path).read_bytes()
    if add_end and piece_model(content).end_id < 0:
        raise ValueError(f"{model_path} has no end id")

    def encode_batches(batches: Batches) -> Batches:
        model = piece_model(content)
        for batch in batches:
            for row_slice in iter_chunk_slices(batch["text"], _TEXT_BATCH_BYTES):
                texts = batch["text"][row_slice].cast(pa.binary()).to_pylist()
                encoded = zip(*(model.encode(text, add_end) for text in texts))
                columns = [
                    batch["doc_id"][row_slice],
                    *(to_list_array(column, np.int32) for column in encoded),
                ]
                yield pa.record_batch(columns, ["doc_id", "ids", "begins", "ends"])

    texts_df = select_texts(documents).withColumn("text", F.make_valid_utf8("text"))
    schema = "doc_id BIGINT, ids ARRAY<INT>, begins ARRAY<INT>, ends ARRAY<INT>"
    return map_batches(texts_df, encode_batches, schema)


def decode_ids(encoded_df: DataFrame, model_path: str | Path) -> DataFrame:
    """Decode each row's `ids` with SentencePiece, adding or replacing the `decoded` column.

    The result is null if `ids` is null, contains a null, or contains an out-of-vocabulary id.
    """
    content = Path(model_path).read_bytes()
    ship_library(encoded_df.sparkSession)

    @F.arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = piece_model(content)
        for batch in batches:
            for rows in batched(batch, _DECODE_BATCH_SIZE):
                yield pa.array([model.decode(row.values) for row in rows], pa.string())

    return encoded_df.withColumn("decoded", decode_batches("ids"))


class PieceModel:
    """A SentencePiece model with separate normalisation and segmentation steps."""

    def __init__(self, content: bytes):
        fields = list(parse_protobuf_fields(content))
        sections = dict(fields)
        normaliser_spec = dict(parse_protobuf_fields(sections.get(_NORMALISER, b"")))
        pieces = [
            dict(parse_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECE
        ]
        user_symbols = [
            p[_PIECE_TEXT] for p in pieces if p.get(_PIECE_TYPE) == _USER_DEFINED
        ]
        self._map = CharacterMap(normaliser_spec.get(_CHARACTER_MAP, b""), user_symbols)
        self._adds_space = normaliser_spec.get(_ADD_DUMMY_PREFIX, True)
        self._squeezes_spaces = normaliser_spec.get(_REMOVE_EXTRA_SPACES, True)
        self._space_last = dict(parse_protobuf_fields(sections[_TRAINER])).get(
            _SPACE_AS_SUFFIX, False
        )

        normaliser_spec |= {
            _CHARACTER_MAP: b"",
            _ADD_DUMMY_PREFIX: 0,
            _REMOVE_EXTRA_SPACES: 0,
        }
        segmenter_fields = [field for field in fields if field[0] in (_PIECE, _TRAINER)]
        segmenter_fields.append(
            (_NORMALISER, serialize_protobuf_fields(normaliser_spec.items()))
        )
        self._segmenter = SentencePieceProcessor(
            model_proto=serialize_protobuf_fields(segmenter_fields)
        )
        self._library = SentencePieceProcessor(model_proto=content)
        self.end_id, self._unknown_id = self._library.eos_id(), self._library.unk_id()

        piece_texts = [piece[_PIECE_TEXT].decode() for piece in pieces]
        is_byte = np.array(
            [self._library.is_byte(piece_id) for piece_id in range(len(piece_texts))]
        )
        self._characters = np.where(is_byte, 1, [len(text) for text in piece_texts])
        self._continues = is_byte & [
            "<0x80>" <= text <= "<0xBF>" for text in piece_texts
        ]

    def normalise(self, source: bytes) -> tuple[str, np.ndarray]:
        """Return the normalised text and the source byte offsets of its characters and its end."""
        text, offsets, dropped_bytes = self._map.apply(source)
        offsets = np.append(offsets, len(source))
        has_content = bool(source)
        if self._squeezes_spaces:
            had_content = bool(text.strip(" ")) or dropped_bytes < len(source)
            text, offsets = _collapse_spaces(text, offsets)
            has_content = had_content if self._space_last else bool(text)
        if not (self._adds_space and has_content):
            return text, offsets
        if self._space_last:
            return f"{text} ", np.concatenate([offsets, offsets[-1:]])
        return f" {text}", np.concatenate([[min(offsets[0], dropped_bytes)], offsets])

    def encode(
        self, source: bytes, add_end: bool
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode UTF-8 text, returning token ids and their start and end byte offsets."""
        text, offsets = self.normalise(source)
        ids = np.array(self._segmenter.encode(text), np.intp)
        char_counts = self._characters[ids]
        char_counts[:-1][self._continues[ids[1:]]] = 0
        if len(unknown_indices := np.flatnonzero(ids == self._unknown_id)):
            surface_forms = self._segmenter.encode(text, out_type=str)
            char_counts[unknown_indices] = [
                len(surface_forms[index]) for index in unknown_indices
            ]
        char_ends = char_counts.cumsum()
        columns = ids, offsets[char_ends - char_counts], offsets[char_ends]
        if add_end:
            return tuple(
                map(np.append, columns, (self.end_id, len(source), len(source)))
            )
        return columns

    def decode(self, ids: pa.Array | None) -> str | None:
        if ids is None or ids.null_count:
            return None
        ids = ids.to_numpy()
        if not len(ids):
            return ""
        all_in_vocab = 0 <= ids.min() and ids.max() < len(self._characters)
        return self._library.decode(ids.tolist()) if all_in_vocab else None


@lru_cache(maxsize=1)
def piece_model(content: bytes) -> PieceModel:
    """Load a model from its serialised bytes, caching it per process."""
    return PieceModel(content)


def _collapse_spaces(text: str, offsets: np.ndarray) -> tuple[str, np.ndarray]:
    """Trim and collapse spaces. The end offset moves to the start of any trailing spaces."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    is_space = code_points == _SPACE
    keep_indices = np.flatnonzero(~(is_space & np.append(True, is_space)[:-1]))
    non_space_indices = np.flatnonzero(
        ~np.isin(code_points[keep_indices], (_SPACE, _SPACE_MARK))
    )
    length = non_space_indices[-1] + 1 if len(non_space_indices) else 0
    collapsed_text = code_points[keep_indices[:length]].tobytes().decode("utf-32-le")
    return (
        collapsed_text,
        offsets[np.append(keep_indices, len(code_points))[: length + 1]],
    )


def parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield a protobuf message's varint and length-delimited fields, skipping fixed-width ones."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        elif wire_type == 2:
            size = read_varint()
            offset += size
            yield field_number, message[offset - size : offset]
        else:
            offset += 8 if wire_type == 1 else 4


def serialize_protobuf_fields(fields) -> bytes:
    """Serialise (field number, value) pairs, as yielded by `parse_protobuf_fields`."""

    def encode_varint(value: int) -> bytes:
        return (
            bytes([value])
            if value < 0x80
            else bytes([value & 0x7F | 0x80]) + encode_varint(value >> 7)
        )

    return b"".join(
        (
            encode_varint(8 * field_number + 2) + encode_varint(len(value)) + value
            if isinstance(value, bytes)
            else encode_varint(8 * field_number) + encode_varint(value)
        )
        for field_number, value in fields
    )
