"""Format conversations for training, with loss masks, attachments and token counts."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from marketlake.llm.arrays import lengths_to_offsets
from marketlake.llm.chat_template import Template, TokenCosts, Transcript, parse_parts
from marketlake.llm.corpus import Batches, map_batches, empty_if_null
from marketlake.llm.tokenizing import TextEncoder, text_encoder

SECTION_TURNS = 4096
SEGMENT_CHARS = 2**22

_SEGMENT_SCHEMA = (
    "conv_id BIGINT, section BIGINT, segment BIGINT, n_turns BIGINT, n_tokens BIGINT, text STRING,"
    " loss_spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>,"
    " attachments ARRAY<STRUCT<"
    "kind: STRING, uri: STRING, turn_index: BIGINT, start: BIGINT, n_tokens: BIGINT>>"
)


def format_conversations(
    turns_df: DataFrame,
    tokenizer_path: str | Path,
    content: str = "text",
    template: Template = Template(),
    costs: TokenCosts = TokenCosts(),
    section_turns: int = SECTION_TURNS,
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Render each conversation as one `text` row, or as several rows if it is very long.

    `turns_df` has `conv_id`, `turn`, `role` and the column named by `content`. That column is a
    string or an array of parts, each with a `type` and whichever of `text`, `uri`, `width`,
    `height`, `seconds` and `pages` the type requires. In the output, `loss_spans` holds the code
    point ranges to train on, `attachments` describes the placeholders in order, and `n_tokens`
    counts the text tokens, one token per marker, and the expanded attachment tokens.

    Long conversations are split to limit task memory. Every `section_turns` turn numbers form a
    `section`, within which a new `segment` starts once the current one reaches `segment_chars`.
    Turns are never split, regardless of length. Sort by `section` and `segment` to restore order.

    Null roles and texts are treated as empty. Rows with a null `turn` sort last in the first
    section, and ties are broken by role and content; duplicate rows are preserved. Rows with a null
    `conv_id` form one conversation. Other columns are ignored, and empty input returns no rows.
    """
    tokenizer_definition = Path(tokenizer_path).read_text("utf-8")
    schema = to_arrow_schema(StructType.fromDDL(_SEGMENT_SCHEMA))

    def iter_transcripts(batches: Batches) -> Iterator[tuple[tuple, Transcript]]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for section_key, section_rows in groupby(rows, itemgetter(0, 1)):
            segment = 0
            transcript = Transcript(template, costs)
            for *_, role, parts in section_rows:
                if transcript.n_turns and transcript.length >= segment_chars:
                    yield (*section_key, segment), transcript
                    segment = segment + 1
                    transcript = Transcript(template, costs)
                transcript.add_turn(role, parse_parts(parts))
            yield (*section_key, segment), transcript

    def format_partition(batches: Batches) -> Batches:
        buffer, buffered_chars = [], 0
        for segment_key, transcript in iter_transcripts(batches):
            buffer.append((segment_key, transcript))
            buffered_chars += transcript.length
            if buffered_chars >= SEGMENT_CHARS:
                yield _build_segment_batch(
                    buffer, text_encoder(tokenizer_definition), schema
                )
                buffer, buffered_chars = [], 0
        if buffer:
            yield _build_segment_batch(
                buffer, text_encoder(tokenizer_definition), schema
            )

    if isinstance(turns_df.schema[content].dataType, ArrayType):
        parts = F.col(content)
    else:
        parts = F.array(
            F.struct(F.lit("text").alias("type"), empty_if_null(content).alias("text"))
        )
    section = F.expr(f"coalesce(bigint(turn), 0) DIV {section_turns:d}")
    sorted_df = (
        turns_df.select(
            F.col("conv_id").cast("bigint"),
            section.alias("section"),
            "turn",
            empty_if_null("role").alias("role"),
            parts.alias("parts"),
        )
        .repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id", "section", F.asc_nulls_last("turn"), "role", "parts"
        )
    )
    return map_batches(sorted_df, format_partition, _SEGMENT_SCHEMA)


def _build_segment_batch(
    segments: list[tuple[tuple, Transcript]], encoder: TextEncoder, schema: pa.Schema
) -> pa.RecordBatch:
    texts = pa.array(
        [text for _, segment in segments for text in segment.texts], pa.string()
    )
    lengths = [
        length for *_, offsets in encoder.encode(texts) for length in np.diff(offsets)
    ]
    token_counts = np.diff(
        lengths_to_offsets(lengths)[
            lengths_to_offsets([len(segment.texts) for _, segment in segments])
        ]
    )
    rows = [
        (
            *key,
            segment.n_turns,
            segment.reserved_tokens + n_tokens,
            str(segment),
            segment.loss_spans,
            segment.attachments,
        )
        for (key, segment), n_tokens in zip(segments, token_counts.tolist())
    ]
    columns = [
        pa.array(values, data_type)
        for values, data_type in zip(zip(*rows), schema.types)
    ]
    return pa.record_batch(columns, schema=schema)
