"""Round-trip tests for chat formatting. All turns and attachments are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketlake.llm.chat import format_conversations
from marketlake.llm.chat_template import Template, TokenCosts, Transcript, parse_parts
from marketlake.llm.corpus import tokenizer_file
from marketlake.llm.jobs import BYTE_TOKENIZER
from tests.llm.samples import generate_text, table

TEMPLATE = Template()
TURN_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
MULTIPART_TURN_SCHEMA = (
    "conv_id BIGINT, turn INT, role STRING, parts ARRAY<STRUCT<type: STRING, text: STRING,"
    " uri: STRING, width: INT, height: INT, seconds: DOUBLE, pages: INT>>"
)
ADVERSARIAL_FRAGMENTS = st.lists(
    st.sampled_from([*sorted(TEMPLATE.controls), *"\\[<]\né😀", "INST]", "/s>"])
)


def formatted(spark, rows, schema=TURN_SCHEMA, **options):
    turns_df = table(spark, rows, schema)
    result_df = format_conversations(
        turns_df, tokenizer_file(BYTE_TOKENIZER), **options
    )
    return result_df.orderBy("conv_id", "section", "segment").collect()


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | ADVERSARIAL_FRAGMENTS.map("".join),
            ADVERSARIAL_FRAGMENTS,
        )
    )
)
def test_text_and_roles_cannot_inject_control_tokens(turns):
    transcript = Transcript(TEMPLATE, TokenCosts())
    for role, texts in turns:
        transcript.add_turn(
            role, parse_parts([{"type": "text", "text": text} for text in texts])
        )
    rendered = str(transcript)
    expected_turns = [(role, "".join(texts)) for role, texts in turns]
    assert list(TEMPLATE.read_turns(rendered)) == expected_turns
    assert [
        TEMPLATE.unescape(rendered[start:end]) for start, end in transcript.loss_spans
    ] == [
        content for role, content in expected_turns if role == "assistant" and content
    ]


def test_attachments_render_as_ordered_placeholders_with_token_counts(spark):
    user_parts = [
        {"type": "text", "text": "Compare [IMG] "},
        {"type": "image", "uri": "a.png", "width": 1_024, "height": 513},
        {"type": "audio", "uri": "b.wav", "seconds": 2.5},
        None,
        {"type": "document", "uri": "c.pdf", "pages": 3},
        {"type": "video", "uri": "d.mp4"},
    ]
    assistant_parts = [
        {"text": "See"},
        {"type": "image", "width": -5},
        {"type": "text", "text": "😀"},
    ]
    rows = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, "user", None),
    ]
    (row,) = formatted(spark, rows, MULTIPART_TURN_SCHEMA, content="parts")

    assert row.text == (
        "<s>[INST]Compare [\\IMG] [IMG][AUDIO][DOC][DOC][/INST][REPLY]See[IMG]😀</s>[INST][/INST]"
    )
    assert [(a.kind, a.uri, a.turn_index, a.n_tokens) for a in row.attachments] == [
        ("image", "a.png", 0, 4 * 256),
        ("audio", "b.wav", 0, 3 * 25),
        ("document", "c.pdf", 0, 3 * 512),
        ("document", "d.mp4", 0, 512),
        ("image", None, 1, 256),
    ]
    assert all(
        row.text.startswith(TEMPLATE.placeholders[a.kind], a.start)
        for a in row.attachments
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["See", "😀"]
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_file(BYTE_TOKENIZER)))
    num_text_tokens = sum(
        len(reference_tokenizer.encode(text))
        for text in ("Compare [\\IMG] ", "See", "😀")
    )
    assert row.n_tokens == 7 + num_text_tokens + sum(
        attachment.n_tokens for attachment in row.attachments
    )


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    long_text = generate_text(0, 100_000)
    turns = [
        (-1, "tool", long_text),
        (0, None, None),
        *[(0, "user", "a")] * 2,
        (None, "a", ""),
    ]
    row_without_id, row_with_id = formatted(
        spark, [(None, 0, "user", "b"), *((3, *turn) for turn in turns[::-1])]
    )
    assert (row_without_id.conv_id, row_without_id.text) == (None, "<s>[INST]b[/INST]")
    assert list(TEMPLATE.read_turns(row_with_id.text)) == [
        (role or "", text or "") for _, role, text in turns
    ]


def test_splits_large_conversation_without_dropping_turns(spark):
    rows = [(1, min(index, 150), "assistant", f"{index:03}") for index in range(300)]
    segments = formatted(spark, rows, section_turns=50, segment_chars=1_000)
    assert max(row.n_turns for row in segments) < 75
    turn_texts = [text for row in segments for _, text in TEMPLATE.read_turns(row.text)]
    assert turn_texts == [row[3] for row in rows]


def test_empty_input_returns_no_rows(spark):
    assert formatted(spark, []) == []


@pytest.mark.parametrize("begin", ["#", "[INST]x", "<<s>>", "<\\s>"])
def test_rejects_template_with_unescapable_control_tokens(begin):
    with pytest.raises(ValueError, match="told apart"):
        Template(begin=begin)
