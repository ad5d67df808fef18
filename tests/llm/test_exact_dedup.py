"""Tests for exact deduplication against a Python reference that groups by normalised text."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from marketlake.llm.exact_dedup import (
    drop_exact_duplicates,
    find_heavy_hitter_candidates,
    label_exact_duplicates,
)
from marketlake.session import settings
from tests.llm.samples import EDGE_CASE_DOCUMENT_TEXTS, generate_text, table

TEXTS = [
    *EDGE_CASE_DOCUMENT_TEXTS,
    *["a b", "a  b", "a\t\r\nb", "a \x0b\x0cb", " a b", "a b ", "A b", "a\u00a0b"],
    *[generate_text(0, 200_000)] * 2,
    *["the hot text"] * 60,
    *(generate_text(i % 70, 5) for i in range(100)),
]


def expected_labels(rows):
    doc_ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        doc_ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return sorted(
        (
            doc_id,
            min(ids),
            len(ids),
            doc_id == min(ids),
            hashlib.sha256(text.encode()).digest(),
        )
        for text, ids in doc_ids_by_text.items()
        for doc_id in ids
    )


@pytest.mark.parametrize("counters", [1, 4, 1_000])
def test_deduplication_is_independent_of_heavy_hitter_capacity(spark, counters):
    rows = [(1_000 - i, text) for i, text in enumerate(TEXTS)]
    documents_df = table(spark, rows)
    expected = expected_labels(rows)
    assert sorted(label_exact_duplicates(documents_df, counters).collect()) == expected

    deduplicated_df = drop_exact_duplicates(documents_df, counters)
    assert deduplicated_df.columns == documents_df.columns
    assert sorted(row[:2] for row in deduplicated_df.collect()) == [
        (doc_id, dict(rows)[doc_id]) for doc_id, _, _, is_kept, _ in expected if is_kept
    ]


def test_heavy_hitter_candidates_include_all_frequent_digests(spark):
    values = [b"a"] * 300 + [b"b"] * 170 + [b"%d" % (i % 260) for i in range(530)]
    digests_df = table(spark, [(value,) for value in values], "value BINARY", 5)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        candidates = find_heavy_hitter_candidates(
            digests_df.selectExpr("value AS digest"), 5
        ).collect()
    assert len(candidates) <= 5 and {b"a", b"b"} <= {row.digest for row in candidates}


@pytest.mark.parametrize("counters", [1, 100])
def test_prefers_non_null_ids_and_deduplicates_identical_rows(spark, counters):
    rows = [(None, "a"), (2, "a"), (2, "a"), (3, "a"), (None, "b"), (None, "b")]
    labels = (
        label_exact_duplicates(table(spark, rows), counters).drop("digest").collect()
    )
    assert Counter(map(tuple, labels)) == {
        (None, 2, 4, False): 1,
        (2, 2, 4, True): 2,
        (3, 2, 4, False): 1,
        (None, None, 2, True): 2,
    }
    deduplicated_rows = drop_exact_duplicates(table(spark, rows), counters).collect()
    assert Counter(row[:2] for row in deduplicated_rows) == {
        (2, "a"): 1,
        (None, "b"): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert label_exact_duplicates(table(spark, [])).collect() == []
    assert drop_exact_duplicates(table(spark, [])).collect() == []
