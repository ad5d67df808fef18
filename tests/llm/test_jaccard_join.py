"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from marketlake.llm import jaccard_join
from marketlake.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_links,
)
from marketlake.llm.parity_sketch import Similarity, fold, hamming_distances
from tests.llm.samples import (
    EDGE_CASE_DOCUMENT_TEXTS,
    apply_random_edits,
    generate_text,
    table,
)

WORD_SETS = st.sets(st.integers(0, 400), min_size=1, max_size=120)


def build_shingle_sets(rows, width):
    shingle_sets = {}
    for doc_id, text in rows:
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
        starts = range(max(1, len(words) - width + 1)) if words else ()
        shingle_sets[doc_id] = {
            " ".join(words[start : start + width]) for start in starts
        }
    return shingle_sets


def find_similar_pairs(shingle_sets, threshold_percent):
    for left_id, right_id in combinations(sorted(shingle_sets), 2):
        intersection_size = len(shingle_sets[left_id] & shingle_sets[right_id])
        union_size = (
            len(shingle_sets[left_id]) + len(shingle_sets[right_id]) - intersection_size
        )
        if (
            intersection_size
            and 100 * intersection_size >= threshold_percent * union_size
        ):
            yield left_id, right_id, intersection_size / union_size


def brute_force_clusters(rows, width=5, threshold_percent=75):
    shingle_sets = build_shingle_sets(rows, width)
    labels = {doc_id: doc_id for doc_id in shingle_sets}
    for left_id, right_id, _ in find_similar_pairs(shingle_sets, threshold_percent):
        min_label, max_label = sorted((labels[left_id], labels[right_id]))
        labels = {
            key: min_label if label == max_label else label
            for key, label in labels.items()
        }
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id]) for doc_id in shingle_sets
    )


def build_edge_case_corpus():
    base = generate_text(1, 150)
    passage = generate_text(2, 80)
    chain = generate_text(3, 700).split()
    texts = [
        *EDGE_CASE_DOCUMENT_TEXTS,
        *EDGE_CASE_DOCUMENT_TEXTS,
        "one",
        "É a",
        "é a",
        "a b c d",
        "A  B\nC D",
        "a b c d e",
    ]
    # A large group of variants (data skew) with similarities above and below the threshold.
    texts += [apply_random_edits(base, seed, 1 + seed % 7) for seed in range(90)]
    # A shared prefix followed by unique suffixes of increasing length.
    texts += [f"{passage} {generate_text(100 + seed, 6 + seed)}" for seed in range(50)]
    # A chain of sliding windows in which only adjacent documents are similar.
    texts += [" ".join(chain[start : start + 104]) for start in range(0, 560, 14)]
    # Pairs exactly at the threshold and just below it, near the size band boundaries.
    for size in (4, 16, 20, 64, 68, 84, 256, 260, 340, 1_028):
        for overlap in (size * 3 // 4, size * 3 // 4 - 1):
            words = generate_text(size + overlap, size + 4, 10**6).split()
            texts += " ".join(words), " ".join(words[: overlap + 4])
    long_text = generate_text(4, 60_000)
    texts += long_text, apply_random_edits(long_text, 0, 500), "ha " * 500, "ha " * 5
    return [(i * 7_919 % 1_009, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize(
    "sizes", [{}, {"batch_bytes": 100_000, "block_shingles": 8_000}]
)
def test_components_match_brute_force(spark, sizes):
    rows = build_edge_case_corpus()
    assert sorted(
        jaccard_components(table(spark, rows), **sizes).collect()
    ) == brute_force_clusters(rows)


def test_links_all_similar_distinct_texts_and_each_exact_duplicate_once(spark):
    rows = build_edge_case_corpus()
    texts = dict(rows)
    min_ids = {text: doc_id for doc_id, text in sorted(rows, reverse=True)}
    links = jaccard_links(table(spark, rows), block_shingles=30_000).collect()
    assert sorted(links) == [
        (left_id, right_id, jaccard, texts[left_id] == texts[right_id])
        for left_id, right_id, jaccard in find_similar_pairs(
            build_shingle_sets(rows, 5), 75
        )
        if left_id == min_ids[texts[left_id]]
        and min_ids[texts[right_id]] in (left_id, right_id)
    ]


def test_supports_custom_width_and_threshold_and_rejects_low_threshold(spark):
    rows = build_edge_case_corpus()[:150]
    actual = jaccard_components(table(spark, rows), width=2, threshold=0.9).collect()
    assert sorted(actual) == brute_force_clusters(rows, 2, 90)
    with pytest.raises(ValueError, match="threshold"):
        jaccard_components(table(spark, rows), threshold=0.3)


@pytest.mark.parametrize(
    "edits", [(0, 1, 2), (5,)], ids=["all alike", "like the original only"]
)
def test_large_cluster_is_joined_in_small_tiles_with_linear_cost(
    spark, monkeypatch, edits
):
    tile_sizes = []
    original_merge = jaccard_join._merge_in_tiles

    def merge_spy(visits_df, similarity):
        tile_sizes.extend(
            row["count"] for row in visits_df.groupBy("tile").count().collect()
        )
        return original_merge(visits_df, similarity)

    monkeypatch.setattr(jaccard_join, "_merge_in_tiles", merge_spy)
    base_text = generate_text(5, 200)
    rows = [(0, base_text)]
    rows += [
        (n, apply_random_edits(base_text, n, edits[n % len(edits)]))
        for n in range(1, 1_200)
    ]
    components_df = jaccard_components(table(spark, rows), block_shingles=20_480)
    assert {row.component_id for row in components_df.collect()} == {0}
    assert max(tile_sizes) < 100 and sum(tile_sizes) < 4 * len(rows)


def test_deduplication_preserves_columns_and_handles_null_and_duplicate_ids(spark):
    text = generate_text(6, 50)
    rows = [
        (None, text),
        (4, text),
        (4, text),
        (2, apply_random_edits(text, 0, 1)),
        (2, "a"),
        (7, None),
    ]
    documents_df = table(spark, rows)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert sorted(str(row.doc_id) for row in deduplicated_df.collect()) == [
        "2",
        "2",
        "7",
        "None",
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_empty_input_and_blank_documents(spark, rows):
    assert sorted(
        jaccard_components(table(spark, rows)).collect()
    ) == brute_force_clusters(rows)


def build_sketch(words):
    similarity = Similarity.of(1, 0.75)
    return similarity, *similarity.sketch_and_size(" ".join(map(str, words)).encode())


@given(WORD_SETS, WORD_SETS, st.sampled_from([64, 192, 4_096]))
def test_hamming_distance_never_exceeds_symmetric_difference(left, right, num_bits):
    folded = fold([build_sketch(left)[1], build_sketch(right)[1]], num_bits)
    assert hamming_distances(folded[0], folded[1:])[0] <= len(left ^ right)


def test_small_disjoint_sets_have_no_signature_collisions():
    sketches = [build_sketch(range(3 * i, 3 * i + 3)) for i in range(2_000)]
    signatures = np.concatenate(
        [band for s, *args in sketches for band in s.signatures(*args)]
    )
    assert len(np.unique(signatures)) == len(signatures)


@given(WORD_SETS, st.data())
def test_similar_sets_share_a_prefix_signature(shared, data):
    extra = range(1_000, 1_000 + len(shared) // 3)
    split = data.draw(st.integers(0, len(extra)))

    def get_prefix_signatures(words):
        similarity, sketch, size = build_sketch(words)
        bands = similarity.signatures(sketch, size)
        prefix_length = similarity.allowance(size) + 1
        return {
            signature for band in bands for signature in np.sort(band)[:prefix_length]
        }

    assert get_prefix_signatures({*shared, *extra[:split]}) & get_prefix_signatures(
        {*shared, *extra[split:]}
    )
