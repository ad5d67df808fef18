"""Tests that sequence packing preserves all tokens, limits padding and groups related documents."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketlake.llm import retrieval
from marketlake.llm.arrays import lengths_to_offsets
from marketlake.llm.bm25 import InvertedIndex, Queries, CorpusStatistics, TermCounts
from marketlake.llm.corpus import tokenizer_file
from marketlake.llm.jobs import WORD_TOKENIZER
from marketlake.llm.packing import pack_by_retrieval, build_padded_sequences
from marketlake.sources.summaries import create_summary_df
from marketlake.workspace import Snapshot
from tests.llm.samples import EDGE_CASE_DOCUMENT_TEXTS, generate_text, table

TOPIC_VOCABULARIES = [
    "ship sail harbor anchor wave captain deck storm",
    "bread flour oven butter dough sugar bake salt",
    "guitar piano drum chord melody song band stage",
    "planet orbit star comet moon rocket galaxy light",
]


def pack(spark, rows, **options):
    return pack_by_retrieval(
        table(spark, rows), tokenizer_file(WORD_TOKENIZER), 1, **options
    )


def group_pieces(pieces, group_col, offset_col):
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        groups[piece[group_col]].append(piece)
    for group in groups.values():
        assert [p[offset_col] for p in group] == lengths_to_offsets(
            [p.length for p in group]
        )[:-1].tolist()
    return groups


def test_packs_each_token_once_and_fills_all_but_last_window_per_shard(spark):
    texts = [
        *EDGE_CASE_DOCUMENT_TEXTS,
        generate_text(0, 20_000),
        *["the same text"] * 60,
    ]
    rows = list(
        enumerate([*texts, *(generate_text(seed, seed) for seed in range(100))])
    )
    pieces = pack(spark, rows, window=128, shard_tokens=8_000).collect()

    tokenizer = Tokenizer.from_file(str(tokenizer_file(WORD_TOKENIZER)))
    documents = group_pieces(pieces, "doc_id", "start")
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        assert b"".join(piece.ids for piece in documents[doc_id]) == ids.tobytes()
        assert {(p.doc_tokens, len(p.ids) / p.length) for p in documents[doc_id]} == {
            (len(ids), 4)
        }

    sequences = group_pieces(pieces, "sequence_id", "offset")
    lengths = {
        seq_id: sum(piece.length for piece in seq) for seq_id, seq in sequences.items()
    }
    assert max(lengths.values()) == 128
    assert all(
        length == 128 or seq_id + 1 not in lengths for seq_id, length in lengths.items()
    )
    duplicates_per_shard = Counter(
        p.sequence_id >> 32 for p in pieces if rows[p.doc_id][1] == "the same text"
    )
    assert len(duplicates_per_shard) > 1


def test_each_window_has_one_topic_regardless_of_input_order(spark):
    rng = random.Random(0)
    rows = [
        (n, " ".join(rng.choices(TOPIC_VOCABULARIES[n % 4].split(), k=15)))
        for n in range(160)
    ]
    pieces = pack(spark, rows, window=64).collect()
    sequences = group_pieces(pieces, "sequence_id", "offset").values()
    assert all(len({piece.doc_id % 4 for piece in seq}) == 1 for seq in sequences)
    for seed, *neighbours in sequences:
        scores = [piece.seed_score for piece in neighbours]
        assert seed.seed_score is None and scores == sorted(scores, reverse=True)
    assert sorted(pack(spark, rows[::-1], window=64).collect()) == sorted(pieces)


def compute_reference_scores(texts):
    """Return pairwise BM25 scores, with one row per query text and one column per document."""
    tokenizer = Tokenizer.from_file(str(tokenizer_file(WORD_TOKENIZER)))
    counts = [
        Counter([*tokenizer.encode(text, add_special_tokens=False).ids, 1])
        for text in texts
    ]
    terms = sorted(set().union(*counts))
    tf = np.array([[doc_counts[term] for term in terms] for doc_counts in counts])
    doc_freqs = (tf > 0).sum(axis=0)
    lengths = tf.sum(axis=1, keepdims=True)
    idf = np.log1p((len(texts) - doc_freqs + 0.5) / (doc_freqs + 0.5))
    return (tf > 0) @ (idf * tf * 2.2 / (tf + 0.3 + 0.9 * lengths / lengths.mean())).T


def test_each_neighbour_is_top_scoring_unused_document_across_shards(spark):
    texts = [
        generate_text(seed % 14, 6 + seed % 7, vocabulary=40) for seed in range(18)
    ]
    options = {"window": 96, "shard_tokens": 1_024, "lanes": 1, "list_length": 3}
    pieces = pack(spark, list(enumerate(texts)), **options).collect()
    scores = compute_reference_scores(texts)
    unused_ids = set(range(len(texts)))
    sequences = group_pieces(pieces, "sequence_id", "offset")
    assert max(map(len, sequences.values())) > 1 + options["list_length"]
    for _, (seed, *neighbours) in sorted(sequences.items()):
        unused_ids.discard(seed.doc_id)
        for piece in neighbours:
            best_id = max(
                sorted(unused_ids), key=lambda i: round(scores[seed.doc_id, i], 9)
            )
            assert piece.doc_id == best_id
            assert piece.seed_score == pytest.approx(
                scores[seed.doc_id, best_id], rel=1e-5
            )
            unused_ids.remove(best_id)
    assert not unused_ids


def test_packing_is_independent_of_shard_size_and_minimises_window_count(spark):
    rows = [
        (seed, generate_text(seed % 50, 5 + seed % 25, vocabulary=200))
        for seed in range(70)
    ]
    sharded_pieces = pack(spark, rows, window=96, shard_tokens=2_048).collect()
    assert sorted(sharded_pieces) == sorted(pack(spark, rows, window=96).collect())
    sequence_ids = {piece.sequence_id for piece in sharded_pieces}
    assert len(sequence_ids) == math.ceil(
        sum(piece.length for piece in sharded_pieces) / 96
    )


def test_driver_collects_only_neighbours_that_are_packed(spark, monkeypatch):
    dataframe_cls = type(spark.range(0))
    collected = []
    original_to_arrow = dataframe_cls.toArrow

    def to_arrow_spy(rows):
        collected.append(original_to_arrow(rows))
        return collected[-1]

    monkeypatch.setattr(dataframe_cls, "toArrow", to_arrow_spy)
    rows = [
        (seed, generate_text(seed, 5 + seed % 25, vocabulary=200)) for seed in range(70)
    ]
    pieces = pack(spark, rows, window=256).collect()
    hit_lists = [
        hits
        for tbl in collected
        if "hits" in tbl.column_names
        for hits in retrieval._hits(tbl)
    ]
    packed_scores = [
        piece.seed_score for piece in pieces if piece.seed_score is not None
    ]
    assert packed_scores and sorted(np.concatenate(hit_lists)[:, 0]) == sorted(
        packed_scores
    )


def test_later_searches_skip_packed_documents_without_changing_results(
    spark, monkeypatch
):
    original_search = retrieval.CorpusIndex.search
    index_row_counts = []

    def search_spy(index, *args):
        index_row_counts.append(index._stored.rows.count())
        return original_search(index, *args)

    rows = [
        (seed, generate_text(seed, 5 + seed % 25, vocabulary=200)) for seed in range(70)
    ]
    expected = pack(spark, rows, window=96, lanes=8).collect()
    monkeypatch.setattr(retrieval.CorpusIndex, "search", search_spy)
    assert sorted(
        pack(spark, rows, window=96, lanes=8, shard_tokens=2).collect()
    ) == sorted(expected)
    assert index_row_counts[0] == len(rows) and index_row_counts[-1] < len(rows) / 2


def test_index_scores_match_bm25_formula():
    rng = np.random.default_rng(0)
    docs = [
        (rng.zipf(1.2, n) % 200).astype(np.uint16) for n in rng.integers(9, 60, 300)
    ]
    doc_freqs = np.bincount(np.concatenate([np.unique(doc) for doc in docs]))
    offsets = lengths_to_offsets([len(doc) for doc in docs])
    index = InvertedIndex(
        TermCounts.of(np.concatenate(docs), offsets),
        CorpusStatistics.of(doc_freqs, 300, int(offsets[-1])),
    )

    def score_term(term, doc):
        tf = (doc == term).sum()
        idf_ratio = (300 - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
        length_norm = 1.2 * (0.25 + 0.75 * len(doc) / (offsets[-1] / 300))
        return math.log(1 + idf_ratio) * tf * 2.2 / (tf + length_norm)

    expected = [sum(score_term(term, doc) for term in set(docs[3])) for doc in docs]
    assert index.scores(3) == pytest.approx(expected, rel=1e-5)


def test_search_prunes_short_documents_and_keeps_scores_meeting_threshold():
    rng = np.random.default_rng(0)
    docs = [rng.integers(0, 200, n, np.uint16) for n in [150] * 512 + [4] * 512]
    counts = TermCounts.of(
        np.concatenate(docs), lengths_to_offsets([len(doc) for doc in docs])
    )
    index = InvertedIndex(
        counts, CorpusStatistics.of(np.bincount(counts.terms), 1_024, 154 * 512)
    )
    queries = [np.unique(docs[0]), np.unique(docs[-1]), np.arange(200)]
    terms = np.concatenate(queries)
    offsets = lengths_to_offsets([len(query) for query in queries])
    exact = index.search(terms, offsets)
    thresholds = np.array(
        [np.sort(exact[0])[-10], np.sort(exact[1])[-10], exact[2, 512:].max()]
    )

    scores = index.search(terms, offsets, thresholds)
    meets_threshold = exact >= thresholds[:, None]
    assert (scores[meets_threshold] == exact[meets_threshold]).all() and (
        scores <= exact
    ).all()
    assert exact[0, 512:].any() and not scores[0, 512:].any()


def build_term_counts(docs):
    return TermCounts.of(
        np.concatenate(docs), lengths_to_offsets([len(doc) for doc in docs])
    )


def test_search_prunes_documents_with_low_vocabulary_overlap_regardless_of_length():
    rng = np.random.default_rng(0)
    docs = [rng.integers(0, 200, 150, np.uint16) + n % 2 * 180 for n in range(1_024)]
    counts = build_term_counts(docs)
    queries = build_term_counts(docs[:80:2])
    index = InvertedIndex(
        counts, CorpusStatistics.of(np.bincount(counts.terms), 1_024, 150 * 1_024)
    )
    exact = index.search(queries.terms, queries.bounds)
    thresholds = np.sort(exact)[:, -10]

    scores = index.search(queries.terms, queries.bounds, thresholds)
    meets_threshold = exact >= thresholds[:, None]
    assert (scores[meets_threshold] == exact[meets_threshold]).all()
    assert exact[:, 1::2].any() and not scores[:, 1::2].any()


def test_search_scores_exactly_only_near_threshold_and_loses_no_hits_to_rounding():
    rng = np.random.default_rng(0)
    docs = [rng.integers(0, 3_000, 2_000, np.uint16) for _ in range(600)]
    counts = build_term_counts(docs)
    queries = build_term_counts(docs[:60])
    index = InvertedIndex(
        counts, CorpusStatistics.of(np.bincount(counts.terms), 600, 2_000 * 600)
    )
    exact = index.search(queries.terms, queries.bounds)
    thresholds = exact.max(axis=1)

    scores = index.search(queries.terms, queries.bounds, thresholds)
    assert np.array_equal(scores.max(axis=1), thresholds)
    assert exact[:, 60:].all() and not scores[:, 60:].any()


@pytest.mark.parametrize("depth", [1, 30, 700])
def test_top_k_hits_match_brute_force_with_mixed_vocabularies_and_duplicates(depth):
    rng = np.random.default_rng(depth)
    sizes = rng.integers(1, 200, 1_800)
    docs = [rng.zipf(1.1, size) % 900 + n % 3 * 850 for n, size in enumerate(sizes)]
    docs += [np.concatenate([docs[n], docs[n + 1][: n // 3]]) for n in range(300)]
    docs = [doc.astype(np.uint16) for doc in [*docs, *[docs[0]] * 900]]
    counts = build_term_counts(docs)
    seeds = np.arange(0, len(docs), 5)
    statistics = CorpusStatistics.of(
        np.bincount(counts.terms), len(docs), int(counts.lengths.sum())
    )
    seed_counts = build_term_counts([docs[seed] for seed in seeds])
    queries = Queries(
        seed_counts.terms,
        seed_counts.bounds,
        statistics.topics(seed_counts),
        statistics,
    )
    assert len(queries.groups) > 1

    top_hits = retrieval._TopKHits(len(seeds), depth)
    for doc_ids in np.array_split(rng.permutation(len(docs)), 4):
        index = InvertedIndex(
            build_term_counts([docs[doc_id] for doc_id in doc_ids]), statistics
        )
        for query_indices, doc_indices, scores in index.blocks(
            queries, top_hits.floors
        ):
            top_hits.add(
                query_indices,
                scores,
                doc_ids[doc_indices],
                counts.lengths[doc_ids[doc_indices]],
            )

    weights = np.zeros((len(docs), len(statistics.idf)))
    weights[counts.per_term(np.arange(len(docs))), counts.terms] = statistics.weigh(
        counts
    )
    exact = (weights[seeds] > 0) @ (np.rint(weights * 2**28) / 2**28).T
    hit_lists = [hits for batch in top_hits.lists() for hits in batch.values()]
    for hits, scores in zip(hit_lists, exact, strict=True):
        doc_ids = np.argsort(-scores, kind="stable")[:depth]
        expected = np.column_stack([scores[doc_ids], doc_ids, counts.lengths[doc_ids]])
        assert np.array_equal(retrieval._merge_top_hits([hits], depth, depth), expected)


def test_search_does_not_reread_tokens_and_is_exact_with_top_hits_in_one_partition(
    spark,
):
    rng = np.random.default_rng(0)
    docs = [
        (rng.zipf(1.2, 40) % 90 + n % 3 * 70).astype(np.uint16) for n in range(1_500)
    ] * 2
    counts = TermCounts.of(
        np.concatenate(docs), lengths_to_offsets([len(doc) for doc in docs])
    )
    statistics = CorpusStatistics.of(
        np.bincount(counts.terms), len(docs), 40 * len(docs)
    )
    rows = enumerate(doc.tobytes() for doc in docs)
    token_snapshot = Snapshot(create_summary_df(spark, rows, "key BIGINT, ids BINARY"))
    id_map_df = spark.range(len(docs)).selectExpr("id AS key", "id AS number")
    index = retrieval.CorpusIndex(
        token_snapshot.rows, id_map_df, docs[0].dtype, statistics, 50_000
    )
    token_snapshot.discard()

    weights = np.zeros((len(docs), len(statistics.idf)))
    weights[counts.per_term(np.arange(len(docs))), counts.terms] = statistics.weigh(
        counts
    )
    partition_df = id_map_df.filter(
        f"pmod(hash(number), {spark.sparkContext.defaultParallelism}) = 0"
    )
    for candidates in (
        range(len(docs)),
        sorted(row.number for row in partition_df.collect()),
    ):
        results = index.search(
            [0, 1, 2], np.isin(np.arange(len(docs)), candidates), 100
        )
        for seed in (0, 1, 2):
            scores = weights[:, np.unique(docs[seed])].sum(axis=1)
            expected_ids = sorted(candidates, key=scores.__getitem__, reverse=True)[
                :100
            ]
            assert results[seed].hits[:, 1].tolist() == expected_ids
            assert results[seed].hits[:, 0] == pytest.approx(scores[expected_ids])


@pytest.mark.parametrize("words, padded", [(4, [8, 2]), (5, [8, 8])])
def test_packs_null_and_duplicate_ids_and_pads_unless_length_is_power_of_two(
    spark, words, padded
):
    pieces_df = pack(
        spark, [(None, None), (1, "a"), (1, "a"), (2, "b " * words)], window=8
    )
    sequences = (
        build_padded_sequences(pieces_df, pad_id=0, window=8)
        .orderBy("sequence_id")
        .collect()
    )
    assert [len(row.ids) // 4 for row in sequences] == padded
    ids = np.frombuffer(b"".join(row.ids for row in sequences), "<u4")
    assert (ids == 1).sum() == 4 and np.count_nonzero(ids) == 6 + words


def test_empty_input_returns_no_rows(spark):
    assert pack(spark, []).collect() == []
