"""BM25 weighting over token ids, and a per-shard inverted index."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from marketlake.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    unpack,
)

# Standard BM25 parameters for term frequency saturation and length normalisation.
K1, B = 1.2, 0.75

DOCUMENT_BATCH_SIZE = 512

# Approximate cost of accumulating one posting, in matrix multiply-add operations.
_POSTING_COST = 384
_POSTING_BATCH_SIZE = 2**15
_QUERY_BATCH_SIZE = 384
# Building a document's postings costs about as much as scoring it against this many queries.
_LAYOUT_COST = 80
_MIN_GROUP_SIZE = 16
# A term is "foreign" to a query group that uses it at no more than this fraction of its corpus rate.
_FOREIGN_SHARE = 0.25
# Multiples of this value sum exactly in any order, so scores do not depend on sharding.
_SCORE_PRECISION = 2.0**-28

Blocks = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class TermCounts:
    """Distinct `terms` and their `counts` per document, with row offsets in `bounds`."""

    terms: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, offsets: np.ndarray) -> TermCounts:
        lengths = np.diff(offsets)
        id_bits = 8 * ids.itemsize
        rows = np.arange(
            len(lengths), dtype=np.min_scalar_type(len(offsets) << id_bits)
        )
        packed_keys = np.repeat(rows << id_bits, lengths)
        packed_keys |= ids
        packed_keys.sort()
        starts = run_starts(packed_keys)
        counts = np.diff(starts, append=len(packed_keys)).astype(np.float32)
        terms = packed_keys.take(starts).astype(ids.dtype)
        return cls(terms, counts, np.searchsorted(starts, offsets), lengths)

    def per_term(self, values: np.ndarray) -> np.ndarray:
        """Repeat each document's value once per distinct term in that document."""
        return np.repeat(values, np.diff(self.bounds))


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus-level BM25 statistics. Memory use is proportional to the vocabulary size."""

    idf: np.ndarray
    mean_length: float

    @classmethod
    def of(
        cls, doc_frequencies: np.ndarray, documents: int, tokens: int
    ) -> CorpusStatistics:
        idf = np.log1p((documents - doc_frequencies + 0.5) / (doc_frequencies + 0.5))
        # Zero the IDF of single-document terms: they match no neighbour and would displace useful ones.
        return cls(
            (idf * (doc_frequencies > 1)).astype(np.float32), tokens / max(documents, 1)
        )

    def weigh(self, term_counts: TermCounts) -> np.ndarray:
        length_norm = (
            K1 * (1 - B + B * term_counts.lengths / self.mean_length)
        ).astype(np.float32)
        saturated_tf = (
            term_counts.counts
            * (K1 + 1)
            / (term_counts.counts + term_counts.per_term(length_norm))
        )
        return self.idf.take(term_counts.terms) * saturated_tf

    def topics(self, term_counts: TermCounts) -> np.ndarray:
        """Return each document's top term by count, weighted towards mid-range document frequency.

        Documents with the same topic term tend to share a vocabulary, such as a common language.
        """
        idf = self.idf.take(term_counts.terms)
        topic_scores = term_counts.counts * idf * np.exp(-idf)
        row_starts = term_counts.bounds[:-1]
        is_best = topic_scores == term_counts.per_term(
            np.maximum.reduceat(topic_scores, row_starts)
        )
        return np.maximum.reduceat(term_counts.terms * is_best, row_starts).astype(
            np.int64
        )


class Queries:
    """Queries grouped by shared vocabulary. Each is a row of distinct `terms` given by `offsets`.

    Groups are seeded from frequent `topics`. Grouping affects performance only, never scores.

    Attributes:
        groups: The query groups.
        others: Indices of the ungrouped queries.
    """

    def __init__(
        self,
        terms: np.ndarray,
        offsets: np.ndarray,
        topics: np.ndarray,
        statistics: CorpusStatistics,
    ):
        self._terms = terms
        self._bounds = offsets
        self._idf = statistics.idf
        self._usual = np.exp(-self._idf) * (self._idf > 0)
        self.groups = []
        self.others = np.arange(len(topics))
        unique_topics, counts = np.unique(topics, return_counts=True)
        for topic in unique_topics[
            np.argsort(-counts)[: (counts >= _MIN_GROUP_SIZE).sum()]
        ]:
            is_seed = topics[self.others] == topic
            if is_seed.sum() < _MIN_GROUP_SIZE:
                continue
            seed_positions = _rows(offsets, self.others[is_seed])[0]
            term_rates = (
                np.bincount(terms[seed_positions], minlength=len(self._idf))
                / is_seed.sum()
            )
            affinities = np.where(self._is_foreign(term_rates), -self._idf, self._idf)
            is_member = is_seed | (_sums(affinities[terms], offsets)[self.others] > 0)
            self.groups.append(self.group(self.others[is_member]))
            self.others = self.others[~is_member]

    def group(self, query_indices: np.ndarray) -> _QueryGroup:
        """Build a group from the given queries for batch scoring."""
        positions, offsets = _rows(self._bounds, query_indices)
        terms = self._terms[positions].astype(np.intp)
        term_rates = np.bincount(terms, minlength=len(self._idf)) / len(query_indices)
        is_shared = term_rates * np.maximum(term_rates, self._usual) * _POSTING_COST > 1
        columns = is_shared.cumsum(dtype=np.int32) * is_shared
        query_matrix = np.zeros((len(query_indices), is_shared.sum() + 1), bool)
        query_matrix[
            np.repeat(np.arange(len(query_indices)), np.diff(offsets)), columns[terms]
        ] = True
        query_matrix[:, 0] = False
        is_foreign = self._is_foreign(term_rates)

        def filter_terms(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            selected = np.flatnonzero(mask[terms])
            return terms[selected], selected.searchsorted(offsets)

        return _QueryGroup(
            query_indices,
            columns,
            query_matrix,
            *filter_terms(~is_shared),
            is_foreign,
            *filter_terms(is_foreign),
        )

    def _is_foreign(self, term_rates: np.ndarray) -> np.ndarray:
        return term_rates <= _FOREIGN_SHARE * self._usual


@dataclass(frozen=True)
class _QueryGroup:
    """Queries scored together, with their indices in `numbers` and query-term matrix in `asked`.

    Each widely shared term has a matrix column; all other terms map to column 0. Those rare terms,
    and the foreign terms, are stored as ragged arrays with one row per query.
    """

    numbers: np.ndarray
    columns: np.ndarray
    asked: np.ndarray
    rare_terms: np.ndarray
    rare_bounds: np.ndarray
    is_foreign: np.ndarray
    foreign_terms: np.ndarray
    foreign_bounds: np.ndarray


@dataclass(frozen=True)
class _Postings:
    """Postings for a document batch. `table` is the dense weight matrix of `group`'s shared terms.

    All other terms use posting lists: document indices in `holders` and their `weights`, with
    per-term offsets in `by_term`.
    """

    group: _QueryGroup
    table: np.ndarray
    holders: np.ndarray
    weights: np.ndarray
    by_term: np.ndarray

    def scores(
        self, members: np.ndarray, documents: np.ndarray | slice, dtype: type
    ) -> np.ndarray:
        """Score shared terms by matrix multiplication, then accumulate the rare terms' postings."""
        query_matrix = self.group.asked[members]
        doc_matrix = self.table[documents]
        scores = query_matrix.astype(dtype) @ doc_matrix.astype(dtype, copy=False).T
        if len(doc_matrix) < len(self.table):
            shared_scores = scores
            scores = np.zeros((len(members), len(self.table)), dtype)
            scores[:, documents] = shared_scores
        positions, offsets = _rows(self.group.rare_bounds, members)
        terms = self.group.rare_terms[positions]
        score_offsets = np.repeat(
            np.arange(len(members)) * len(self.table), np.diff(offsets)
        )
        starts = self.by_term[terms]
        sizes = self.by_term[terms + 1] - self.by_term[terms]
        batch_starts = run_starts(lengths_to_offsets(sizes)[:-1] // _POSTING_BATCH_SIZE)
        for start, end in pairwise([*batch_starts.tolist(), len(terms)]):
            postings = concat_ranges(starts[start:end], sizes[start:end])
            flat_indices = (
                np.repeat(score_offsets[start:end], sizes[start:end])
                + self.holders[postings]
            )
            np.add.at(
                scores.reshape(-1),
                flat_indices,
                self.weights[postings].astype(dtype, copy=False),
            )
        return scores[:, documents]


class InvertedIndex:
    """Maps each term to the documents of a shard that contain it and their BM25 weights.

    A score is at most the sum of two upper bounds. The document bound is the total weight of its
    terms that are not foreign to the query's group. The query bound is the maximum total weight of
    its foreign terms. This lets a query prune short documents and those in other languages, and
    postings are built only for the documents that a group needs.

    The remaining scores are estimated in single precision for speed. Only those that meet the
    query's threshold, or are within rounding error of it, are recomputed exactly.
    """

    def __init__(self, term_counts: TermCounts, statistics: CorpusStatistics):
        self._statistics = statistics
        self._count = len(term_counts.lengths)
        self._bounds = term_counts.bounds
        self._terms = term_counts.terms.astype(np.intp)
        self._narrow_terms = term_counts.terms
        self._weights = (
            np.rint(statistics.weigh(term_counts) / _SCORE_PRECISION) * _SCORE_PRECISION
        ).astype(np.float32)
        max_weights = np.zeros(len(statistics.idf), np.float32)
        np.maximum.at(max_weights, self._terms, self._weights)
        self._highest = max_weights.astype(np.float64)
        # In any order, a float32 sum of a document's weights is at least this fraction of the exact sum.
        self._kept = 1 - (np.diff(term_counts.bounds).max(initial=0) + 2) * 2.0**-23

    def blocks(self, queries: Queries, thresholds: np.ndarray) -> Blocks:
        """Yield blocks of (query indices, document indices, exact scores), with one row per query.

        Every score that meets its query's entry in `thresholds` appears in exactly one block. The
        caller may raise the thresholds between blocks.
        """
        ungrouped = [queries.others]
        for group in queries.groups:
            doc_upper_bounds = _sums(
                self._weights * (~group.is_foreign)[self._terms], self._bounds
            )
            query_upper_bounds = _sums(
                self._highest[group.foreign_terms], group.foreign_bounds
            )
            # Outlier queries that need far more documents than their group are scored separately.
            n_pruned = np.sort(doc_upper_bounds).searchsorted(
                thresholds[group.numbers] - query_upper_bounds
            )
            members = n_pruned.argsort()
            n_outliers = (
                lengths_to_offsets(n_pruned[members])[:-1]
                - _LAYOUT_COST * n_pruned[members]
            ).argmin()
            ungrouped.append(group.numbers[members[:n_outliers]])
            yield from self._scored(
                group,
                members[n_outliers:],
                doc_upper_bounds,
                query_upper_bounds,
                thresholds,
            )
        if len(ungrouped := np.concatenate(ungrouped)):
            doc_upper_bounds = _sums(self._weights, self._bounds)
            query_upper_bounds = np.zeros(len(ungrouped))
            group = queries.group(ungrouped)
            members = np.arange(len(ungrouped))
            yield from self._scored(
                group, members, doc_upper_bounds, query_upper_bounds, thresholds
            )

    def search(
        self,
        terms: np.ndarray,
        offsets: np.ndarray,
        thresholds: np.ndarray | float = 0.0,
    ) -> np.ndarray:
        """Score every document against each query, a row of distinct `terms` given by `offsets`.

        Scores that meet the query's entry in `thresholds` are exact. Others may be underestimated.
        """
        scores = np.zeros((len(offsets) - 1, self._count))
        queries = Queries(terms, offsets, np.zeros(len(scores)), self._statistics)
        for query_indices, documents, block in self.blocks(
            queries, np.broadcast_to(thresholds, len(scores))
        ):
            scores[np.ix_(query_indices, documents)] = block
        return scores

    def scores(self, doc_index: int) -> np.ndarray:
        """Score every document, using all terms of the shard's document `doc_index` as the query."""
        return self.search(self._terms, self._bounds[doc_index : doc_index + 2])[0]

    def _scored(
        self,
        group: _QueryGroup,
        members: np.ndarray,
        doc_upper_bounds: np.ndarray,
        query_upper_bounds: np.ndarray,
        thresholds: np.ndarray,
    ) -> Blocks:
        """Score documents by descending upper bound until each query's threshold is unreachable."""
        order = np.argsort(-doc_upper_bounds)
        for start in range(0, self._count, DOCUMENT_BATCH_SIZE):
            documents = order[start : start + DOCUMENT_BATCH_SIZE]
            required_weights = (
                thresholds[group.numbers[members]] * self._kept
                - query_upper_bounds[members]
            )
            members = members[required_weights <= doc_upper_bounds[documents[0]]]
            if not len(members):
                return
            documents = documents[doc_upper_bounds[documents] >= required_weights.min()]
            postings = self._postings(group, documents)
            for query_batch in np.array_split(
                members, math.ceil(len(members) / _QUERY_BATCH_SIZE)
            ):
                candidates = slice(None)
                min_scores = (
                    thresholds[group.numbers[query_batch], None] * self._kept
                ).astype(np.float32)
                if min_scores.all():
                    is_candidate = (
                        postings.scores(query_batch, candidates, np.float32)
                        >= min_scores
                    )
                    query_batch = query_batch[is_candidate.any(axis=1)]
                    candidates = np.flatnonzero(is_candidate.any(axis=0))
                if len(query_batch):
                    scores = postings.scores(query_batch, candidates, np.float64)
                    yield group.numbers[query_batch], documents[candidates], scores

    def _postings(self, group: _QueryGroup, documents: np.ndarray) -> _Postings:
        terms, offsets = _taken(self._narrow_terms, self._bounds, documents)
        weights = _taken(self._weights, self._bounds, documents)[0]
        columns = group.columns.take(terms)
        width = group.asked.shape[1]
        flat_indices = np.repeat(np.arange(len(documents)) * width, np.diff(offsets))
        flat_indices += columns
        doc_matrix = np.zeros((len(documents), width), np.float32)
        doc_matrix.reshape(-1)[flat_indices] = weights

        rare_positions = np.flatnonzero(columns == 0)
        rare_positions = rare_positions[terms[rare_positions].argsort(kind="stable")]
        term_offsets = lengths_to_offsets(
            np.bincount(terms[rare_positions], minlength=len(group.columns))
        )
        return _Postings(
            group,
            doc_matrix,
            flat_indices[rare_positions] // width,
            weights[rare_positions],
            term_offsets,
        )


def _taken(
    values: np.ndarray, offsets: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the values and offsets of the selected `rows`, copying each as one contiguous block."""
    return unpack(to_binary_array(values, offsets).take(rows), values.dtype)


def _rows(offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat value indices of the selected `rows` and the offsets of the gathered result."""
    lengths = offsets[rows + 1] - offsets[rows]
    return concat_ranges(offsets[rows], lengths), lengths_to_offsets(lengths)


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to zero."""
    sums = np.zeros(len(offsets) - 1)
    has_values = np.diff(offsets) > 0
    sums[has_values] = np.add.reduceat(values[: offsets[-1]], offsets[:-1][has_values])
    return sums
