"""Topic modeling for short documents: a mixture of unigrams with a fixed background model.

Each document has one topic. Each token is drawn either from that topic or from a background
distribution estimated on other documents, so no stop word list is needed (Zhai et al., 2004).
Each expectation-maximization (EM) iteration scans all documents, and tasks return only their
sufficient statistics.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marketlake.shipping import ship_library

MAX_ITERATIONS = 25

_BACKGROUND_WEIGHT = 0.7
_CONVERGENCE_TOLERANCE = 0.01
_DOCUMENTS_PER_BATCH = 500
_DUPLICATE_TOPIC_SIMILARITY = 0.5


@dataclass(frozen=True)
class TopicModel:
    """A topic model for documents encoded as arrays of term indices in a `slots` column.

    Attributes:
        background: The background probability of each term.
        words: The topic-term probability matrix, with one row per topic.
        shares: The mixture weights, i.e. the fraction of documents in each topic.
    """

    background: np.ndarray
    words: np.ndarray
    shares: np.ndarray

    @classmethod
    def fit(
        cls, documents: DataFrame, background: np.ndarray, num_topics: int, seed: int
    ) -> TopicModel:
        """Fit up to `num_topics` distinct topics, ordered by descending mixture weight."""
        ship_library(documents.sparkSession)
        term_probs = np.random.default_rng(seed).dirichlet(
            np.ones(len(background)), num_topics
        )
        model = cls(background, term_probs, np.full(num_topics, 1 / num_topics))
        for _ in range(MAX_ITERATIONS):
            previous = model
            model = model._improved(documents)
            if (
                model.shares @ np.abs(model.words - previous.words).sum(1)
                < _CONVERGENCE_TOLERANCE
            ):
                break
        return model._without_repeats()

    def assign(self, documents: DataFrame) -> DataFrame:
        """Replace `slots` with `mix`, each document's posterior topic probabilities.

        `mix` is null if the expected number of tokens drawn from any topic is below 0.5.
        """

        def add_topic_posteriors(batches):
            for batch in _slice_batches(batches):
                doc_indices, _, doc_posteriors, token_posteriors = self._explain(
                    batch["slots"]
                )
                is_background = pa.array(
                    np.bincount(doc_indices, token_posteriors.sum(0), len(batch)) < 0.5
                )
                offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(self.shares)
                topic_mix = pa.ListArray.from_arrays(
                    offsets, doc_posteriors.T.ravel(), mask=is_background
                )
                yield batch.drop_columns("slots").append_column("mix", topic_mix)

        passthrough_ddl = documents.drop("slots").schema.toDDL()
        return documents.mapInArrow(
            add_topic_posteriors, f"{passthrough_ddl}, mix ARRAY<DOUBLE>"
        )

    def _explain(self, documents: pa.ListArray) -> tuple[np.ndarray, ...]:
        """Run the E-step on a batch of documents.

        Returns each token's document index and term index, followed by the topic posteriors per
        document and per token.
        """
        doc_indices = pc.list_parent_indices(documents).to_numpy()
        term_indices = documents.flatten().to_numpy()
        topic_probs = (1 - _BACKGROUND_WEIGHT) * self.words[:, term_indices]
        mixture_probs = topic_probs + _BACKGROUND_WEIGHT * self.background[term_indices]
        log_joint = np.log(self.shares)[:, None] + [
            np.bincount(doc_indices, np.log(probs), len(documents))
            for probs in mixture_probs
        ]
        doc_posteriors = np.exp(log_joint - log_joint.max(0))
        doc_posteriors /= doc_posteriors.sum(0)
        return (
            doc_indices,
            term_indices,
            doc_posteriors,
            doc_posteriors[:, doc_indices] * topic_probs / mixture_probs,
        )

    def _improved(self, documents: DataFrame) -> TopicModel:
        num_topics, num_terms = self.words.shape

        def compute_sufficient_stats(batches):
            # The extra last column holds each topic's expected document count.
            stats = np.zeros((num_topics, num_terms + 1))
            for batch in _slice_batches(batches):
                _, term_indices, doc_posteriors, token_posteriors = self._explain(
                    batch["slots"]
                )
                stats[:, :-1] += [
                    np.bincount(term_indices, weights, num_terms)
                    for weights in token_posteriors
                ]
                stats[:, -1] += doc_posteriors.sum(1)
            yield pa.record_batch(
                {"cell": np.flatnonzero(stats), "amount": stats[stats != 0]}
            )

        partial_stats = documents.select("slots").mapInArrow(
            compute_sufficient_stats, "cell BIGINT, amount DOUBLE"
        )
        flat_indices, totals = (
            partial_stats.groupBy("cell").sum("amount").toArrow().columns
        )
        stats = np.full((num_topics, num_terms + 1), 1e-9)
        stats.flat[flat_indices.to_numpy()] += totals.to_numpy()
        term_counts = stats[:, :-1]
        doc_counts = stats[:, -1]
        return TopicModel(
            self.background,
            term_counts / term_counts.sum(1, keepdims=True),
            doc_counts / doc_counts.sum(),
        )

    def _without_repeats(self) -> TopicModel:
        """Merge topics by cosine similarity, since fitting too many produces near-duplicates."""
        unit_vectors = self.words / np.linalg.norm(self.words, axis=1, keepdims=True)
        clusters = []
        for topic in np.argsort(-self.shares).tolist():
            for cluster in clusters:
                if (
                    max(unit_vectors[cluster] @ unit_vectors[topic])
                    >= _DUPLICATE_TOPIC_SIMILARITY
                ):
                    cluster.append(topic)
                    break
            else:
                clusters.append([topic])
        clusters.sort(key=lambda cluster: -self.shares[cluster].sum())
        term_probs = [
            np.average(self.words[cluster], 0, self.shares[cluster])
            for cluster in clusters
        ]
        topic_weights = [self.shares[cluster].sum() for cluster in clusters]
        return replace(self, words=np.array(term_probs), shares=np.array(topic_weights))


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches to limit memory use, since each token needs several values per topic."""
    for batch in batches:
        yield from pa.table(batch).to_batches(max_chunksize=_DOCUMENTS_PER_BATCH)
