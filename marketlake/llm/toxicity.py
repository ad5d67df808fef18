"""Score documents for toxicity with gradient-boosted trees and isotonic calibration.

A lexicon of words and stems is learned from the labelled data, so the model reflects its languages
and its definition of toxicity. The trees use only dense text features (`toxicity_features`). The
labelled texts are split into folds and featurised with an out-of-fold lexicon, so they behave like
unseen texts. One fold is held out from tree training and used for calibration.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.arrays import to_list_array, iter_chunk_slices
from marketlake.llm.corpus import (
    Batches,
    map_batches,
    empty_if_null,
    select_texts,
    row_as_struct,
)
from marketlake.llm.toxicity_features import FEATURES, Lexicon, Words
from marketlake.shipping import ship_library
from marketlake.workspace import Snapshot, materialize

log = logging.getLogger(__name__)

THRESHOLD = 0.3
MAX_TRAINING_ROWS = 20_000
LEXICON_SIZE = 50_000
TREES = 20

_MIN_INSTANCES_PER_LEAF = 5
_FOLDS = 5
_CALIBRATION_FOLD = 0
# Calibration is flat over wide ranges. Blending in some of the raw score preserves the ranking.
_RAW_SCORE_WEIGHT = 1 / 128
_TEXT_BATCH_BYTES = 2**21
_TRAINING_ROWS_PER_TASK = 10_000


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. `trees` and `calibration` are None if either class had too few examples.

    Scoring then falls back to treating a text's threats and its two highest-weighted words,
    learned or predefined, as independent signals.
    """

    lexicon: Lexicon
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and `score`, the probability that its text is toxic.

        The score depends only on the text, which is never truncated. A null text or one without
        words scores 0. Null and duplicate ids pass through, and an empty input returns no rows.
        """
        return self._scored(documents, F.col("doc_id")).select("doc_id", "score")

    def drop_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below `threshold`, keeping all columns."""
        scored_df = self._scored(documents, row_as_struct())
        return scored_df.filter(F.col("score") < threshold).select("row.*")

    def _scored(self, documents: DataFrame, passthrough_col: Column) -> DataFrame:
        ship_library(documents.sparkSession)
        features = _extract_features([self.lexicon], empty_if_null("text"), F.lit(0))
        features_df = documents.select(passthrough_col, features.alias("values"))
        if self.trees is None:
            n_threats = F.round(
                _feature("threat_density") * F.expm1(_feature("log_words"))
            )
            clean_probability = (1 - _feature("strongest_word")) * (
                1 - _feature("second_strongest_word")
            )
            return features_df.withColumn(
                "score", 1 - clean_probability * F.pow(0.75, n_threats)
            )
        calibrated_df = self.calibration.transform(
            _with_raw_score(features_df, self.trees)
        )
        score = (1 - _RAW_SCORE_WEIGHT) * F.col(
            "calibrated"
        ) + _RAW_SCORE_WEIGHT * F.col("raw")
        has_words = _feature("log_words") > 0
        return calibrated_df.withColumn(
            "score", F.when(has_words, score).otherwise(0.0)
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    lexicon_size: int = LEXICON_SIZE,
    trees: int = TREES,
) -> ToxicityModel:
    """Fit a model on the documents whose `doc_id` has a `toxic` value of 0 or 1 in `labels`.

    Up to `max_training_rows` are sampled by id hash, with up to half reserved for each class,
    however rare. The lexicon keeps the `lexicon_size` highest-confidence terms. Other label values
    and null ids are ignored. An id with several labels is toxic if any of them is, and texts are
    deduplicated. A warning is logged if a class has too few examples to train the trees.
    """
    sampled_labels_df = _sample_labels(documents, labels, max_training_rows)
    is_training_row = F.col("fold") != _CALIBRATION_FOLD
    examples = Snapshot(
        select_texts(documents)
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .groupBy("text")
        .agg(F.max("label").alias("label"), F.max_by("weight", "label").alias("weight"))
        .withColumn("fold", F.pmod(F.xxhash64("text"), _FOLDS)),
        share=F.avg("label"),
        scarcer=F.least(
            *(
                F.count_if(is_training_row & (F.col("label") == label))
                for label in (0, 1)
            )
        ),
    )
    *out_of_fold_lexicons, lexicon = _fit_lexicons(
        examples.rows, examples.metrics["share"] or 0, lexicon_size
    )
    if examples.metrics["scarcer"] < _MIN_INSTANCES_PER_LEAF:
        log.warning(
            "Trees need %d examples of each class, and one class has %d. Toxicity is scored"
            " by learned and listed words alone, without calibration.",
            _MIN_INSTANCES_PER_LEAF,
            examples.metrics["scarcer"],
        )
        return ToxicityModel(lexicon)

    features = _extract_features(out_of_fold_lexicons, F.col("text"), F.col("fold"))
    features_df = materialize(
        examples.rows.select("fold", "label", "weight", features.alias("values"))
    )
    examples.discard()
    # A fixed sort order and partition count make the trees independent of the input partitioning.
    training_df = (
        features_df.filter(is_training_row)
        .orderBy("values", "label")
        .coalesce(max_training_rows // _TRAINING_ROWS_PER_TASK + 1)
    )
    tree_params = {
        "maxDepth": 3,
        "maxBins": 128,
        "minInstancesPerNode": _MIN_INSTANCES_PER_LEAF,
    }
    classifier = GBTClassifier(maxIter=trees, stepSize=0.3, seed=0, **tree_params)
    gbt_model = classifier.fit(
        training_df.select("label", array_to_vector("values").alias("features"))
    )

    holdout_df = _with_raw_score(features_df.filter(~is_training_row), gbt_model)
    # Adding both endpoints keeps the calibration stable when its fold is tiny or has one class.
    endpoints_df = documents.sparkSession.sql("VALUES (0D, 0, 1D), (1D, 1, 1D)")
    isotonic = IsotonicRegression(
        featuresCol="raw", predictionCol="calibrated", weightCol="weight"
    )
    calibration = isotonic.fit(
        holdout_df.select("raw", "label", "weight").union(endpoints_df)
    )
    return ToxicityModel(lexicon, gbt_model, calibration)


def _sample_labels(documents: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Return a stratified sample of at most `max_rows` ids with their `label`.

    `weight` is the inverse sampling rate of the class, so calibration sees the true class balance.
    """
    valid_labels = Snapshot(
        labels.filter(
            F.col("doc_id").isNotNull() & F.col("toxic").cast("int").isin(0, 1)
        )
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("label"))
        .join(select_texts(documents).select("doc_id"), "doc_id", "semi"),
        clean=F.count_if(F.col("label") == 0),
        toxic=F.count_if(F.col("label") == 1),
    )

    def sample_class(label: int, sample_size: int, class_size: int) -> DataFrame:
        class_df = valid_labels.rows.filter(F.col("label") == label).orderBy(
            F.xxhash64("doc_id"), "doc_id"
        )
        return class_df.limit(sample_size).withColumn(
            "weight", F.lit(class_size / max(sample_size, 1))
        )

    n_clean = valid_labels.metrics["clean"]
    n_toxic = valid_labels.metrics["toxic"]
    toxic_sample_size = min(n_toxic, max(max_rows // 2, max_rows - n_clean))
    return sample_class(0, min(n_clean, max_rows - toxic_sample_size), n_clean).union(
        sample_class(1, toxic_sample_size, n_toxic)
    )


def _feature(name: str) -> Column:
    return F.col("values")[FEATURES.index(name)]


def _with_raw_score(features_df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    predictions_df = trees.transform(
        features_df.withColumn("features", array_to_vector("values"))
    )
    return predictions_df.withColumn("raw", vector_to_array("probability")[1])


def _extract_features(
    lexicons: Sequence[Lexicon], text: Column, lexicon_index: Column
) -> Column:
    """Compute each text's features using the lexicon selected by its row's `lexicon_index`."""

    @F.arrow_udf("array<double>")
    def compute_features(texts: pa.Array, lexicon_indices: pa.Array) -> pa.Array:
        features = np.zeros((len(texts), len(FEATURES)))
        for index, lexicon in enumerate(lexicons):
            row_indices = np.flatnonzero(lexicon_indices.to_numpy() == index)
            selected_texts = (
                texts if len(row_indices) == len(texts) else texts.take(row_indices)
            )
            for row_slice in iter_chunk_slices(selected_texts, _TEXT_BATCH_BYTES):
                features[row_indices[row_slice]] = Words(
                    selected_texts[row_slice]
                ).features(lexicon)
        return to_list_array(list(features), np.float64)

    # Marked nondeterministic so the optimiser does not duplicate the UDF in a filter on its result.
    return compute_features.asNondeterministic()(text, lexicon_index)


def _fit_lexicons(
    examples: DataFrame, toxic_rate: float, max_terms: int
) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by the lexicon fitted on all examples."""

    def count_doc_frequencies(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in iter_chunk_slices(batch["text"], _TEXT_BATCH_BYTES):
                yield from Words(batch["text"][row_slice]).holders(
                    batch["group"][row_slice].to_numpy()
                )

    texts_df = examples.select(
        "text", (2 * F.col("fold") + F.col("label")).alias("group")
    )
    schema = "term STRING, stem_length BIGINT, group BIGINT, holders BIGINT"

    def compute_term_weight(holdout_fold: int) -> Column:
        doc_frequency = F.when(
            F.floor(F.col("group") / 2) != holdout_fold, F.col("holders")
        )
        lower_bound = _wilson_lower_bound(
            F.sum(doc_frequency * (F.col("group") % 2)), F.sum(doc_frequency)
        )
        return F.when(
            lower_bound > toxic_rate + (1 - toxic_rate) / 5, lower_bound
        ).otherwise(0.0)

    weight_cols = [f"weight_{fold}" for fold in range(_FOLDS + 1)]
    entries = (
        map_batches(texts_df, count_doc_frequencies, schema)
        .groupBy("term", "stem_length")
        .agg(
            *(
                compute_term_weight(fold).alias(name)
                for fold, name in enumerate(weight_cols)
            )
        )
        .filter(F.greatest(*weight_cols) > 0)
        .orderBy(F.greatest(*weight_cols).desc(), "term", "stem_length")
        .limit(max_terms)
        .toArrow()
    )
    terms = entries["term"].combine_chunks()
    stem_lengths = entries["stem_length"].to_numpy()
    return [
        Lexicon(terms, stem_lengths, entries[name].to_numpy()) for name in weight_cols
    ]


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval for a proportion, with z = 2."""
    return (
        successes + 2 - 2 * F.sqrt(successes * (trials - successes) / trials + 1)
    ) / (trials + 4)
