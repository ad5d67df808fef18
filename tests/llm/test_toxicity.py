"""Tests for toxicity scoring, including held-out accuracy. All abusive text is synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketlake.llm.corpus import read_corpus_table
from marketlake.llm.jobs import is_held_out, toxicity_scores
from marketlake.llm.toxicity import fit_toxicity
from marketlake.llm.toxicity_features import FEATURES, Lexicon, Words
from tests.llm.samples import EDGE_CASE_DOCUMENT_TEXTS, generate_text, table

LABEL_SCHEMA = "doc_id BIGINT, toxic INT"


def features(*texts):
    lexicon = Lexicon(
        pa.array(["grob", "blarg"]), np.array([4, 0]), np.array([0.5, 0.6])
    )
    return [
        dict(zip(FEATURES, row)) for row in Words(pa.array(texts)).features(lexicon)
    ]


def test_features_handle_case_punctuation_and_obfuscation():
    uppercase, distant_pronoun, obfuscated, learned, empty = features(
        "YOU IDIOT!!",
        "idiot a b c you",
        "1d10t stuuupid m.o.r.o.n x",
        "grob grobbel blarg blargs",
        "",
    )
    assert {
        uppercase[f"{name}_rate"] for name in ("capitals", "exclamation", "punctuation")
    } == {1}
    assert [
        row["second_person_proximity"]
        for row in (uppercase, distant_pronoun, obfuscated)
    ] == [0.8, 0.2, 0]
    assert (obfuscated["insults"], obfuscated["obfuscation_rate"]) == (3, 0.75)
    assert (learned["strongest_word"], learned["second_strongest_word"]) == (0.6, 0.5)
    assert learned["lexicon_density"] == pytest.approx((0.6**4 + 0.5**4) / 4)
    assert set(empty.values()) == {0}


def test_held_out_predictions_are_accurate_and_calibrated(spark, large_export):
    scores_df = toxicity_scores(spark, large_export).where("held_out")
    results = scores_df.join(
        read_corpus_table(spark, large_export, "labels"), "doc_id"
    ).toPandas()
    true_positives = (results.predicted & results.toxic).sum()
    assert (
        true_positives >= 0.95 * results.toxic.sum()
        and true_positives > 0.95 * results.predicted.sum()
    )
    # 5% of toxic labels are on low-quality text with no abuse. Recall on the rest must be 100%.
    assert results.query("toxic == 1 and quality == 1").predicted.all()
    assert (
        results.score.between(0, 1).all()
        and ((results.score - results.toxic) ** 2).mean() < 0.01
    )


def test_held_out_labels_and_extra_columns_do_not_affect_scores(
    spark, medium_export, tmp_path
):
    flipped_label = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels_df = read_corpus_table(spark, medium_export, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    documents_df = read_corpus_table(spark, medium_export, "documents").select(
        "doc_id", "text"
    )
    documents_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    original_df, modified_df = (
        toxicity_scores(spark, path) for path in (medium_export, str(tmp_path))
    )
    assert sorted(original_df.collect()) == sorted(modified_df.collect())


def test_learns_lexicon_from_labels_and_scores_edge_cases(spark):
    def make_text(doc_id):
        return generate_text(doc_id, 30) + f" grobbel{doc_id % 3}x blarg" * (
            doc_id % 4 == 0
        )

    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)]
    labels += [(0, 0), (1, None), (2, 7), (None, 1), (999, 1)]
    documents_df = table(
        spark, [(None, "a"), (1, None), *((n, make_text(n)) for n in range(200))]
    )
    model = fit_toxicity(documents_df, table(spark, labels, LABEL_SCHEMA), trees=3)

    toxic_rows = [
        (None, make_text(400)),
        *[(50, make_text(404))] * 2,
        (51, generate_text(0, 200_000) + make_text(408)),
    ]
    unseen_df = table(
        spark, [*enumerate([*EDGE_CASE_DOCUMENT_TEXTS, make_text(401)]), *toxic_rows]
    )
    scores = model.score(unseen_df).collect()
    flagged_ids = sorted(str(row.doc_id) for row in scores if row.score >= 0.3)
    assert flagged_ids == ["50", "50", "51", "None"]
    assert [dict(scores)[doc_id] for doc_id in range(4)] == [0] * 4
    non_toxic_df = model.drop_toxic(unseen_df)
    assert (
        non_toxic_df.columns == unseen_df.columns
        and non_toxic_df.count() == len(EDGE_CASE_DOCUMENT_TEXTS) + 1
    )
    assert model.score(table(spark, [])).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(1, 0), (2, 0), (3, 1)]])
def test_falls_back_to_insult_list_with_too_few_labels_per_class(spark, labels):
    documents_df = table(
        spark, [(1, "a fine day"), (2, None), (3, "you stupid, stupid clown")]
    )
    model = fit_toxicity(documents_df, table(spark, labels, LABEL_SCHEMA))
    assert sorted(row.doc_id for row in model.drop_toxic(documents_df).collect()) == [
        1,
        2,
    ]


def test_training_sample_retains_minority_class(spark):
    rows = [(n, generate_text(n, 20) + " blarg" * (n < 20)) for n in range(2_000)]
    # Half of the labels reference documents that do not exist.
    labels_df = table(
        spark, [(n, int(n < 20 or n >= 2_000)) for n in range(4_000)], LABEL_SCHEMA
    )
    model = fit_toxicity(table(spark, rows), labels_df, max_training_rows=100, trees=3)
    assert model.trees is not None and model.calibration is not None
    unseen_df = table(
        spark, [(1, generate_text(6_000, 20)), (2, generate_text(5_000, 20) + " blarg")]
    )
    assert [row.doc_id for row in model.drop_toxic(unseen_df).collect()] == [1]


def test_fallback_model_detects_all_abuse_categories_and_logs_warning(spark, caplog):
    rows = [(n, generate_text(n, 20) + " blarg" * (n < 4)) for n in range(100)]
    labels_df = table(spark, [(n, int(n < 4)) for n in range(100)], LABEL_SCHEMA)
    model = fit_toxicity(table(spark, rows), labels_df)
    texts = [
        "a fine day",
        "hang the picture",
        "du blarg",
        "you idiot",
        "shit",
        "stab and kill",
    ]
    non_toxic_rows = model.drop_toxic(table(spark, list(enumerate(texts)))).collect()
    assert sorted(row.doc_id for row in non_toxic_rows) == [0, 1]
    assert model.trees is None and "without calibration" in caplog.text
