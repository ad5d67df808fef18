"""Corpus pipeline: filter toxic documents, deduplicate, and pack into training sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.llm.corpus import read_corpus_table
from marketlake.llm.exact_dedup import drop_exact_duplicates
from marketlake.llm.jaccard_join import drop_near_duplicates
from marketlake.llm.jobs import build_packing_plan, train_toxicity_model
from marketlake.workspace import Snapshot


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a model trained on corpus labels. Keep null and empty texts."""
    return train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the smallest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster, plus rows with no words or no id."""
    return drop_near_duplicates(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences. A null or empty text contributes only its EOS token."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("exact_dedup", without_exact_copies),
    ("ngram_jaccard_join", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packing plan.

    Each stage's output is materialized as Parquet in the shared directory, so losing an executor
    never recomputes an earlier stage. Texts are not truncated, the filtering stages preserve all
    columns regardless of name, and an empty table produces an empty plan.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_snapshot = None
    for _, stage in STAGES:
        snapshot = Snapshot(stage(spark, docs, sf_dir))
        if previous_snapshot:
            previous_snapshot.discard()
        docs, previous_snapshot = snapshot.rows, snapshot
    return docs
