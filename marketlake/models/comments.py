"""Sentiment and topic models trained on review comments, with no predefined word lists."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.text import is_not_blank
from marketlake.functions.times import utc_midnight
from marketlake.models.training import SEED, TRAINING_ENDS, predict_probability
from marketlake.operators.balancing import spread
from marketlake.operators.joins import lookup
from marketlake.operators.themes import TopicModel
from marketlake.reports.relations import items_for_orders, order_categories
from marketlake.specs import MAX_NEGATIVE_SCORE
from marketlake.tables import Marketplace, Source
from marketlake.workspace import materialize

# A run of letters and digits in any script, or one symbol such as an emoji.
_WORD = r"[\p{L}\p{M}\p{N}]+|\p{So}"

# Feature hashing keeps the classifier's size independent of the vocabulary size.
_WORD_HASH_BUCKETS = 2**15

# The topic model uses more buckets to limit collisions between rare and informative words.
_TOPIC_HASH_BUCKETS = 2**17


def _tokenize_comments(market: Marketplace) -> DataFrame:
    """Return reviews that have a message, adding lowercase `words` and an `is_negative` flag."""
    reviews = spread(
        market["order_reviews"].filter(is_not_blank("review_comment_message"))
    )
    tokenizer = RegexTokenizer(
        inputCol="review_comment_message", outputCol="words", pattern=_WORD, gaps=False
    )
    return tokenizer.transform(reviews).withColumn(
        "is_negative", F.col("review_score") <= MAX_NEGATIVE_SCORE
    )


def classify_review_text(
    spark: SparkSession, source: Source, *, training_ends: str = TRAINING_ENDS
) -> DataFrame:
    """Predict the probability that a review is negative from its message alone.

    Trains on scored reviews created before `training_ends` and returns predictions for all others,
    including those without a score.
    """
    is_before_cutoff = F.col("review_creation_date") < utc_midnight(training_ends)
    hashing_tf = HashingTF(
        inputCol="words",
        outputCol="present",
        binary=True,
        numFeatures=_WORD_HASH_BUCKETS,
    )
    # Normalize to unit length so that long messages do not outweigh short ones.
    normalizer = Normalizer(inputCol="present", outputCol="features")
    examples = normalizer.transform(
        hashing_tf.transform(_tokenize_comments(Marketplace(spark, source)))
    ).select(
        "review_id",
        "order_id",
        "is_negative",
        "features",
        F.col("is_negative").cast("double").alias("label"),
        (is_before_cutoff & F.col("is_negative").isNotNull())
        .eqNullSafe(True)
        .alias("is_training"),
    )
    return predict_probability(examples, standardize=False).select(
        "review_id", "order_id", "is_negative", F.col("prediction").alias("probability")
    )


def complaint_topics(
    spark: SparkSession, source: Source, *, topics: int = 12, words_shown: int = 8
) -> DataFrame:
    """Extract topics from negative comments and compute their weights in each category.

    Fits up to `topics` topics on all words of all complaints (negative reviews with a message),
    using non-negative comments as the background distribution. Returns one row per `category` and
    `topic`, with the topic's `top_words`, the category's `complaints`, and the topic's share of
    them as `weight`. Unassigned complaints count towards a null topic, so weights sum to 1.
    """
    market = Marketplace(spark, source)
    comments = materialize(
        _tokenize_comments(market)
        .withColumn("words", F.array_distinct("words"))
        .select("order_id", "is_negative", "words")
    )
    negative_comments = comments.filter("is_negative")
    buckets = F.transform("words", _hash_bucket).alias("slots")
    complaints = materialize(negative_comments.select("order_id", buckets))
    model = TopicModel.fit(
        complaints,
        _compute_background_distribution(comments.filter("NOT is_negative")),
        topics,
        SEED,
    )
    top_words = F.lit(_get_top_words(model, negative_comments, words_shown))

    topic_mixtures = materialize(model.assign(complaints))
    filtered_market = Marketplace(
        spark, source, order_items=items_for_orders(market, topic_mixtures)
    )
    category_total = F.rint(F.sum("share").over(Window.partitionBy("category")))
    return (
        lookup(topic_mixtures, order_categories(filtered_market), "order_id")
        .select("category", F.posexplode_outer("mix").alias("topic", "share"))
        .groupBy("category", "topic")
        .agg(F.sum(F.coalesce("share", F.lit(1.0))).alias("share"))
        .select(
            "category",
            "topic",
            F.get(top_words, "topic").alias("top_words"),
            category_total.cast("bigint").alias("complaints"),
            (F.col("share") / category_total).alias("weight"),
        )
    )


def _hash_bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), _TOPIC_HASH_BUCKETS)


def _get_word_occurrences(comments: DataFrame) -> DataFrame:
    occurrences = comments.select(F.explode("words").alias("word"))
    return occurrences.withColumn("slot", _hash_bucket(F.col("word")))


def _compute_background_distribution(comments: DataFrame) -> np.ndarray:
    """Compute the word distribution over hash buckets, smoothed by a total pseudo-count of 1."""
    buckets, occurrences = (
        _get_word_occurrences(comments).groupBy("slot").count().toArrow().columns
    )
    counts = np.full(_TOPIC_HASH_BUCKETS, 1 / _TOPIC_HASH_BUCKETS)
    counts[buckets.to_numpy()] += occurrences.to_numpy()
    return counts / counts.sum()


def _get_top_words(model: TopicModel, complaints: DataFrame, n_words: int) -> list[str]:
    """For each topic, return the most frequent word in each of its most probable hash buckets."""
    top_buckets = np.argsort(-model.words, axis=1)[:, :n_words].tolist()
    word_by_bucket = dict(
        _get_word_occurrences(complaints)
        .filter(F.col("slot").isin([b for buckets in top_buckets for b in buckets]))
        .groupBy("slot", "word")
        .count()
        .groupBy("slot")
        .agg(F.max(F.struct("count", "word"))["word"])
        .collect()
    )
    return [
        " ".join(word_by_bucket[b] for b in buckets if b in word_by_bucket)
        for buckets in top_buckets
    ]
