"""Shared utilities for supervised models: time-based splitting, feature encoding and fitting.

A table of examples has a boolean `is_training` and a numeric `label`. Models are fitted on the
training rows and return the holdout rows with a `prediction`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.numbers import zero_if_null
from marketlake.operators.joins import lookup
from marketlake.workspace import Snapshot, materialize

# Models are trained on data before this date and evaluated on the rest.
TRAINING_ENDS = "2018-07-01"
SEED = 7
MAX_ITERATIONS = 25


def training_label() -> Column:
    """Return the label for training rows and null for all others."""
    return F.when(F.col("is_training"), F.col("label"))


def feature_vector(features: Sequence[Column]) -> Column:
    """Assemble numeric expressions into a vector, replacing nulls with 0."""
    return array_to_vector(
        F.array(*(zero_if_null(feature.cast("double")) for feature in features))
    )


def log_scale(value: Column | str) -> Column:
    """Apply log1p to reduce skew. Null and negative values map to 0."""
    return F.log1p(F.greatest(value, F.lit(0)))


def with_deviation(examples: DataFrame) -> DataFrame:
    """Materialize `examples` and add `deviation`: each training label minus the training mean."""
    snapshot = Snapshot(examples, mean=F.avg(training_label()))
    return snapshot.rows.withColumn(
        "deviation", training_label() - F.lit(snapshot.metrics["mean"])
    )


def with_target_encoding(rows: DataFrame, **smoothing: float) -> DataFrame:
    """Add a leave-one-out target encoding, `{column}_record`, for each column in `smoothing`.

    Each value, such as a seller or route, is encoded as the smoothed mean `deviation` of the other
    training rows with that value. The smoothing weight is the row count at which the mean is
    shrunk halfway to zero.
    """
    deviation = F.col("deviation")
    loo_sum = F.col("_total") - zero_if_null(deviation)
    loo_count = F.col("_rows") - deviation.isNotNull().cast("int")
    encoded = rows
    for column, prior_weight in smoothing.items():
        stats = rows.groupBy(column).agg(
            F.sum(deviation).alias("_total"), F.count(deviation).alias("_rows")
        )
        encoded = (
            lookup(encoded, materialize(stats), column, "left")
            .withColumn(
                f"{column}_record", zero_if_null(loo_sum / (loo_count + prior_weight))
            )
            .drop("_total", "_rows")
        )
    return encoded


def _stored(examples: DataFrame) -> tuple[DataFrame, DataFrame, dict]:
    """Materialize `examples` and return training rows, holdout rows and training label stats."""
    label = training_label()
    snapshot = Snapshot(
        examples, count=F.count(label), low=F.min(label), high=F.max(label)
    )
    return (
        snapshot.rows.filter("is_training"),
        snapshot.rows.filter("NOT is_training"),
        snapshot.metrics,
    )


def predict_probability(examples: DataFrame, *, standardize: bool = True) -> DataFrame:
    """Fit a logistic regression of a 0/1 `label` on `features` and score the holdout rows.

    If either class is missing from the training data, every row gets the smoothed positive rate.
    """
    training, holdout, label_stats = _stored(examples)
    if label_stats["low"] == label_stats["high"]:
        positive_rate = (label_stats["count"] * (label_stats["high"] or 0) + 1) / (
            label_stats["count"] + 2
        )
        return holdout.withColumn("prediction", F.lit(positive_rate))
    model = LogisticRegression(
        regParam=1 / label_stats["count"],
        standardization=standardize,
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
        predictionCol="",
    ).fit(training)
    # The training summary references the session, which cannot be sent to tasks with the model.
    model._java_obj.setSummary(holdout.sparkSession._jvm.scala.Option.empty())
    probability = F.get(vector_to_array("probability"), 1)
    return model.transform(holdout).select(
        *holdout.columns, probability.alias("prediction")
    )


def predict_value(examples: DataFrame) -> DataFrame:
    """Fit a ridge regression of `label` on `features` in one pass and score the holdout rows.

    Predictions are clipped to the range of the training labels, or null if there are no labels.
    """
    training, holdout, label_stats = _stored(examples)
    low = F.lit(label_stats["low"]).cast("double")
    high = F.lit(label_stats["high"]).cast("double")
    if label_stats["low"] == label_stats["high"]:
        return holdout.withColumn("prediction", low)
    model = LinearRegression(regParam=1 / label_stats["count"], solver="normal").fit(
        training
    )
    clipped = F.least(F.greatest("prediction", low), high)
    return model.transform(holdout).withColumn("prediction", clipped)
