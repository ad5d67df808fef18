"""Leave-one-out Gaussian naive Bayes: a row's own label is excluded from its prediction."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from marketlake.functions.numbers import zero_if_null
from marketlake.workspace import Snapshot, materialize

# Maximum number of classes whose statistics are sent to tasks at once. More classes take more passes.
CLASSES_PER_PASS = 10_000

_PREDICTION_SCHEMA = "STRUCT<likelihood: DOUBLE, label: STRING>"


def predict_leave_one_out(
    df: DataFrame,
    label_col: str,
    feature_cols: Sequence[str],
    classes_per_pass: int = CLASSES_PER_PASS,
) -> DataFrame:
    """Add the most likely string label as `prediction`, or null if there is no training data.

    The model stores a count, sum and sum of squares per class and feature. Features are integers,
    so a row can be subtracted from its own class's statistics exactly. Null features are skipped.
    """
    values = [F.col(name) for name in feature_cols]
    moments = F.array(
        F.array(*map(F.count, values)),
        F.array(*(zero_if_null(F.sum(value)) for value in values)),
        F.array(*(zero_if_null(F.sum(value * value)) for value in values)),
    )
    snapshot = Snapshot(df, moments=moments)
    class_stats = (
        snapshot.rows.dropna(subset=label_col)
        .groupBy(label_col)
        .agg(F.count("*"), moments)
    )

    scored_df = snapshot.rows.withColumn("_best", F.lit(None).cast(_PREDICTION_SCHEMA))
    for batch_index, batch in enumerate(
        batched(class_stats.toLocalIterator(), classes_per_pass)
    ):
        prediction = _build_predictor(sorted(batch), snapshot.metrics["moments"])(
            label_col, F.struct(*feature_cols)
        )
        scored_df = materialize(scored_df) if batch_index else scored_df
        scored_df = scored_df.withColumn("_best", F.greatest("_best", prediction))
    has_prediction = F.col("_best.likelihood") > float("-inf")
    return scored_df.withColumn(
        "prediction", F.when(has_prediction, F.col("_best.label"))
    ).drop("_best")


def _build_predictor(
    class_stats: Sequence[Row], global_moments: list[list[int]]
) -> Callable[..., Column]:
    """Build a pandas UDF that takes a row's label and features and returns the most likely class.

    Ties go to the last class in `class_stats`. Variances are smoothed with the label-independent
    global variance, so a class with one value or none for a feature can still be scored.
    """
    count, total, sum_squares = np.array(global_moments, dtype=float)
    global_mean = total / np.maximum(count, 1)
    global_variance = np.maximum(sum_squares / np.maximum(count, 1) - global_mean**2, 1)

    def joint_log_likelihood(
        x: np.ndarray, class_size: int, moments: np.ndarray
    ) -> np.ndarray:
        count, total, sum_squares = moments
        mean = np.where(count > 0, total / np.maximum(count, 1), global_mean)
        variance = (np.maximum(sum_squares - total * mean, 0) + global_variance / 2) / (
            count + 0.5
        )
        neg_log_likelihood = (
            np.nansum((x - mean) ** 2 / variance + np.log(variance), axis=1) / 2
        )
        return (np.log(class_size) if class_size else -np.inf) - neg_log_likelihood

    @F.pandas_udf(_PREDICTION_SCHEMA)
    def predict(labels: pd.Series, features: pd.DataFrame) -> pd.DataFrame:
        x = features.to_numpy(dtype=float)
        labels = labels.astype("category")
        best_scores = np.full(len(x), -np.inf)
        best_labels = np.full(len(x), None)
        for class_label, class_size, sums in class_stats:
            moments = np.array(sums, dtype=float)[:, None]
            in_class = (labels == class_label).to_numpy()
            scores = joint_log_likelihood(x, class_size, moments)
            x_class = x[in_class]
            leave_one_out_moments = moments - np.nan_to_num(
                [~np.isnan(x_class), x_class, x_class**2]
            )
            scores[in_class] = joint_log_likelihood(
                x_class, class_size - 1, leave_one_out_moments
            )
            best_labels[scores >= best_scores] = class_label
            best_scores = np.maximum(best_scores, scores)
        return pd.DataFrame({"likelihood": best_scores, "label": best_labels})

    return predict
