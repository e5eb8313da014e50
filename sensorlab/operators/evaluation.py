"""Evaluation of stored and fresh classifier predictions.

Normal is the positive class (label 1.0).  Stored predictions are first
reduced to the latest scoring of each (reading, model) pair: an aggregate
of ``max(struct(scored_at, prediction))`` that keeps one candidate per key
in every partial aggregate, so retries and re-scorings of a hot key collapse
before the shuffle.  Confusion counts, rates and accuracies are then one
grouped aggregate of conditional counts per model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlab.functions.columns import col
from sensorlab.functions.labels import in_classes, label_value


def latest_predictions(preds: DataFrame, key: str = "reading_id", model: str = "model",
                       prediction: str = "prediction", scored_at: str = "scored_at") -> DataFrame:
    """One row per (key, model): the prediction with the greatest ``scored_at``.

    Rows equal in key, model and time are copies, so the pick is unique; a
    NULL prediction is kept when it is the latest.
    """
    # A plain value and time aggregate in hash maps; a struct of both would be sorted.
    return preds.groupBy(col(key), col(model)).agg(
        F.max_by(col(prediction), col(scored_at)).alias(prediction), F.max(col(scored_at)).alias(scored_at))


def outcome(label: Column, prediction: Column, positive: float = 1.0) -> Column:
    """'TP', 'TN', 'FP' or 'FN' for a scored row."""
    pos, neg = F.lit(positive), F.lit(1.0 - positive)
    return (F.when((prediction == pos) & (label == pos), F.lit("TP"))
            .when((prediction == neg) & (label == neg), F.lit("TN"))
            .when((prediction == pos) & (label == neg), F.lit("FP"))
            .when((prediction == neg) & (label == pos), F.lit("FN")))


def evaluable_pairs(latest: DataFrame, readings: DataFrame, key: str = "reading_id",
                    label: str = "status", keep: Sequence[str] = ()) -> DataFrame:
    """Latest predictions of readings with a class label: key, model, label, prediction, ...

    ``readings`` may repeat a key (copies); it is reduced to one row per key
    with ``keep`` columns before the join.
    """
    known = (readings.select(col(key), col(label), *[col(c) for c in keep])
             .filter(in_classes(col(label))).dropDuplicates([key]))
    pairs = latest.filter(F.col("prediction").isNotNull()).join(known, key)
    return pairs.withColumn("label", label_value(col(label)))


def confusion_counts(scored: DataFrame, by: Sequence[str] = ("model",), label: str = "label",
                     prediction: str = "prediction", positive: float = 1.0) -> DataFrame:
    """``by..., tp, tn, fp, fn`` counted in one pass."""
    tag = outcome(col(label), col(prediction), positive)
    return scored.groupBy(*[col(b) for b in by]).agg(
        *[F.count_if(tag == F.lit(t)).cast("long").alias(t.lower()) for t in ("TP", "TN", "FP", "FN")])


def rates(counts: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """``by..., sensitivity, specificity``; NULL where a denominator is 0."""
    return counts.select(*[col(b) for b in by],
                         F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")).cast("double").alias("sensitivity"),
                         F.try_divide(F.col("tn"), F.col("tn") + F.col("fp")).cast("double").alias("specificity"))


def accuracy(scored: DataFrame, by: Sequence[str] = ("model",), label: str = "label",
             prediction: str = "prediction") -> DataFrame:
    """``by..., n, accuracy, error_rate``."""
    hit = (col(label) == col(prediction)).cast("double")
    agg = scored.groupBy(*[col(b) for b in by]).agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy"))
    return agg.withColumn("error_rate", F.lit(1.0) - F.col("accuracy"))


def orphans(preds: DataFrame, readings: DataFrame, key: str = "reading_id",
            model: str = "model") -> DataFrame:
    """``key, model, n_rows`` for predictions whose reading does not exist.

    Rows are counted per pair first, so copies and retries of a pair fold
    map-side before the anti-join meets them.
    """
    counts = preds.groupBy(col(key), col(model)).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.join(readings.select(col(key)).distinct(), key, "left_anti")
