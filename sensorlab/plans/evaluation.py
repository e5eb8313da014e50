"""Evaluation jobs over the stored model predictions.

Each (reading, model) pair counts once, with its latest scoring.  A pair is
evaluable when that prediction is not NULL and the reading exists with the
label Normal or Abnormal; Normal is the positive class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlab.functions.columns import col
from sensorlab.operators import evaluation
from sensorlab.sources import tables
from sensorlab.sources.upsert import BUCKETS, upsert_latest
from sensorlab.workspace import join_path, run_dir

LABEL = "status"


def _pairs(spark: SparkSession, tables_dir: str, keep=()) -> DataFrame:
    latest = evaluation.latest_predictions(tables.predictions(spark, tables_dir))
    return evaluation.evaluable_pairs(latest, tables.readings(spark, tables_dir), keep=keep)


def prediction_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each evaluable latest prediction tagged TP, TN, FP or FN."""
    pairs = _pairs(spark, tables_dir)
    return pairs.select("reading_id", "model", "label", "prediction",
                        evaluation.outcome(F.col("label"), F.col("prediction")).alias("outcome"))


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TP, TN, FP and FN of each model's latest stored predictions."""
    return evaluation.confusion_counts(_pairs(spark, tables_dir))


def per_unit_confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TP, TN, FP and FN per model and reactor unit, to find units that a model serves badly."""
    units = tables.origins(spark, tables_dir).select("reading_id", "unit_code").distinct()
    return evaluation.confusion_counts(_pairs(spark, tables_dir).join(units, "reading_id"), by=("model", "unit_code"))


def sensitivity_specificity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensitivity and specificity of each model's latest stored predictions."""
    return evaluation.rates(evaluation.confusion_counts(_pairs(spark, tables_dir)))


def accuracy_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and error rate of each model's latest stored predictions."""
    return evaluation.accuracy(_pairs(spark, tables_dir))


def misclassified_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every evaluable pair a model got wrong, with the reading's sensors."""
    features = tables.sensor_columns(spark, tables_dir)
    pairs = _pairs(spark, tables_dir, keep=features)
    wrong = pairs.filter(F.col("prediction") != F.col("label"))
    return wrong.select("reading_id", "model", LABEL, "prediction",
                        F.when(F.col("prediction") == 1.0, F.lit("FP")).otherwise(F.lit("FN")).alias("outcome"),
                        *[col(f) for f in features])


def orphan_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored predictions whose reading is not in the labelled readings."""
    return evaluation.orphans(tables.predictions(spark, tables_dir), tables.readings(spark, tables_dir))


def prediction_preview(spark: SparkSession, tables_dir: str, model: str = "decision_tree",
                       n: int = 35) -> DataFrame:
    """The first ``n`` latest predictions of one model by reading id, with labels and features.

    The limit is the feature: a top-n by key, planned as a per-partition
    top-n followed by a final merge of at most ``n`` rows per partition.
    """
    features = tables.sensor_columns(spark, tables_dir)
    preds = tables.predictions(spark, tables_dir).filter(F.col("model") == F.lit(model))
    pairs = evaluation.evaluable_pairs(evaluation.latest_predictions(preds),
                                       tables.readings(spark, tables_dir), keep=features)
    top = pairs.orderBy("reading_id").limit(n)
    return top.select("reading_id", "prediction", "label",
                      F.array(*[col(f) for f in features]).alias("features"))


def latest_predictions(spark: SparkSession, tables_dir: str, table_path: str | None = None,
                       buckets: int = BUCKETS) -> DataFrame:
    """Upsert the latest prediction of each (reading, model) into the current-predictions table.

    Re-running over the same rows leaves the table unchanged; running over
    more rows replaces only the affected buckets.  ``buckets`` fixes how the
    table is partitioned; keep it for every later run.
    """
    path = table_path if table_path is not None else join_path(run_dir(spark, "latest_predictions"), "current")
    updates = evaluation.latest_predictions(tables.predictions(spark, tables_dir))
    return upsert_latest(spark, path, updates, keys=["reading_id", "model"], order="scored_at",
                         bucket_key="reading_id", buckets=buckets)


_LATEST = """
latest AS (
  SELECT reading_id, model, prediction, scored_at FROM (
    SELECT *, row_number() OVER (PARTITION BY reading_id, model ORDER BY scored_at DESC) AS r
    FROM reading_predictions) WHERE r = 1),
known AS (
  SELECT DISTINCT reading_id, status FROM reactor_readings WHERE status IN ('Normal', 'Abnormal')),
pairs AS (
  SELECT l.reading_id, l.model, l.prediction, k.status,
         CASE WHEN k.status = 'Normal' THEN 1.0 ELSE 0.0 END AS label
  FROM latest l JOIN known k USING (reading_id) WHERE l.prediction IS NOT NULL)"""

PREDICTION_OUTCOMES_SQL = f"""
WITH {_LATEST}
SELECT reading_id, model, label, prediction,
       CASE WHEN prediction = 1 AND label = 1 THEN 'TP' WHEN prediction = 0 AND label = 0 THEN 'TN'
            WHEN prediction = 1 AND label = 0 THEN 'FP' WHEN prediction = 0 AND label = 1 THEN 'FN' END AS outcome
FROM pairs
"""

CONFUSION_COUNTS_SQL = f"""
WITH {_LATEST}
SELECT model, count(*) FILTER (WHERE prediction = 1 AND label = 1) AS tp,
       count(*) FILTER (WHERE prediction = 0 AND label = 0) AS tn,
       count(*) FILTER (WHERE prediction = 1 AND label = 0) AS fp,
       count(*) FILTER (WHERE prediction = 0 AND label = 1) AS fn
FROM pairs GROUP BY model
"""

PER_UNIT_CONFUSION_COUNTS_SQL = f"""
WITH {_LATEST},
units AS (SELECT DISTINCT reading_id, unit_code FROM reading_origins)
SELECT model, unit_code, count(*) FILTER (WHERE prediction = 1 AND label = 1) AS tp,
       count(*) FILTER (WHERE prediction = 0 AND label = 0) AS tn,
       count(*) FILTER (WHERE prediction = 1 AND label = 0) AS fp,
       count(*) FILTER (WHERE prediction = 0 AND label = 1) AS fn
FROM pairs JOIN units USING (reading_id) GROUP BY model, unit_code
"""

SENSITIVITY_SPECIFICITY_SQL = f"""
WITH c AS ({CONFUSION_COUNTS_SQL})
SELECT model, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS sensitivity,
       CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS specificity FROM c
"""

ACCURACY_ERROR_SQL = f"""
WITH {_LATEST}
SELECT model, count(*) AS n, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy,
       1 - avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS error_rate
FROM pairs GROUP BY model
"""

ORPHAN_PREDICTIONS_SQL = """
SELECT reading_id, model, count(*) AS n_rows FROM reading_predictions
WHERE reading_id NOT IN (SELECT reading_id FROM reactor_readings)
GROUP BY reading_id, model
"""

LATEST_PREDICTIONS_SQL = """
SELECT reading_id, model, prediction, scored_at FROM (
  SELECT *, row_number() OVER (PARTITION BY reading_id, model ORDER BY scored_at DESC) AS r
  FROM reading_predictions) WHERE r = 1
"""

_SENSORS = ("power_range_sensor_1, power_range_sensor_2, power_range_sensor_3, power_range_sensor_4, "
            "pressure_sensor_1, pressure_sensor_2, pressure_sensor_3, pressure_sensor_4, "
            "vibration_sensor_1, vibration_sensor_2, vibration_sensor_3, vibration_sensor_4")

MISCLASSIFIED_READINGS_SQL = f"""
WITH {_LATEST},
readings AS (SELECT DISTINCT * FROM reactor_readings)
SELECT p.reading_id, p.model, p.status, p.prediction,
       CASE WHEN p.prediction = 1 THEN 'FP' ELSE 'FN' END AS outcome, {_SENSORS}
FROM pairs p JOIN readings r USING (reading_id)
WHERE p.prediction <> p.label
"""

PREDICTION_PREVIEW_SQL = f"""
WITH {_LATEST.replace("FROM reading_predictions)", "FROM reading_predictions WHERE model = 'decision_tree')")},
readings AS (SELECT DISTINCT * FROM reactor_readings)
SELECT p.reading_id, p.prediction, p.label, [{_SENSORS}] AS features
FROM pairs p JOIN readings r USING (reading_id)
ORDER BY p.reading_id LIMIT 35
"""
