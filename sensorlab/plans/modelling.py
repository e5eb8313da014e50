"""Model jobs: feature vectors, label index, classifiers, comparison and scoring.

Usable readings have the label Normal or Abnormal exactly and all twelve
sensors present; copies of a reading count once.  The split is the keyed
70/30 split with seed 26.  Fitted pipelines are saved under the run folder
so that later scoring jobs can load them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlab.operators import evaluation, models, split
from sensorlab.sources import tables
from sensorlab.sources.sinks import written
from sensorlab.workspace import join_path, materialize, run_dir

LABEL = "status"
#: Parts of the training readings for cross-validation, dealt by a hash unrelated to the split's.
FOLDS, FOLD_SEED = 3, 27


def usable_split(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, tuple[str, ...]]:
    features = tables.sensor_columns(spark, tables_dir)
    rows = models.usable_rows(tables.readings(spark, tables_dir), "reading_id", LABEL, features)
    return split.keyed_split(rows, "reading_id"), features


def feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One feature array per complete reading, sensors in catalogue order."""
    features = tables.sensor_columns(spark, tables_dir)
    rows = models.complete_rows(tables.readings(spark, tables_dir), "reading_id", features)
    return rows.select("reading_id", models.feature_array(features).alias("features"))


def prepared_readings(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, tuple[str, ...]]:
    """The usable readings with their ``split``, de-duplicated and written once for all models of a job.

    Written rows lie in as many partitions as their size needs, which every
    optimiser step has to visit.
    """
    rows, features = usable_split(spark, tables_dir)
    return materialize(rows.select("reading_id", LABEL, *features, "split")), features


def fit_on_training(rows: DataFrame, features: tuple[str, ...], name: str, model_dir: str | None = None) -> PipelineModel:
    """The named model fitted on the training part of prepared readings, saved under ``model_dir`` when given."""
    model = models.fit(rows.filter(F.col("split") == "train"), LABEL, features, models.estimator(name, len(features)))
    if model_dir is not None:
        model.write().overwrite().save(join_path(model_dir, name))
    return model


def train_model(spark: SparkSession, tables_dir: str, name: str,
                model_dir: str | None = None) -> tuple[PipelineModel, DataFrame]:
    """The named model fitted on the usable training readings, and the usable test readings."""
    rows, features = prepared_readings(spark, tables_dir)
    return fit_on_training(rows, features, name, model_dir), rows.filter(F.col("split") == "test")


def model_comparison(spark: SparkSession, tables_dir: str, model_dir: str) -> DataFrame:
    """Fit the three models on the same prepared readings and compare them on the test part."""
    rows, features = prepared_readings(spark, tables_dir)
    test = rows.filter(F.col("split") == "test")
    scored = [models.score(fit_on_training(rows, features, name, model_dir), test)
              .select(F.lit(name).alias("model"), "label", "prediction") for name in models.MODEL_NAMES]
    return models.comparison(reduce(DataFrame.unionByName, scored))


def _classifier(spark: SparkSession, tables_dir: str, name: str, model_dir: str | None) -> DataFrame:
    model, test = train_model(spark, tables_dir, name, model_dir)
    return models.score(model, test).select("reading_id", "label", "prediction")


def decision_tree_classifier(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Test-split predictions of a decision tree fitted on the training split."""
    return _classifier(spark, tables_dir, "decision_tree", model_dir)


def linear_svm_classifier(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Test-split predictions of a linear SVM fitted on the training split."""
    return _classifier(spark, tables_dir, "linear_svm", model_dir)


def neural_net_classifier(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Test-split predictions of a 12-9-8-2 perceptron fitted on the training split."""
    return _classifier(spark, tables_dir, "neural_net", model_dir)


def classifier_evaluation_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the three models on the training split and compare them on the test split.

    The split sizes per class are written beside the comparison table.
    """
    folder = out_dir if out_dir is not None else run_dir(spark, "classifier_evaluation_report")
    all_rows = split.keyed_split(tables.readings(spark, tables_dir), "reading_id")
    written(spark, split.split_counts(all_rows, LABEL), "classifier_evaluation_report", folder, "split_counts")
    comparison = model_comparison(spark, tables_dir, join_path(folder, "models"))
    return written(spark, comparison, "classifier_evaluation_report", folder, "comparison")


def big_readings_scoring(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         model_path: str | None = None) -> DataFrame:
    """Score every complete record of the large file with the linear SVM, written."""
    folder = out_dir if out_dir is not None else run_dir(spark, "big_readings_scoring")
    if model_path is None:
        model, _ = train_model(spark, tables_dir, "linear_svm", join_path(folder, "models"))
    else:
        model = PipelineModel.load(model_path)
    features = tables.sensor_columns(spark, tables_dir)
    records = models.complete_rows(tables.big_readings(spark, tables_dir), "record_id", features)
    scored = models.predict_only(model, records).select("record_id", "unit_code", "prediction")
    return written(spark, scored, "big_readings_scoring", folder, "scored")


def model_selection_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Choose among classifiers and settings by cross-validation; measure the winner on the test split.

    Each candidate predicts every training reading after training on the other
    folds.  The one with the fewest wrong is fitted on all training readings,
    measured once on the test readings and saved under ``out_dir``.
    """
    folder = out_dir if out_dir is not None else run_dir(spark, "model_selection_run")
    rows, features = usable_split(spark, tables_dir)
    fold = F.pmod(split.split_bucket(F.col("reading_id"), FOLD_SEED), F.lit(FOLDS))
    rows = written(spark, rows.withColumn("fold", fold), "model_selection_run", folder, "readings")
    train, candidates = rows.filter(F.col("split") == "train"), models.candidates(len(features))
    validated = []
    for k in range(FOLDS):
        others, own = materialize(train.filter(F.col("fold") != k)), train.filter(F.col("fold") == k)
        for name, classifier in candidates.items():
            validated.append(models.score(models.fit(others, LABEL, features, classifier), own)
                             .select(F.lit(name).alias("candidate"), "label", "prediction"))
    errors = evaluation.accuracy(reduce(DataFrame.unionByName, validated), by=["candidate"]).select(
        "candidate", F.col("n").alias("n_validated"), F.col("error_rate").alias("cv_error"))
    errors = written(spark, errors, "model_selection_run", folder, "validation")
    best = errors.orderBy("cv_error", "candidate").first()["candidate"]  # one row per candidate
    model = models.fit(train, LABEL, features, candidates[best])
    model.write().save(join_path(folder, "model"))
    tested = models.score(model, rows.filter(F.col("split") == "test")).agg(
        F.avg((F.col("label") != F.col("prediction")).cast("double")).alias("error")).first()["error"]
    chosen = F.col("candidate") == best
    return written(spark, errors.select("*", chosen.alias("chosen"), F.when(chosen, F.lit(tested)).alias("test_error")),
                   "model_selection_run", folder, "comparison")


_SENSORS = ["power_range_sensor_1", "power_range_sensor_2", "power_range_sensor_3", "power_range_sensor_4",
            "pressure_sensor_1", "pressure_sensor_2", "pressure_sensor_3", "pressure_sensor_4",
            "vibration_sensor_1", "vibration_sensor_2", "vibration_sensor_3", "vibration_sensor_4"]

# NaN is tested through its text form: DuckDB folds isnan() from Parquet
# column statistics, which do not record NaN.
FEATURE_VECTORS_SQL = f"""
SELECT reading_id, [{', '.join(_SENSORS)}] AS features
FROM (SELECT DISTINCT * FROM reactor_readings)
WHERE {' AND '.join(f"{s} IS NOT NULL AND lower({s}::VARCHAR) NOT IN ('nan', '-nan')" for s in _SENSORS)}
"""
