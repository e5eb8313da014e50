"""Streaming evaluation and scoring.

``stream_confusion_counts`` reduces each micro-batch to its latest scoring of
every (reading, model) pair and keeps those in a table with one folder per
batch; a replayed batch rewrites its own folder.  The counts come from the
latest scorings of all batches, so arrival order and retries do not matter.

``stream_scoring`` drops repeated records (state keyed by record id, in
RocksDB because it grows with the records) and scores complete records with a
fitted pipeline into a Parquet file sink, whose commit log writes each record
exactly once.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from sensorlab.functions.columns import all_present
from sensorlab.operators import evaluation, models
from sensorlab.sources import tables
from sensorlab.streaming.runner import read_stream, run_available, state_store
from sensorlab.workspace import join_path, path_exists, run_dir

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_confusion_counts(spark: SparkSession, tables_dir: str, folder: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Each model's TP, TN, FP and FN over the latest stored predictions, kept current."""
    folder = folder if folder is not None else run_dir(spark, "stream_confusion_counts")
    latest = join_path(folder, "latest")
    stream = read_stream(spark, tables_dir, tables.PREDICTIONS, max_files_per_trigger)

    def publish(batch: DataFrame, batch_id: int) -> None:
        evaluation.latest_predictions(batch).write.mode("overwrite").parquet(join_path(latest, f"batch={batch_id}"))

    run_available(stream.writeStream.foreachBatch(publish), join_path(folder, "checkpoint"))
    arrived = spark.read.schema(stream.schema).parquet(latest) if path_exists(spark, latest) else (
        tables.predictions(spark, tables_dir).limit(0))
    return evaluation.confusion_counts(evaluation.evaluable_pairs(
        evaluation.latest_predictions(arrived), tables.readings(spark, tables_dir)))


def stream_scoring(spark: SparkSession, tables_dir: str, folder: str | None = None,
                   model_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Score each distinct complete record of the large file once, as it arrives."""
    from sensorlab.plans.modelling import train_model

    folder = folder if folder is not None else run_dir(spark, "stream_scoring")
    if model_path is None:
        # The model is trained once per job folder; a resumed run reuses it.
        saved = join_path(folder, "models", "linear_svm")
        # The marker is written after the model, so a save that was stopped half-way does not count.
        complete = join_path(folder, "models", "linear_svm_complete")
        if path_exists(spark, join_path(complete, "_SUCCESS")):
            model = PipelineModel.load(saved)
        else:
            model, _ = train_model(spark, tables_dir, "linear_svm", join_path(folder, "models"))
            spark.range(1).write.mode("overwrite").parquet(complete)
    else:
        model = PipelineModel.load(model_path)
    features = tables.sensor_columns(spark, tables_dir)
    records = read_stream(spark, tables_dir, tables.BIG_READINGS, max_files_per_trigger)
    distinct = records.filter(all_present(features)).dropDuplicates(["record_id"])
    scored = models.predict_only(model, distinct).select("record_id", "unit_code", "prediction")
    out = join_path(folder, "scored")
    with state_store(spark, ROCKSDB):
        run_available(scored.writeStream.outputMode("append").format("parquet").option("path", out),
                      join_path(folder, "checkpoint"))
    if not path_exists(spark, out):
        return spark.createDataFrame([], "record_id long, unit_code string, prediction double")
    return spark.read.parquet(out)
