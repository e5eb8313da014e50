"""From delivered CSV files to a verdict per file.

The latest delivery of every file is parsed, its complete readings are scored
with a linear SVM fitted on the labelled readings, and each file's abnormal
readings are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlab.functions.columns import all_present
from sensorlab.functions.labels import is_class, label_value
from sensorlab.operators import models
from sensorlab.plans.ingest import ingest
from sensorlab.plans.modelling import LABEL, train_model
from sensorlab.sources import delivered_csv as csv
from sensorlab.sources import tables
from sensorlab.sources.sinks import written
from sensorlab.workspace import join_path, run_dir


def delivered_files_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per file: its latest delivery's rejected, accepted, scored, abnormal and wrongly predicted lines.

    Readings, quarantine, scored lines, report and model are kept under
    ``out_dir``.  Lines without a class label are scored too, but cannot be
    wrong.
    """
    folder = out_dir if out_dir is not None else run_dir(spark, "delivered_files_run")
    features = tables.sensor_columns(spark, tables_dir)
    lines = csv.latest_deliveries(tables.reading_files(spark, tables_dir))
    good, bad = ingest(spark, lines, features, folder)
    model, _ = train_model(spark, tables_dir, "linear_svm", join_path(folder, "models"))
    scored = written(spark, models.predict_only(model, good.filter(all_present(features)))
                     .select(*csv.DELIVERY, "line_no", LABEL, "prediction"), "delivered_files_run", folder, "scored")
    labelled = is_class(F.col(LABEL))
    counts = [
        bad.groupBy("file_name").agg(F.count("*").alias("n_rejected")),
        good.groupBy("file_name").agg(F.count("*").alias("n_accepted")),
        scored.groupBy("file_name").agg(
            F.count("*").alias("n_scored"), F.count_if(F.col("prediction") == 0).alias("n_abnormal"),
            F.count_if(labelled).alias("n_labelled"),
            F.count_if(labelled & (F.col("prediction") != label_value(F.col(LABEL)))).alias("n_wrong")),
    ]
    report = lines.groupBy("file_name").agg(F.max("received_at").alias("received_at"))
    for one in counts:
        report = report.join(one, "file_name", "left")
    return written(spark, report.fillna(0), "delivered_files_run", folder, "report")
