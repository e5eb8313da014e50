"""Jobs that judge labels and models by readings the models were not trained on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlab.functions.labels import label_value
from sensorlab.operators import models
from sensorlab.operators.ranking import numbered
from sensorlab.operators.sequences import utc_day
from sensorlab.plans.modelling import FOLDS, LABEL, usable_split
from sensorlab.sources import tables
from sensorlab.sources.sinks import written
from sensorlab.workspace import join_path, materialize, run_dir


def label_review_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """How many of three classifiers, trained on other readings, disagree with each usable reading's label.

    Readings against which all three speak are ``suspect``; they lie in a
    partition of their own in the table ``readings`` under ``out_dir``, for review.
    """
    folder = out_dir if out_dir is not None else run_dir(spark, "label_review_run")
    usable, features = usable_split(spark, tables_dir)
    # Dealt out in turn, so that every model has all but a third of the readings.
    dealt = numbered(usable.drop("split"), [F.xxhash64("reading_id"), F.col("reading_id")], "place")
    rows = materialize(dealt.withColumn("fold", F.pmod("place", F.lit(FOLDS))).drop("place"))
    judged = []
    for k in range(FOLDS):
        others, own = rows.where(F.col("fold") != k), rows.where(F.col("fold") == k)
        against = F.lit(0)
        for name in models.MODEL_NAMES:
            model = models.fit(others, LABEL, features, models.estimator(name, len(features)))
            kept = own.columns
            own = models.score(model, own).select(*kept, F.col("prediction").alias(name))
            against += (F.col(name) != label_value(F.col(LABEL))).cast("int")
        judged.append(own.select("reading_id", LABEL, against.alias("n_against")))
    path = join_path(folder, "readings")
    result = reduce(DataFrame.unionByName, judged).withColumn("suspect", F.col("n_against") == len(models.MODEL_NAMES))
    result.write.partitionBy("suspect").parquet(path)
    return spark.read.schema(result.schema).parquet(path)


def quarterly_backtest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """How well a linear SVM trained on all earlier quarters judges each quarter's readings, written.

    Readings without a known time are left out.  A quarter is not judged if
    all readings before it have the same label.
    """
    folder = out_dir if out_dir is not None else run_dir(spark, "quarterly_backtest")
    usable, features = usable_split(spark, tables_dir)
    times = tables.distinct_readings(tables.origins(spark, tables_dir)).select(
        "reading_id", F.trunc(F.date_from_unix_date(utc_day().cast("int")), "quarter").alias("quarter_start"))
    rows = materialize(usable.join(times, "reading_id").select("reading_id", LABEL, *features, "quarter_start"))
    # One row for each quarter and label.
    sizes = rows.groupBy("quarter_start", LABEL).count().orderBy("quarter_start").collect()
    quarters = sorted({r["quarter_start"] for r in sizes})
    report, scored = [], []
    for quarter in quarters[1:]:
        before = [r for r in sizes if r["quarter_start"] < quarter]
        report.append((quarter, sum(r["count"] for r in before),
                       sum(r["count"] for r in sizes if r["quarter_start"] == quarter)))
        if len({r[LABEL] for r in before}) > 1:
            model = models.fit(rows.where(F.col("quarter_start") < F.lit(quarter)), LABEL, features, models.linear_svm())
            scored.append(models.score(model, rows.where(F.col("quarter_start") == F.lit(quarter)))
                          .select("quarter_start", "label", "prediction"))
    report = spark.createDataFrame(report, "quarter_start date, n_train long, n_test long")
    nothing = spark.createDataFrame([], "quarter_start date, label double, prediction double")
    wrong = (F.col("label") != F.col("prediction")).cast("double")
    errors = reduce(DataFrame.unionByName, scored, nothing).groupBy("quarter_start").agg(
        F.avg(wrong).alias("error_rate"), F.avg(F.when(F.col("label") == 0, wrong)).alias("missed_abnormal"))
    return written(spark, report.join(errors, "quarter_start", "left"), "quarterly_backtest", folder, "report")
