"""Running aggregates over the large readings file read as a stream.

Each job keeps one wide aggregate row in the state store (complete output
mode: the result is a dozen or two rows whatever the input size) and, per
micro-batch, overwrites its small result table with the current totals.
Rewriting the whole result makes a replayed micro-batch harmless.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlab.functions.columns import col
from sensorlab.functions.labels import in_classes
from sensorlab.operators import profile, quality, totals
from sensorlab.sources import tables
from sensorlab.streaming.runner import read_stream, run_available
from sensorlab.workspace import join_path, path_exists, run_dir

LABEL = "status"


def running_aggregate(spark: SparkSession, stream: DataFrame, aggregates: list,
                      to_rows: Callable[[DataFrame], DataFrame], folder: str,
                      empty: DataFrame) -> DataFrame:
    """Maintain ``to_rows(agg(stream))`` as the table ``folder/result``."""
    result = join_path(folder, "result")

    def publish(batch: DataFrame, batch_id: int) -> None:
        to_rows(batch).write.mode("overwrite").parquet(result)

    writer = stream.agg(*aggregates).writeStream.outputMode("complete").foreachBatch(publish)
    run_available(writer, join_path(folder, "checkpoint"))
    if not path_exists(spark, result):
        to_rows(empty.agg(*aggregates)).write.mode("overwrite").parquet(result)
    return spark.read.parquet(result)


def stream_totals(spark: SparkSession, tables_dir: str, folder: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Running row count and per-sensor min, max, sum and mean of the large file."""
    features = tables.sensor_columns(spark, tables_dir)
    folder = folder if folder is not None else run_dir(spark, "stream_totals")
    stream = read_stream(spark, tables_dir, tables.BIG_READINGS, max_files_per_trigger)
    empty = tables.big_readings(spark, tables_dir).limit(0)
    return running_aggregate(spark, stream, totals.totals_aggregates(features),
                             lambda wide: totals.totals_rows(wide, features), folder, empty)


def stream_class_summary(spark: SparkSession, tables_dir: str, folder: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Running per-class count, mean, min, max and population variance of every sensor."""
    features = tables.sensor_columns(spark, tables_dir)
    folder = folder if folder is not None else run_dir(spark, "stream_class_summary")
    stream = read_stream(spark, tables_dir, tables.BIG_READINGS, max_files_per_trigger)
    stream = stream.filter(in_classes(col(LABEL)))
    empty = tables.big_readings(spark, tables_dir).limit(0)

    def rows(wide: DataFrame) -> DataFrame:
        return (profile.class_stats_rows(wide, LABEL, features).filter(F.col("n") > 0)
                .select(LABEL, "feature", "n", "mean", "min", "max", "variance"))

    return running_aggregate(spark, stream, profile.class_stats_aggregates(LABEL, features), rows, folder, empty)


def stream_missing_audit(spark: SparkSession, tables_dir: str, folder: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Running NaN and NULL counts of every column of the large file."""
    folder = folder if folder is not None else run_dir(spark, "stream_missing_audit")
    stream = read_stream(spark, tables_dir, tables.BIG_READINGS, max_files_per_trigger)
    names = list(stream.columns)
    empty = tables.big_readings(spark, tables_dir).limit(0)
    return running_aggregate(spark, stream, quality.missing_aggregates(stream.schema, names),
                             lambda wide: quality.missing_rows(wide, names), folder, empty)
