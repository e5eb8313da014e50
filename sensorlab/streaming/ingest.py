"""Streaming ingest of delivered CSV lines.

A line may arrive before its delivery's header line.  Each micro-batch adds
its headers to a table of headers, then joins its lines, and those still
waiting, to all headers so far.  Lines with a header are parsed as in the
batch ingest; the others wait in a table for the next micro-batch.  Every
table has one folder per micro-batch, and a replayed batch rewrites its own
folders only, so every line lands exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlab.functions.columns import col
from sensorlab.sources import delivered_csv as csv
from sensorlab.sources import tables
from sensorlab.streaming.runner import read_stream, run_available
from sensorlab.workspace import join_path, materialize, path_exists, run_dir


def stream_readings_ingest(spark: SparkSession, tables_dir: str, folder: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed readings parsed continuously from delivered lines; bad lines quarantined."""
    features = tables.sensor_columns(spark, tables_dir)
    folder = folder if folder is not None else run_dir(spark, "stream_readings_ingest")
    lines = read_stream(spark, tables_dir, tables.READING_FILES, max_files_per_trigger)

    def publish(batch: DataFrame, batch_id: int) -> None:
        def keep(rows: DataFrame, table: str) -> None:
            rows.write.mode("overwrite").parquet(join_path(folder, table, f"batch={batch_id}"))

        keep(csv.headers(batch), "headers")
        headers = spark.read.parquet(join_path(folder, "headers")).drop("batch")
        body = batch.where("line_no > 1")
        waited = join_path(folder, "waiting", f"batch={batch_id - 1}")
        if path_exists(spark, waited):
            body = body.unionByName(spark.read.schema(body.schema).parquet(waited))
        parsed = materialize(csv.parse_data_lines(csv.skip_non_data(body.join(headers, csv.DELIVERY)), features))
        keep(csv.accepted(parsed, features), "readings")
        keep(csv.rejected(parsed), "quarantine")
        keep(body.join(headers, csv.DELIVERY, "left_anti"), "waiting")

    run_available(lines.select(*csv.DELIVERY, "line_no", "line").writeStream.foreachBatch(publish),
                  join_path(folder, "checkpoint"))
    readings = join_path(folder, "readings")
    if not path_exists(spark, readings):
        return csv.accepted(csv.parse_lines(tables.reading_files(spark, tables_dir).limit(0), features), features)
    return spark.read.parquet(readings).select(*csv.DELIVERY, "line_no", csv.LABEL, *[col(f) for f in features])
