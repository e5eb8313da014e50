"""The current state of every reactor unit, kept while records stream in.

A unit's current stretch can only be changed by records that are as late as
the last record of its other class, so each micro-batch keeps those and
forgets the rest.  Every micro-batch writes a folder of its own and reads the
one before it; a replayed batch rewrites its own folder only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlab.operators import sequences
from sensorlab.sources import tables
from sensorlab.streaming.runner import read_stream, run_available
from sensorlab.workspace import join_path, path_exists, run_dir


def stream_unit_status(spark: SparkSession, tables_dir: str, folder: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """A board of every unit: whether it is normal or abnormal now, since when, and for how many records."""
    folder = folder if folder is not None else run_dir(spark, "stream_unit_status")
    board = join_path(folder, "board")
    stream = read_stream(spark, tables_dir, tables.BIG_READINGS, max_files_per_trigger)
    records = stream.select("unit_code", "record_id", "read_at", "status")

    def stretches(batch_id: int) -> str:
        return join_path(folder, "stretches", f"batch={batch_id}")

    def publish(batch: DataFrame, batch_id: int) -> None:
        if path_exists(spark, stretches(batch_id - 1)):
            batch = batch.unionByName(spark.read.schema(batch.schema).parquet(stretches(batch_id - 1)))
        sequences.current_stretches(batch).write.mode("overwrite").parquet(stretches(batch_id))
        kept = spark.read.schema(records.schema).parquet(stretches(batch_id))
        sequences.unit_board(kept).write.mode("overwrite").parquet(board)

    run_available(records.writeStream.foreachBatch(publish), join_path(folder, "checkpoint"))
    if not path_exists(spark, board):
        return sequences.unit_board(tables.big_readings(spark, tables_dir).limit(0))
    return spark.read.parquet(board)


UNIT_STATUS_SQL = """
WITH records AS (SELECT DISTINCT unit_code, record_id, read_at, status FROM reactor_readings_big
                 WHERE status IN ('Normal', 'Abnormal')),
placed AS (SELECT *, last_value(status) OVER (PARTITION BY unit_code ORDER BY read_at, record_id
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS now,
                  row_number() OVER (PARTITION BY unit_code ORDER BY read_at, record_id) AS place FROM records),
stretch AS (SELECT *, max(CASE WHEN status != now THEN place ELSE 0 END) OVER (PARTITION BY unit_code) AS before
            FROM placed)
SELECT unit_code, now AS status, min(read_at) AS since, max(read_at) AS last_read_at, count(*) AS n_records
FROM stretch WHERE place > before GROUP BY unit_code, now
"""
