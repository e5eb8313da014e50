"""Running streaming jobs to completion over a table folder.

A table is read as a file stream: every Parquet file landing in the table's
folder is new input (a table stored as a single file is read through a
one-file glob).  Jobs run with ``availableNow`` triggers: each run processes
everything that has arrived, in as many micro-batches as the source limits
allow, and stops.  Progress lives in the checkpoint folder, so a stopped run
resumes where the last committed micro-batch ended, and sinks are written so
that a replayed micro-batch replaces its own output instead of adding to it.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from sensorlab.sources import tables
from sensorlab.workspace import is_folder


def stream_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Path for a file stream over a table: its folder, or a glob of its single file."""
    path = tables.table_path(spark, tables_dir, name)
    return path if is_folder(spark, path) else path.removesuffix(".parquet") + "[.]parquet"


def read_stream(spark: SparkSession, tables_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over a table, with the table's schema (no inference)."""
    schema = tables.read_table(spark, tables_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, tables_dir, name))


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything that has arrived, then stop; raise if the query failed."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


@contextmanager
def state_store(spark: SparkSession, provider: str):
    """Use ``provider`` for the state of queries started inside the block.

    A query records its provider in its checkpoint when it starts, so the
    session's own setting is restored as soon as the block ends.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    spark.conf.set(key, provider)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
