"""Readers for the sensor tables.

Every table is a Parquet file or folder named after the table inside one
tables folder.  Readers only build lazy scans, so the optimizer prunes the
columns a job does not use and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlab.workspace import path_exists

READINGS = "reactor_readings"
BIG_READINGS = "reactor_readings_big"
READING_FILES = "reading_files"
PREDICTIONS = "reading_predictions"
CHANNELS = "sensor_channels"
ORIGINS = "reading_origins"
ARRIVALS = "record_arrivals"


def table_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """The table's folder if there is one, else its Parquet file (or folder with that ending)."""
    plain = tables_dir.rstrip("/") + "/" + name
    return plain if path_exists(spark, plain) else plain + ".parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazy scan of one table of the folder."""
    return spark.read.parquet(table_path(spark, tables_dir, name))


def sensor_columns(spark: SparkSession, tables_dir: str) -> tuple[str, ...]:
    """The sensor column names in catalogue position order.

    The catalogue is a fixed table of a dozen rows describing the schema of
    every readings table.
    """
    rows = read_table(spark, tables_dir, CHANNELS).select("column_name", "position").orderBy("position").collect()
    return tuple(r["column_name"] for r in rows)


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, READINGS)


def big_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, BIG_READINGS)


def reading_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, READING_FILES)


def predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PREDICTIONS)


def origins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ORIGINS)


def arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ARRIVALS)


def channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CHANNELS)


def distinct_readings(df: DataFrame, key: str = "reading_id") -> DataFrame:
    """One row per key.  Rows sharing a key are copies, so any one is kept.

    ``dropDuplicates`` is an aggregate with a map-side combine: a key that
    holds a large share of the rows collapses before the shuffle.
    """
    return df.dropDuplicates([key])
