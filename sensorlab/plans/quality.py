"""Audit jobs: missing values, label values, unusable readings and copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlab.operators import quality
from sensorlab.sources import tables
from sensorlab.sources.sinks import written
from sensorlab.workspace import join_path, run_dir

LABEL = "status"


def missing_value_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NaN and NULL counts of every column of the labelled readings."""
    return quality.missing_counts(tables.readings(spark, tables_dir))


def missing_value_audit_big(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NaN and NULL counts of every column of the large readings file."""
    return quality.missing_counts(tables.big_readings(spark, tables_dir))


def status_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every label value of the large file as written, its rows and validity."""
    return quality.label_value_counts(tables.big_readings(spark, tables_dir), LABEL)


def status_label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label values numbered from 0 by falling frequency."""
    return quality.label_index(tables.readings(spark, tables_dir), LABEL)


def unusable_readings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Readings a model cannot take, with the reason, written apart from the usable ones.

    The table ``readings`` of the folder has one partition for each.
    """
    features = tables.sensor_columns(spark, tables_dir)
    df = tables.readings(spark, tables_dir)
    folder = out_dir if out_dir is not None else run_dir(spark, "unusable_readings")
    tagged = quality.tag_usability(df.distinct(), LABEL, features)
    usable = ~F.col("bad_label") & (F.size("missing_features") == 0)
    path = join_path(folder, "readings")
    tagged.withColumn("usable", usable).write.partitionBy("usable").parquet(path)
    checked = spark.read.schema(tagged.schema.add("usable", "boolean")).parquet(path)
    return checked.where("not usable").select("reading_id", LABEL, "bad_label", "missing_features")


def big_readings_dedup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The large file with one row per record, written as a table."""
    df = tables.big_readings(spark, tables_dir)
    return written(spark, tables.distinct_readings(df, "record_id"), "big_readings_dedup", out_dir)


MISSING_VALUE_AUDIT_SQL = """
SELECT column_name, n_nan, n_null FROM (
  SELECT 'reading_id' AS column_name, 0::BIGINT AS n_nan, count(*) FILTER (WHERE reading_id IS NULL) AS n_null FROM reactor_readings
  UNION ALL SELECT 'status', 0, count(*) FILTER (WHERE status IS NULL) FROM reactor_readings
  UNION ALL SELECT name, count(*) FILTER (WHERE isnan(x)), count(*) FILTER (WHERE x IS NULL)
  FROM (SELECT * EXCLUDE (reading_id, status) FROM reactor_readings)
       UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS(*)))
  GROUP BY name)
"""

STATUS_VALUE_COUNTS_SQL = """
SELECT status, count(*) AS n, coalesce(status IN ('Normal', 'Abnormal'), false) AS is_valid
FROM reactor_readings_big GROUP BY status
"""

STATUS_LABEL_INDEX_SQL = """
SELECT status, n, (row_number() OVER (ORDER BY n DESC, status) - 1)::DOUBLE AS label_index
FROM (SELECT status, count(*) AS n FROM reactor_readings WHERE status IS NOT NULL GROUP BY status)
"""

_SENSORS = ["power_range_sensor_1", "power_range_sensor_2", "power_range_sensor_3", "power_range_sensor_4",
            "pressure_sensor_1", "pressure_sensor_2", "pressure_sensor_3", "pressure_sensor_4",
            "vibration_sensor_1", "vibration_sensor_2", "vibration_sensor_3", "vibration_sensor_4"]


def _missing(name: str) -> str:
    # NaN is tested through its text form (see the note in the distribution SQL).
    return f"{name} IS NULL OR lower({name}::VARCHAR) IN ('nan', '-nan')"


UNUSABLE_READINGS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM reactor_readings),
t AS (
  SELECT reading_id, status, NOT coalesce(status IN ('Normal', 'Abnormal'), false) AS bad_label,
         list_filter([{', '.join(f"CASE WHEN {_missing(s)} THEN '{s}' END" for s in _SENSORS)}],
                     lambda x: x IS NOT NULL) AS missing_features
  FROM r)
SELECT * FROM t WHERE bad_label OR len(missing_features) > 0
"""

BIG_READINGS_DEDUP_SQL = "SELECT DISTINCT * FROM reactor_readings_big"

MISSING_VALUE_AUDIT_BIG_SQL = """
SELECT column_name, n_nan, n_null FROM (
  SELECT 'record_id' AS column_name, 0::BIGINT AS n_nan, count(*) FILTER (WHERE record_id IS NULL) AS n_null
  FROM reactor_readings_big
  UNION ALL SELECT 'unit_code', 0, count(*) FILTER (WHERE unit_code IS NULL) FROM reactor_readings_big
  UNION ALL SELECT 'read_at', 0, count(*) FILTER (WHERE read_at IS NULL) FROM reactor_readings_big
  UNION ALL SELECT 'status', 0, count(*) FILTER (WHERE status IS NULL) FROM reactor_readings_big
  UNION ALL SELECT name, count(*) FILTER (WHERE isnan(x)), count(*) FILTER (WHERE x IS NULL)
  FROM (SELECT * EXCLUDE (record_id, unit_code, read_at, status) FROM reactor_readings_big)
       UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS(*)))
  GROUP BY name)
"""
