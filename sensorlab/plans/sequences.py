"""Jobs that follow each unit's readings over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlab.functions.columns import col
from sensorlab.functions.labels import NORMAL
from sensorlab.operators import alarms, distribution, sequences
from sensorlab.plans.distribution import BOX_PLOT_REPORT_BIG_SQL
from sensorlab.sources import tables
from sensorlab.sources.sinks import written


def stuck_sensor_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of more than two neighbouring records in which a unit's sensor never moved."""
    records = tables.big_readings(spark, tables_dir).distinct()
    runs = sequences.stuck_runs(records, tables.sensor_columns(spark, tables_dir))
    return runs.select("unit_code", "feature", "first_record_id", "value", "started_at", "ended_at", "n_records")


def early_warning_signs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which sensors shift in a unit's last normal record before it turns abnormal."""
    records = tables.big_readings(spark, tables_dir).distinct()
    return sequences.warning_signs(records, tables.sensor_columns(spark, tables_dir))


def sensor_gap_fill(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The large file with missing sensor values replaced by the unit's last known ones, written.

    The classifiers can then score records that would be left out as incomplete.
    """
    features = tables.sensor_columns(spark, tables_dir)
    records = tables.distinct_readings(tables.big_readings(spark, tables_dir), "record_id")
    filled = sequences.fill_gaps(records, features)
    return written(spark, filled.select("record_id", "unit_code", "read_at", "status", *[col(f) for f in features],
                                        "filled_features"), "sensor_gap_fill", out_dir)


def incident_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every abnormal incident of every unit, with the sensor that stood out most, written.

    A sensor stands out by its mean over the incident, measured from the median
    of all normal records in units of their interquartile range.
    """
    features = tables.sensor_columns(spark, tables_dir)
    big = tables.big_readings(spark, tables_dir)
    stretches = sequences.abnormal_stretches(tables.distinct_readings(big, "record_id"), features)
    normal = distribution.box_cells(big.where(F.col("status") == NORMAL), "status", features)
    # One row for each sensor.
    usual = {r["feature"]: r for r in distribution.exact_quartiles(normal, ["status", "feature"]).collect()}
    spread = [(f, usual[f]["median"], usual[f]["q3"] - usual[f]["q1"]) if f in usual else (f, None, None) for f in features]
    led = stretches.withColumn("lead", sequences.lead_feature(F.col("means"), spread))
    return written(spark, led.select("unit_code", "first_record_id", "started_at", "ended_at", "n_records",
                                     F.col("lead.feature").alias("lead_feature"), "lead.deviation"), "incident_log", out_dir)


def alarm_limits(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each sensor's best alarm limit over the large file, and how well it tells abnormal records, written."""
    records = tables.distinct_readings(tables.big_readings(spark, tables_dir), "record_id")
    return written(spark, alarms.alarm_limits(records, tables.sensor_columns(spark, tables_dir)), "alarm_limits", out_dir)


_CELLS = """
records AS (SELECT DISTINCT * FROM reactor_readings_big),
cells AS (
  SELECT record_id, unit_code, read_at, status, name AS feature,
         CASE WHEN lower(x::VARCHAR) NOT IN ('nan', '-nan') THEN x + 0.0 END AS value
  FROM records UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS(* EXCLUDE (record_id, unit_code, read_at, status)))))"""

STUCK_SENSOR_RUNS_SQL = f"""
WITH {_CELLS},
placed AS (
  SELECT *, row_number() OVER (PARTITION BY unit_code, feature ORDER BY read_at, record_id)
            - row_number() OVER (PARTITION BY unit_code, feature, value ORDER BY read_at, record_id) AS island
  FROM cells WHERE value IS NOT NULL)
SELECT unit_code, feature, arg_min(record_id, (read_at, record_id)) AS first_record_id, value,
       min(read_at) AS started_at, max(read_at) AS ended_at, count(*) AS n_records
FROM placed GROUP BY unit_code, feature, value, island HAVING count(*) > 2
"""

EARLY_WARNING_SIGNS_SQL = f"""
WITH {_CELLS},
following AS (
  SELECT record_id, lead(status) OVER (PARTITION BY unit_code ORDER BY read_at, record_id) AS next_status
  FROM records WHERE status IN ('Normal', 'Abnormal')),
signs AS (
  SELECT feature, count(value) FILTER (WHERE next_status = 'Abnormal') AS n_before,
         avg(value) FILTER (WHERE next_status = 'Abnormal') AS mean_before,
         count(value) FILTER (WHERE next_status = 'Normal') AS n_steady,
         avg(value) FILTER (WHERE next_status = 'Normal') AS mean_steady,
         stddev_pop(value) FILTER (WHERE next_status = 'Normal') AS spread
  FROM cells JOIN following USING (record_id) WHERE status = 'Normal' GROUP BY feature)
SELECT * EXCLUDE (spread), (mean_before - mean_steady) / nullif(spread, 0) AS shift FROM signs
"""

_SENSORS = [f"{kind}_sensor_{n}" for kind in ("power_range", "pressure", "vibration") for n in (1, 2, 3, 4)]


def _known(sensor: str) -> str:
    return f"CASE WHEN lower({sensor}::VARCHAR) NOT IN ('nan', '-nan') THEN {sensor} END"


_FILLED = ", ".join(f"last_value({_known(s)} IGNORE NULLS) OVER so_far AS {s}" for s in _SENSORS)
_REPLACED = ", ".join(f"CASE WHEN ({_known('r.' + s)}) IS NULL AND f.{s} IS NOT NULL THEN '{s}' END" for s in _SENSORS)
SENSOR_GAP_FILL_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM reactor_readings_big),
f AS (SELECT record_id, unit_code, read_at, status, {_FILLED} FROM r
      WINDOW so_far AS (PARTITION BY unit_code ORDER BY read_at, record_id ROWS UNBOUNDED PRECEDING))
SELECT f.*, list_filter([{_REPLACED}], lambda x: x IS NOT NULL) AS filled_features FROM f JOIN r USING (record_id)
"""

INCIDENT_LOG_SQL = f"""
WITH {_CELLS},
placed AS (
  SELECT *, row_number() OVER (PARTITION BY unit_code ORDER BY read_at, record_id)
            - row_number() OVER (PARTITION BY unit_code, status ORDER BY read_at, record_id) AS island,
         min(CASE WHEN status = 'Normal' THEN read_at END) OVER (
           PARTITION BY unit_code ORDER BY read_at, record_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS ended
  FROM records WHERE status IN ('Normal', 'Abnormal')),
incidents AS (
  SELECT unit_code, island, arg_min(record_id, (read_at, record_id)) AS first_record_id, min(read_at) AS started_at,
         min(ended) AS ended_at, count(*) AS n_records
  FROM placed WHERE status = 'Abnormal' GROUP BY unit_code, island),
usual AS (SELECT feature, median, q3 - q1 AS spread FROM ({BOX_PLOT_REPORT_BIG_SQL}) WHERE status = 'Normal' AND q3 > q1),
away AS (
  SELECT p.unit_code, p.island, feature, (avg(value) - any_value(median)) / any_value(spread) AS deviation
  FROM placed p JOIN cells USING (record_id) JOIN usual USING (feature)
  WHERE p.status = 'Abnormal' AND value IS NOT NULL GROUP BY p.unit_code, p.island, feature),
leads AS (
  SELECT unit_code, island, arg_max(feature, abs(deviation)) AS lead_feature,
         arg_max(deviation, abs(deviation)) AS deviation FROM away GROUP BY unit_code, island)
SELECT unit_code, first_record_id, started_at, ended_at, n_records, lead_feature, deviation
FROM incidents LEFT JOIN leads USING (unit_code, island)
"""
