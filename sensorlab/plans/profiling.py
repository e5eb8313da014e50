"""Per-class profiling jobs over the labelled and the large readings tables.

Each job reads a folder of tables (``tables_dir``) and returns its result
table.  The classes are the labels ``Normal`` and ``Abnormal`` exactly; the
features are the sensor columns in catalogue order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlab.functions.labels import ABNORMAL
from sensorlab.functions.columns import col
from sensorlab.operators import profile
from sensorlab.sources import tables
from sensorlab.sources.sinks import written

LABEL = "status"


def _readings(spark: SparkSession, tables_dir: str):
    return tables.readings(spark, tables_dir), tables.sensor_columns(spark, tables_dir)


def _big(spark: SparkSession, tables_dir: str):
    return tables.big_readings(spark, tables_dir), tables.sensor_columns(spark, tables_dir)


def class_slice(spark: SparkSession, tables_dir: str, value: str = ABNORMAL) -> DataFrame:
    """The readings of one class, label dropped, repeats kept."""
    df, features = _readings(spark, tables_dir)
    return profile.class_slice(df.select("reading_id", LABEL, *[col(f) for f in features]), LABEL, value)


def class_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, minimum and maximum of every sensor per class."""
    df, features = _readings(spark, tables_dir)
    return profile.class_summary(df, LABEL, features)


def class_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact lower median of every sensor per class, an observed value."""
    df, features = _readings(spark, tables_dir)
    return profile.class_median(df, LABEL, features)


def class_median_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch median of every sensor per class over the large file."""
    df, features = _big(spark, tables_dir)
    return profile.class_median_approx(df, LABEL, features)


def value_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each distinct value of each sensor occurs per class."""
    df, features = _readings(spark, tables_dir)
    cells = profile.class_cells(df, LABEL, features)
    return (profile.value_counts(cells, [LABEL, "feature"])
            .select(LABEL, "feature", F.col("x").alias("value"), "n"))


def class_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent value of every sensor per class, ties to the smallest."""
    df, features = _readings(spark, tables_dir)
    return profile.class_mode(df, LABEL, features)


def class_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population variance of every sensor per class."""
    df, features = _readings(spark, tables_dir)
    return profile.class_variance(df, LABEL, features)


def class_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six statistics of every sensor per class of the labelled readings."""
    df, features = _readings(spark, tables_dir)
    return profile.class_profile(df, LABEL, features)


def class_profile_big(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The six statistics of every sensor per class of the large file, written as a table."""
    df, features = _big(spark, tables_dir)
    result = profile.class_profile(df, LABEL, features)
    return written(spark, result, "class_profile_big", out_dir)


def top_values(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k most frequent values of every sensor per class of the large file."""
    df, features = _big(spark, tables_dir)
    return profile.top_values(df, LABEL, features, k)


# Reference SQL (DuckDB) for the profiling jobs.  Views carry the table
# names; ``_CELLS`` is the non-missing sensor values of the two classes.
_SENSORS = ("power_range_sensor_1, power_range_sensor_2, power_range_sensor_3, power_range_sensor_4, "
            "pressure_sensor_1, pressure_sensor_2, pressure_sensor_3, pressure_sensor_4, "
            "vibration_sensor_1, vibration_sensor_2, vibration_sensor_3, vibration_sensor_4")


def _cells_sql(table: str) -> str:
    return f"""
  SELECT status, feature, CASE WHEN isnan(x) THEN NULL ELSE x END AS x
  FROM (SELECT status, {_SENSORS} FROM {table} WHERE status IN ('Normal', 'Abnormal'))
  UNPIVOT INCLUDE NULLS (x FOR feature IN ({_SENSORS}))"""


def _profile_sql(table: str) -> str:
    return f"""
WITH cells AS ({_cells_sql(table)}),
stats AS (
  SELECT status, feature, count(x) AS n, avg(x) AS mean, min(x) AS min, max(x) AS max,
         var_pop(x) AS variance
  FROM cells GROUP BY status, feature),
ordered AS (
  SELECT status, feature, x,
         row_number() OVER (PARTITION BY status, feature ORDER BY x) AS rn,
         count(*) OVER (PARTITION BY status, feature) AS cnt
  FROM cells WHERE x IS NOT NULL),
medians AS (SELECT status, feature, x AS median FROM ordered WHERE rn = CAST(ceil(cnt / 2) AS BIGINT)),
freq AS (SELECT status, feature, x, count(*) AS c FROM cells WHERE x IS NOT NULL GROUP BY ALL),
modes AS (
  SELECT status, feature, x AS mode, c FROM (
    SELECT *, row_number() OVER (PARTITION BY status, feature ORDER BY c DESC, x) AS r FROM freq)
  WHERE r = 1)
SELECT s.status, s.feature, s.n, s.mean, s.min, m.median, s.max, o.mode, s.variance
FROM stats s LEFT JOIN medians m USING (status, feature) LEFT JOIN modes o USING (status, feature)
"""


CLASS_PROFILE_SQL = _profile_sql("reactor_readings")
CLASS_PROFILE_BIG_SQL = _profile_sql("reactor_readings_big")

CLASS_SUMMARY_SQL = f"""
WITH cells AS ({_cells_sql("reactor_readings")})
SELECT status, feature, count(x) AS n, avg(x) AS mean, min(x) AS min, max(x) AS max
FROM cells GROUP BY status, feature HAVING count(x) > 0
"""

CLASS_VARIANCE_SQL = f"""
WITH cells AS ({_cells_sql("reactor_readings")})
SELECT status, feature, count(x) AS n, var_pop(x) AS variance
FROM cells GROUP BY status, feature HAVING count(x) > 0
"""

CLASS_MEDIAN_SQL = f"""
WITH cells AS ({_cells_sql("reactor_readings")}),
ordered AS (
  SELECT status, feature, x,
         row_number() OVER (PARTITION BY status, feature ORDER BY x) AS rn,
         count(*) OVER (PARTITION BY status, feature) AS n
  FROM cells WHERE x IS NOT NULL)
SELECT status, feature, n, x AS median FROM ordered WHERE rn = CAST(ceil(n / 2) AS BIGINT)
"""

CLASS_MODE_SQL = f"""
WITH cells AS ({_cells_sql("reactor_readings")}),
freq AS (SELECT status, feature, x, count(*) AS c FROM cells WHERE x IS NOT NULL GROUP BY ALL)
SELECT status, feature, x AS mode, c AS n FROM (
  SELECT *, row_number() OVER (PARTITION BY status, feature ORDER BY c DESC, x) AS r FROM freq)
WHERE r = 1
"""

VALUE_FREQUENCIES_SQL = f"""
WITH cells AS ({_cells_sql("reactor_readings")})
SELECT status, feature, x AS value, count(*) AS n FROM cells WHERE x IS NOT NULL
GROUP BY status, feature, x
"""

TOP_VALUES_SQL = f"""
WITH cells AS ({_cells_sql("reactor_readings_big")}),
freq AS (SELECT status, feature, x, count(*) AS c FROM cells WHERE x IS NOT NULL GROUP BY ALL)
SELECT status, feature, CAST(r AS INTEGER) AS rank, x AS value, c AS n FROM (
  SELECT *, row_number() OVER (PARTITION BY status, feature ORDER BY c DESC, x) AS r FROM freq)
WHERE r <= 5
"""

CLASS_SLICE_SQL = f"""
SELECT reading_id, {_SENSORS} FROM reactor_readings WHERE status = 'Abnormal'
"""

CLASS_SUMMARY_BIG_SQL = f"""
WITH cells AS ({_cells_sql("reactor_readings_big")})
SELECT status, feature, count(x) AS n, avg(x) AS mean, min(x) AS min, max(x) AS max, var_pop(x) AS variance
FROM cells GROUP BY status, feature HAVING count(x) > 0
"""
