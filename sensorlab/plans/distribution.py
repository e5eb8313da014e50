"""Box-plot, correlation and whole-table total jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlab.operators import correlation, distribution, totals
from sensorlab.sources import tables
from sensorlab.sources.sinks import written
from sensorlab.workspace import materialize

LABEL = "status"


def box_plot_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exact box-plot numbers per label value and sensor of the labelled readings, written."""
    features = tables.sensor_columns(spark, tables_dir)
    stats = distribution.box_stats(tables.readings(spark, tables_dir), LABEL, features)
    return written(spark, stats, "box_plot_report", out_dir)


def box_plot_report_big(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact box-plot numbers per label value and sensor of the large file."""
    features = tables.sensor_columns(spark, tables_dir)
    return distribution.box_stats(tables.big_readings(spark, tables_dir), LABEL, features)


def box_plot_stats_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch box-plot numbers of the large file; whiskers exact given the quartiles."""
    features = tables.sensor_columns(spark, tables_dir)
    return distribution.box_stats(tables.big_readings(spark, tables_dir), LABEL, features, exact=False)


def box_plot_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value a per-class box plot of the labelled readings draws beyond its whiskers."""
    features = tables.sensor_columns(spark, tables_dir)
    df = tables.readings(spark, tables_dir)
    stats = materialize(distribution.box_stats(df, LABEL, features))
    return distribution.box_outliers(df, "reading_id", LABEL, features, stats)


def correlation_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pearson r of every sensor pair of the labelled readings, written."""
    features = tables.sensor_columns(spark, tables_dir)
    cells = correlation.correlation_cells(tables.readings(spark, tables_dir), features)
    return written(spark, cells, "correlation_report", out_dir)


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sensor correlation matrix of the labelled readings as a square table."""
    features = tables.sensor_columns(spark, tables_dir)
    return correlation.correlation_matrix(tables.readings(spark, tables_dir), features)


def correlation_big(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson r of every sensor pair of the large file."""
    features = tables.sensor_columns(spark, tables_dir)
    return correlation.correlation_cells(tables.big_readings(spark, tables_dir), features)


def big_file_totals(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Row count and per-sensor min, max, sum and mean of the large file, written."""
    features = tables.sensor_columns(spark, tables_dir)
    df = tables.big_readings(spark, tables_dir).drop(LABEL)
    return written(spark, totals.column_totals(df, features), "big_file_totals", out_dir)


def row_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lexicographically greatest and smallest complete sensor row of the large file."""
    features = tables.sensor_columns(spark, tables_dir)
    return totals.row_extremes(tables.big_readings(spark, tables_dir), features)


_SENSOR_LIST = ["power_range_sensor_1", "power_range_sensor_2", "power_range_sensor_3",
                "power_range_sensor_4", "pressure_sensor_1", "pressure_sensor_2",
                "pressure_sensor_3", "pressure_sensor_4", "vibration_sensor_1",
                "vibration_sensor_2", "vibration_sensor_3", "vibration_sensor_4"]
_SENSORS = ", ".join(_SENSOR_LIST)


def _nan_to_null(name: str) -> str:
    # NaN is tested through its text form: DuckDB folds isnan() inside CASE
    # from Parquet column statistics, which do not record NaN.
    return f"CASE WHEN lower({name}::VARCHAR) IN ('nan', '-nan') THEN NULL ELSE {name} END"


def _box_sql(table: str) -> str:
    return f"""
WITH cells AS (
  SELECT status, feature, x FROM (
    SELECT status, {_SENSORS} FROM {table} WHERE status IS NOT NULL)
  UNPIVOT (x FOR feature IN ({_SENSORS}))
  WHERE NOT isnan(x)),
q AS (
  SELECT status, feature, count(*) AS n, quantile_cont(x, 0.25) AS q1,
         quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
  FROM cells GROUP BY status, feature),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q)
SELECT f.status, f.feature, f.n, f.q1, f.median, f.q3,
       least(min(x) FILTER (WHERE x >= lf), q1) AS whisker_low,
       greatest(max(x) FILTER (WHERE x <= hf), q3) AS whisker_high,
       count(*) FILTER (WHERE x < lf OR x > hf) AS n_outliers
FROM f JOIN cells c USING (status, feature)
GROUP BY f.status, f.feature, f.n, f.q1, f.median, f.q3
"""


BOX_PLOT_REPORT_SQL = _box_sql("reactor_readings")
BOX_PLOT_REPORT_BIG_SQL = _box_sql("reactor_readings_big")


def _corr_sql(table: str) -> str:
    cleaned = ", ".join(f"{_nan_to_null(s)} AS {s}" for s in _SENSOR_LIST)
    pairs = " UNION ALL ".join(
        f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, "
        f"CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
        f"THEN {'1.0' if a == b else f'regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a}))'} "
        f"END AS r FROM c"
        for a in _SENSOR_LIST for b in _SENSOR_LIST)
    return f"WITH c AS (SELECT {cleaned} FROM {table}) {pairs}"


CORRELATION_REPORT_SQL = _corr_sql("reactor_readings")
CORRELATION_BIG_SQL = _corr_sql("reactor_readings_big")

BIG_FILE_TOTALS_SQL = " UNION ALL ".join(
    f"SELECT '{s}' AS feature, count(*) AS n_rows, count(v) AS n_values, min(v) AS min, "
    f"max(v) AS max, sum(v) AS sum, sum(v) / count(v) AS mean FROM "
    f"(SELECT {_nan_to_null(s)} AS v FROM reactor_readings_big)"
    for s in _SENSOR_LIST)

ROW_EXTREMES_SQL = f"""
WITH complete AS (
  SELECT {_SENSORS} FROM reactor_readings_big
  WHERE {' AND '.join(f"{s} IS NOT NULL AND lower({s}::VARCHAR) NOT IN ('nan', '-nan')" for s in _SENSOR_LIST)})
SELECT * FROM (SELECT 'max' AS extreme, * FROM complete ORDER BY {', '.join(f'{s} DESC' for s in _SENSOR_LIST)} LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'min' AS extreme, * FROM complete ORDER BY {_SENSORS} LIMIT 1)
"""

BOX_PLOT_OUTLIERS_SQL = f"""
WITH box AS ({BOX_PLOT_REPORT_SQL}),
cells AS (
  SELECT reading_id, status, feature, x FROM (
    SELECT reading_id, status, {_SENSORS} FROM reactor_readings WHERE status IS NOT NULL)
  UNPIVOT (x FOR feature IN ({_SENSORS}))
  WHERE NOT isnan(x))
SELECT c.reading_id, c.status, c.feature, c.x AS value,
       CASE WHEN c.x < b.whisker_low THEN 'low' ELSE 'high' END AS side
FROM cells c JOIN box b USING (status, feature)
WHERE c.x < b.whisker_low OR c.x > b.whisker_high
"""

CORRELATION_MATRIX_SQL = (
    f"WITH cells AS ({CORRELATION_REPORT_SQL}) SELECT feature_a AS feature, "
    + ", ".join(f"max(r) FILTER (WHERE feature_b = '{b}') AS {b}" for b in _SENSOR_LIST)
    + " FROM cells GROUP BY feature_a")


def unit_monthly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reactor unit and calendar month: count, mean and variance of every sensor.

    Repeated records count once.  A unit whose means or variances move
    from month to month is drifting or failing.
    """
    from sensorlab.operators.drift import unit_period_profile

    features = tables.sensor_columns(spark, tables_dir)
    records = tables.distinct_readings(tables.big_readings(spark, tables_dir), "record_id")
    return unit_period_profile(records, "unit_code", "read_at", features)


UNIT_MONTHLY_PROFILE_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM reactor_readings_big),
cells AS (
  SELECT unit_code, date_trunc('month', read_at AT TIME ZONE 'UTC') AS period_start, feature,
         CASE WHEN isnan(x) THEN NULL ELSE x END AS x
  FROM (SELECT unit_code, read_at, {_SENSORS} FROM r)
  UNPIVOT INCLUDE NULLS (x FOR feature IN ({_SENSORS})))
SELECT unit_code, period_start, feature, count(x) AS n, avg(x) AS mean, var_pop(x) AS variance
FROM cells GROUP BY unit_code, period_start, feature
"""
