"""Report jobs: the per-class statistics table, its CSV export and the whole run.

The whole run is the complete analysis as one job: load the
labelled readings, audit missing values, then write the per-class
statistics table, the box-plot numbers, the correlation cells, the split
counts and the model comparison, each as a table of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlab.operators import correlation, distribution, models, profile, quality, reshape, split
from sensorlab.plans import modelling
from sensorlab.sources import tables
from sensorlab.sources.csv_files import csv_scan
from sensorlab.sources.sinks import report_write, written
from sensorlab.workspace import join_path, run_dir

LABEL = "status"


def statistics_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows mean, min, 50%, max, mode and var per class, one column per sensor."""
    features = tables.sensor_columns(spark, tables_dir)
    prof = profile.class_profile(tables.readings(spark, tables_dir), LABEL, features)
    return reshape.stats_transpose(prof, LABEL, features)


def class_statistics_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Audit missing values, then write the per-class statistics table."""
    folder = out_dir if out_dir is not None else run_dir(spark, "class_statistics_report")
    df = tables.readings(spark, tables_dir)
    written(spark, quality.missing_counts(df), "class_statistics_report", folder, "missing_values")
    return written(spark, statistics_table(spark, tables_dir), "class_statistics_report", folder, "statistics")


def statistics_schema(features) -> T.StructType:
    return T.StructType([T.StructField(LABEL, T.StringType()), T.StructField("statistic", T.StringType())]
                        + [T.StructField(f, T.DoubleType()) for f in features])


def statistics_csv_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the statistics table as a CSV folder with one header row, and read it back.

    The table has a dozen rows, so it is written as one part file: one
    header row, and the sensors' names unchanged in it.
    """
    features = tables.sensor_columns(spark, tables_dir)
    folder = out_dir if out_dir is not None else run_dir(spark, "statistics_csv_export")
    path = join_path(folder, "statistics_csv")
    report_write(statistics_table(spark, tables_dir).coalesce(1), path, fmt="csv")
    return csv_scan(spark, path, statistics_schema(features))


def reactor_analysis_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole analysis; returns ``artifact, path, n_rows`` for every table written."""
    features = tables.sensor_columns(spark, tables_dir)
    folder = out_dir if out_dir is not None else run_dir(spark, "reactor_analysis_run")
    df = tables.readings(spark, tables_dir)
    outputs = {}

    def keep(name: str, result: DataFrame) -> None:
        outputs[name] = written(spark, result, "reactor_analysis_run", folder, name)

    keep("missing_values", quality.missing_counts(df))
    prof = profile.class_profile(df, LABEL, features)
    keep("class_statistics", reshape.stats_transpose(prof, LABEL, features))
    keep("box_plot", distribution.box_stats(df, LABEL, features))
    keep("correlation", correlation.correlation_cells(df, features))
    keep("split_counts", split.split_counts(split.keyed_split(df, "reading_id"), LABEL))
    keep("model_comparison", modelling.model_comparison(spark, tables_dir, join_path(folder, "models")))
    summary = None
    for name, table in outputs.items():
        one = table.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("artifact"), F.lit(join_path(folder, name)).alias("path"), "n_rows")
        summary = one if summary is None else summary.unionByName(one)
    return summary


def _statistics_table_sql() -> str:
    from sensorlab.plans.profiling import CLASS_PROFILE_SQL

    names = ["power_range_sensor_1", "power_range_sensor_2", "power_range_sensor_3", "power_range_sensor_4",
             "pressure_sensor_1", "pressure_sensor_2", "pressure_sensor_3", "pressure_sensor_4",
             "vibration_sensor_1", "vibration_sensor_2", "vibration_sensor_3", "vibration_sensor_4"]
    rows = " UNION ALL ".join(
        f"SELECT status, '{label}' AS statistic, feature, {source} AS v FROM p"
        for label, source in (("mean", "mean"), ("min", "min"), ("50%", "median"), ("max", "max"),
                              ("mode", "mode"), ("var", "variance")))
    cols = ", ".join(f"max(v) FILTER (WHERE feature = '{n}') AS {n}" for n in names)
    return f"WITH p AS ({CLASS_PROFILE_SQL}), s AS ({rows}) SELECT status, statistic, {cols} FROM s GROUP BY status, statistic"


CLASS_STATISTICS_REPORT_SQL = _statistics_table_sql()
