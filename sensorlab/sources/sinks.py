"""Writing result tables.

Results are written as Parquet (the default) or as a CSV folder with one
header row.  ``written`` writes a job's result under the run folder and
returns the table read back, which also cuts the plan's lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlab.workspace import join_path, run_dir


def report_write(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Save ``df`` at ``path`` as Parquet or as CSV with a header row.

    CSV numbers are written with Spark's shortest round-trip double format,
    so reading the folder back gives the same doubles; leading and trailing
    blanks of names and texts are kept, as labels and headers may carry them.
    """
    writer = df.write.mode(mode)
    if fmt == "csv":
        (writer.option("header", True).option("emptyValue", "")
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(path))
    else:
        writer.format(fmt).save(path)


def written(spark: SparkSession, df: DataFrame, job: str, out_dir: str | None = None,
            name: str = "result") -> DataFrame:
    """Write ``df`` as the table ``name`` of a run of ``job`` and read it back."""
    folder = out_dir if out_dir is not None else run_dir(spark, job)
    path = join_path(folder, name)
    report_write(df, path)
    return spark.read.parquet(path)
