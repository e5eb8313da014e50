"""Where jobs keep their intermediate and output tables.

Jobs cut long lineages and write result tables under the shared folder the
cluster names in ``spark.checkpoint.dir``.  The setting is read from the
session; only a local session (tests, a laptop) without it gets a fresh
folder of its own.  Every run writes into a new sub-folder, so a job never
overwrites or removes a path it did not make in that run.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up if the session has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="sensorlab-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the checkpoint root."""
    root = checkpoint_root(spark)
    return _join(root, "sensorlab", job, uuid.uuid4().hex)


def materialize(df: DataFrame) -> DataFrame:
    """Write an intermediate result to the checkpoint folder and read it back.

    The result is computed once and survives executor loss, and Spark plans
    later joins by its real size.
    """
    path = run_dir(df.sparkSession, "intermediate")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _join(root: str, *parts: str) -> str:
    if "://" in root:
        return root.rstrip("/") + "/" + "/".join(parts)
    return os.path.join(root, *parts)


def join_path(root: str, *parts: str) -> str:
    """Join folder names under a local path or a URI."""
    return _join(root, *parts)


def _file_system(spark: SparkSession, path: str):
    """The file system of a path, as Spark reads it, and the path itself."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    files, hadoop_path = _file_system(spark, path)
    return files.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    files, hadoop_path = _file_system(spark, path)
    return files.exists(hadoop_path) and files.getFileStatus(hadoop_path).isDirectory()
