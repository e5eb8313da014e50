"""Idempotent upserts into Parquet tables partitioned by a key bucket.

A kept table is partitioned by ``_bucket``, a hash of its key modulo a fixed
bucket count (choose it when the table is created, so that a bucket holds
about a gigabyte; every later upsert must use the same count).  An upsert
reads only the buckets its updates touch (the touched bucket numbers, at
most the bucket count, filter the partition column, so the scan prunes the
rest), merges old and new rows, stages the merged buckets as Parquet under
the checkpoint folder, and rewrites exactly those buckets with dynamic
partition overwrite.  The write uses the ``rebalance`` hint, so adaptive
execution splits a bucket that holds a large share of the rows over several
tasks.  Untouched buckets are never rewritten.  Re-running an upsert with
the same input gives the same table, and a run stopped half-way is
completed by running it again, because each rewritten bucket is computed
from the old rows plus the full input.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlab.functions.columns import col
from sensorlab.workspace import checkpoint_root, join_path

BUCKET = "_bucket"
BUCKETS = 64


def bucket_of(key: str, buckets: int = BUCKETS):
    return F.pmod(F.xxhash64(col(key)), F.lit(buckets)).cast("int")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")) or (
        fs.exists(hpath) and len(fs.listStatus(hpath)) > 0)


def _stage(spark: SparkSession, df: DataFrame) -> DataFrame:
    stage = join_path(checkpoint_root(spark), "sensorlab", "staging", uuid.uuid4().hex)
    df.write.parquet(stage)
    return spark.read.parquet(stage)


def _rewrite(spark: SparkSession, path: str, merged: DataFrame, touched: Sequence[int] = ()) -> DataFrame:
    staged = _stage(spark, merged)
    (staged.hint("rebalance", BUCKET).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(path))
    # A dynamic overwrite leaves a bucket alone that has no rows left; it is overwritten by itself.
    filled = {r[0] for r in staged.select(BUCKET).distinct().collect()} if touched else set()
    for bucket in sorted(set(touched) - filled):
        staged.drop(BUCKET).limit(0).write.mode("overwrite").parquet(join_path(path, f"{BUCKET}={bucket}"))
    return spark.read.schema(staged.schema).parquet(path).drop(BUCKET)


def _touched(spark: SparkSession, path: str, updates: DataFrame) -> tuple[DataFrame | None, DataFrame]:
    if not _exists(spark, path):
        return None, updates
    # At most one number per bucket, so the list is bounded by the bucket count.
    touched = [r[0] for r in updates.select(BUCKET).distinct().collect()]
    old = spark.read.parquet(path).filter(F.col(BUCKET).isin(touched))
    return old, updates


def upsert_latest(spark: SparkSession, path: str, updates: DataFrame, keys: Sequence[str],
                  order: str, bucket_key: str, buckets: int = BUCKETS) -> DataFrame:
    """Keep, per ``keys``, the row with the greatest ``order`` among old and new rows.

    Rows equal in ``keys`` and ``order`` must be copies.
    """
    keys = list(keys)
    updates = updates.withColumn(BUCKET, bucket_of(bucket_key, buckets))
    old, new = _touched(spark, path, updates)
    rows = new if old is None else old.unionByName(new.select(*old.columns))
    others = [c for c in rows.columns if c not in keys and c not in (order, BUCKET)]
    # Plain values aggregate in hash maps; a struct of them would be sorted.
    merged = rows.groupBy(*[col(k) for k in keys], col(BUCKET)).agg(
        F.max(col(order)).alias(order), *[F.max_by(col(c), col(order)).alias(c) for c in others])
    names = [c for c in updates.columns if c != BUCKET]
    return _rewrite(spark, path, merged.select(*[col(c) for c in names], col(BUCKET)))


def upsert_latest_group(spark: SparkSession, path: str, updates: DataFrame, group: str,
                        version: str, versions: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Keep, per ``group``, all rows of the greatest ``version`` among old and new rows.

    Used to replace a file's rows when the file is delivered again.
    ``versions`` lists every group of the input with its version, also those
    without rows in ``updates``: their older rows go too.  The latest version
    per group is an aggregate joined back to the rows, so a group with very
    many rows never sits in one window partition.
    """
    updates = updates.withColumn(BUCKET, bucket_of(group, buckets))
    versions = versions.select(col(group), col(version)).distinct()
    rows, touched = updates, []
    if _exists(spark, path):
        # At most one number per bucket, so the list is bounded by the bucket count.
        numbers = versions.select(bucket_of(group, buckets).alias(BUCKET)).distinct().collect()
        touched = [r[0] for r in numbers]
        old = spark.read.schema(updates.schema).parquet(path).filter(F.col(BUCKET).isin(touched))
        # A version that the input carries again replaces its old rows, so a
        # re-run neither doubles nor loses them.
        rows = old.join(versions, [group, version], "left_anti").select(*updates.columns).unionByName(updates)
        touched = [r[0] for r in old.select(BUCKET).distinct().collect()]
    latest = (rows.select(col(group), col(version)).unionByName(versions)
              .groupBy(col(group)).agg(F.max(col(version)).alias("_v")))
    kept = rows.join(latest, [group]).filter(col(version) == F.col("_v")).drop("_v")
    return _rewrite(spark, path, kept.select(*[col(c) for c in updates.columns]), touched)
