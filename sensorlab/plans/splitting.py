"""Keyed train/test split jobs of the labelled readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlab.operators import split
from sensorlab.sources import tables

LABEL = "status"


def keyed_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with its 70/30 split, seed 26, repeats included."""
    df = tables.readings(spark, tables_dir).select("reading_id", LABEL)
    return split.keyed_split(df, "reading_id")


def split_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per split and class, plus split totals."""
    df = split.keyed_split(tables.readings(spark, tables_dir).select("reading_id", LABEL), "reading_id")
    return split.split_counts(df, LABEL)


_BUCKET = "(('0x' || substr(md5('26:' || reading_id::VARCHAR), 1, 8))::BIGINT % 100)"

KEYED_SPLIT_SQL = f"""
SELECT reading_id, status, CASE WHEN {_BUCKET} < 70 THEN 'train' ELSE 'test' END AS split
FROM reactor_readings
"""

SPLIT_COUNTS_SQL = f"""
WITH s AS ({KEYED_SPLIT_SQL}), sp AS (SELECT * FROM (VALUES ('train'), ('test')) t(split))
SELECT sp.split, c.status, false AS is_total,
       (SELECT count(*) FROM s WHERE s.split = sp.split AND s.status = c.status) AS n
FROM sp, (VALUES ('Normal'), ('Abnormal')) c(status)
UNION ALL
SELECT sp.split, NULL, true, (SELECT count(*) FROM s WHERE s.split = sp.split) FROM sp
"""
