"""Numbering the rows of a table of any size in one global order.

A window without a partition sorts all rows in one task.  Here the rows are
sorted into ranges, every range numbers its own rows, and the rows of earlier
ranges are added.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlab.workspace import materialize


def numbered(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name``: each row's place from 0 in the given order.

    The order must tell all rows apart, or equal rows get their places in any
    order.  The driver sees one count per range, at most as many as there are
    shuffle partitions.
    """
    ranges = materialize(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    sizes = {r["_range"]: r["n"] for r in ranges.groupBy("_range").agg(F.count("*").alias("n")).collect()}
    filled = sorted(sizes)
    before = dict(zip(filled, accumulate((sizes[r] for r in filled), initial=0)))
    offsets = F.lit([before.get(r, 0) for r in range(max(filled, default=0) + 1)]).cast("array<long>")
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1
    return ranges.withColumn(name, F.get(offsets, F.col("_range")) + within).drop("_range")
