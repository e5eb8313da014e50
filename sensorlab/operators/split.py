"""Reproducible train/test splits.

A keyed split puts a row in ``train`` when a hash of the seed and the row's
key falls below the training share, so the split depends on the key alone:
copies of a row land together and file layout or partitioning cannot change
it.  ``randomSplit`` depends on partitioning, so it is only the fallback
for tables without a key, after the input is checkpointed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlab.functions.columns import col
from sensorlab.functions.labels import CLASSES
from sensorlab.workspace import materialize

SEED = 26


def split_bucket(key: Column, seed: int = SEED) -> Column:
    """0..99 from the first 8 hex digits of md5('<seed>:<key>'), read unsigned."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(100))


def split_name(key: Column, train_share: int = 70, seed: int = SEED) -> Column:
    return F.when(split_bucket(key, seed) < F.lit(train_share), F.lit("train")).otherwise(F.lit("test"))


def keyed_split(df: DataFrame, key: str, train_share: int = 70, seed: int = SEED) -> DataFrame:
    """``df`` plus a ``split`` column, 'train' or 'test'."""
    return df.withColumn("split", split_name(col(key), train_share, seed))


def random_split(df: DataFrame, weights: Sequence[float] = (0.7, 0.3), seed: int = SEED):
    """Seeded ``randomSplit`` of a checkpointed copy, for tables without a key."""
    return materialize(df).randomSplit(list(weights), seed)


def split_counts(df: DataFrame, label: str, split: str = "split",
                 classes: Sequence[str] = CLASSES, splits: Sequence[str] = ("train", "test")) -> DataFrame:
    """``split, label, is_total, n``: rows per split and class, plus split totals.

    One global aggregate of conditional counts; missing combinations are 0.
    """
    aggs, cells = [], []
    for s in splits:
        in_split = col(split) == F.lit(s)
        for c in classes:
            name = f"n_{len(aggs)}"
            aggs.append(F.count_if(in_split & (col(label) == F.lit(c))).alias(name))
            cells.append(F.struct(F.lit(s).alias(split), F.lit(c).alias(label),
                                  F.lit(False).alias("is_total"), F.col(name).cast("long").alias("n")))
        name = f"n_{len(aggs)}"
        aggs.append(F.count_if(in_split).alias(name))
        cells.append(F.struct(F.lit(s).alias(split), F.lit(None).cast("string").alias(label),
                              F.lit(True).alias("is_total"), F.col(name).cast("long").alias("n")))
    return df.agg(*aggs).select(F.inline(F.array(*cells)))
