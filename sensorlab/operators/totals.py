"""Whole-table totals: row count and per-feature extremes, sums and means.

All totals are built-in aggregates in one pass: each task folds its rows
into one partial row, so the work is spread over the whole cluster and the
result does not depend on how the input is split into files or partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlab.functions.columns import all_present, clean, col


def totals_aggregates(features: Sequence[str]) -> list[Column]:
    """The aggregate expressions behind ``column_totals`` (one wide row)."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for j, f in enumerate(features):
        x = clean(f)
        aggs += [F.count(x).alias(f"n_{j}"), F.min(x).alias(f"min_{j}"),
                 F.max(x).alias(f"max_{j}"), F.sum(x).alias(f"sum_{j}")]
    return aggs


def totals_rows(wide: DataFrame, features: Sequence[str]) -> DataFrame:
    """Unpivot the wide totals row into one row per feature."""
    cells = [F.struct(F.lit(f).alias("feature"), F.col("n_rows").alias("n_rows"),
                      F.col(f"n_{j}").alias("n_values"), F.col(f"min_{j}").alias("min"),
                      F.col(f"max_{j}").alias("max"), F.col(f"sum_{j}").alias("sum"),
                      F.try_divide(F.col(f"sum_{j}"), F.col(f"n_{j}")).alias("mean"))
             for j, f in enumerate(features)]
    return wide.select(F.inline(F.array(*cells)))


def column_totals(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """``feature, n_rows, n_values, min, max, sum, mean`` for each feature.

    NULL and NaN are skipped; ``mean`` is ``sum / n_values`` and every
    statistic is NULL for a feature without values.
    """
    return totals_rows(df.agg(*totals_aggregates(features)), features)


def row_count(df: DataFrame) -> DataFrame:
    """``n``: rows in the whole table."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def row_extremes(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """``extreme`` ('max', 'min') and the features of the greatest and smallest row.

    Only rows with every feature present take part; rows compare
    lexicographically in feature order, as whole tuples compare.
    """
    row = F.struct(*[col(f).alias(f"c{j}") for j, f in enumerate(features)])
    complete = df.filter(all_present(features))
    wide = complete.agg(F.max(row).alias("hi"), F.min(row).alias("lo"))
    cells = [F.struct(F.lit(name).alias("extreme"),
                      *[F.col(f"{side}.c{j}").alias(f) for j, f in enumerate(features)])
             for name, side in (("max", "hi"), ("min", "lo"))]
    return wide.select(F.inline(F.array(*cells)))
