"""Pearson correlation of every pair of features, pairwise complete.

Every row emits one cell per unordered feature pair (upper triangle,
diagonal included) holding the pair's two values, and one grouped
aggregate of the numerically stable ``regr_*`` co-moments runs per pair,
skipping cells where either value is NULL or NaN.  The map-side combine
folds each task's rows into one partial row per pair before the shuffle,
so the shuffle carries pairs x tasks rows whatever the input size, and the
plan stays small however many pairs there are.  The lower triangle mirrors
the upper, so the result is exactly symmetric; a pair with fewer than two
complete rows or a constant feature has r NULL, and the diagonal is 1
elsewhere.

For hundreds of complete features, ``pyspark.ml.stat.Correlation`` on an
assembled vector scales better, because the pair count grows with the
square of the features.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlab.functions.columns import clean, col


def pair_moments(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """``i, j, n, sxx, syy, sxy`` per feature pair ``i <= j`` (positions in ``features``)."""
    k = len(features)
    cleaned = df.select(*[clean(f).alias(f"v{j}") for j, f in enumerate(features)])
    pairs = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"),
                               F.col(f"v{i}").alias("a"), F.col(f"v{j}").alias("b"))
                      for i in range(k) for j in range(i, k)])
    cells = cleaned.select(F.inline(pairs))
    a, b = F.col("a"), F.col("b")
    return cells.groupBy("i", "j").agg(
        F.regr_count(b, a).alias("n"), F.regr_sxx(b, a).alias("sxx"),
        F.regr_syy(b, a).alias("syy"), F.regr_sxy(b, a).alias("sxy"))


def _r_column():
    n, sxx, syy, sxy = F.col("n"), F.col("sxx"), F.col("syy"), F.col("sxy")
    valid = (n >= 2) & (sxx > 0) & (syy > 0)
    value = F.when(F.col("i") == F.col("j"), F.lit(1.0)).otherwise(sxy / F.sqrt(sxx * syy))
    return F.when(valid, value).otherwise(F.lit(None).cast("double"))


def correlation_cells(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """``feature_a, feature_b, r`` for every ordered pair, diagonal included."""
    names = F.array(*[F.lit(f) for f in features])
    upper = pair_moments(df, features).select("i", "j", _r_column().alias("r"))
    both = F.array(F.struct(F.col("i").alias("a"), F.col("j").alias("b")),
                   F.struct(F.col("j").alias("a"), F.col("i").alias("b")))
    mirrored = upper.select(F.explode(F.array_distinct(both)).alias("p"), "r")
    return mirrored.select(F.element_at(names, F.col("p.a") + 1).alias("feature_a"),
                           F.element_at(names, F.col("p.b") + 1).alias("feature_b"), "r")


def correlation_matrix(df: DataFrame, features: Sequence[str], name_column: str = "feature") -> DataFrame:
    """The matrix as a square table: one row per feature, one column per feature."""
    cells = correlation_cells(df, features)
    wide = cells.groupBy(F.col("feature_a").alias(name_column)).pivot("feature_b", list(features)).agg(
        F.first("r"))
    return wide.select(name_column, *[col(f) for f in features])
