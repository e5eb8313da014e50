"""Box-plot numbers: quartiles, fences, whiskers and outliers per group.

Quartiles are linear interpolations at position ``(n - 1) p`` of a group's
sorted values (counted from 0).  The fences lie ``whis`` interquartile
ranges outside the quartiles; each whisker ends at the farthest value
inside its fence and is clamped to its quartile if it would fall inside the
box.  A value on a fence is not an outlier.

Exact quartiles take the two neighbouring order statistics from the
selection in ``quantiles``; approximate ones come from a mergeable sketch.
Whiskers and outlier counts need the quartiles first, so they are a second
aggregate over the values, joined to the per-group fences.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlab.functions.columns import col, long_form
from sensorlab.operators.quantiles import select_ranks
from sensorlab.workspace import materialize

SKETCH_ACCURACY = 10_000
QUARTILES = (("q1", 0.25), ("median", 0.5), ("q3", 0.75))


def box_cells(df: DataFrame, label: str, features: Sequence[str],
              ids: Sequence[str] = ()) -> DataFrame:
    """Non-missing values of rows with a non-NULL label: ids, label, feature, x."""
    rows = df.filter(col(label).isNotNull())
    return long_form(rows, [*ids, label], features, "x", drop_missing=True)


def exact_quartiles(cells: DataFrame, keys: Sequence[str], **select_options) -> DataFrame:
    """``keys, n, q1, median, q3`` with linear interpolation between order statistics."""
    n, ranks, quartiles = F.col("n"), {}, []
    for name, p in QUARTILES:
        position = (n - 1) * F.lit(p)
        below = F.floor(position)
        ranks |= {f"{name}_lo": below + 1, f"{name}_hi": F.least(below + 2, n)}
        lo, hi = F.col(f"{name}_lo"), F.col(f"{name}_hi")
        quartiles.append((lo + (hi - lo) * (position - below)).alias(name))
    return select_ranks(cells, keys, ranks, **select_options).select(*[col(k) for k in keys], "n", *quartiles)


def approx_quartiles(cells: DataFrame, keys: Sequence[str], accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """``keys, n, q1, median, q3`` from a sketch; rank error at most n / accuracy."""
    agg = cells.groupBy(*[col(k) for k in keys]).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("x", [p for _, p in QUARTILES], accuracy).alias("_q"))
    return agg.select(*[col(k) for k in keys], "n",
                      *[F.col("_q")[i].alias(name) for i, (name, _) in enumerate(QUARTILES)])


def _fences(quartiles: DataFrame, whis: float) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return (quartiles.withColumn("_low_fence", F.col("q1") - F.lit(whis) * iqr)
            .withColumn("_high_fence", F.col("q3") + F.lit(whis) * iqr))


def whiskers(cells: DataFrame, quartiles: DataFrame, keys: Sequence[str],
             whis: float = 1.5) -> DataFrame:
    """``keys, n, q1, median, q3, whisker_low, whisker_high, n_outliers``.

    One pass over the cells joined to the per-group fences; the aggregate
    folds each task's rows into one partial row per group.
    """
    keys = list(keys)
    fenced = materialize(_fences(quartiles, whis))
    x = F.col("x")
    joined = cells.join(fenced.select(*[col(k) for k in keys], "_low_fence", "_high_fence"), keys)
    ends = joined.groupBy(*[col(k) for k in keys]).agg(
        F.min(F.when(x >= F.col("_low_fence"), x)).alias("_wl"),
        F.max(F.when(x <= F.col("_high_fence"), x)).alias("_wh"),
        F.count_if((x < F.col("_low_fence")) | (x > F.col("_high_fence"))).alias("n_outliers"))
    out = fenced.join(ends, keys)
    return out.select(*[col(k) for k in keys], "n", "q1", "median", "q3",
                      F.least(F.col("_wl"), F.col("q1")).alias("whisker_low"),
                      F.greatest(F.col("_wh"), F.col("q3")).alias("whisker_high"),
                      F.col("n_outliers").cast("long").alias("n_outliers"))


def box_stats(df: DataFrame, label: str, features: Sequence[str], whis: float = 1.5,
              exact: bool = True, accuracy: int = SKETCH_ACCURACY, **select_options) -> DataFrame:
    """Box-plot numbers per (label value, feature), NULL labels left out."""
    keys = [label, "feature"]
    cells = box_cells(df, label, features)
    if exact:
        quartiles = exact_quartiles(cells, keys, **select_options)
    else:
        quartiles = approx_quartiles(cells, keys, accuracy)
    return whiskers(cells, quartiles, keys, whis)


def box_outliers(df: DataFrame, key: str, label: str, features: Sequence[str],
                 stats: DataFrame) -> DataFrame:
    """``key, label, feature, value, side``: every value beyond its group's whiskers.

    ``stats`` is the result of ``box_stats``.  Repeated input rows give
    repeated output rows.
    """
    keys = [label, "feature"]
    cells = box_cells(df, label, features, ids=[key])
    ends = stats.select(*[col(k) for k in keys], "whisker_low", "whisker_high")
    x = F.col("x")
    beyond = cells.join(ends, keys).filter((x < F.col("whisker_low")) | (x > F.col("whisker_high")))
    return beyond.select(col(key), col(label), "feature", x.alias("value"),
                         F.when(x < F.col("whisker_low"), F.lit("low")).otherwise(F.lit("high")).alias("side"))
