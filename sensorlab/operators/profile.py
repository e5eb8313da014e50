"""Per-class statistics of every feature.

The moment statistics (count, mean, min, max, population variance) come from
one aggregate grouped by class: each task folds its rows into one partial row
per class and only those are shuffled.  The result is then unpivoted into one
row per (class, feature), so a class or feature without values still gets its
row.  ``class_profile`` takes them per class and feature instead, in the pass
that sketches the values for the medians.

Value frequencies are counted per (class, feature, value); the map-side
combine collapses a hot value before the shuffle, and a hot class is
spread over all its distinct values.  The mode is the arg-max of those
counts, and medians use the exact selection in ``quantiles``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlab.functions.columns import clean, col, long_form
from sensorlab.functions.labels import CLASSES, in_classes
from sensorlab.operators.quantiles import BUCKETS, cuts, select_ranks
from sensorlab.workspace import materialize

STATISTICS = ("n", "mean", "min", "max", "variance")


def class_filter(df: DataFrame, label: str, value: str) -> DataFrame:
    """Rows whose label equals ``value`` exactly (NULL never matches)."""
    return df.filter(col(label) == F.lit(value))


def feature_projection(df: DataFrame, label: str, features: Sequence[str] | None = None) -> DataFrame:
    """The named feature columns, or every column but the label."""
    if features is None:
        return df.drop(label)
    return df.select(*[col(f) for f in features])


def class_slice(df: DataFrame, label: str, value: str) -> DataFrame:
    """The rows of one class with the label column dropped."""
    return class_filter(df, label, value).drop(label)


def class_stats_aggregates(label: str, features: Sequence[str],
                           classes: Sequence[str] = CLASSES) -> list:
    """The conditional aggregates behind ``class_stats`` (one wide row)."""
    aggs = []
    for i, cls in enumerate(classes):
        member = col(label) == F.lit(cls)
        for j, f in enumerate(features):
            x = F.when(member, clean(f))
            aggs += [F.count(x).alias(f"n_{i}_{j}"), F.avg(x).alias(f"mean_{i}_{j}"),
                     F.min(x).alias(f"min_{i}_{j}"), F.max(x).alias(f"max_{i}_{j}"),
                     F.var_pop(x).alias(f"variance_{i}_{j}")]
    return aggs


def class_stats_rows(wide: DataFrame, label: str, features: Sequence[str],
                     classes: Sequence[str] = CLASSES) -> DataFrame:
    """Unpivot the wide statistics row into one row per class and feature."""
    cells = [
        F.struct(F.lit(cls).alias(label), F.lit(f).alias("feature"),
                 *[F.col(f"{s}_{i}_{j}").alias(s) for s in STATISTICS])
        for i, cls in enumerate(classes) for j, f in enumerate(features)
    ]
    return wide.select(F.inline(F.array(*cells)))


def _moments(x: Column, suffix: str = "") -> list[Column]:
    """The aggregates behind ``STATISTICS``, in that order."""
    found = (F.count(x), F.avg(x), F.min(x), F.max(x), F.var_pop(x))
    return [value.alias(name + suffix) for name, value in zip(STATISTICS, found)]


def class_stats(df: DataFrame, label: str, features: Sequence[str],
                classes: Sequence[str] = CLASSES, buckets: int | None = None) -> DataFrame:
    """``label, feature, n, mean, min, max, variance`` for every class and feature.

    NULL and NaN are skipped; variance divides by n.  The moments are one
    aggregate grouped by class: each task folds its rows into one partial
    row per class before the shuffle.  A class or feature without values
    still gets its row (n is 0, the rest NULL): the result is laid over a
    class-by-feature skeleton whose size is fixed by the arguments.

    With ``buckets``, the same pass also takes the ``cuts`` that
    ``select_ranks`` starts from.  These are large, so each class and feature
    is then a group of its own and no task merges the cuts of a whole class.
    """
    if buckets is None:
        statistics = STATISTICS
        aggs = [moment for j, f in enumerate(features) for moment in _moments(clean(f), f"_{j}")]
        grouped = df.filter(in_classes(col(label), classes)).groupBy(col(label)).agg(*aggs)
        cells = F.array(*[F.struct(F.lit(f).alias("feature"), *[F.col(f"{s}_{j}").alias(s) for s in STATISTICS])
                          for j, f in enumerate(features)])
        long = grouped.select(col(label), F.inline(cells))
    else:
        statistics = (*STATISTICS, "cuts")
        long = (class_cells(df, label, features, classes).groupBy(col(label), "feature")
                .agg(*_moments(F.col("x")), cuts("x", buckets).alias("cuts")))
    skeleton = df.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(c).alias(label), F.lit(f).alias("feature")) for c in classes for f in features])))
    out = skeleton.join(F.broadcast(long), [label, "feature"], "left")
    return out.select(col(label), "feature", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
                      *[F.col(s) for s in statistics[1:]])


def class_summary(df: DataFrame, label: str, features: Sequence[str],
                  classes: Sequence[str] = CLASSES) -> DataFrame:
    """``label, feature, n, mean, min, max`` for class/feature pairs with values."""
    stats = class_stats(df, label, features, classes)
    return stats.filter(F.col("n") > 0).select(col(label), "feature", "n", "mean", "min", "max")


def class_variance(df: DataFrame, label: str, features: Sequence[str],
                   classes: Sequence[str] = CLASSES) -> DataFrame:
    """``label, feature, n, variance`` (population variance, dividing by n)."""
    stats = class_stats(df, label, features, classes)
    return stats.filter(F.col("n") > 0).select(col(label), "feature", "n", "variance")


def class_cells(df: DataFrame, label: str, features: Sequence[str],
                classes: Sequence[str] = CLASSES) -> DataFrame:
    """``label, feature, x``: the non-missing values of the classes' rows."""
    rows = df.filter(in_classes(col(label), classes))
    return long_form(rows, [label], features, "x", drop_missing=True)


def value_counts(cells: DataFrame, keys: Sequence[str], value: str = "x") -> DataFrame:
    """``keys, value, n``: how many rows hold each distinct value per group."""
    return cells.groupBy(*[col(k) for k in keys], F.col(value)).agg(F.count(F.lit(1)).alias("n"))


def mode_of_counts(counts: DataFrame, keys: Sequence[str], value: str = "x") -> DataFrame:
    """``keys, mode, n``: the most frequent value, ties to the smallest.

    ``min_by`` keeps one candidate per group in each partial aggregate.
    """
    best = F.min_by(F.struct(F.col(value).alias("v"), F.col("n").alias("c")),
                    F.struct((-F.col("n")).alias("neg"), F.col(value).alias("v")))
    return (counts.groupBy(*[col(k) for k in keys]).agg(best.alias("_m"))
            .select(*[col(k) for k in keys], F.col("_m.v").alias("mode"), F.col("_m.c").alias("n")))


def class_mode(df: DataFrame, label: str, features: Sequence[str],
               classes: Sequence[str] = CLASSES) -> DataFrame:
    """``label, feature, mode, n`` for class/feature pairs with values."""
    counts = value_counts(class_cells(df, label, features, classes), [label, "feature"])
    return mode_of_counts(counts, [label, "feature"])


def top_values(df: DataFrame, label: str, features: Sequence[str], k: int = 5,
               classes: Sequence[str] = CLASSES) -> DataFrame:
    """``label, feature, rank, value, n``: the k most frequent values per group.

    Ranked by count descending, ties to the smaller value.  The rank filter
    is planned as a per-partition group limit before the shuffle, so each
    group ships at most k rows per partition.
    """
    counts = value_counts(class_cells(df, label, features, classes), [label, "feature"])
    w = Window.partitionBy(col(label), F.col("feature")).orderBy(F.desc("n"), F.asc("x"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(col(label), "feature", F.col("rank").cast("int").alias("rank"),
                         F.col("x").alias("value"), "n")


def class_median(df: DataFrame, label: str, features: Sequence[str],
                 classes: Sequence[str] = CLASSES, **select_options) -> DataFrame:
    """``label, feature, n, median``: the exact lower median, always an observed value."""
    middle = {"median": F.ceil(F.col("n") / F.lit(2))}
    return select_ranks(class_cells(df, label, features, classes), [label, "feature"], middle, **select_options)


def class_median_approx(df: DataFrame, label: str, features: Sequence[str],
                        classes: Sequence[str] = CLASSES, accuracy: int = 50_000) -> DataFrame:
    """``label, feature, n, median`` from a quantile sketch.

    The rank of the returned value is within ``n / accuracy`` of the median's.
    """
    cells = class_cells(df, label, features, classes)
    return (cells.groupBy(col(label), F.col("feature"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("x", 0.5, accuracy).alias("median")))


def class_profile(df: DataFrame, label: str, features: Sequence[str],
                  classes: Sequence[str] = CLASSES, buckets: int = BUCKETS, **select_options) -> DataFrame:
    """``label, feature, n, mean, min, median, max, mode, variance``.

    One row per class and feature; NULL statistics where a class has no
    values of a feature.
    """
    keys = [label, "feature"]
    stats = materialize(class_stats(df, label, features, classes, buckets))
    sketch = stats.filter(F.col("n") > 0).select(col(label), "feature", "n", "cuts")
    medians = class_median(df, label, features, classes, buckets=buckets, sketch=sketch, **select_options)
    modes = class_mode(df, label, features, classes)
    return (stats.join(medians.select(col(label), "feature", "median"), keys, "left")
            .join(modes.select(col(label), "feature", "mode"), keys, "left")
            .select(col(label), "feature", "n", "mean", "min", "median", "max", "mode", "variance"))
