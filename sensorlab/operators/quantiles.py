"""Exact order statistics per group, without sorting whole groups.

Spark's exact ``percentile`` keeps every distinct value of a group in one
task, so a group holding a large share of the data does not fit.  The
selection here reads the values twice, whatever their number:

1. A mergeable sketch cuts each group into buckets of about equal depth.  For
   each wanted rank, the buckets around it give a range that encloses the answer.
2. The values inside the ranges are counted one by one; those between two
   ranges fold into a single count.  Both fold before the shuffle, so only a
   small part of the values is shuffled.

A range that still holds many distinct values is cut further, on the counts
alone, before its values are ranked.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlab.functions.columns import col
from sensorlab.workspace import materialize

BUCKETS = 1000
#: Distinct values of one range that a task ranks at a time.
MAX_BAND = 1_000_000


def cuts(value: str | Column, buckets: int = BUCKETS) -> Column:
    """The aggregate that cuts a group's values into buckets of about equal depth.

    Its error is a tenth of a bucket.
    """
    return F.percentile_approx(value, [i / buckets for i in range(buckets + 1)], 10 * buckets)


def select_ranks(values: DataFrame, keys: Sequence[str], ranks: Mapping[str, Column], value: str = "x",
                 buckets: int = BUCKETS, max_band: int = MAX_BAND, sketch: DataFrame | None = None) -> DataFrame:
    """``keys``, ``n`` (the group's values) and one column per rank: the value at that rank.

    ``values`` holds ``keys`` and ``value``, neither NULL nor NaN.  ``ranks``
    names 1-based ranks in ascending order, as expressions of the column
    ``n`` between 1 and ``n``.  ``sketch`` holds ``keys``, ``n`` and the
    ``cuts`` of every group's values into ``buckets``, if an earlier pass has
    taken them; then the values are read once.
    """
    keyed = [col(k) for k in keys]
    rows = values.select(*keyed, F.col(value).alias("_x"))
    if sketch is None:
        sketch = rows.groupBy(*keyed).agg(F.count(F.lit(1)).alias("n"), cuts("_x", buckets).alias("cuts"))
    margin, missed = 1, True
    while missed:
        groups = materialize(_ranges(sketch, keyed, ranks, buckets, margin))
        counts = materialize(_fold(rows, list(keys), groups, len(ranks)))
        bands = materialize(_measure(counts, list(keys), groups, ranks))
        missed = not bands.filter(~_holds_rank()).isEmpty()
        margin *= 4
    while not bands.filter((F.col("_size") > max_band) & (F.col("_lo") < F.col("_hi"))).isEmpty():
        bands = materialize(_narrow(counts, list(keys), bands, buckets))
    order = Window.partitionBy(*keyed, "_target").orderBy("_x")
    inside = _inside(counts, list(keys), bands).withColumn("_rows", F.col("_n"))
    found = _cumulate(inside, order).filter(_holds_rank())
    by_name = [F.max(F.when(F.col("_target") == name, F.col("_x"))).alias(name) for name in ranks]
    return groups.select(*keyed, "n").join(found.groupBy(*keyed).agg(*by_name), list(keys))


def _ranges(sketch: DataFrame, keyed: list[Column], ranks: Mapping[str, Column], buckets: int, margin: int) -> DataFrame:
    """One row per group: its size and, for each rank, a range of values around it."""
    # The sketch's error is a tenth of a bucket, so a margin of one bucket encloses the rank.
    ends = []
    for i, rank in enumerate(ranks.values()):
        low = F.floor((rank - 1) * buckets / F.col("n")).cast("int") - margin
        high = F.ceil(rank * buckets / F.col("n")).cast("int") + margin
        ends += [rank.cast("long").alias(f"_k{i}"),
                 F.coalesce(F.get("cuts", low), F.lit(float("-inf"))).alias(f"_lo{i}"),
                 F.coalesce(F.get("cuts", high), F.lit(float("inf"))).alias(f"_hi{i}")]
    return sketch.select(*keyed, "n", *ends)


def _fold(rows: DataFrame, keys: list[str], groups: DataFrame, n_ranks: int) -> DataFrame:
    """Count each value inside a range; a value outside counts for the end of the range before it."""
    x, inside, before = F.col("_x"), F.lit(False), [F.lit(float("-inf"))] * 2
    for i in range(n_ranks):
        inside = inside | x.between(F.col(f"_lo{i}"), F.col(f"_hi{i}"))
        before.append(F.when(F.col(f"_hi{i}") < x, F.col(f"_hi{i}")))
    folded = rows.join(groups, keys).select(
        *[col(k) for k in keys], F.when(inside, x).otherwise(F.greatest(*before)).alias("_x"), inside.alias("_inside"))
    return folded.groupBy(*[col(k) for k in keys], "_x", "_inside").agg(F.count(F.lit(1)).alias("_n"))


def _measure(counts: DataFrame, keys: list[str], groups: DataFrame, ranks: Mapping[str, Column]) -> DataFrame:
    """One row per group and rank: its range, the rows below and inside it, and its distinct values."""
    wanted = F.array(*[
        F.struct(F.lit(name).alias("_target"), F.col(f"_k{i}").alias("_k"), F.col(f"_lo{i}").alias("_from"),
                 F.col(f"_hi{i}").alias("_to")) for i, name in enumerate(ranks)])
    x = F.col("_x")
    inside = F.col("_inside") & x.between(F.col("_from"), F.col("_to"))
    return (counts.join(groups.select(*[col(k) for k in keys], F.inline(wanted)), keys)
            .groupBy(*[col(k) for k in keys], "_target", "_k")
            .agg(F.sum(F.when(x < F.col("_from"), F.col("_n")).otherwise(0)).alias("_below"),
                 F.sum(F.when(inside, F.col("_n")).otherwise(0)).alias("_rows"), F.count_if(inside).alias("_size"),
                 F.min(F.when(inside, x)).alias("_lo"), F.max(F.when(inside, x)).alias("_hi")))


def _holds_rank() -> Column:
    return (F.col("_below") < F.col("_k")) & (F.col("_k") <= F.col("_below") + F.col("_rows"))


def _inside(counts: DataFrame, keys: list[str], bands: DataFrame) -> DataFrame:
    """The counted values of each band."""
    return (counts.filter("_inside").join(bands.drop("_rows", "_size"), keys)
            .filter(F.col("_x").between(F.col("_lo"), F.col("_hi"))))


def _cumulate(rows: DataFrame, order) -> DataFrame:
    """Add the rows of earlier lines of the window to ``_below``."""
    earlier = F.sum("_rows").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return rows.withColumn("_below", F.col("_below") + F.coalesce(earlier, F.lit(0)))


def _narrow(counts: DataFrame, keys: list[str], bands: DataFrame, buckets: int) -> DataFrame:
    """Cut each band into buckets of equal width and keep the one that holds its rank.

    The two end values are buckets of their own, so every round shrinks the band.
    """
    x, lo, hi = F.col("_x"), F.col("_lo"), F.col("_hi")
    place = F.nanvl((x / 2 - lo / 2) / F.nullif(hi / 2 - lo / 2, F.lit(0.0)) * buckets, F.lit(0.0))
    bucket = F.when(x == lo, -1).when(x == hi, buckets + 1).otherwise(F.floor(place).cast("int"))
    group = [*[col(k) for k in keys], F.col("_target")]
    cut = (_inside(counts, keys, bands).groupBy(*group, "_k", "_below", bucket.alias("_bucket"))
           .agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_size"), F.min(x).alias("_lo"),
                F.max(x).alias("_hi")))
    return _cumulate(cut, Window.partitionBy(*group).orderBy("_bucket")).filter(_holds_rank()).drop("_bucket")
