"""Which limit of a sensor tells abnormal records from normal ones best."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlab.functions.columns import col, long_form
from sensorlab.functions.labels import ABNORMAL, NORMAL, in_classes
from sensorlab.workspace import materialize


def alarm_limits(records: DataFrame, features: Sequence[str], label: str = "status") -> DataFrame:
    """How well each sensor alone tells the classes apart, and its best alarm limit.

    ``records`` holds each record once.  Returns ``feature``, ``n_normal``,
    ``n_abnormal``, ``auc`` (the share of pairs in which the abnormal value is
    greater, equal ones counting half), ``side`` ('above' or 'below'),
    ``alarm_limit``, ``caught``, ``false_alarms`` and ``gain``.

    Values are counted before they are sorted, and sorted in ranges whose
    counts are added up, so no task sees all values of a sensor.
    """
    cells = long_form(records.where(in_classes(col(label))), [label], features, "x", drop_missing=True)
    counts = cells.groupBy("feature", "x").agg(F.count_if(col(label) == NORMAL).alias("normal"),
                                               F.count_if(col(label) == ABNORMAL).alias("abnormal"))
    ranges = materialize(counts.repartitionByRange("feature", "x").withColumn("range", F.spark_partition_id()))
    by_range = ranges.groupBy("feature", "range").agg(F.sum("normal").alias("n"), F.sum("abnormal").alias("a"))
    earlier = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("feature")
    totals = by_range.select(
        "feature", "range", F.sum("n").over(whole).alias("n_normal"), F.sum("a").over(whole).alias("n_abnormal"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n"), F.coalesce(F.sum("a").over(earlier), F.lit(0)).alias("a"))
    lower = Window.partitionBy("feature", "range").orderBy("x").rowsBetween(Window.unboundedPreceding, -1)

    def below(before: str, own: str) -> Column:
        return F.col(before) + F.coalesce(F.sum(own).over(lower), F.lit(0))

    placed = (ranges.join(totals, ["feature", "range"])
              .withColumns({"normal_below": below("n", "normal"), "abnormal_below": below("a", "abnormal")}))

    def alarm(side: str, abnormal: Column, normal: Column) -> Column:
        caught, false = F.try_divide(abnormal, "n_abnormal"), F.try_divide(normal, "n_normal")
        return F.struct((caught - false).alias("gain"), F.lit(side).alias("side"), F.col("x").alias("alarm_limit"),
                        caught.alias("caught"), false.alias("false_alarms"))

    above = alarm("above", F.col("n_abnormal") - F.col("abnormal_below"), F.col("n_normal") - F.col("normal_below"))
    under = alarm("below", F.col("abnormal_below") + F.col("abnormal"), F.col("normal_below") + F.col("normal"))
    wins = F.col("abnormal") * (F.col("normal_below") + F.col("normal") / 2)
    best = placed.groupBy("feature").agg(
        F.max("n_normal").alias("n_normal"), F.max("n_abnormal").alias("n_abnormal"), F.sum(wins).alias("wins"),
        F.max(F.greatest(above, under)).alias("best"))
    both = (F.col("n_normal") > 0) & (F.col("n_abnormal") > 0)
    every = records.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    count = {c: F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_normal", "n_abnormal")}
    return every.join(best, "feature", "left").select(
        "feature", *count.values(), F.when(both, F.col("wins") / F.col("n_normal") / F.col("n_abnormal")).alias("auc"),
        *[F.when(both, F.col(f"best.{c}")).alias(c) for c in ("side", "alarm_limit", "caught", "false_alarms", "gain")])
