"""Reshaping statistics between long and wide layouts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlab.functions.columns import col

# Row names of the per-class statistics table and the profile column each
# one comes from, in table order.
STATISTIC_ROWS = (("mean", "mean"), ("min", "min"), ("50%", "median"), ("max", "max"),
                  ("mode", "mode"), ("var", "variance"))


def stats_transpose(profile: DataFrame, label: str, features: Sequence[str],
                    rows: Sequence[tuple[str, str]] = STATISTIC_ROWS) -> DataFrame:
    """``label, statistic`` then one double column per feature.

    ``profile`` has one row per (label, feature) with a column per
    statistic.  The statistics are unpivoted and pivoted back by feature
    with the feature list given, so no pass is spent finding the pivot
    values.
    """
    cells = F.array(*[F.struct(F.lit(name).alias("statistic"), F.col(source).cast("double").alias("v"))
                      for name, source in rows])
    long = profile.select(col(label), "feature", F.inline(cells))
    wide = long.groupBy(col(label), "statistic").pivot("feature", list(features)).agg(F.first("v"))
    return wide.select(col(label), "statistic", *[col(f) for f in features])


def stats_union(*tables: DataFrame) -> DataFrame:
    """UNION ALL of statistics tables, aligned by column name."""
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out
