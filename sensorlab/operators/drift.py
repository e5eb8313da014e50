"""Per-unit, per-period sensor profiles, for spotting units whose readings drift.

One aggregate grouped by (unit, period) computes each sensor's count, mean
and population variance; each task folds its rows into one partial row per
group, so a unit that sends a large share of the records is spread over all
tasks before the shuffle.  The wide result is unpivoted to one row per
(unit, period, sensor).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlab.functions.columns import clean, col


def unit_period_profile(df: DataFrame, unit: str, time: str, features: Sequence[str],
                        period: str = "month") -> DataFrame:
    """``unit, period_start, feature, n, mean, variance`` (NULL and NaN skipped)."""
    start = F.date_trunc(period, col(time)).alias("period_start")
    aggs = []
    for j, f in enumerate(features):
        x = clean(f)
        aggs += [F.count(x).alias(f"n_{j}"), F.avg(x).alias(f"mean_{j}"), F.var_pop(x).alias(f"var_{j}")]
    wide = df.groupBy(col(unit), start).agg(*aggs)
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"n_{j}").alias("n"),
                               F.col(f"mean_{j}").alias("mean"), F.col(f"var_{j}").alias("variance"))
                      for j, f in enumerate(features)])
    return wide.select(col(unit), "period_start", F.inline(cells))
