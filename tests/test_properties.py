"""Property tests: the exact selection agrees with a brute-force sort."""

from __future__ import annotations

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sensorlab.operators import distribution, profile
from sensorlab.operators.quantiles import select_ranks

values = st.lists(st.one_of(st.integers(-50, 50).map(float), st.floats(-1e3, 1e3, allow_nan=False)),
                  min_size=1, max_size=120)


@settings(max_examples=8, deadline=None)
@given(xs=values, ys=values, max_band=st.integers(1, 30), buckets=st.integers(2, 8))
def test_lower_median_matches_sorting(spark, xs, ys, max_band, buckets):
    rows = [("Normal", x) for x in xs] + [("Abnormal", y) for y in ys]
    df = spark.createDataFrame(rows, "status string, x double")
    got = {r["status"]: r["median"] for r in
           profile.class_median(df, "status", ["x"], max_band=max_band, buckets=buckets).collect()}
    for cls, data in (("Normal", xs), ("Abnormal", ys)):
        assert got[cls] == sorted(data)[math.ceil(len(data) / 2) - 1]


@settings(max_examples=6, deadline=None)
@given(xs=values, max_band=st.integers(1, 30))
def test_interpolated_quartiles_match_sorting(spark, xs, max_band):
    df = spark.createDataFrame([("Normal", x) for x in xs], "status string, x double")
    r = distribution.box_stats(df, "status", ["x"], max_band=max_band, buckets=3).collect()[0]
    s = sorted(xs)
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        pos = (len(s) - 1) * p
        lo = math.floor(pos)
        hi = min(lo + 1, len(s) - 1)
        want = s[lo] + (s[hi] - s[lo]) * (pos - lo)
        assert math.isclose(r[name], want, rel_tol=1e-12, abs_tol=1e-9), (name, r[name], want)


@pytest.mark.parametrize("buckets,max_band", [(3, 2), (1000, 1_000_000)])
def test_ranks_of_many_groups_match_sorting(spark, buckets, max_band):
    """Groups of any size, with ties, infinities and values of very different magnitude."""
    pick, groups = random.Random(7), {}
    extremes = [1e300, -1e300, 5e-324, math.inf, -math.inf, 0.0]
    for group in range(60):
        size = pick.choice([1, 2, 3, 7, 30, 200])
        groups[group] = [float(pick.randint(-9, 9)) if group % 3 == 0 else pick.choice(
            [pick.uniform(-1e3, 1e3), pick.choice(extremes)]) for _ in range(size)]
    df = spark.createDataFrame([(g, x) for g, xs in groups.items() for x in xs], "g int, x double")
    ranks = {"first": F.lit(1), "middle": F.ceil(F.col("n") / 2), "last": F.col("n")}
    rows = select_ranks(df, ["g"], ranks, buckets=buckets, max_band=max_band).collect()
    assert len(rows) == len(groups)
    for r in rows:
        xs = sorted(groups[r.g])
        assert (r.n, r.first, r.middle, r.last) == (len(xs), xs[0], xs[math.ceil(len(xs) / 2) - 1], xs[-1])
