"""Per-class profiling jobs against their SQL statements and hand-made cases."""

from __future__ import annotations

import math

import pytest

from sensorlab.operators import profile
from sensorlab.plans import profiling
from tests.oracle import assert_same

CASES = [
    ("class_profile", profiling.CLASS_PROFILE_SQL),
    ("class_profile_big", profiling.CLASS_PROFILE_BIG_SQL),
    ("class_summary", profiling.CLASS_SUMMARY_SQL),
    ("class_variance", profiling.CLASS_VARIANCE_SQL),
    ("class_median", profiling.CLASS_MEDIAN_SQL),
    ("class_mode", profiling.CLASS_MODE_SQL),
    ("value_frequencies", profiling.VALUE_FREQUENCIES_SQL),
    ("top_values", profiling.TOP_VALUES_SQL),
    ("class_slice", profiling.CLASS_SLICE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_profiling_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(profiling, name)(spark, sf001), sf001, sql, rel=1e-9)


@pytest.mark.parametrize("name,sql", CASES[:2], ids=[c[0] for c in CASES[:2]])
def test_profiling_on_odd_rows(spark, odd, name, sql):
    assert_same(getattr(profiling, name)(spark, odd), odd, sql, rel=1e-9)


def _frame(spark, rows):
    return spark.createDataFrame(rows, "status string, x double")


def test_lower_median_and_tie_rules(spark):
    df = _frame(spark, [("Normal", 1.0), ("Normal", 2.0), ("Normal", 3.0), ("Normal", 4.0),
                        ("Abnormal", 3.0), ("Abnormal", 3.0), ("Abnormal", 1.0),
                        ("Abnormal", 1.0), ("Abnormal", 2.0), ("Abnormal", None),
                        ("Abnormal", float("nan")), ("normal", 9.0), (None, 9.0)])
    rows = {r["status"]: r for r in profile.class_profile(df, "status", ["x"]).collect()}
    assert rows["Normal"]["median"] == 2.0
    assert rows["Abnormal"]["mode"] == 1.0
    assert rows["Abnormal"]["n"] == 5
    assert set(rows) == {"Normal", "Abnormal"}


def test_population_variance(spark):
    df = _frame(spark, [("Normal", 1.0), ("Normal", 2.0), ("Normal", 2.0), ("Normal", 7.0)])
    row = profile.class_variance(df, "status", ["x"]).collect()[0]
    assert row["variance"] == pytest.approx(5.5)


def test_empty_class_gets_null_statistics(spark):
    df = _frame(spark, [("Normal", 1.0), ("Abnormal", None)])
    rows = {r["status"]: r for r in profile.class_profile(df, "status", ["x"]).collect()}
    assert rows["Abnormal"]["n"] == 0 and rows["Abnormal"]["median"] is None


@pytest.mark.parametrize("max_band", [1, 3, 17])
def test_banded_selection_matches_whole_sort(spark, max_band):
    """Forcing small bands exercises the refinement rounds used for big groups."""
    import random

    rnd = random.Random(7)
    values = [round(rnd.lognormvariate(1, 1.5), 2) for _ in range(700)] + [0.0] * 250
    rows = [("Normal" if i % 3 else "Abnormal", v) for i, v in enumerate(values)]
    df = _frame(spark, rows)
    got = {r["status"]: r["median"] for r in
           profile.class_median(df, "status", ["x"], max_band=max_band, buckets=4).collect()}
    for cls in ("Normal", "Abnormal"):
        xs = sorted(v for s, v in rows if s == cls)
        assert got[cls] == xs[math.ceil(len(xs) / 2) - 1]


def test_profile_reads_its_input_three_times(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    rows = [("Normal", float(i % 7), None) for i in range(50)] + [("Abnormal", float("nan"), -0.0), (None, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "status string, x double, y double")
    df = df.mapInPandas(counted, df.schema)
    got = {(r["status"], r["feature"]): (r["n"], r["median"], r["mode"])
           for r in profile.class_profile(df, "status", ["x", "y"]).collect()}
    assert got == {("Normal", "x"): (50, 3.0, 0.0), ("Normal", "y"): (0, None, None),
                   ("Abnormal", "x"): (0, None, None), ("Abnormal", "y"): (1, 0.0, 0.0)}
    assert read.value == 3 * len(rows)
