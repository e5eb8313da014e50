"""Hand-computed cases: missing values, fences, empty input, odd names, split layout."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from sensorlab.functions.columns import all_present
from sensorlab.operators import correlation, distribution, evaluation, models, profile, quality, split, totals
from sensorlab.sources.csv_files import csv_scan
from sensorlab.sources.sinks import report_write


def test_nan_and_null_are_counted_apart(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), "b"), (None, "c")], "x double, s string")
    rows = {r["column_name"]: (r["n_nan"], r["n_null"]) for r in quality.missing_counts(df).collect()}
    assert rows == {"x": (1, 1), "s": (0, 0)}


def test_missing_counts_of_empty_input(spark):
    df = spark.createDataFrame([], "x double, s string")
    rows = {r["column_name"]: (r["n_nan"], r["n_null"]) for r in quality.missing_counts(df).collect()}
    assert rows == {"x": (0, 0), "s": (0, 0)}


def _box(spark, values):
    df = spark.createDataFrame([("Normal", v) for v in values], "status string, x double")
    return distribution.box_stats(df, "status", ["x"]).collect()[0]


@pytest.mark.parametrize("exact", [True, False])
def test_box_numbers(spark, exact):
    df = spark.createDataFrame([("Normal", float(v)) for v in (1, 2, 3, 4, 100)], "status string, x double")
    r = distribution.box_stats(df, "status", ["x"], exact=exact).collect()[0]
    assert (r["q1"], r["median"], r["q3"]) == (2.0, 3.0, 4.0)
    assert (r["whisker_low"], r["whisker_high"], r["n_outliers"]) == (1.0, 4.0, 1)


def test_value_on_the_fence_is_not_an_outlier(spark):
    r = _box(spark, [1.0, 2.0, 3.0, 4.0, 7.0])
    assert r["whisker_high"] == 7.0 and r["n_outliers"] == 0


def test_whisker_is_clamped_to_the_quartile(spark):
    r = _box(spark, [0.0, 0.0, 0.0, 100.0])
    assert r["q3"] == 25.0 and r["whisker_high"] == 25.0 and r["n_outliers"] == 1


def test_interpolated_box_median_against_lower_median(spark):
    df = spark.createDataFrame([("Normal", float(v)) for v in (1, 2, 3, 4)], "status string, x double")
    assert distribution.box_stats(df, "status", ["x"]).collect()[0]["median"] == 2.5
    assert profile.class_median(df, "status", ["x"]).collect()[0]["median"] == 2.0


def test_totals_skip_missing_values(spark):
    df = spark.createDataFrame([(1.0,), (3.0,), (float("nan"),), (None,)], "x double")
    r = totals.column_totals(df, ["x"]).collect()[0]
    assert (r["n_rows"], r["n_values"], r["min"], r["max"], r["sum"], r["mean"]) == (4, 2, 1.0, 3.0, 4.0, 2.0)


def test_totals_of_empty_input(spark):
    r = totals.column_totals(spark.createDataFrame([], "x double"), ["x"]).collect()[0]
    assert r["n_rows"] == 0 and r["n_values"] == 0 and r["sum"] is None and r["mean"] is None


def test_row_extremes_compare_whole_rows(spark):
    df = spark.createDataFrame([(1.0, 9.0), (2.0, 0.0), (None, 50.0)], "a double, b double")
    rows = {r["extreme"]: (r["a"], r["b"]) for r in totals.row_extremes(df, ["a", "b"]).collect()}
    assert rows == {"max": (2.0, 0.0), "min": (1.0, 9.0)}
    maxima = {r["feature"]: r["max"] for r in totals.column_totals(df, ["a", "b"]).collect()}
    assert maxima == {"a": 2.0, "b": 50.0}





def test_sensitivity_is_null_without_positives(spark):
    df = spark.createDataFrame([("m", 0.0, 0.0), ("m", 0.0, 0.0)], "model string, label double, prediction double")
    r = evaluation.rates(evaluation.confusion_counts(df)).collect()[0]
    assert r["sensitivity"] is None and r["specificity"] == 1.0


def test_every_label_value_is_its_own_group(spark):
    df = spark.createDataFrame([("Normal",), ("Abnormal",), ("Unknown",), (None,)], "status string")
    rows = {r["status"]: r["is_valid"] for r in quality.label_value_counts(df, "status").collect()}
    assert rows == {"Normal": True, "Abnormal": True, "Unknown": False, None: False}


def test_label_index_by_frequency(spark):
    df = spark.createDataFrame([("Abnormal",), ("Normal",), ("Normal",)], "status string")
    rows = {r["status"]: r["label_index"] for r in quality.label_index(df, "status").collect()}
    assert rows == {"Normal": 0.0, "Abnormal": 1.0}
    pinned = models.label_indexer("status").transform(df).collect()
    assert {r["status"]: r["label"] for r in pinned} == {"Normal": 1.0, "Abnormal": 0.0}


def test_keyed_split_ignores_partitioning(spark):
    df = spark.range(500).withColumnRenamed("id", "reading_id")
    a = split.keyed_split(df.coalesce(1), "reading_id").collect()
    b = split.keyed_split(df.repartition(4), "reading_id").collect()
    assert sorted(a) == sorted(b)
    share = sum(1 for r in a if r["split"] == "train") / 500
    assert 0.6 < share < 0.8


NAMES = ["Power_range_sensor_3 ", "Pressure _sensor_1", "vib.sensor"]


def _odd_names(spark):
    rows = [("Normal", 1.0, 2.0, 3.0), ("Normal", 2.0, 1.0, 5.0), ("Abnormal", 4.0, 4.0, float("nan")),
            ("Abnormal", 6.0, None, 1.0), ("Normal", 3.0, 3.0, 2.0)]
    schema = "status string, `Power_range_sensor_3 ` double, `Pressure _sensor_1` double, `vib.sensor` double"
    return spark.createDataFrame(rows, schema)


def test_names_with_spaces_and_dots_come_back_unchanged(spark):
    df = _odd_names(spark)
    assert {r["feature"] for r in profile.class_profile(df, "status", NAMES).collect()} == set(NAMES)
    assert {r["feature"] for r in distribution.box_stats(df, "status", NAMES).collect()} == set(NAMES)
    assert {r["feature_a"] for r in correlation.correlation_cells(df, NAMES).collect()} == set(NAMES)
    assert correlation.correlation_matrix(df, NAMES).columns == ["feature", *NAMES]
    assert totals.row_extremes(df, NAMES).columns == ["extreme", *NAMES]
    assert {r["column_name"] for r in quality.missing_counts(df).collect()} == {"status", *NAMES}
    vectors = models.assemble_features(df.filter(all_present(NAMES)), NAMES)
    assert vectors.select("features").count() == 3


def test_csv_round_trip_keeps_names_and_values(spark):
    df = _odd_names(spark)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "readings")
    report_write(df.coalesce(1), path, fmt="csv")
    back = csv_scan(spark, path)
    assert back.columns == df.columns
    got = sorted((tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in back.collect()),
                 key=str)
    want = sorted((tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect()),
                  key=str)
    assert got == want
    typed = csv_scan(spark, path, df.schema)
    assert typed.schema == df.schema


def test_projection_and_slice(spark):
    df = _odd_names(spark)
    assert profile.feature_projection(df, "status").columns == NAMES
    assert profile.feature_projection(df, "status", NAMES[:1]).columns == NAMES[:1]
    assert profile.class_slice(df, "status", "Abnormal").count() == 2


@pytest.mark.parametrize("max_band", [2, 9, 40])
def test_banded_quartiles_match_numpy(spark, max_band):
    """Small bands force refinement rounds with six rank targets per group."""
    import numpy as np

    rng = np.random.default_rng(11)
    values = np.concatenate([np.round(rng.gamma(2.0, 3.0, 600), 1), np.zeros(150), [250.0, 400.0]])
    rows = [("Normal" if i % 4 else "Abnormal", float(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "status string, x double")
    got = {r["status"]: r for r in
           distribution.box_stats(df, "status", ["x"], max_band=max_band, buckets=4).collect()}
    for cls in ("Normal", "Abnormal"):
        xs = np.array([v for s, v in rows if s == cls])
        q1, med, q3 = np.quantile(xs, [0.25, 0.5, 0.75])
        assert got[cls]["q1"] == pytest.approx(q1) and got[cls]["median"] == pytest.approx(med)
        assert got[cls]["q3"] == pytest.approx(q3)
        lf, hf = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        assert got[cls]["n_outliers"] == int(((xs < lf) | (xs > hf)).sum())


def test_random_split_is_disjoint_and_complete(spark):
    df = spark.range(300).withColumnRenamed("id", "reading_id")
    train, test = split.random_split(df)
    a = {r[0] for r in train.collect()}
    b = {r[0] for r in test.collect()}
    assert not a & b and len(a | b) == 300 and 150 < len(a) < 260


def test_stats_union_aligns_by_name(spark):
    from sensorlab.operators.reshape import stats_union

    one = spark.createDataFrame([("Normal", "mean", 1.0, 2.0)], "status string, statistic string, a double, b double")
    two = spark.createDataFrame([(3.0, "var", "Normal", 4.0)], "b double, statistic string, status string, a double")
    rows = {r["statistic"]: (r["a"], r["b"]) for r in stats_union(one, two).collect()}
    assert rows == {"mean": (1.0, 2.0), "var": (4.0, 3.0)}
