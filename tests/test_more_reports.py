"""More jobs against SQL, and the approximate and model jobs against their bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from sensorlab.functions.columns import clean
from sensorlab.plans import distribution, evaluation, modelling, profiling, quality, reports
from sensorlab.sources import tables
from tests.oracle import assert_same

CASES = [
    (quality.unusable_readings, quality.UNUSABLE_READINGS_SQL),
    (quality.big_readings_dedup, quality.BIG_READINGS_DEDUP_SQL),
    (evaluation.misclassified_readings, evaluation.MISCLASSIFIED_READINGS_SQL),
    (evaluation.prediction_preview, evaluation.PREDICTION_PREVIEW_SQL),
    (reports.class_statistics_report, reports.CLASS_STATISTICS_REPORT_SQL),
    (reports.statistics_csv_export, reports.CLASS_STATISTICS_REPORT_SQL),
    (modelling.feature_vectors, modelling.FEATURE_VECTORS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql, rel=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql, rel=1e-9, abs_tol=1e-9)


def _sorted_values(spark, tables_dir, status, feature):
    df = tables.big_readings(spark, tables_dir)
    xs = [r[0] for r in df.filter(F.col("status") == status)
          .select(clean(feature).alias("x")).filter("x IS NOT NULL").orderBy("x").collect()]
    return xs


def _rank_ok(xs, value, target, tol):
    positions = [i + 1 for i, v in enumerate(xs) if v == value]
    return positions and min(abs(p - target) for p in positions) <= tol


def test_class_median_approx_rank_error(spark, sf001):
    for r in profiling.class_median_approx(spark, sf001).collect():
        xs = _sorted_values(spark, sf001, r["status"], r["feature"])
        assert r["n"] == len(xs)
        assert _rank_ok(xs, r["median"], math.ceil(len(xs) / 2), math.ceil(len(xs) / 10000))


def test_box_plot_stats_approx_bounds(spark, sf001):
    rows = distribution.box_plot_stats_approx(spark, sf001).collect()
    exact = {(r["status"], r["feature"]): r for r in distribution.box_plot_report_big(spark, sf001).collect()}
    assert set(exact) == {(r["status"], r["feature"]) for r in rows}
    for r in rows[:30]:
        df = tables.big_readings(spark, sf001)
        xs = [v[0] for v in df.filter(F.col("status") == r["status"])
              .select(clean(r["feature"]).alias("x")).filter("x IS NOT NULL").orderBy("x").collect()]
        n = len(xs)
        assert r["n"] == n
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert _rank_ok(xs, r[name], math.ceil(p * n), math.ceil(n / 1000)), (r, name)
        iqr = r["q3"] - r["q1"]
        lf, hf = r["q1"] - 1.5 * iqr, r["q3"] + 1.5 * iqr
        assert r["whisker_low"] == min(min(x for x in xs if x >= lf), r["q1"])
        assert r["whisker_high"] == max(max(x for x in xs if x <= hf), r["q3"])
        assert r["n_outliers"] == sum(1 for x in xs if x < r["whisker_low"] or x > r["whisker_high"])


def test_box_plot_outliers_match_report(spark, sf001):
    report = {(r["status"], r["feature"]): r["n_outliers"]
              for r in distribution.box_plot_report(spark, sf001).collect()}
    counts = distribution.box_plot_outliers(spark, sf001).groupBy("status", "feature").count().collect()
    got = {(r["status"], r["feature"]): r["count"] for r in counts}
    assert got == {k: v for k, v in report.items() if v > 0}


@pytest.mark.parametrize("job,limit", [(modelling.decision_tree_classifier, 0.25),
                                       (modelling.linear_svm_classifier, 0.20),
                                       (modelling.neural_net_classifier, 0.35)])
def test_classifier_error_floor(spark, sf001, job, limit, scratch_dir):
    out = job(spark, sf001, model_dir=scratch_dir)
    rows, _ = modelling.usable_split(spark, sf001)
    test_ids = rows.filter("split = 'test'").select("reading_id")
    assert out.count() == test_ids.count() == out.select("reading_id").distinct().count()
    assert out.join(test_ids, "reading_id", "left_anti").count() == 0
    err = out.agg(F.avg((F.col("label") != F.col("prediction")).cast("double"))).first()[0]
    assert err <= limit


def test_classifier_report(spark, sf001, scratch_dir):
    rows = {r["model"]: r for r in modelling.classifier_evaluation_report(spark, sf001, out_dir=scratch_dir).collect()}
    assert set(rows) == {"decision_tree", "linear_svm", "neural_net"}
    for name, limit in (("decision_tree", 0.25), ("linear_svm", 0.20), ("neural_net", 0.35)):
        assert rows[name]["error_rate"] <= limit
        assert 0 <= rows[name]["sensitivity"] <= 1 and 0 <= rows[name]["specificity"] <= 1


def test_big_readings_scoring(spark, sf001, scratch_dir):
    scored = modelling.big_readings_scoring(spark, sf001, out_dir=scratch_dir)
    big = tables.big_readings(spark, sf001).dropDuplicates(["record_id"])
    labelled = scored.join(big.select("record_id", "status"), "record_id").filter(
        F.col("status").isin("Normal", "Abnormal"))
    wrong = labelled.filter((F.col("status") == "Normal") != (F.col("prediction") == 1.0)).count()
    assert scored.count() == scored.select("record_id").distinct().count()
    assert wrong / labelled.count() <= 0.25


def test_whole_run(spark, sf001, scratch_dir):
    rows = {r["artifact"]: r["n_rows"] for r in reports.reactor_analysis_run(spark, sf001, out_dir=scratch_dir).collect()}
    assert rows["class_statistics"] == 12 and rows["correlation"] == 144
    assert rows["split_counts"] == 6 and rows["model_comparison"] == 3


def test_stuck_runs_cross_midnight_and_skip_missing_values(spark):
    from datetime import datetime

    from sensorlab.operators.sequences import stuck_runs

    # Made-up records of two units: the first is stuck at 5.0 over two midnights.
    nan, at = float("nan"), datetime
    rows = [(1, "A", at(2025, 1, 1, 10), 4.0), (2, "A", at(2025, 1, 1, 23), 5.0), (3, "A", at(2025, 1, 2, 1), 5.0),
            (4, "A", at(2025, 1, 2, 2), nan), (5, "A", at(2025, 1, 2, 3), None), (6, "A", at(2025, 1, 4, 1), 5.0),
            (7, "A", at(2025, 1, 4, 2), 6.0), (8, "A", at(2025, 1, 4, 3), 5.0),
            (9, "B", at(2025, 1, 1, 1), 0.0), (10, "B", at(2025, 1, 1, 1), -0.0), (11, "B", at(2025, 1, 1, 2), 0.0)]
    runs = stuck_runs(spark.createDataFrame(rows, "record_id long, unit_code string, read_at timestamp, `s.1` double"),
                      ["s.1"]).collect()
    assert {(r.unit_code, r.feature, r.first_record_id, r.value, r.n_records) for r in runs} == {
        ("A", "s.1", 2, 5.0, 3), ("B", "s.1", 9, 0.0, 3)}


def test_stuck_runs_match_runs_found_one_by_one(spark):
    from datetime import datetime, timedelta
    from itertools import groupby

    from sensorlab.operators.sequences import stuck_runs

    # Made-up readings every five hours: equal runs with one other value between them, gaps and runs over midnight.
    values = {"a": [1, 1, 2, 1, 1, 1, None, 3, 3, float("nan"), 3, 4, 5, 4, 4, 4, 4, 4, 4, 4, 4, 6],
              "b": [None, 7, 8, 7, 8, 8, 7, 7, None, 7, 7, 7, 9, 7, 7, 7, 0.0, -0.0, 0.0, 1, 1, 1]}
    rows = [(i, "u", datetime(2025, 1, 1) + timedelta(hours=5 * i), *[None if v is None else float(v) for v in pair])
            for i, pair in enumerate(zip(*values.values()))]
    records = spark.createDataFrame(rows, "record_id long, unit_code string, read_at timestamp, a double, b double")
    expected = []
    for feature, column in values.items():
        known = [(i, v) for i, v in enumerate(column) if v is not None and v == v]
        for value, run in groupby(known, key=lambda cell: cell[1]):
            run = [i for i, _ in run]
            expected.append((feature, run[0], float(value), rows[run[0]][2], rows[run[-1]][2], len(run)))
    for longer_than in (0, 1, 2, 3):
        got = [(r.feature, r.first_record_id, r.value, r.started_at, r.ended_at, r.n_records)
               for r in stuck_runs(records.repartition(3), ["a", "b"], longer_than).collect()]
        assert sorted(got) == sorted(e for e in expected if e[-1] > longer_than)


def test_stuck_runs_shuffle_records_before_sensors_become_rows(spark):
    from sensorlab.operators.sequences import _run_cells

    records = spark.createDataFrame([], "record_id long, unit_code string, read_at timestamp, a double, b double")
    cells = _run_cells(records, ["a", "b"], 2).groupBy("unit_code", "feature", "day").count()
    plan = cells._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.index("Generate") < plan.index("Exchange")
