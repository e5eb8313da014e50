"""Plan properties: JVM-side evaluation, scans that do not grow with features, layout independence."""

from __future__ import annotations

import pytest

from sensorlab.operators import correlation, distribution, evaluation, profile, quality, totals
from sensorlab.plans import evaluation as evaluation_jobs
from sensorlab.sources import tables
from tests.oracle import _norm

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(df) -> int:
    return _plan(df).count("FileScan parquet")


JOBS = {
    "class_stats": lambda df, f: profile.class_stats(df, "status", f),
    "class_mode": lambda df, f: profile.class_mode(df, "status", f),
    "top_values": lambda df, f: profile.top_values(df, "status", f),
    "correlation": lambda df, f: correlation.correlation_cells(df, f),
    "totals": lambda df, f: totals.column_totals(df, f),
    "row_extremes": lambda df, f: totals.row_extremes(df, f),
    "missing": lambda df, f: quality.missing_counts(df, list(f)),
    "box_approx": lambda df, f: distribution.approx_quartiles(distribution.box_cells(df, "status", f),
                                                              ["status", "feature"]),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_jobs_stay_in_the_jvm_and_scan_once(spark, sf001, name):
    features = tables.sensor_columns(spark, sf001)
    df = tables.big_readings(spark, sf001)
    few = JOBS[name](df, features[:3])
    many = JOBS[name](df, features)
    plan = _plan(many)
    assert not any(node in plan for node in PYTHON_NODES), name
    assert _scans(many) == _scans(few) == 1


def test_scans_read_only_needed_columns(spark, sf001):
    features = tables.sensor_columns(spark, sf001)
    plan = _plan(totals.column_totals(tables.big_readings(spark, sf001), features[:2]))
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert features[0] in read and features[2] not in read and "unit_code" not in read


def test_class_filter_reaches_the_scan(spark, sf001):
    features = tables.sensor_columns(spark, sf001)
    plan = _plan(profile.class_stats(tables.readings(spark, sf001), "status", features))
    assert "PushedFilters: [In(status" in plan


def test_top_values_limit_runs_before_the_shuffle(spark, sf001):
    features = tables.sensor_columns(spark, sf001)
    plan = _plan(profile.top_values(tables.big_readings(spark, sf001), "status", features))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def _rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=lambda r: tuple(map(str, r)))


@pytest.mark.parametrize("job", [
    lambda df, f: profile.class_profile(df, "status", f),
    lambda df, f: distribution.box_stats(df, "status", f),
    lambda df, f: totals.row_extremes(df, f),
    lambda df, f: quality.missing_counts(df),
], ids=["profile", "box", "extremes", "missing"])
def test_results_do_not_depend_on_partitioning(spark, sf001, job):
    features = tables.sensor_columns(spark, sf001)
    df = tables.big_readings(spark, sf001)
    one, many = job(df.coalesce(1), features), job(df.repartition(7), features)
    a, b = _rows(one), _rows(many)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            assert u == v or (isinstance(u, float) and u == pytest.approx(v, rel=1e-12)), (x, y)


def test_confusion_cells_sum_to_the_evaluable_pairs(spark, sf001):
    counts = {r["model"]: r["tp"] + r["tn"] + r["fp"] + r["fn"]
              for r in evaluation_jobs.confusion_counts(spark, sf001).collect()}
    pairs = {r["model"]: r["n"] for r in evaluation_jobs.accuracy_error(spark, sf001).collect()}
    assert counts == pairs


def test_correlation_is_symmetric(spark, sf001):
    features = tables.sensor_columns(spark, sf001)
    cells = {(r["feature_a"], r["feature_b"]): r["r"]
             for r in correlation.correlation_cells(tables.big_readings(spark, sf001), features).collect()}
    assert all(cells[(a, b)] == cells[(b, a)] for a, b in cells)
    assert all(cells[(a, a)] in (1.0, None) for a in features)


def test_latest_prediction_keeps_a_null_latest(spark):
    import datetime as dt

    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    df = spark.createDataFrame([(1, "m", 1.0, t1), (1, "m", None, t2), (1, "m", None, t2)],
                               "reading_id long, model string, prediction double, scored_at timestamp")
    rows = evaluation.latest_predictions(df).collect()
    assert len(rows) == 1 and rows[0]["prediction"] is None and rows[0]["scored_at"] == t2
