"""Audit, box-plot, correlation, totals, split and evaluation jobs against SQL."""

from __future__ import annotations

import pytest

from sensorlab.plans import arrivals, distribution, evaluation, ingest, quality, sequences, splitting
from tests.oracle import assert_same

CASES = [
    (quality.missing_value_audit, quality.MISSING_VALUE_AUDIT_SQL),
    (quality.status_value_counts, quality.STATUS_VALUE_COUNTS_SQL),
    (quality.status_label_index, quality.STATUS_LABEL_INDEX_SQL),
    (distribution.box_plot_report, distribution.BOX_PLOT_REPORT_SQL),
    (distribution.box_plot_report_big, distribution.BOX_PLOT_REPORT_BIG_SQL),
    (distribution.correlation_report, distribution.CORRELATION_REPORT_SQL),
    (distribution.correlation_big, distribution.CORRELATION_BIG_SQL),
    (distribution.big_file_totals, distribution.BIG_FILE_TOTALS_SQL),
    (distribution.row_extremes, distribution.ROW_EXTREMES_SQL),
    (distribution.box_plot_outliers, distribution.BOX_PLOT_OUTLIERS_SQL),
    (distribution.unit_monthly_profile, distribution.UNIT_MONTHLY_PROFILE_SQL),
    (distribution.correlation_matrix, distribution.CORRELATION_MATRIX_SQL),
    (quality.missing_value_audit_big, quality.MISSING_VALUE_AUDIT_BIG_SQL),
    (splitting.keyed_split, splitting.KEYED_SPLIT_SQL),
    (splitting.split_counts, splitting.SPLIT_COUNTS_SQL),
    (evaluation.prediction_outcomes, evaluation.PREDICTION_OUTCOMES_SQL),
    (evaluation.confusion_counts, evaluation.CONFUSION_COUNTS_SQL),
    (evaluation.per_unit_confusion_counts, evaluation.PER_UNIT_CONFUSION_COUNTS_SQL),
    (arrivals.late_arrivals, arrivals.LATE_ARRIVALS_SQL),
    (evaluation.sensitivity_specificity, evaluation.SENSITIVITY_SPECIFICITY_SQL),
    (evaluation.accuracy_error, evaluation.ACCURACY_ERROR_SQL),
    (evaluation.orphan_predictions, evaluation.ORPHAN_PREDICTIONS_SQL),
    (sequences.stuck_sensor_runs, sequences.STUCK_SENSOR_RUNS_SQL),
    (sequences.early_warning_signs, sequences.EARLY_WARNING_SIGNS_SQL),
    (ingest.redelivery_changes, ingest.REDELIVERY_CHANGES_SQL),
    (evaluation.latest_predictions, evaluation.LATEST_PREDICTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql, rel=1e-8, abs_tol=1e-9)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql, rel=1e-8, abs_tol=1e-9)


def test_correlation_matrix_is_the_square_of_the_cells(spark, sf001):
    cells = {(r["feature_a"], r["feature_b"]): r["r"]
             for r in distribution.correlation_report(spark, sf001).collect()}
    matrix = distribution.correlation_matrix(spark, sf001)
    features = matrix.columns[1:]
    rows = matrix.collect()
    assert [r["feature"] for r in rows] and len(rows) == len(features) == 12
    for r in rows:
        for f in features:
            assert r[f] == cells[(r["feature"], f)]
            assert r[f] == cells[(f, r["feature"])]


def test_correlation_edge_cases(spark):
    from sensorlab.operators.correlation import correlation_cells

    # (x, y) = (1, 2), (2, NULL), (3, 5), (NULL, 9), (7, 6); c is constant.
    df = spark.createDataFrame([(1.0, 2.0, 4.0), (2.0, None, 4.0), (3.0, 5.0, 4.0), (None, 9.0, 4.0),
                                (7.0, 6.0, 4.0), (float("nan"), 1.0, 4.0)], "x double, y double, c double")
    got = {(r["feature_a"], r["feature_b"]): r["r"] for r in correlation_cells(df, ["x", "y", "c"]).collect()}
    assert got[("x", "y")] == pytest.approx(0.891042, abs=1e-6)
    assert got[("x", "x")] == 1.0 and got[("c", "c")] is None and got[("x", "c")] is None
