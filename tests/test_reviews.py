"""Judging labels and models by readings they were not trained on."""

from __future__ import annotations

from sensorlab.plans import modelling, reviews
from tests.oracle import duck_rows


def test_wrong_labels_are_suspected(spark, sf001, scratch_dir):
    rows = reviews.label_review_run(spark, sf001, scratch_dir).collect()
    usable, _ = modelling.usable_split(spark, sf001)
    assert {(r["reading_id"], r["status"]) for r in rows} == {
        (r["reading_id"], r["status"]) for r in usable.select("reading_id", "status").collect()}
    assert len(rows) == len({r["reading_id"] for r in rows})
    assert all(r["suspect"] == (r["n_against"] == 3) for r in rows)
    assert sum(r["n_against"] >= 2 for r in rows) <= 0.3 * len(rows)
    suspects = spark.read.parquet(scratch_dir + "/readings/suspect=true")
    assert suspects.count() == sum(r["suspect"] for r in rows) > 0


def test_backtest_trains_on_the_past_only(spark, sf001):
    rows = sorted(reviews.quarterly_backtest(spark, sf001).collect())
    sensors = duck_rows(sf001, "SELECT column_name FROM sensor_channels")[1]
    whole = " AND ".join(f"lower(coalesce({s}, 'nan')::VARCHAR) NOT IN ('nan', '-nan')" for (s,) in sensors)
    sizes = duck_rows(sf001, f"""
        SELECT date_trunc('quarter', read_at::TIMESTAMP)::DATE, count(DISTINCT reading_id)
        FROM reactor_readings JOIN reading_origins USING (reading_id)
        WHERE status IN ('Normal', 'Abnormal') AND {whole} GROUP BY 1 ORDER BY 1""")[1]
    want = [(quarter, sum(n for _, n in sizes[:i]), n) for i, (quarter, n) in enumerate(sizes)][1:]
    assert [tuple(r)[:3] for r in rows] == want
    assert sum(r["error_rate"] * r["n_test"] for r in rows) <= 0.25 * sum(r["n_test"] for r in rows)
    assert all(0 <= r["missed_abnormal"] <= 1 for r in rows)
