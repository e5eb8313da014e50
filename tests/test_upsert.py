"""Kept tables: upserts in several steps end at the whole input's answer, and re-runs change nothing."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from sensorlab.operators import evaluation
from sensorlab.plans import evaluation as evaluation_jobs
from sensorlab.plans import ingest
from sensorlab.sources import delivered_csv as csv
from sensorlab.sources import tables
from sensorlab.sources.upsert import upsert_latest, upsert_latest_group
from tests.oracle import _norm, assert_same


def _sorted(df):
    rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    return sorted(rows, key=lambda r: tuple(str(v) for v in r))


def test_current_predictions_in_steps(spark, sf001):
    path = os.path.join(tempfile.mkdtemp(prefix="current-"), "current")
    preds = tables.predictions(spark, sf001)
    cut = preds.agg(F.percentile_approx(F.unix_micros("scored_at"), 0.5)).first()
    older = preds.filter(F.unix_micros("scored_at") <= F.lit(cut[0]))
    keys = ["reading_id", "model"]
    upsert_latest(spark, path, evaluation.latest_predictions(older), keys, "scored_at", "reading_id")
    upsert_latest(spark, path, evaluation.latest_predictions(preds), keys, "scored_at", "reading_id")
    table = evaluation_jobs.latest_predictions(spark, sf001, table_path=path)
    assert_same(table, sf001, evaluation_jobs.LATEST_PREDICTIONS_SQL)
    before = _sorted(table)
    again = evaluation_jobs.latest_predictions(spark, sf001, table_path=path)
    assert _sorted(again) == before


def test_readings_merge_in_steps(spark, sf001):
    features = tables.sensor_columns(spark, sf001)
    path = os.path.join(tempfile.mkdtemp(prefix="merged-"), "readings")
    lines = tables.reading_files(spark, sf001)
    first = lines.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
    early = lines.join(first, ["file_name", "received_at"])
    upsert_latest_group(spark, path, csv.accepted(csv.parse_lines(early, features), features),
                        "file_name", "received_at", early)
    merged = ingest.readings_file_merge(spark, sf001, table_path=path)
    assert_same(merged, sf001, ingest.READINGS_FILE_MERGE_SQL)
    before = _sorted(merged)
    again = ingest.readings_file_merge(spark, sf001, table_path=path)
    assert _sorted(again) == before


def test_readings_merge_replaces_a_redelivered_file(spark):
    features = ["a", "b"]
    path = os.path.join(tempfile.mkdtemp(prefix="merged-"), "readings")
    import datetime as dt

    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    schema = "file_name string, received_at timestamp, line_no long, line string"

    # A made-up file delivered twice; the second delivery corrects it.
    def rows(t, body):
        return [("f.csv", t, 1, "status,a,b")] + [("f.csv", t, i + 2, line) for i, line in enumerate(body)]

    import sensorlab.sources.delivered_csv as module

    old_count = module.FIELD_COUNT
    module.FIELD_COUNT = 3
    try:
        first = spark.createDataFrame(rows(t1, ["Normal,1,2", "Normal,3,4", "Abnormal,5,6"]), schema)
        upsert_latest_group(spark, path, csv.accepted(csv.parse_lines(first, features), features),
                            "file_name", "received_at", first)
        second = spark.createDataFrame(rows(t2, ["Normal,1,2", "Abnormal,9,9"]), schema)
        table = upsert_latest_group(spark, path, csv.accepted(csv.parse_lines(second, features), features),
                                    "file_name", "received_at", second)
    finally:
        module.FIELD_COUNT = old_count
    got = sorted((r["line_no"], r["status"], r["a"]) for r in table.collect())
    assert got == [(2, "Normal", 1.0), (3, "Abnormal", 9.0)]
    assert {r["received_at"] for r in table.collect()} == {t2}


def test_redelivered_files_leave_no_old_readings_or_rejects(spark, sf0001, scratch_dir):
    """Made-up files: one is delivered again with its bad line corrected, one with only a bad line."""
    import datetime as dt

    features = tables.sensor_columns(spark, sf0001)
    header, good, bad = ",".join(["status", *features]), "Normal" + ",1.5" * 12, "Normal,1.5"
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    deliveries = [("a.csv", t1, [good, bad]), ("b.csv", t1, [good]), ("c.csv", t1, [good, bad]),
                  ("a.csv", t2, [good, good]), ("b.csv", t2, [bad])]
    kept = [os.path.join(scratch_dir, n) for n in ("readings", "quarantine")]
    for step, n in enumerate((3, 5, 5)):
        folder = os.path.join(scratch_dir, f"tables_{step}")
        spark.read.parquet(os.path.join(sf0001, "sensor_channels.parquet")).write.parquet(f"{folder}/sensor_channels.parquet")
        rows = [(name, at, i, line) for name, at, body in deliveries[:n] for i, line in enumerate([header, *body], 1)]
        (spark.createDataFrame(rows, "file_name string, received_at timestamp, line_no long, line string")
         .write.parquet(f"{folder}/reading_files.parquet"))
        ingest.readings_file_merge(spark, folder, *kept)
        fresh = [os.path.join(scratch_dir, f"fresh_{step}_{i}") for i in range(2)]
        ingest.readings_file_merge(spark, folder, *fresh)
        for path, new in zip(kept, fresh):
            assert _sorted(spark.read.parquet(path)) == _sorted(spark.read.parquet(new))
    found = {(r["file_name"], r["received_at"]) for r in spark.read.parquet(kept[1]).collect()}
    assert found == {("b.csv", t2), ("c.csv", t1)}
