"""Streaming jobs: the final result after shuffled, split arrivals equals the batch result.

Each streamed table is rewritten as several Parquet files in a shuffled row
order.  The first run sees half of the files; the second run, with the same
checkpoint folder, sees the rest and must finish with the batch answer,
neither losing nor doubling input.
"""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from sensorlab.operators import profile, quality, totals
from sensorlab.plans import evaluation
from sensorlab.sources import tables
from sensorlab.streaming import aggregates, ingest as stream_ingest, predictions
from tests.oracle import _close


def _staged(source_dir: str, streamed: str, parts: int = 4, seed: int = 3):
    """A tables folder whose ``streamed`` table is a folder of shuffled part files."""
    root = tempfile.mkdtemp(prefix="stream-tables-")
    for name in os.listdir(source_dir):
        if name != f"{streamed}.parquet":
            shutil.copy(os.path.join(source_dir, name), os.path.join(root, name))
    table = pq.read_table(os.path.join(source_dir, f"{streamed}.parquet"))
    import numpy as np

    order = np.random.default_rng(seed).permutation(table.num_rows)
    shuffled = table.take(order)
    chunks = np.array_split(np.arange(table.num_rows), parts)
    held = tempfile.mkdtemp(prefix="stream-held-")
    files = []
    for i, idx in enumerate(chunks):
        path = os.path.join(held, f"part-{i:03d}.parquet")
        pq.write_table(shuffled.take(idx), path)
        files.append(path)
    os.makedirs(os.path.join(root, streamed))
    return root, files


def _arrive(root: str, streamed: str, files) -> None:
    for f in files:
        shutil.copy(f, os.path.join(root, streamed, os.path.basename(f)))


def _rows(df, key):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(str(v) for v in r[:key]))


def _assert_rows_close(got, want):
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(_close(a, b, 1e-9, 1e-9) for a, b in zip(g, w)), (g, w)


def _run_twice(spark, job, source_dir, streamed):
    root, files = _staged(source_dir, streamed)
    folder = tempfile.mkdtemp(prefix="stream-run-")
    _arrive(root, streamed, files[:2])
    job(spark, root, folder=folder, max_files_per_trigger=1)
    _arrive(root, streamed, files[2:])
    return folder, job(spark, root, folder=folder, max_files_per_trigger=1)


def test_stream_totals(spark, sf001):
    folder, got = _run_twice(spark, aggregates.stream_totals, sf001, tables.BIG_READINGS)
    features = tables.sensor_columns(spark, sf001)
    want = totals.column_totals(tables.big_readings(spark, sf001), features)
    _assert_rows_close(_rows(got, 1), _rows(want, 1))


def test_stream_class_summary(spark, sf001):
    folder, got = _run_twice(spark, aggregates.stream_class_summary, sf001, tables.BIG_READINGS)
    features = tables.sensor_columns(spark, sf001)
    want = profile.class_stats(tables.big_readings(spark, sf001), "status", features).filter("n > 0")
    _assert_rows_close(_rows(got, 2), _rows(want.select(*got.columns), 2))


def test_stream_missing_audit(spark, sf001):
    folder, got = _run_twice(spark, aggregates.stream_missing_audit, sf001, tables.BIG_READINGS)
    want = quality.missing_counts(tables.big_readings(spark, sf001))
    assert _rows(got, 1) == _rows(want, 1)


def test_stream_confusion_counts(spark, sf001):
    folder, got = _run_twice(spark, predictions.stream_confusion_counts, sf001, tables.PREDICTIONS)
    want = evaluation.confusion_counts(spark, sf001)
    assert _rows(got, 1) == _rows(want, 1)


def test_stream_readings_ingest(spark, sf001):
    folder, got = _run_twice(spark, stream_ingest.stream_readings_ingest, sf001, tables.READING_FILES)
    features = tables.sensor_columns(spark, sf001)
    from sensorlab.sources import delivered_csv as csv

    want = csv.accepted(csv.parse_lines(tables.reading_files(spark, sf001), features), features)
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    bad = csv.rejected(csv.parse_lines(tables.reading_files(spark, sf001), features))
    quarantine = spark.read.parquet(os.path.join(folder, "quarantine")).select(bad.columns)
    assert quarantine.count() == bad.count() > 0
    assert quarantine.exceptAll(bad).count() == 0


def test_stream_scoring(spark, sf001):
    folder, got = _run_twice(spark, predictions.stream_scoring, sf001, tables.BIG_READINGS)
    features = tables.sensor_columns(spark, sf001)
    from sensorlab.functions.columns import all_present

    big = tables.big_readings(spark, sf001)
    complete = big.filter(all_present(features)).select("record_id").distinct()
    assert got.count() == complete.count() == got.select("record_id").distinct().count()
    labelled = got.join(big.dropDuplicates(["record_id"]).select("record_id", "status"), "record_id")
    labelled = labelled.filter(F.col("status").isin("Normal", "Abnormal"))
    wrong = labelled.filter((F.col("status") == "Normal") != (F.col("prediction") == 1.0)).count()
    assert wrong / labelled.count() <= 0.25
