"""The CSV folder load, the verdict per delivered file, and model selection."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sensorlab.plans import deliveries, ingest, modelling
from sensorlab.sources.csv_files import TIME_FORMAT
from tests.oracle import duck_rows


def test_csv_folder_loads_unchanged(spark, scratch_dir):
    """The statuses and numbers are made up to be hard to write as CSV."""
    texts = ["Normal", " Normal ", "a,b", 'say "no"', '"', "line\nbreak", "carriage\r\nreturn", "\r", "", None, "NaN",
             "12", "back\\slash", "\\", '\\"', "#", "é", "null"]
    at = dt.datetime(2025, 10, 26, 1, 30, 0, 123456)
    rows = [(2**40 + i, "007", at, text, float(i), None if i % 3 else float("nan"), 0.1 + i / 7)
            for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "record_id long, unit_code string, read_at timestamp, status string, "
                                     "whole double, `gaps.1` double, share double")
    (df.write.option("header", True).option("escape", '"').option("timestampFormat", TIME_FORMAT)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(scratch_dir + "/csv"))
    loaded = ingest.load_readings_csv(spark, scratch_dir + "/csv", ["whole", "gaps.1", "share"])
    assert loaded.dtypes == df.dtypes
    assert loaded.exceptAll(df).collect() == [] and df.exceptAll(loaded).collect() == []


def test_each_delivered_file_has_its_counts(spark, sf001, scratch_dir):
    report = deliveries.delivered_files_run(spark, sf001, scratch_dir)
    got = {r["file_name"]: (r["n_rejected"], r["n_accepted"]) for r in report.collect()}
    latest = "WHERE received_at = (SELECT max(received_at) FROM reading_files f WHERE f.file_name = r.file_name)"
    want = {name: [0, 0] for (name,) in duck_rows(sf001, "SELECT DISTINCT file_name FROM reading_files")[1]}
    for place, sql in enumerate((ingest.INGEST_REJECTS_SQL, ingest.READINGS_CSV_INGEST_SQL)):
        for name, n in duck_rows(sf001, f"SELECT file_name, count(*) FROM ({sql}) r {latest} GROUP BY file_name")[1]:
            want[name][place] = n
    assert got == {name: tuple(n) for name, n in want.items()}
    total = report.agg(*[F.sum(c).alias(c) for c in report.columns[2:]]).first()
    assert total["n_accepted"] >= total["n_scored"] >= total["n_labelled"] > 0
    assert total["n_wrong"] <= 0.25 * total["n_labelled"]
    assert spark.read.parquet(scratch_dir + "/scored").count() == total["n_scored"]


def test_model_selection_measures_one_winner(spark, sf001):
    rows = modelling.model_selection_run(spark, sf001).collect()
    assert len(rows) == 6 and len({r["n_validated"] for r in rows}) == 1
    (best,) = [r for r in rows if r["chosen"]]
    assert best["cv_error"] == min(r["cv_error"] for r in rows)
    assert best["test_error"] <= 0.25 and all(r["test_error"] is None for r in rows if not r["chosen"])
