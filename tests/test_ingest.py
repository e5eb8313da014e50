"""Delivered-CSV ingest against its SQL statement and hand-made lines."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

import pytest

from sensorlab.plans import ingest
from sensorlab.sources import delivered_csv as csv
from tests.oracle import assert_same

CASES = [
    (ingest.readings_csv_ingest, ingest.READINGS_CSV_INGEST_SQL),
    (ingest.ingest_rejects, ingest.INGEST_REJECTS_SQL),
    (ingest.readings_file_merge, ingest.READINGS_FILE_MERGE_SQL),
    (ingest.csv_schema_inference, ingest.CSV_SCHEMA_INFERENCE_SQL),
    (ingest.file_header_check, ingest.FILE_HEADER_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_ingest_matches_sql(spark, job, sql, folder, sf001):
    import os

    tables_dir = os.path.join(os.path.dirname(sf001), folder)
    assert_same(job(spark, tables_dir), tables_dir, sql)


FEATURES = ["a", "b"]
T0 = dt.datetime(2025, 3, 14, 0, 0, 0)


def _lines(spark, rows):
    return spark.createDataFrame([("f.csv", T0, n, t) for n, t in rows],
                                 "file_name string, received_at timestamp, line_no long, line string")


def test_parse_rules(spark, monkeypatch):
    monkeypatch.setattr(csv, "FIELD_COUNT", 3)
    # Made-up delivery: byte-order mark, carriage returns, quotes, blanks and junk.
    rows = [(1, "﻿b,status,a\r"), (2, '"1.5","Normal"," 2 "\r'), (3, ""), (4, "b,status,a"),
            (5, "NaN,,"), (6, "1e+01,Abnormal,x"), (7, "1,2"), (8, "### bus dump ###"),
            (9, "3,Normal ,.5")]
    parsed = {r["line_no"]: r for r in csv.parse_lines(_lines(spark, rows), FEATURES).collect()}
    assert set(parsed) == {2, 5, 6, 7, 8, 9}
    assert parsed[2]["reason"] is None and parsed[2]["a"] == 2.0 and parsed[2]["b"] == 1.5
    assert parsed[2]["status"] == "Normal"
    assert math.isnan(parsed[5]["b"]) and parsed[5]["a"] is None and parsed[5]["status"] is None
    assert parsed[6]["reason"] == "bad_number"
    assert parsed[7]["reason"] == "field_count" and parsed[8]["reason"] == "field_count"
    assert parsed[9]["status"] == "Normal " and parsed[9]["a"] == 0.5


def test_merge_keeps_latest_delivery_and_is_idempotent(spark, sf001):
    path = tempfile.mkdtemp(prefix="merge-") + "/readings"
    first = ingest.readings_file_merge(spark, sf001, table_path=path).count()
    again = ingest.readings_file_merge(spark, sf001, table_path=path)
    assert again.count() == first
    assert again.select("file_name", "received_at").distinct().groupBy("file_name").count().where("count > 1").isEmpty()
