"""What units did over time: whole tables against SQL, and small made-up cases worked out by hand."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import pytest
from pyspark.sql import functions as F

from sensorlab.operators import alarms, sequences
from sensorlab.plans import arrivals, evaluation
from sensorlab.plans import sequences as jobs
from sensorlab.sources import delivered_csv as csv
from sensorlab.streaming import units
from tests.oracle import assert_same

CASES = [
    (jobs.sensor_gap_fill, jobs.SENSOR_GAP_FILL_SQL),
    (jobs.incident_log, jobs.INCIDENT_LOG_SQL),
    (units.stream_unit_status, units.UNIT_STATUS_SQL),
]


def at(hours: float) -> dt.datetime:
    return dt.datetime(2025, 3, 30, 0, 0) + dt.timedelta(hours=hours)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, folder, sf001, odd):
    tables_dir = sf001 if folder == "sf0.01" else odd
    assert_same(job(spark, tables_dir), tables_dir, sql, rel=1e-8)


def records(spark, rows):
    return spark.createDataFrame(rows, "record_id long, unit_code string, read_at timestamp, status string, a double, "
                                       "b double").repartition(3)


def test_gaps_take_the_last_known_value_over_days(spark):
    nan = float("nan")
    rows = [(1, "u", at(1), "Normal", 1.0, nan), (2, "u", at(2), None, nan, 5.0), (3, "u", at(60), "x", None, nan),
            (4, "u", at(60), "Normal", 0.0, 7.0), (5, "v", at(3), "Normal", None, 2.0)]
    got = {r["record_id"]: (r["a"], r["b"], r["filled_features"])
           for r in sequences.fill_gaps(records(spark, rows), ["a", "b"]).collect()}
    assert got == {1: (1.0, None, []), 2: (1.0, 5.0, ["a"]), 3: (1.0, 5.0, ["a", "b"]), 4: (0.0, 7.0, []),
                   5: (None, 2.0, [])}


def test_incidents_go_on_over_midnight(spark):
    kinds = {1: "N", 2: "A", 3: "A", 23: "N", 23.5: "A", 25: "A", 26: "?", 50: "A", 51: "N", 52: "A", 80: "A"}
    names = {"N": "Normal", "A": "Abnormal", "?": "abnormal"}
    rows = [(i, "u", at(h), names[k], float(h), None) for i, (h, k) in enumerate(kinds.items())]
    rows += [(100, "v", at(30), "Abnormal", 1.0, None)]
    got = sorted((r["first_record_id"], r["started_at"], r["ended_at"], r["n_records"], r["means"][0])
                 for r in sequences.abnormal_stretches(records(spark, rows), ["a", "b"]).collect())
    assert got == [(1, at(2), at(23), 2, 2.5), (4, at(23.5), at(51), 3, (23.5 + 25 + 50) / 3), (9, at(52), None, 2, 66.0),
                   (100, at(30), None, 1, 1.0)]


def test_the_furthest_sensor_leads_and_ties_go_to_the_first(spark):
    df = spark.createDataFrame([([3.0, -1.0, 9.0],), ([None, None, 9.0],), ([1.0, 4.0, 0.0],)], "means array<double>")
    lead = sequences.lead_feature(F.col("means"), [("a", 1.0, 1.0), ("b", 1.0, 1.0), ("c", 0.0, 0.0)])
    got = [r["lead"] and tuple(r["lead"])[-2:] for r in df.select(lead.alias("lead")).collect()]
    assert got == [("a", 2.0), None, ("b", 3.0)]


def test_alarm_limits_match_all_limits_tried(spark):
    values = [(i * 37 % 11, i * 17 % 7, "Normal" if i % 3 else "Abnormal") for i in range(60)]
    rows = [(i, "u", at(i), s, float(a), float("nan") if s == "Normal" else float(b)) for i, (a, b, s) in enumerate(values)]
    rows.append((99, "u", at(99), "normal", 100.0, 1.0))
    got = {r["feature"]: r for r in alarms.alarm_limits(records(spark, rows), ["a", "b"]).collect()}
    bad, good = ([a for a, _, s in values if s == label] for label in ("Abnormal", "Normal"))
    auc = sum((x > y) + (x == y) / 2 for x, y in itertools.product(bad, good)) / len(bad) / len(good)

    def rates(side, limit):
        sounds = (lambda x: x >= limit) if side == "above" else (lambda x: x <= limit)
        return sum(map(sounds, bad)) / len(bad), sum(map(sounds, good)) / len(good)

    best = max(c - f for side in ("above", "below") for c, f in (rates(side, x) for x in {*bad, *good}))
    a = got["a"]
    assert (a["n_normal"], a["n_abnormal"]) == (len(good), len(bad)) and math.isclose(a["auc"], auc)
    assert (a["caught"], a["false_alarms"]) == pytest.approx(rates(a["side"], a["alarm_limit"]))
    assert math.isclose(a["gain"], best) and math.isclose(a["gain"], a["caught"] - a["false_alarms"])
    assert tuple(got["b"])[1:] == (0, len(bad), *[None] * 6)


def test_board_is_the_same_in_any_order_of_arrival(spark):
    rows = [(i, "uv"[i % 2], at(i * 5 % 23), ("Normal", "Abnormal", "Normal", "?")[i * i % 4], 0.0, 0.0) for i in range(40)]
    rows += rows[:7]
    want = sorted(sequences.unit_board(sequences.current_stretches(records(spark, rows))).collect())
    kept = records(spark, []).select("unit_code", "record_id", "read_at", "status")
    for start in range(0, len(rows), 11):
        part = records(spark, rows[::-1][start:start + 11]).select(kept.columns)
        kept = spark.createDataFrame(sequences.current_stretches(kept.unionByName(part)).collect(), kept.schema)
    assert sorted(sequences.unit_board(kept).collect()) == want and len(want) == 2


def test_redelivered_lines_are_matched_by_number(spark):
    def delivery(name, hour, lines):
        return [(name, at(hour), i, text) for i, text in enumerate(lines, 1)]

    rows = [*delivery("f", 1, ["h", "a", "b", "c"]), *delivery("f", 2, ["h", "a", "B"]), *delivery("f", 3, ["h", "a", "B", "d"]),
            *delivery("once", 1, ["h", "x"])]
    lines = spark.createDataFrame(rows, "file_name string, received_at timestamp, line_no long, line string")
    got = sorted((r["received_at"], r["line_no"], r["change"], r["old_line"], r["new_line"])
                 for r in csv.redelivered_changes(lines).collect())
    assert got == [(at(2), 3, "changed", "b", "B"), (at(2), 4, "removed", "c", None), (at(3), 4, "added", None, "d")]


def test_late_arrivals_by_hand(spark, scratch_dir):
    rows = [(1, "u", at(10)), (2, "u", at(4)), (3, "u", at(9.5)), (4, "v", at(1)), (5, "u", at(6))]
    spark.createDataFrame(rows, "record_id long, unit_code string, read_at timestamp").write.parquet(
        scratch_dir + "/reactor_readings_big.parquet")
    came = [(1, at(10)), (2, at(11)), (3, at(11)), (4, at(12)), (5, at(6)), (5, at(40))]
    spark.createDataFrame(came, "record_id long, arrived_at timestamp").write.parquet(scratch_dir + "/record_arrivals.parquet")
    got = [(r["record_id"], r["newest_read_at"], r["lag_seconds"]) for r in arrivals.late_arrivals(spark, scratch_dir).collect()]
    assert got == [(2, at(10), 6 * 3600.0)]


def test_warning_signs_by_hand(spark):
    kinds = "NNANNNA"
    rows = [(i, "u", at(10 * i), {"N": "Normal", "A": "Abnormal"}[k], float(i * i), None) for i, k in enumerate(kinds)]
    (row,) = sequences.warning_signs(records(spark, rows), ["a"]).collect()
    # Records 1 and 5 come right before an abnormal one; 0, 3 and 4 before a normal one.
    steady = [0.0, 9.0, 16.0]
    mean = sum(steady) / 3
    spread = math.sqrt(sum((x - mean) ** 2 for x in steady) / 3)
    assert (row["n_before"], row["mean_before"], row["n_steady"]) == (2, 13.0, 3)
    assert math.isclose(row["mean_steady"], mean) and math.isclose(row["shift"], (13 - mean) / spread)


def test_confusion_counts_of_a_unit_by_hand(spark, scratch_dir):
    def table(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}.parquet")

    table("reactor_readings", [(1, "Normal"), (2, "Abnormal"), (3, "Normal"), (4, "normal")], "reading_id long, status string")
    table("reading_origins", [(1, "u"), (1, "u"), (2, "u"), (3, "v"), (4, "v")], "reading_id long, unit_code string")
    table("reading_predictions", [(1, "m", 1.0, at(1)), (1, "m", 0.0, at(2)), (2, "m", 0.0, at(1)), (3, "m", 1.0, at(1)),
                                  (3, "m", 1.0, at(1)), (4, "m", 1.0, at(1)), (9, "m", 1.0, at(1))],
          "reading_id long, model string, prediction double, scored_at timestamp")
    got = {r["unit_code"]: (r["tp"], r["tn"], r["fp"], r["fn"])
           for r in evaluation.per_unit_confusion_counts(spark, scratch_dir).collect()}
    assert got == {"u": (0, 1, 0, 1), "v": (1, 0, 0, 0)}
