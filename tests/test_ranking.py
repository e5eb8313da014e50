"""Global numbering against a plain sort."""

from __future__ import annotations

from pyspark.sql import functions as F

from sensorlab.operators.quality import label_index
from sensorlab.operators.ranking import numbered


def test_numbers_rows_as_a_sort_does(spark):
    rows = [(None if i % 50 == 7 else (i * 7919) % 311, i) for i in range(1000)]
    df = spark.createDataFrame(rows, "a long, b long").repartition(5)
    got = {r["b"]: r["place"] for r in numbered(df, [F.desc_nulls_last("a"), F.asc("b")], "place").collect()}
    ordered = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    assert got == {b: place for place, (_, b) in enumerate(ordered)}
    assert numbered(df.where("false"), [F.asc("a")]).count() == 0


def test_label_ties_follow_code_points_and_no_task_sees_all_labels(spark):
    labels = ["Z", "a", "é", "\U0001f642", "￮", " a", None, "b", "b"]
    df = spark.createDataFrame([(x,) for x in labels], "status string")
    indexed = label_index(df, "status")
    got = [r["status"] for r in sorted(indexed.collect(), key=lambda r: r["label_index"])]
    assert got == ["b", *sorted(x for x in labels if x not in (None, "b"))]
    plan = indexed._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
