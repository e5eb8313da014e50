"""Source mixing: targets against a plain loop, rates against their optimum, copies against their targets."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from sensorlab.llm import mixing
from sensorlab.workspace import run_dir
from tests.llm.rows import odd_documents


def expected_targets(sizes, weights, share, most):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, left = {}, share * sum(sizes.values())
    while True:
        open_weight = sum(weight[s] for s in sizes if s not in full)
        above = {s: most * sizes[s] for s in sizes
                 if s not in full and left * weight[s] / open_weight >= most * sizes[s]}
        if not above:
            return {s: full.get(s, left * weight[s] / open_weight if open_weight else 0) for s in sizes}
        full |= above
        left = share * sum(sizes.values()) - sum(full.values())
        if len(full) == len(sizes):
            return full


def made_up_documents(spark):
    rows = [(i, "word " * (1 + i * i % 300), "hot") for i in range(600)]
    rows += [(1000 + i, "two words", f"s{i % 7}") for i in range(70)]
    rows += [(2000 + i, "again " * 40, None) for i in range(200)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(7)


def test_mix_meets_its_targets(spark):
    docs = made_up_documents(spark)
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count()
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in rows:
        assert 0 <= r["copies"] <= 2
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        targets[r["source"]] = r["target"]
    assert all(r["source_size"] == sizes[r["source"]] for r in rows)
    for source, target in expected_targets(sizes, (3, 1, 2), 1.5, 2).items():
        assert math.isclose(targets[source], target, rel_tol=1e-9)
        assert abs(taken[source] - target) <= 40
    again = mixing.mix_sources(docs.repartition(3)).collect()
    assert sorted((r["doc_id"], r["copies"]) for r in again) == sorted((r["doc_id"], r["copies"]) for r in rows)


def test_rates_stay_as_near_to_once_as_the_target_allows(spark):
    bins = spark.createDataFrame([(0, 3, 8, 5, 1.3), (0, 3, 12, 2, 1.3), (0, 3, 15, 9, 1.3), (0, 4, 16, 1, 1.3),
                                  (1, 3, 9, 4, 0.2), (1, 3, 14, 3, 0.2), (2, 3, 9, 4, 2.0)],
                                 "source_no long, octave int, size long, n long, ratio double")
    rows = mixing.balance(bins, 2.0, run_dir(spark, "test")).collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r["source_no"], r["octave"]].append(r)
    for group in groups.values():
        words = sum(r["n"] * r["size"] for r in group)
        assert math.isclose(sum(r["n"] * r["size"] * r["rate"] for r in group), group[0]["ratio"] * words, rel_tol=1e-8)
        if group[0]["ratio"] < 2:
            # At the optimum, the log-odds of every rate are one multiplier times the size.
            multipliers = [math.log(r["rate"] / (2 - r["rate"])) / r["size"] for r in group]
            assert max(multipliers) - min(multipliers) < 1e-8


def test_only_some_documents_of_a_large_equal_group_get_another_copy(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARE_ROWS", 16)
    docs = made_up_documents(spark)
    rows = mixing.mix_sources(docs).where("source is null").collect()
    taken = sum(r["size"] * r["copies"] for r in rows)
    assert abs(taken - rows[0]["target"]) <= 40
    assert max(r["copies"] for r in rows) - min(r["copies"] for r in rows) <= 1


def test_mix_takes_odd_and_empty_tables(spark):
    docs = odd_documents(spark)
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count()
    assert all(r["copies"] == 0 for r in rows if r["size"] == 0)
    assert mixing.mix_sources(docs.where("false")).count() == 0
    assert mixing.mix_sources(docs.withColumn("text", F.lit(""))).agg(F.sum("copies")).first()[0] == 0
