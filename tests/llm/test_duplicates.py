"""Near-duplicate groups against brute force over all pairs."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorlab.llm import embedding_duplicates as vectors
from sensorlab.llm import near_duplicates as near
from sensorlab.llm.components import components
from sensorlab.workspace import run_dir
from tests.llm.rows import odd_documents


def groups(nodes, linked):
    """The smallest node reachable from each node."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in nodes}


@settings(max_examples=3, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 60), st.integers(0, 60)), max_size=60))
def test_components_of_any_links(spark, links):
    links = links + [(100 + i, 101 + i) for i in range(40)]  # a long path
    got = {r["id"]: r["component"] for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert got == groups(nodes, [x for x in links if x[0] != x[1]])


def word_set(text, width):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def edited_copies(rng, n_groups=6, copies=14):
    """Made-up texts with copies at every similarity around the threshold."""
    texts = []
    for _ in range(n_groups):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([6, 40, 150]))]
        for i in range(copies):
            edited = [w if rng.random() > i * 0.012 else f"x{rng.randrange(10**6)}" for w in words]
            texts.append(" ".join(edited))
    return texts


def test_documents_match_brute_force(spark):
    docs = odd_documents(spark, more=edited_copies(random.Random(4)))
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    for width in (2, 5):
        sets = {i: word_set(t, width) for i, t in rows}
        ids = sorted(i for i in sets if i is not None)
        linked = [(a, b) for a in ids for b in ids if a < b and sets[a] and sets[b]
                  and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
        want = groups(ids, linked) | {None: None}
        got = near.near_duplicates(docs, width=width).collect()
        assert Counter((r["doc_id"], r["n_shingles"], r["component_id"], r["kept"]) for r in got) == Counter(
            (i, len(sets[i]), want[i], want[i] == i) for i, _ in rows)


def test_large_groups_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK", 5)
    monkeypatch.setattr(near, "BAND_BLOCK", 3)
    monkeypatch.setattr(near, "BAND_ROWS", 40)
    docs = odd_documents(spark, more=edited_copies(random.Random(5), 3, 20))
    whole = {r["doc_id"]: r["component_id"] for r in near.near_duplicates(docs, width=2).collect()}
    sets = {r["doc_id"]: word_set(r["text"], 2) for r in docs.collect() if r["doc_id"] is not None}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
              and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    assert whole == groups(sets, linked) | {None: None}


def test_pages_that_only_share_a_template_are_no_candidates(spark):
    """Made-up pages of which half is the same text: many share a band, none is a near-duplicate."""
    rng, template = random.Random(6), " ".join(f"menu{i}" for i in range(120))
    pages = [(i, f"{template} " + " ".join(f"w{rng.randrange(10**6)}" for _ in range(60))) for i in range(1000)]
    pages += [(5000 + i, pages[i][1] + " end") for i in range(5)]
    docs = spark.createDataFrame(pages, "doc_id long, text string")
    sets = near.sketches(docs, 2).withColumnRenamed("doc_id", "node")
    groups_found = components(near.candidate_links(sets, 80, run_dir(spark, "test"))).groupBy("component").count().collect()
    assert len(groups_found) >= 5 and max(r["count"] for r in groups_found) <= 20
    linked = [r["component_id"] for r in near.near_duplicates(docs, width=2).where("not kept").collect()]
    assert sorted(linked) == list(range(5))


def test_signatures_connect_as_links_do():
    rng = np.random.default_rng(3)
    cells = np.sort(rng.integers(0, 12, 150))
    signs = rng.integers(0, 3, (150, 9)).astype(np.uint8)
    links = [(a, b) for a in range(150) for b in range(a) if cells[a] == cells[b] and (signs[a] == signs[b]).sum() >= 6]
    assert near.alike(signs, cells, 6).tolist() == list(groups(range(150), links).values())


def test_short_texts_are_found_without_bands(spark, monkeypatch):
    """Pairs of made-up texts that share four of five word pairs, and a single band, which misses most of them."""
    monkeypatch.setattr(near, "BANDS", 1)
    texts = [" ".join(f"w{i}x{j}" for j in range(n)) for i in range(30) for n in (6, 5)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    got = {r["doc_id"]: r["component_id"] for r in near.near_duplicates(docs, width=2).collect()}
    assert got == {i: i - i % 2 for i in range(60)}


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    for size in (3, 40, 600):
        errors = []
        for _ in range(40):
            common, own = rng.integers(0, 2**63, size), rng.integers(0, 2**63, (2, size))
            values = np.concatenate([common, own[0], common, own[1]]).astype(np.uint64)
            a, b = near.signatures(values, np.array([0, 2 * size, 4 * size]))
            errors.append((a == b).mean() - 1 / 3)
        assert abs(np.mean(errors)) < 0.03


def test_empty_tables(spark):
    assert near.near_duplicates(odd_documents(spark).where("false")).count() == 0
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vectors.embedding_duplicates(empty).count() == 0


def odd_vectors():
    rng = np.random.default_rng(2)
    out = []
    for label in (1, 2):
        for _ in range(6):
            centre = rng.normal(size=8)
            out += [((centre + rng.normal(size=8) * s).tolist(), label) for s in (0, 0.1, 0.15, 0.2, 0.3, 0.5)]
    out += [(out[0][0], 1)] * 5 + [([2 * x for x in out[0][0]], 1), (out[0][0], None), (out[0][0], 2)]
    out += [([0.0] * 8, 1), ([math.nan] + [1.0] * 7, 1), ([math.inf] + [1.0] * 7, 1), ([None] + [1.0] * 7, 1),
            (None, 1), ([], 1), ([1.0, 2.0], 1), ([1.0, 2.0], 1), ([1e-30] * 8, 1), ([3e30] * 8, 1)]
    return [(i, v, label, "extra") for i, (v, label) in enumerate(out)]


def test_vectors_match_brute_force(spark, monkeypatch):
    rows = odd_vectors()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, kept string").repartition(4)
    usable = {}
    for i, v, label, _ in rows:
        if v and label is not None and all(x is not None and math.isfinite(x) for x in v) and any(v):
            v = np.array(v, np.float32).astype(float)
            usable[i] = (label, len(v), v / np.abs(v).max())
    linked = [(a, b) for a, (la, na, x) in usable.items() for b, (lb, nb, y) in usable.items()
              if a != b and (la, na) == (lb, nb) and x @ y / math.sqrt((x @ x) * (y @ y)) >= 0.93]
    degree, want = Counter(a for a, _ in linked), groups([r[0] for r in rows], linked)
    for block, fan_out in ((8192, 256), (7, 256), (4, 2)):
        monkeypatch.setattr(vectors, "BLOCK", block)
        monkeypatch.setattr(vectors, "FAN_OUT", fan_out)
        got = vectors.embedding_duplicates(table, 0.93).collect()
        assert sorted((r["vec_id"], r["n_links"], r["component_id"], r["kept"]) for r in got) == [
            (r[0], degree[r[0]], want[r[0]], want[r[0]] == r[0]) for r in rows]


def test_cells_stay_small_as_a_label_grows(spark, monkeypatch):
    """Cells are cut until they hold about a block, and every partner is in a vector's own cell."""
    monkeypatch.setattr(vectors, "BLOCK", 20)
    monkeypatch.setattr(vectors, "FAN_OUT", 4)
    points = np.random.default_rng(4).normal(size=(1200, 3))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    rows = [(1, 3, i, 1, p.tolist()) for i, p in enumerate(points)]
    nodes = spark.createDataFrame(rows, "label int, size int, node long, copies long, vector array<double>")
    cells = vectors.in_cells(nodes, 0.05, run_dir(spark, "test")).toPandas()
    homes = cells[cells["home"]]
    assert sorted(homes["node"]) == list(range(1200))
    assert homes.groupby("cell").size().max() <= 120
    members = cells.groupby("cell")["node"].agg(set)
    for node, cell in zip(homes["node"], homes["cell"]):
        partners = np.flatnonzero(np.linalg.norm(points - points[node], axis=1) <= 0.05)
        assert members[cell].issuperset(partners.tolist())
    assert not cells.duplicated(["cell", "node"]).any()


def test_confirmation_counts_overlaps():
    texts = pa.array(["a b c d", "A b  c\td", "a b x", None, "q"])
    values, offsets = near.shingles(texts, 2)
    assert np.diff(offsets).tolist() == [3, 3, 2, 0, 1]
    linked = near.linked_sets(values[:offsets[3]], offsets[:4], 80)
    assert linked.tolist() == [[True, True, False], [True, True, False], [False, False, True]]
