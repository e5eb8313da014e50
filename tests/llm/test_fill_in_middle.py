"""Fill-in-middle: cuts against plain slicing, and texts restored from the output."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sensorlab.llm import fill_in_middle as fim
from tests.llm.rows import odd_documents


def lines(text):
    return re.findall(r"[^\n]*\n|[^\n]+", text)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.text(alphabet="a\né🙂 ", max_size=60)), st.integers(0, 2**32 - 1),
                          st.integers(0, 2**32 - 1)), max_size=6))
def test_cuts_lie_where_slicing_puts_them(rows):
    columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.string(), pa.int64(), pa.int64()))]
    want = []
    for text, a, b in rows:
        parts = lines(text or "")
        low, high = sorted((a % (len(parts) + 1), b % (len(parts) + 1)))
        want.append({"n": len(parts), "prefix_chars": len("".join(parts[:low])),
                     "middle_chars": len("".join(parts[low:high]))})
    assert fim.cuts(*columns).to_pylist() == want


def test_express_lanes_reach_every_rank():
    texts = ["".join(f"é{'x' * (i % 7)}\n" for i in range(5000)), "", "one", "\n" * 300]
    lists = fim.SkipLists(pa.array(texts))
    assert len(lists.lanes) == 4
    for share in (0, 0.3, 0.71, 1):
        ranks = (lists.sizes() * share).astype(np.int64)
        assert lists.points_before(ranks).tolist() == [
            len("".join(lines(t)[:r])) for t, r in zip(texts, ranks.tolist())]


def expected(doc_id, text, seed=7, percent=100, suffix_first=50):
    text, parts = text or "", lines(text or "")
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, change, order = (int(digest[8 * i:8 * i + 8], 16) for i in range(4))
    low, high = sorted((a % (len(parts) + 1), b % (len(parts) + 1)))
    prefix, middle, suffix = ("".join(p) for p in (parts[:low], parts[low:high], parts[high:]))
    if not text or re.search("<[PSM]>", text) or change % 100 >= percent:
        return "plain", text
    if order % 100 < suffix_first:
        return "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_documents_can_be_restored(spark):
    docs = odd_documents(spark, more=["holds <S> a marker\nhere", "ends in <\nS> and\n<P\n>", *["a\nb\n\nc\n"] * 20])
    for options in ({}, {"seed": 3, "percent": 60}):
        rows = fim.fill_in_middle(docs, **options).select(
            "*", fim.restore(F.col("output"), F.col("form")).alias("restored")).collect()
        given_rows = docs.collect()
        assert Counter((r["doc_id"], r["form"], r["output"], r["restored"]) for r in rows) == Counter(
            (r["doc_id"], *expected(r["doc_id"], r["text"], **options), r["text"] or "") for r in given_rows)
        assert all((r["prefix_chars"] is None) == (r["form"] == "plain") for r in rows)
    assert fim.fill_in_middle(docs.where("false")).count() == 0
