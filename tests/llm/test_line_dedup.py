"""Common-line removal against a brute-force version."""

from __future__ import annotations

from collections import Counter

from sensorlab.llm.line_dedup import drop_common_lines
from tests.llm.rows import odd_documents


def brute_force(rows, min_documents, min_chars):
    lower = {ord(c): ord(c) + 32 for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(lower)
    counts = Counter(k for _, text in rows for k in {key(x) for x in (text or "").split("\n")})
    out = Counter()
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or counts[key(x)] < min_documents]
        out[doc, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    return out


def test_matches_brute_force(spark):
    docs = odd_documents(spark, more=["other\n\nother\nSAME line", "Été\nother\n", "x\ny\nx\ny"] * 2)
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    for min_documents, min_chars in ((3, 1), (2, 1), (2, 6), (100, 1)):
        got = drop_common_lines(docs, min_documents, min_chars).select(
            "doc.doc_id", "text", "n_lines", "n_dropped").collect()
        assert Counter(map(tuple, got)) == brute_force(rows, min_documents, min_chars)


def test_keeps_all_columns_of_the_input(spark):
    docs = odd_documents(spark)
    back = drop_common_lines(docs).select("doc.*")
    assert back.schema == docs.schema
    assert drop_common_lines(docs.where("false")).count() == 0
