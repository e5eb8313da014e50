"""Jobs over whole tables: what their models may learn from, and their final columns."""

from __future__ import annotations

import random
import zlib

import pytest

from sensorlab.llm import jobs
from tests.llm.test_quality import prose


@pytest.mark.parametrize("job,label,folds,held", [(jobs.quality_scores, "quality", 3, 1),
                                                  (jobs.toxicity_scores, "toxic", 4, 2)])
def test_labels_of_held_out_documents_are_not_learned(spark, scratch_dir, job, label, folds, held):
    """Made-up documents of two kinds; turning the held-out labels round changes no score."""
    rng = random.Random(7)
    texts = [prose(rng, 50) if i % 2 else prose(rng, 50).upper().replace(" ", " zzz ") for i in range(80)]

    def held_out(i):
        return zlib.crc32(str(i).encode()) % folds == held

    results = []
    for turned in (False, True):
        folder = f"{scratch_dir}/{turned}"
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
        known = [(i, (i + (turned and held_out(i))) % 2) for i in range(80)]
        spark.createDataFrame(known, f"doc_id long, {label} int").write.parquet(f"{folder}/labels.parquet")
        results.append(sorted(job(spark, folder).collect()))
    assert results[0] == results[1] and len(results[0]) == 80
    assert all(r["held_out"] == held_out(r["doc_id"]) and 0 <= r["score"] <= 1 for r in results[0])
    assert sum(r["predicted"] == r["doc_id"] % 2 for r in results[0] if r["held_out"]) >= 0.9 * sum(map(held_out, range(80)))
