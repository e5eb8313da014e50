"""Text counts against brute force; models by held-out accuracy on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorlab.llm import line_quality, quality_rules, toxicity
from tests.llm.rows import odd_documents


def brute_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times, covered, seen, again = Counter(windows), set(), set(), 0
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered.update(range(i, i + 8))
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(covered)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="ab \n|É\x1c\t", max_size=80)), max_size=6))
def test_counts_match_brute_force(texts):
    got = quality_rules.text_counts(pa.array(texts, pa.string()))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert [tuple(int(got[n][i]) for n in names) for i in range(len(texts))] == list(map(brute_force, texts))


def prose(rng, n=120):
    return " ".join(rng.choice(["the", "of", "harbour", "walked", "slowly", "river", "winter", "and", "stone"]) +
                    rng.choice(["", "", ".", ","]) for _ in range(n))


def test_rules_follow_language_and_source(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng), "en", "web") for i in range(60)]
    # A source that always writes with bars is usual for itself, though not for the others.
    rows += [(100 + i, prose(rng).replace(" ", " | "), "xx", "tables") for i in range(60)]
    rows += [(200, prose(rng).replace(" ", " ### "), "en", "web"), (201, prose(rng).upper(), "en", "web"),
             (202, "too short", "en", "web"), (203, "again and again " * 50, "en", "web"), (204, None, None, None),
             (205, prose(rng), None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3)
    got = {r["doc_id"]: (r["kept"], r["base_failed"]) for r in
           quality_rules.apply_quality_rules(docs, ["doc_id"]).select("doc.doc_id", "kept", "base_failed").collect()}
    assert [k for k, (kept, _) in sorted(got.items()) if not kept] == [200, 201, 202, 203, 204]
    assert [k for k, (_, failed) in sorted(got.items()) if failed] == [202, 203, 204]


def usual_range(values, spread):
    """The fences around the middle half of some values."""
    values = sorted(values)
    low, high = (values[-(-len(values) * q // 4) - 1] for q in (1, 3))
    width = 3 * max(high - low, spread)
    return low - width, high + width


def test_verdicts_match_brute_force(spark):
    rng, rows = random.Random(5), []
    for i in range(240):
        words = [rng.choice([w, w, w, w.upper(), w + "#", w * 4]) if rng.random() < (i % 13) / 12 else w
                 for w in prose(rng, rng.randrange(15, 70)).split(" ")]
        lines = [" ".join(words[k:k + 9]) for k in range(0, len(words), 9)]
        rows.append((i, "\n".join(lines + lines[:1] * (i % 17 // 14)), ["en", "de", None][i % 3], ["web", None][i % 2]))
    measured = {}
    for i, text, lang, source in rows:
        n, chars, symbols, again, repeated = brute_force(text)
        if n >= 20 and 100 * repeated <= 30 * n:
            upper = sum(len(w) > 1 and w.isupper() for w in text.split())
            measured[i] = lang, source, (chars / n, symbols / n, upper / n, repeated / n, again / len(text.split("\n")))
    expected = {}
    for i, (lang, source, values) in measured.items():
        expected[i] = True
        for k, spread in enumerate((1.0, 0.05, 0.08, 0.08, 0.1)):
            of_lang = usual_range([v[k] for x, _, v in measured.values() if x == lang], spread)
            own = usual_range([v[k] for x, y, v in measured.values() if (x, y) == (lang, source)], spread)
            expected[i] &= min(own[0], of_lang[0]) <= values[k] <= max(own[1], of_lang[1])
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3)
    judged = quality_rules.apply_quality_rules(docs, ["doc_id"]).select("doc.doc_id", "kept").collect()
    assert {r["doc_id"]: r["kept"] for r in judged} == {i: expected.get(i, False) for i, *_ in rows}
    assert 0 < sum(not kept for kept in expected.values()) < len(expected) / 2


def test_rules_take_odd_and_empty_tables(spark):
    docs = odd_documents(spark)
    judged = quality_rules.apply_quality_rules(docs, docs.columns)
    assert judged.select("doc.*").schema == docs.schema
    assert judged.count() == docs.count()
    assert quality_rules.apply_quality_rules(docs.where("false"), ["doc_id"]).count() == 0


def labelled_lines(rng, n):
    """Made-up documents: prose, or mostly shouting or symbols, often with a good first line."""
    texts, labels = [], []
    for i in range(n):
        lines = [prose(rng, rng.randrange(5, 40)) for _ in range(rng.randrange(1, 9))]
        if i % 4 == 0:
            bad = rng.choice([lambda x: x.upper().replace(" ", "!! "), lambda x: x.replace(" ", " | ")])
            lines = [prose(rng, 8)] * (i % 8 == 0) + [bad(x) for x in lines]
        texts.append("\n".join(lines))
        labels.append(int(i % 4 != 0))
    return texts, np.array(labels)


def test_line_model_on_held_out_documents(spark):
    rng = random.Random(2)
    texts, labels = labelled_lines(rng, 300)
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, score string")
    known = spark.createDataFrame([(i, int(y)) for i, y in enumerate(labels) if i < 200] + [(5000, 1), (7000, None)],
                                  "doc_id long, quality int")
    model = line_quality.fit_quality(docs, known)
    scores = {r["doc_id"]: r["score"] for r in line_quality.score_quality(docs, model).collect()}
    held_out = [(scores[i] >= 0.5) == labels[i] for i in range(200, 300)]
    assert np.mean(held_out) >= 0.97
    kept = line_quality.keep_good(docs, model)
    assert kept.schema == docs.schema
    assert {r["doc_id"] for r in kept.collect()} == {i for i, s in scores.items() if s >= 0.5}


def test_marginals_match_enumeration():
    rng = np.random.default_rng(3)
    good, moves, offsets = rng.normal(size=9), rng.normal(size=(2, 2)), np.array([0, 4, 5, 9])
    got, _ = line_quality.marginals(good, offsets, moves)
    for a, b in zip(offsets, offsets[1:]):
        total, each = 0.0, np.zeros(b - a)
        for path in np.ndindex(*[2] * (b - a)):
            weight = np.exp(np.dot(path, good[a:b]) + sum(moves[x, y] for x, y in zip(path, path[1:])))
            total, each = total + weight, each + weight * np.array(path)
        np.testing.assert_allclose(got[a:b], each / total)


def test_toxicity_reaches_unseen_misspellings(spark):
    """Insults are made up for the test: they are what the model must find."""
    rng, texts, labels = random.Random(4), [], []
    for i in range(400):
        words = prose(rng, rng.randrange(3, 200)).split()
        if i % 5 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(["blockhead", "Blockheads,", "nitwit", "nitwits!"]))
        texts.append(" ".join(words))
        labels.append(int(i % 5 == 0))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known = spark.createDataFrame([(i, y) for i, y in enumerate(labels) if i < 300], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, known)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, model).collect()}
    assert np.mean([(scores[i] >= 0.3) == labels[i] for i in range(300, 400)]) >= 0.97
    spelled = toxicity.score_texts(pa.array(["the river and a blokhead walked", "the river and a stone walked"]), model)
    assert spelled[0] > 0.3 > spelled[1]


def test_models_take_odd_and_empty_tables(spark):
    docs, none = odd_documents(spark), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    some = spark.createDataFrame([(i, i % 2, i % 3 // 2) for i in range(16)], "doc_id long, quality int, toxic int")
    for fit, score in ((line_quality.fit_quality, line_quality.score_quality),
                       (toxicity.fit_toxicity, toxicity.score_toxicity)):
        assert {r["score"] for r in score(docs, fit(docs, none)).collect()} == {0.5}
        scores = [r["score"] for r in score(docs, fit(docs, some)).collect()]
        assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
        assert score(docs.where("false"), fit(docs.where("false"), some)).count() == 0
