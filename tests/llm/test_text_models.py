"""Chat logs by exact round trips; the language model by what it finds likely; the pipeline whole."""

from __future__ import annotations

import math
import random
from collections import Counter

import corpus_pipeline
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sensorlab.llm import chat, language_model, window_network
from tests.llm.rows import odd_documents
from tests.llm.test_quality import prose

CONTROL = st.lists(st.sampled_from(["#", "\\", "<", "/", "</turn>", "\n", ":", "### ", "a", "é"]), max_size=12).map("".join)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.just("assistant"), CONTROL), CONTROL), max_size=5))
def test_any_messages_read_back(messages):
    formatted, spans = chat.render(messages)
    assert chat.parse(formatted) == messages
    assert [chat.unescape(formatted[s["start"]:s["end"]]) for s in spans] == [t for r, t in messages if r == "assistant"]


def test_log_folds_to_final_messages(spark):
    """The chat turns are made up for the test."""
    log = [(1, 1, 10, "delta", "user", "Helo"), (1, 2, 10, "edit", "user", "Hello"), (1, 3, 11, "delta", "assistant", "Bad"),
           (1, 4, 11, "regenerate", "assistant", None), (1, 5, 11, "delta", None, "Hi "), (1, 6, 11, "delta", "assistant", "you"),
           (1, 7, 10, "edit", "user", "Hello!"), (2, 1, 5, "delta", None, None), (None, 1, 1, "delta", "user", "lost")]
    rng = random.Random(1)
    rng.shuffle(log)
    events = spark.createDataFrame([(*e, "x") for e in log], "conv_id long, seq long, message long, kind string, "
                                   "role string, text string, formatted string").repartition(4)
    rows = chat.read_conversations(chat.format_conversations(events)).collect()
    got = {r["conv_id"]: ([tuple(t) for t in r["turns"]], r["learned"]) for r in rows}
    assert got == {1: ([("user", "Hello!"), ("assistant", "Hi you")], ["Hi you"]), 2: ([("", "")], []),
                   None: ([("user", "lost")], [])}
    assert chat.conversation_digests(events.where("false")).count() == 0


def test_language_model_prefers_ordered_text(spark):
    rng = random.Random(3)
    steps = {w: rng.sample(range(60), 2) for w in range(60)}

    def sentence(n=80):
        word, out = rng.randrange(60), []
        for _ in range(n):
            out.append(f"w{word}")
            word = rng.choice(steps[word])
        return out

    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(i, " ".join(sentence())) for i in range(1500)], schema).repartition(3)
    pairs = [(words := sentence(), rng.sample(words, len(words))) for _ in range(100)]
    new = spark.createDataFrame([(2 * i + j, " ".join(words)) for i, pair in enumerate(pairs) for j, words in enumerate(pair)], schema)
    score = {r["doc_id"]: r["log_likelihood"] for r in language_model.score_documents(new, docs).collect()}
    better = sum(score[2 * i] > score[2 * i + 1] for i in range(100))
    assert better >= 90


@pytest.mark.parametrize("fan_out,levels", [(1024, 1), (3, 3)])
def test_language_model_counts_every_word_and_pair_exactly(spark, monkeypatch, fan_out, levels):
    """Scores equal those of plain dictionaries over the whole corpus, however its lots exchange their counts."""
    monkeypatch.setattr(language_model, "LOT_BYTES", 2000)
    monkeypatch.setattr(language_model, "FAN_OUT", fan_out)
    assert language_model.Exchange(20).levels == levels
    rng = random.Random(8)
    texts = [" ".join(f"w{int(rng.paretovariate(0.6)) % 5000}" for _ in range(rng.randrange(60))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    networks = []
    learned = language_model.learned_network
    monkeypatch.setattr(language_model, "learned_network", lambda sums: networks.append(learned(sums)) or networks[-1])
    got = {r["doc_id"]: r["log_likelihood"] for r in language_model.score_documents(docs).collect()}
    lines = [[None, None, *t.split(), None, None] for t in texts]
    words = Counter(w for line in lines for w in line)
    words[None] //= 2  # neighbouring texts share the two places between them
    pairs = Counter((d, a, b) for line in lines for d in (1, 2) for a, b in zip(line, line[d:]))
    total = sum(len(t.split()) for t in texts)
    for doc, line in enumerate(lines):
        expected = 0.0
        for i in range(2, len(line) - 2):
            chances, powers = [], []
            for step in (-2, -1, 1, 2):
                seen = words[line[i + step]] - 1
                both = pairs[(abs(step), *((line[i + step], line[i]) if step < 0 else (line[i], line[i + step])))] - 1
                chances.append(both / max(seen, 1))
                powers.append(seen.bit_length())
            chances.append((words[line[i]] - 1 + 0.01) / (1.01 * total))
            shares = window_network.forward(networks[0], np.array(powers)[:, None])[2][:, 0]
            expected += math.log(sum(c * s for c, s in zip(chances, shares)))
        assert math.isclose(got[doc], expected, abs_tol=1e-6), doc


def test_network_slope_matches_small_steps():
    rng = np.random.default_rng(2)
    parameters = window_network.initial(4) + rng.normal(size=len(window_network.initial(4))) * 0.1
    powers, chances = rng.integers(0, 9, (4, 50)), rng.random((5, 50))
    slope = window_network.slope(parameters, powers, chances)
    for i in rng.integers(0, len(parameters), 20):
        step = np.zeros_like(parameters)
        step[i] = 1e-5
        up, down = (np.log(window_network.mixed(parameters + s, powers, chances)).mean() for s in (step, -step))
        assert math.isclose(slope[i], (up - down) / 2e-5, rel_tol=1e-4, abs_tol=1e-8)


def test_training_raises_the_score_of_new_documents(spark, monkeypatch):
    """Made-up texts in which rare words follow one word each, and frequent ones follow anything."""
    rng = random.Random(9)

    def table(n):
        texts = [text_with_pairs(rng, [(i, i) for i in rng.sample(range(20), 9)]) for _ in range(n)]
        return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)

    docs, new = table(150), table(40)

    def mean_score():
        return language_model.score_documents(new, docs).agg({"per_word": "avg"}).first()[0]

    trained = mean_score()
    monkeypatch.setattr(language_model, "learned_network", lambda sums: window_network.initial(4))
    assert trained > mean_score() + 0.05


def text_with_pairs(rng, pairs):
    """Frequent words in any order, and among them rare words that follow one word each."""
    words = [f"often{rng.randrange(50)}" for _ in range(200)]
    for first, second in pairs:
        at = rng.randrange(len(words))
        words[at:at] = [f"first{first}", f"second{second}"]
    return " ".join(words)


def test_language_model_notices_wrong_words_of_equal_frequency(spark):
    rng = random.Random(6)
    texts = [text_with_pairs(rng, [(i, i) for i in rng.sample(range(20), 3)]) + " first1 often1" for _ in range(200)]
    new = []
    for _ in range(50):
        state, pairs = rng.getrandbits(32), rng.sample(range(20), 3)
        new += [text_with_pairs(random.Random(state), zip(pairs, seconds)) for seconds in (pairs, pairs[1:] + pairs[:1])]
    docs, new = (spark.createDataFrame(list(enumerate(t)), "doc_id long, text string") for t in (texts, new))
    score = {r["doc_id"]: r["log_likelihood"] for r in language_model.score_documents(new, docs).collect()}
    assert all(score[i] > score[i + 1] + 1 for i in range(0, 100, 2))


def test_language_model_takes_odd_and_empty_tables(spark):
    docs = odd_documents(spark)
    scored = language_model.score_documents(docs).collect()
    assert len(scored) == docs.count()
    assert all(r["per_word"] is None if r["n_words"] == 0 else r["per_word"] < 0 for r in scored)
    none = docs.where("false")
    assert language_model.score_documents(none).count() == 0


def pipeline_input(spark, folder):
    """Made-up documents: clean ones, a copy, a shared line, and shouting junk."""
    rng = random.Random(5)
    clean = [prose(rng, 60) + "\n" + " ".join(f"w{rng.randrange(9999)}" for _ in range(60)) for _ in range(40)]
    texts = [*clean, clean[0], *[prose(rng, 80).upper().replace(" ", "!! ") for _ in range(12)]]
    texts = [t + "\nAll rights reserved." if i % 3 == 0 and i < 41 else t for i, t in enumerate(texts)] + [None, ""]
    rows = [(i, t, "en", "web", len(t or ""), 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept int")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 41), 0) for i in range(53) if i % 2]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_pipeline_stages_take_effect(spark, scratch_dir):
    pipeline_input(spark, scratch_dir)
    docs = start = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        docs = stage(spark, docs, scratch_dir).cache()
        assert docs.columns == start.columns
        kept = {r["doc_id"]: r["text"] for r in docs.collect()}
        assert set(range(1, 40)) <= set(kept)
        assert not set(kept) & set(range(41, 53)), i
    assert 40 not in kept and "All rights reserved." not in kept[3]
    pieces = corpus_pipeline.run(spark, scratch_dir).toPandas()
    assert set(pieces["doc_id"]) == set(kept)
    assert np.all(pieces.groupby("doc_id")["length"].sum() == pieces.groupby("doc_id")["doc_tokens"].max())


def test_pipeline_keeps_one_of_repeated_rows(spark):
    docs = odd_documents(spark)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    ids = Counter(r["doc_id"] for r in kept.collect())
    assert ids[0] == ids[6] == ids[None] == 1 and max(ids.values()) == 1
    # Rows of one id with different texts are no copies of each other.
    other = docs.where("doc_id = 6").withColumn("text", F.lit("quite another text under this id"))
    kept = corpus_pipeline.drop_near_duplicates(spark, docs.unionByName(other.limit(1)), "")
    assert kept.where("doc_id = 6").count() == 2


def test_pipeline_takes_empty_tables(spark, scratch_dir):
    odd_documents(spark).where("false").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
