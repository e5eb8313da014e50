"""Toxicity from subword-bag embeddings and a linear softmax.

A word's vector is the mean of its character n-grams' vectors, so misspelled
and inflected words are near the ones seen in training.  The mean over a
passage of words goes into a linear softmax; vectors and softmax are trained
together.  A document is as toxic as its most toxic passage, so one insult
in a long text counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlab.llm.batches import mix, owners, slices, split_words
from sensorlab.llm.line_quality import fit_curve, logistic, training_rows

#: Labelled documents that the model is fitted on at most.
TRAINING_DOCUMENTS = 4000
PASSAGE_WORDS = 12
BUCKETS = 1 << 17
DIMENSIONS = 4
NGRAMS = (3, 4, 5)


def subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all words' character n-grams, and the word each belongs to."""
    words = pc.utf8_trim(pc.utf8_lower(words), characters=".,;:!?\"'()[]«»…")
    marked = pc.binary_join_element_wise("<", words, ">", "")
    points = np.frombuffer("".join(marked.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64)
    sizes = pc.utf8_length(marked).to_numpy(zero_copy_only=False).astype(np.int64)
    word = np.repeat(np.arange(len(sizes)), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(points))
    grams, of = [], []
    codes = points.copy()
    for n in range(2, NGRAMS[-1] + 1):
        codes = codes[:-1] * np.uint64(0x100000001B3) + points[n - 1:] if len(codes) else codes
        if n in NGRAMS:
            whole = left[:len(codes)] >= n
            grams.append(mix(codes[whole] + np.uint64(n)) % np.uint64(BUCKETS))
            of.append(word[:len(codes)][whole])
    # Words too short for an n-gram still have one: their marked form.
    short = np.flatnonzero(sizes < NGRAMS[0])
    grams.append((short * 0).astype(np.uint64))
    of.append(short)
    return np.concatenate(grams).astype(np.int64), np.concatenate(of)


def running_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """As :func:`split_words`, but a word repeated at once counts once."""
    codes, offsets, words = split_words(texts)
    new = np.ones(len(codes), bool)
    new[1:] = codes[1:] != codes[:-1]
    new[offsets[:-1][np.diff(offsets) > 0]] = True
    return codes[new], np.concatenate([[0], np.cumsum(new)])[offsets], words


def word_means(table: np.ndarray, grams: np.ndarray, of: np.ndarray, n: int) -> np.ndarray:
    counts = np.maximum(np.bincount(of, minlength=n), 1)[:, None]
    return np.stack([np.bincount(of, column[grams], minlength=n) for column in table.T], axis=1) / counts


def worst_passages(texts: pa.Array, model: dict[str, np.ndarray]) -> np.ndarray:
    """The highest softmax score (log odds) of any passage of each text."""
    codes, offsets, words = running_words(texts)
    out = np.full(len(texts), float(model["shift"]))
    if not len(codes):
        return out
    grams, of = subwords(words)
    # The softmax is linear, so each word has one share in its passages' log odds.
    of_word = word_means((model["vectors"] @ model["softmax"])[:, None], grams, of, len(words))[:, 0]
    sums = np.concatenate([[0.0], np.cumsum(of_word[codes])])
    size = np.minimum(PASSAGE_WORDS, np.diff(offsets))
    starts = np.maximum(np.diff(offsets) - size + 1, 0) * (size > 0)
    full = starts > 0
    begin = np.cumsum(starts) - starts
    at = np.arange(starts.sum()) + np.repeat(offsets[:-1] - begin, starts)
    width = np.repeat(size, starts)
    means = (sums[at + width] - sums[at]) / width
    out[full] += np.maximum.reduceat(means, begin[full])
    return out


def fit(texts: pa.Array, labels: np.ndarray, steps: int = 25, rounds: int = 3) -> dict[str, np.ndarray]:
    """Train n-gram vectors and softmax together on passages, by Adam.

    At first every passage has its document's label.  Each later round keeps,
    of a toxic document's passages, only those that the model finds toxic and
    the worst one.
    """
    codes, offsets, words = running_words(texts)
    sizes = np.diff(offsets)
    # Words of a single document would be learned by heart; they count as neutral.
    pairs = np.unique(codes * len(sizes) + owners(offsets)) // max(1, len(sizes))
    common = np.flatnonzero(np.bincount(pairs, minlength=len(words)) > 1)
    grams, of = subwords(words.take(pa.array(common)))
    of = common[of]
    doc = np.repeat(np.arange(len(sizes)), -(-sizes // PASSAGE_WORDS))
    first = np.arange(len(doc)) - np.searchsorted(doc, doc)
    begin = offsets[doc] + first * PASSAGE_WORDS
    length = np.minimum(PASSAGE_WORDS, offsets[doc + 1] - begin)
    passage = np.repeat(np.arange(len(doc)), length)
    target, weight = labels[doc].astype(float), np.ones(len(doc))
    rng, gram_share = np.random.default_rng(5), 1 / np.maximum(np.bincount(of, minlength=len(words)), 1)
    vectors, softmax, shift = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)), rng.normal(0, 1, DIMENSIONS), -2.0
    memory = [[np.zeros_like(x), np.zeros_like(x)] for x in (vectors, softmax, np.zeros(1))]
    step = 0
    for turn in range(rounds):
        for _ in range(steps):
            step += 1
            of_word = word_means(vectors, grams, of, len(words))
            means = np.stack([np.bincount(passage, c[codes], minlength=len(doc)) for c in of_word.T], 1) / length[:, None]
            odds = means @ softmax + shift
            miss = (target - logistic(odds)) * weight / weight.sum()
            to_word = np.bincount(codes, (miss / length)[passage], minlength=len(words)) * gram_share
            to_gram = np.bincount(grams, to_word[of], minlength=BUCKETS)
            slopes = (to_gram[:, None] * softmax - 4e-7 * vectors, miss @ means, np.array([miss.sum()]))
            moved = []
            for (mean, square), slope in zip(memory, slopes):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                moved.append(0.1 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9))
            vectors, softmax, shift = vectors + moved[0], softmax + moved[1], shift + moved[2][0]
        worst = np.full(len(sizes), -np.inf)
        np.maximum.at(worst, doc, odds)
        toxic = labels[doc] == 1
        weight = np.where(toxic & (odds < 0) & (odds < worst[doc]), 0.0, 1.0)
    model = {"vectors": vectors.astype(np.float32), "softmax": softmax.astype(np.float32), "shift": np.float64(shift)}
    model["curve"] = fit_curve(np.clip(worst_passages(texts, model), -20, 20), labels)
    return model


def score_texts(texts: pa.Array, model: dict[str, np.ndarray]) -> np.ndarray:
    worst = np.clip(worst_passages(texts, model), -20, 20)
    return logistic(worst * model["curve"][0] + model["curve"][1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, label_column: str = "toxic",
                 most: int = TRAINING_DOCUMENTS) -> dict[str, np.ndarray]:
    """Train on a bounded sample of labelled documents; without any, every text scores 0.5."""
    texts, known = training_rows(docs, labels, label_column, most)
    if not len(known):
        return {"vectors": np.zeros((BUCKETS, DIMENSIONS), np.float32), "softmax": np.zeros(DIMENSIONS, np.float32),
                "shift": np.float64(0), "curve": np.zeros(2)}
    return fit(texts, known)


def score_toxicity(docs: DataFrame, model: dict[str, np.ndarray], id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``score``, from 0 to 1 (toxic), of every row.

    A text without words has the score of an average passage without toxic
    words; equal texts get equal scores.  Other columns are not read.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    schema = rows.select("doc_id", F.lit(0.0).alias("score")).schema
    slim = dict(model, vectors=(model["vectors"] @ model["softmax"])[:, None], softmax=np.ones(1, np.float32))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.record_batch([batch.column("doc_id"), pa.array(score_texts(batch.column("text"), slim))],
                                  names=["doc_id", "score"])

    return rows.mapInArrow(score, schema)
