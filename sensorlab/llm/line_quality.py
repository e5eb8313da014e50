"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad.  Its features describe the line and both
neighbours; transition weights let evidence flow along the document.  The
forward-backward marginals of the lines, weighted by length, give the share
of good text, which a logistic curve fitted on the training documents turns
into a score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlab.llm.batches import owners, split_words, text_function

#: Labelled documents that the field is fitted on at most, and the bytes of their texts.
TRAINING_DOCUMENTS, TRAINING_BYTES = 4000, 64 << 20
PATTERNS = ("[#*$%&<>=_~^]", r"\|", "!", r"\d", "[A-ZÀ-ÞА-Я]")


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and length of every line, and the offsets of each text's lines.

    A null or empty text is one empty line.
    """
    lists = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    lines, offsets = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
    codes, starts, words = split_words(lines)
    line, n = owners(starts), len(lines)
    sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(float)
    n_words = np.diff(starts).astype(float)

    def per_word(each: np.ndarray) -> np.ndarray:
        return np.bincount(line, weights=each, minlength=n) / np.maximum(n_words, 1)

    upper = (pc.utf8_is_upper(words).to_numpy(zero_copy_only=False) & (sizes > 1)).astype(float)
    again = np.zeros(len(codes))
    again[1:] = (codes[1:] == codes[:-1]) & (line[1:] == line[:-1])
    own = [np.log1p(n_words) / 3, per_word(sizes[codes]) / 10, per_word(upper[codes]), per_word(again)]
    for pattern in PATTERNS:
        counts = pc.count_substring_regex(words, pattern).to_numpy(zero_copy_only=False)
        own.append(np.minimum(per_word(counts[codes]), 5))
    own = np.stack(own, axis=1)
    first, last = np.zeros(n, bool), np.zeros(n, bool)
    first[offsets[:-1]], last[offsets[1:] - 1] = True, True
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first], after[last] = own[first], own[last]
    features = np.hstack([own, before, after, np.ones((n, 1))])
    return features, pc.utf8_length(lines).to_numpy(zero_copy_only=False) + 1.0, offsets


def marginals(good: np.ndarray, offsets: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all chains at once.

    ``good`` is each line's score for being good, ``moves[a, b]`` the score of
    state b after a.  Returns each line's probability to be good and the
    expected number of moves of each kind.
    """
    state = np.stack([np.zeros_like(good), good], axis=1)
    sizes = np.diff(offsets)
    order = np.argsort(-sizes, kind="stable")
    starts, falling = offsets[:-1][order], sizes[order]
    active = np.searchsorted(-falling, -np.arange(falling[0] if len(falling) else 0), side="left")
    ahead, back = state.copy(), np.zeros_like(state)
    for t in range(1, len(active)):
        at = starts[:active[t]] + t
        came = ahead[at - 1][:, :, None] + moves
        ahead[at] += np.logaddexp(came[:, 0], came[:, 1])
    for t in range(len(active) - 1, 0, -1):
        at = starts[:active[t]] + t
        goes = (state[at] + back[at])[:, None, :] + moves
        back[at - 1] = np.logaddexp(goes[:, :, 0], goes[:, :, 1])
    both = ahead + back
    whole = np.logaddexp(both[:, 0], both[:, 1])
    inner = np.ones(len(good), bool)
    inner[offsets[:-1]] = False
    at = np.flatnonzero(inner)
    pairs = np.exp(ahead[at - 1][:, :, None] + moves + (state[at] + back[at])[:, None, :] - whole[at][:, None, None])
    return np.exp(both[:, 1] - whole), pairs.sum(axis=0)


def logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(np.asarray(x) / 2))


def share_of_good(texts: pa.Array, model: dict[str, np.ndarray]) -> np.ndarray:
    """The length-weighted mean of the lines' probabilities to be good."""
    features, lengths, offsets = line_features(texts)
    good, _ = marginals(features @ model["weights"], offsets, model["moves"])
    doc = owners(offsets)
    return np.bincount(doc, good * lengths) / np.bincount(doc, lengths)


def fit(texts: pa.Array, labels: np.ndarray, steps: int = 150) -> dict[str, np.ndarray]:
    """Fit the field by gradient ascent; every line has its document's label at first.

    Good lines also stand in bad documents, so after the first third of the
    steps, a bad document's lines are taken as the field itself sees them,
    leaning to bad.
    """
    features, lengths, offsets = line_features(texts)
    doc = owners(offsets)
    doc_label = labels.astype(float)[doc]
    classes = np.maximum(np.bincount(labels.astype(int), minlength=2), 1)
    balance = (len(labels) / 2 / classes)[labels.astype(int)][doc]
    share = balance / np.diff(offsets)[doc] / len(labels)  # each document counts alike
    weights, moves = np.zeros(features.shape[1]), np.zeros((2, 2))
    target, inner = doc_label, np.flatnonzero(np.concatenate([[False], doc[1:] == doc[:-1]]))
    parameters = np.concatenate([weights, moves.ravel()])
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1):
        weights, moves = parameters[:-4], parameters[-4:].reshape(2, 2)
        good, expected = marginals(features @ weights, offsets, moves)
        if step == steps // 3:
            target = np.where(doc_label == 1, 1.0, (good > 0.9).astype(float))
        seen = np.zeros((2, 2))
        np.add.at(seen, (target[inner - 1].astype(int), target[inner].astype(int)), 1)
        slope = np.concatenate([features.T @ ((target - good) * share) - 1e-4 * weights,
                                (seen - expected).ravel() / max(1, len(inner)) - 1e-3 * moves.ravel()])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        parameters = parameters + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    model = {"weights": parameters[:-4], "moves": parameters[-4:].reshape(2, 2)}
    model["curve"] = fit_curve(share_of_good(texts, model), labels)
    return model


def fit_curve(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Slope and shift of the logistic curve that turns ``x`` into the chance of label 1."""
    scale = np.array([x.std() + 1e-3, x.mean()])
    z, curve = np.stack([(x - scale[1]) / scale[0], np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(30):  # Newton's method with a ridge
        p = logistic(z @ curve)
        curve = curve + np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + 1e-2 * np.eye(2) * len(x) ** 0.5,
                                        z.T @ (labels - p) - 1e-2 * len(x) ** 0.5 * curve)
    return np.array([curve[0] / scale[0], curve[1] - curve[0] * scale[1] / scale[0]])


def score_texts(texts: pa.Array, model: dict[str, np.ndarray]) -> np.ndarray:
    return logistic(share_of_good(texts, model) * model["curve"][0] + model["curve"][1])


def text_score(model: dict[str, np.ndarray]):
    """The model as a column function of the text."""
    return text_function(lambda texts: pa.array(score_texts(texts, model)), "double")


def training_rows(docs: DataFrame, labels: DataFrame, label_column: str, most: int = TRAINING_DOCUMENTS,
                  most_bytes: int = TRAINING_BYTES, id_column: str = "doc_id",
                  text_column: str = "text") -> tuple[pa.Array, np.ndarray]:
    """Texts and labels of at most ``most`` labelled documents, picked by a hash of their ids.

    Fewer are picked if their whole texts would take more than ``most_bytes``
    together (one document at least).
    """
    order = F.xxhash64(F.lit(7), "labelled")
    chosen = (labels.select(F.col(id_column).alias("labelled"), F.col(label_column).cast("int").alias("label"))
              .dropna().orderBy(order, "labelled").limit(most))
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    same = F.col("doc_id") == F.col("labelled")
    sizes = (texts.join(F.broadcast(chosen), same)  # at most `most` rows
             .select("labelled", "label", order.alias("order"), F.coalesce(F.octet_length("text"), F.lit(0)).alias("size"))
             .toPandas().sort_values(["order", "labelled"]))
    fit = sizes["order"][(sizes["size"].cumsum() <= most_bytes) | (np.arange(len(sizes)) == 0)]
    picked = chosen.where(order <= (int(fit.max()) if len(fit) else 0))
    found = texts.join(F.broadcast(picked), same).select("doc_id", "text", "label").toArrow().sort_by("doc_id")
    return found.column("text").combine_chunks(), found.column("label").to_numpy()


def fit_quality(docs: DataFrame, labels: DataFrame, label_column: str = "quality",
                most: int = TRAINING_DOCUMENTS) -> dict[str, np.ndarray]:
    """Fit the field on a bounded sample of labelled documents.

    Without any labelled document the model scores every text 0.5.
    """
    texts, known = training_rows(docs, labels, label_column, most)
    if not len(known):
        return {"weights": np.zeros(3 * (4 + len(PATTERNS)) + 1), "moves": np.zeros((2, 2)), "curve": np.zeros(2)}
    return fit(texts, known)


def score_quality(docs: DataFrame, model: dict[str, np.ndarray], id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``score``, from 0 (bad) to 1 (good), of every row.

    Null and empty texts are scored as one empty line; equal texts get equal
    scores.  Other columns are not read.
    """
    return docs.select(F.col(id_column).alias("doc_id"), text_score(model)(F.col(text_column)).alias("score"))


def keep_good(docs: DataFrame, model: dict[str, np.ndarray], least: float = 0.5,
              text_column: str = "text") -> DataFrame:
    """The rows, with all their columns, whose text scores at least ``least``."""
    return docs.where(text_score(model)(F.col(text_column)) >= least)
