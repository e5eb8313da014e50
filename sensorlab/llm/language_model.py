"""Masked pseudo-likelihood: how well each word fits between its neighbours.

Every word is masked in turn and predicted from the two words on either side.
Each neighbour predicts what stands at its distance as often as it does in
the corpus, and the word's own frequency is a fifth prediction.  A network over
the window mixes them (:mod:`sensorlab.llm.window_network`).  Every lot of
documents trains one, and their mean is used.  The masked word itself is taken
out of the counts, in training too.

All words and pairs are counted, in tables that grow with the corpus.
Documents are stored in lots.  A lot sends the counts of its distinct words
and pairs, so frequent ones cost one entry a lot; it gets back what other lots
have of them, in the same order, and scores its documents by the totals.

With many lots, not every lot can send something to every part of the codes.
Groups of lots then add up their counts first and exchange the sums, level by
level, and the answers return the same way.  A sender has a bounded number of
receivers on each level, so the rows exchanged grow with the corpus.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlab.llm import window_network
from sensorlab.llm.batches import mix, owners, slices, split_words
from sensorlab.llm.components import stored
from sensorlab.workspace import run_dir

#: Bytes of text in a lot (one document at least).
LOT_BYTES = 12 << 20
#: What a word counts for that is nowhere else.
UNSEEN = 0.01
AROUND = (-2, -1, 1, 2)
#: Sums that the networks of all lots are added up in before they meet.
LESSONS = 256
#: Receivers of a lot, or of a group of lots, at most.
FAN_OUT = 1024
#: Positions that are worked on at a time.
STRETCH = 1 << 17
#: Bits that tell codes of one part apart.  Parts stay equally large, so two codes
#: in a hundred million are the same at any size of the corpus.
CODE_BITS = 48
#: Counts on their way from a lot, or a group of lots, to a part of the codes, and back.
COUNTS = "part long, lot long, asks boolean, size long, codes binary, counts binary"


def packed(numbers: np.ndarray) -> bytes:
    """Compress 64-bit numbers byte by byte: sorted or small ones share their high bytes."""
    planes = np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return pa.compress(planes, codec="zstd", asbytes=True)


def unpacked(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, size * 8, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, size).T).view("<u8").ravel()


def borders(codes: np.ndarray, first: int, fan_out: int, parts: int, shift: int = 0) -> np.ndarray:
    """Where ``fan_out`` parts from the ``first`` on start and end in sorted codes that lost ``shift`` bits."""
    part = (codes >> np.uint64(32 - shift)) * np.uint64(parts) >> np.uint64(32)
    return np.searchsorted(part, np.arange(first, first + fan_out + 1, dtype=np.uint64))


class Places:
    """The words of a lot, their pairs one and two places apart, and how often each occurs in the lot.

    Texts lie two places apart, and the places between them hold a word of
    their own, so that the ends of a text are neighbours like others.
    """

    def __init__(self, texts: pa.Array) -> None:
        words, self.offsets, names = split_words(texts)
        margin, between = max(AROUND), len(names)
        self.at = np.arange(len(words)) + margin * (owners(self.offsets) + 1)
        line = np.full(len(words) + margin * len(self.offsets), between)
        line[self.at] = words
        of_word = pd.util.hash_array(names.to_numpy(zero_copy_only=False).astype(object), categorize=False)
        of_word = np.append(of_word, np.uint64(0))
        codes, counts, self.index, start = [mix(of_word)], [np.bincount(line, minlength=between + 1)], [line.astype(np.int32)], between + 1
        counts[0][between] -= margin  # so that it counts texts, however many lots there are
        for distance in range(1, margin + 1):
            pairs, index, n = np.unique(line[:-distance] * (between + 1) + line[distance:], return_inverse=True,
                                        return_counts=True)
            first, second = np.divmod(pairs, between + 1)
            codes.append(mix(mix(of_word[first] + np.uint64(distance)) * np.uint64(0x9E3779B97F4A7C15) + of_word[second]))
            counts.append(n)
            self.index.append((index + start).astype(np.int32))
            start += len(pairs)
        self.codes, self.counts = np.concatenate(codes), np.concatenate(counts)

    def dealt(self, fan_out: int) -> tuple[np.ndarray, np.ndarray]:
        """The order of the codes, and where each part of them starts and ends in it."""
        order = np.argsort(self.codes)
        return order, borders(self.codes[order], 0, fan_out, fan_out)

    def predictions(self, counts: np.ndarray, n_words: int, masked: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """By stretches: each neighbour's power of two, and the probabilities that neighbours and frequency give.

        ``masked`` is 1 if the texts are among those counted, else 0.
        """
        for start in range(0, len(self.at), STRETCH):
            part = slice(start, start + STRETCH)
            at = self.at[part]
            power, chance = np.empty((len(AROUND), len(at)), np.int64), np.empty((len(AROUND) + 1, len(at)))
            for i, step in enumerate(AROUND):
                seen = counts[self.index[0][at + step]] - masked
                both = counts[self.index[abs(step)][at + min(step, 0)]] - masked
                power[i] = np.frexp(seen)[1]
                chance[i] = both / np.maximum(seen, 1)
            chance[-1] = (counts[self.index[0][at]] - masked + UNSEEN) / ((1 + UNSEEN) * max(n_words, 1))
            yield part, power, chance


def lesson(places: Places) -> np.ndarray:
    """A network trained on a lot, times the lot's words, and their number; adds up over lots."""
    def stretches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return ((power, chance) for _, power, chance in places.predictions(places.counts, len(places.at), 1))

    return np.append(window_network.trained(stretches, len(AROUND)), 1) * len(places.at)


def learned_network(sums: np.ndarray) -> np.ndarray:
    """The mean of all lots' networks, each word counting alike; untrained without words."""
    return sums[:-1] / sums[-1] if sums[-1] else window_network.initial(len(AROUND))


def in_lots(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Documents as compressed lots: ``lot`` and ``documents``."""
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def lot() -> pa.RecordBatch:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                for batch in held:
                    out.write_batch(batch)
            return pa.record_batch([pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["documents"])

        for batch in slices(batches, most=LOT_BYTES // 4):
            if held and size + batch.nbytes > LOT_BYTES:
                yield lot()
                held, size = [], 0
            held.append(batch)
            size += batch.nbytes
        if held:
            yield lot()

    return docs.mapInArrow(pack, "documents binary").select(F.monotonically_increasing_id().alias("lot"), "documents")


def opened(documents: bytes) -> pa.Table:
    return pa.ipc.open_stream(documents).read_all().combine_chunks()


def texts_of(table: pa.Table) -> pa.Array:
    return table.column("text").combine_chunks()


class Exchange:
    """How lots learn what other lots have of their codes.

    On level ``k``, a receiver adds up what one of ``fan_out ** k`` parts of the
    codes counts in a group of about as many lots.  On the last level, there is one group.
    """

    def __init__(self, lots: int) -> None:
        self.levels = next(k for k in itertools.count(1) if FAN_OUT**k >= lots)
        self.fan_out = next(n for n in itertools.count(1) if n**self.levels >= lots)
        self.shift = max(0, 64 - CODE_BITS - (self.fan_out**self.levels - 1).bit_length())

    def rows(self, sender: int, asks: bool, codes: np.ndarray, counts: np.ndarray, ends: np.ndarray,
             first: int) -> list[tuple]:
        """Sorted codes and their counts for the receivers from the ``first`` on."""
        return [(first + i, sender, asks, int(b - a), packed(np.diff(codes[a:b], prepend=np.uint64(0))), packed(counts[a:b]))
                for i, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]

    def sent(self, lots: DataFrame, counted: bool, asks: bool) -> DataFrame:
        """What each lot has of each part of the codes; what it learned is in a part below 0."""

        def of_lot(lot: int, documents: pa.Buffer) -> pa.RecordBatch:
            places = Places(texts_of(opened(documents)))
            order, ends = places.dealt(self.fan_out)
            group = int(mix(np.array([lot]))[0]) % self.fan_out ** (self.levels - 1)
            rows = self.rows(lot, asks, places.codes[order] >> np.uint64(self.shift), places.counts[order] * counted, ends,
                             group * self.fan_out)
            if counted:
                rows.append((-1 - (lot + (lot >> 33)) % LESSONS, lot, asks, 0, lesson(places).tobytes(), b""))
            return batch_of(rows)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for lot, documents in zip(batch.column("lot").to_pylist(), batch.column("documents")):
                    yield of_lot(lot, documents.as_buffer())

        return lots.mapInArrow(count, COUNTS)

    def inner(self, receiver: int, level: int, codes: np.ndarray) -> tuple[np.ndarray, int]:
        """Where a receiver's codes are cut for the next level, and the first receiver there."""
        group, part = divmod(receiver, self.fan_out**level)
        parts, first = self.fan_out ** (level + 1), part * self.fan_out
        return borders(codes, first, self.fan_out, parts, self.shift), group // self.fan_out * parts + first

    def answers(self, sent: DataFrame, folder: str, level: int = 1) -> DataFrame:
        """For the senders that ask: what other lots have of each of their codes."""
        if level == self.levels:
            return sent.groupBy("part").applyInArrow(lambda table: lessons(table) or replies(table), COUNTS)
        sent = stored(sent, folder, f"sent_{level}")

        def sums(table: pa.Table) -> pa.Table:
            if learned := lessons(table):
                return learned
            receiver, asks = table.column("part")[0].as_py(), any(table.column("asks").to_pylist())
            codes, _, _, total = added(table)
            return pa.Table.from_batches([batch_of(self.rows(receiver, asks, codes, total, *self.inner(receiver, level, codes)))])

        def spread(table: pa.Table, above: pa.Table) -> pa.Table:
            receiver = table.column("part")[0].as_py()
            if receiver < 0:
                return above
            codes = added(table)[0]
            ends, first = self.inner(receiver, level, codes)
            more = np.zeros(len(codes), np.int64)
            for row in above.to_pylist():
                at = row["part"] - first
                more[ends[at]:ends[at + 1]] = unpacked(row["counts"], row["size"]).astype(np.int64)
            return replies(table, more)

        above = self.answers(sent.groupBy("part").applyInArrow(sums, COUNTS), folder, level + 1)
        return sent.groupBy("part").cogroup(above.groupBy("lot")).applyInArrow(spread, COUNTS)


def batch_of(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.binary(), pa.binary()]
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                           names=["part", "lot", "asks", "size", "codes", "counts"])


def lessons(table: pa.Table) -> pa.Table | None:
    """The sum of what lots learned, if that is what the rows hold."""
    part = table.column("part")[0].as_py()
    if part >= 0:
        return None
    total = sum(np.frombuffer(c.as_buffer()) for c in table.column("codes"))
    return pa.Table.from_batches([batch_of([(part, part, True, 0, total.tobytes(), b"")])])


def added(table: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], np.ndarray]:
    """The distinct codes of all rows, where each row's codes are among them, each row's counts, and the sums."""
    rows = table.select(["size", "codes", "counts"]).to_pylist()
    codes = [np.cumsum(unpacked(r["codes"], r["size"]), dtype=np.uint64) for r in rows]
    counts = [unpacked(r["counts"], r["size"]).astype(np.int64) for r in rows]
    distinct, index = np.unique(np.concatenate(codes), return_inverse=True)
    return distinct, index, counts, np.bincount(index, np.concatenate(counts)).astype(np.int64)


def replies(table: pa.Table, more: np.ndarray | int = 0) -> pa.Table:
    """What the other rows have of each row's codes, and ``more`` from outside."""
    _, index, counts, total = added(table)
    total, out, start = (total + more)[index], [], 0
    for row, own in zip(table.select(["part", "lot", "asks", "size"]).to_pylist(), counts):
        others = total[start:start + len(own)] - own
        start += len(own)
        if row["asks"] and others.any():
            out.append(row | {"codes": b"", "counts": packed(others)})
    return pa.Table.from_pylist(out, table.schema)


def score_documents(docs: DataFrame, corpus: DataFrame | None = None, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``log_likelihood`` (the sum over all words) and ``per_word`` of every row.

    Words and pairs are counted in ``corpus``, or in the documents themselves
    if there is none.  Null and empty texts have a likelihood of 0 and no
    value per word; equal texts get equal scores.  Other columns are not read.
    """
    folder = run_dir(docs.sparkSession, "language_model")
    lots = stored(in_lots(docs, id_column, text_column), folder, "lots")
    own, n_lots = corpus is None, lots.count()
    if own:
        exchange = Exchange(n_lots)
        sent = exchange.sent(lots, counted=True, asks=True)
    else:
        others = stored(in_lots(corpus, id_column, text_column), folder, "corpus")
        exchange = Exchange(max(n_lots, others.count()))
        sent = exchange.sent(lots, counted=False, asks=True).unionByName(exchange.sent(others, counted=True, asks=False))
    answers = stored(exchange.answers(sent, folder), folder, "totals")
    learned = answers.where("part < 0").select("part", "codes").orderBy("part").collect()  # at most one row for each of LESSONS
    sums = sum((np.frombuffer(r["codes"]) for r in learned), np.zeros(1))
    network, n_words = learned_network(sums), int(sums[-1])
    id_type = docs.select(F.col(id_column)).schema[0].dataType.simpleString()

    def score(lot: pa.Table, answer: pa.Table) -> pa.Table:
        table = opened(lot.column("documents")[0].as_buffer())
        places = Places(texts_of(table))
        counts, (order, ends) = places.counts * own, places.dealt(exchange.fan_out)
        for row in answer.to_pylist():
            part = row["part"] % exchange.fan_out
            counts[order[ends[part]:ends[part + 1]]] += unpacked(row["counts"], row["size"]).astype(np.int64)
        each = np.empty(len(places.at))
        for part, power, chance in places.predictions(counts, n_words, int(own)):
            each[part] = np.log(window_network.mixed(network, power, chance))
        n = np.diff(places.offsets)
        return pa.table({"doc_id": table.column("doc_id"), "n_words": n,
                         "log_likelihood": np.bincount(owners(places.offsets), each, minlength=len(n))})

    scored = lots.groupBy("lot").cogroup(answers.where("part >= 0").groupBy("lot")).applyInArrow(
        score, f"doc_id {id_type}, n_words long, log_likelihood double")
    return scored.withColumn("per_word", F.try_divide("log_likelihood", "n_words"))
