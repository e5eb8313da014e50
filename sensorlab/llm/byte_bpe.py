"""Byte-level BPE encoding and decoding with numpy.

Texts are split by the vocabulary's pattern.  The distinct pieces of a slice
of texts are grouped by length into matrices of byte ranks, one piece a row.
In each round every row merges its leftmost pair of lowest rank; pair ranks
come from a hash table in two numpy arrays, and rows are compacted after
each merge.  Rows without a mergeable pair are done.  A very long piece, such as
a text without any white space, would be moved as a whole by every merge; its
pairs wait in a heap instead.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlab.llm.batches import mix, slices

#: Unicode white space, as the split pattern's engines define it.
SPACE = r"\t-\r \x85\xa0  -     　"
#: The split pattern published with the vocabularies.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
           rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Stretches between which no piece reaches: a word with its space, or white space.
CHUNK = rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"

NO_MERGE = np.int32(2**31 - 1)
#: Encoded chunks that a task remembers before it starts afresh.
REMEMBERED = 400_000
#: Bytes of text encoded at a time: more distinct pieces fill the matrices better.
ENCODED_BYTES = 4 << 20
#: Bytes of the longest piece that is merged as a row of a matrix.
WIDEST = 1024


class PairRanks:
    """The rank of each mergeable pair of ids, in an open-addressed hash table."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs: dict[int, int] = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.mask = np.uint64((1 << max(4, (4 * len(pairs)).bit_length())) - 1)
        self.keys = np.full(int(self.mask) + 1, -1, np.int64)
        self.values = np.full(len(self.keys), NO_MERGE, np.int32)
        keys, values = np.fromiter(pairs.keys(), np.int64), np.fromiter(pairs.values(), np.int32)
        slots, self.probes = self._slots(keys), 0
        while len(keys):
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.values[slots[placed]] = values[placed]
            keys, values, slots = keys[~placed], values[~placed], (slots[~placed] + 1) & int(self.mask)
            self.probes += 1

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys.view(np.uint64)) & self.mask).astype(np.int64)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs of ids; ``NO_MERGE`` where there is no merge (or a negative id)."""
        keys = (left.astype(np.int64) << 32) | right.astype(np.int64)
        keys[(left < 0) | (right < 0)] = -2
        slots, ranks = self._slots(keys), np.full(keys.shape, NO_MERGE, np.int32)
        for _ in range(self.probes):
            hit = self.keys[slots] == keys
            ranks[hit] = self.values[slots[hit]]
            slots = (slots + 1) & int(self.mask)
        return ranks


class BytePairEncoding:
    """Encodes and decodes texts by a vocabulary of byte strings with ranks."""

    def __init__(self, vocabulary: bytes):
        rows = (line.split() for line in vocabulary.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in rows}
        self.bytes_of = {rank: token for token, rank in self.ranks.items()}
        self.pairs = PairRanks(self.ranks)
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.pattern, self.chunk = regex.compile(PATTERN), regex.compile(CHUNK)
        self.known: dict[str, bytes] = {}

    def merge(self, pieces: list[bytes]) -> list[np.ndarray]:
        """The ids of each piece."""
        out: list[np.ndarray] = [None] * len(pieces)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        # Up to a third of a row is padding: widths grow in steps of a half.
        widths = np.unique(np.concatenate([np.arange(1, 17), (16 * 1.5 ** np.arange(1, 50)).astype(np.int64)]))
        bucket = np.searchsorted(widths, lengths)
        for i in np.flatnonzero(lengths > WIDEST):
            out[i] = self._merge_long(pieces[i])
        for b in np.unique(bucket[lengths <= WIDEST]):
            at = np.flatnonzero((bucket == b) & (lengths <= WIDEST))
            step = max(1, (1 << 20) // int(widths[b]))
            for first in range(0, len(at), step):
                self._merge_rows(pieces, at[first:first + step], lengths, out)
        return out

    def _merge_rows(self, pieces: list[bytes], at: np.ndarray, lengths: np.ndarray, out: list) -> None:
        size = lengths[at]
        ids = np.full((len(at), int(size.max())), -1, np.int32)
        filled = np.arange(ids.shape[1]) < size[:, None]
        ids[filled] = self.single[np.frombuffer(b"".join(pieces[i] for i in at), np.uint8)]
        ranks = self.pairs.of(ids[:, :-1], ids[:, 1:])
        while len(at):
            done = np.ones(len(at), bool)
            if ranks.shape[1]:
                place = ranks.argmin(axis=1)
                lowest = ranks[np.arange(len(at)), place]
                done = lowest == NO_MERGE
            for row in np.flatnonzero(done):
                out[at[row]] = ids[row, :size[row]]
            go = ~done
            if not go.any():
                return
            at, size, ids, ranks = at[go], size[go] - 1, ids[go], ranks[go]
            place, lowest, rows = place[go], lowest[go], np.arange(len(at))
            ids[rows, place] = lowest  # an id is its token's rank
            stay = np.ones(ids.shape, bool)
            stay[rows, place + 1] = False
            ids = ids[stay].reshape(len(at), -1)
            ranks = ranks[stay[:, 1:]].reshape(len(at), -1)
            if not ranks.shape[1]:
                continue
            # Only the pairs beside the merged one have new ranks.
            for side in (place - 1, place):
                there = (side >= 0) & (side < ranks.shape[1])
                r, c = rows[there], side[there]
                ranks[r, c] = self.pairs.of(ids[r, c], ids[r, c + 1])

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """The ids of one long piece: the same merges, with its pairs in a heap by rank and place."""
        ids = self.single[np.frombuffer(piece, np.uint8)]
        ranks = [*self.pairs.of(ids[:-1], ids[1:]).tolist(), NO_MERGE]
        ids, size = ids.tolist(), len(ids)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        heap = [(rank, i) for i, rank in enumerate(ranks) if rank != NO_MERGE]
        heapq.heapify(heap)
        while heap:
            lowest, i = heapq.heappop(heap)
            if ranks[i] != lowest:
                continue  # the pair has changed since
            gone = after[i]
            ids[i], ids[gone], ranks[gone], after[i] = lowest, None, None, after[gone]
            if after[i] < size:
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0:
                    right = after[left]
                    ranks[left] = NO_MERGE if right == size else self.ranks.get(
                        self.bytes_of[ids[left]] + self.bytes_of[ids[right]], NO_MERGE)
                    if ranks[left] != NO_MERGE:
                        heapq.heappush(heap, (ranks[left], left))
        return np.array([i for i in ids if i is not None], np.int32)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        chunks = [self.chunk.findall(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = list(set().union(*chunks).difference(self.known))
        split = [self.pattern.findall(chunk) for chunk in new]
        distinct = list(set().union(*split))
        merged = dict(zip(distinct, self.merge([p.encode() for p in distinct])))
        for chunk, parts in zip(new, split):
            self.known[chunk] = b"".join(merged[p].astype("<u4").tobytes() for p in parts)
        return [b"".join(map(self.known.__getitem__, c)) for c in chunks]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_documents(docs: DataFrame, vocabulary: bytes, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Each text's ids: ``doc_id``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).

    ``vocabulary`` is the content of a rank file: a base64 token and its rank
    on each line.  A null or empty text has no ids; repeated rows are encoded
    alike.  Other columns are not read.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    schema = rows.select("doc_id", F.lit(0).cast("long").alias("n_tokens"), F.lit(b"").alias("ids")).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = BytePairEncoding(vocabulary)
        for batch in slices(batches, most=ENCODED_BYTES):
            ids = bpe.encode([t or "" for t in batch.column("text").to_pylist()])
            yield pa.record_batch([batch.column("doc_id"), pa.array([len(i) // 4 for i in ids], pa.int64()),
                                   pa.array(ids, pa.binary())], names=["doc_id", "n_tokens", "ids"])

    return rows.mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for, to encoded documents; null ids give null."""
    schema = encoded.select("doc_id", "n_tokens", "ids", F.lit(b"").alias("decoded")).schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = BytePairEncoding(vocabulary)
        for batch in slices(batches, "ids"):
            texts = [None if i is None else bpe.decode(i) for i in batch.column("ids").to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.binary())],
                                  names=["doc_id", "n_tokens", "ids", "decoded"])

    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(decode, schema)
