"""Pack tokenized documents into training sequences of a fixed length.

Documents are tokenized, closed with an end id and cut into pieces of at most
one sequence.  Packing works on the histogram of piece lengths, which is
bounded by the sequence length however many documents there are: lengths are
placed longest first, each into the shortest pack that still has room.  The
resulting slots say which ranks of each length go to which sequences, and a
join by length and rank brings them back to the pieces.
"""

from __future__ import annotations

import heapq
import os
import re
import zlib
from collections.abc import Iterable, Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlab.llm.batches import gather, slices, split_words
from sensorlab.workspace import join_path, run_dir

#: Encoded words that a task remembers before it starts afresh.
REMEMBERED = 600_000

#: Bytes of text encoded at a time.  Each slice looks up its distinct words, so smaller ones repeat more lookups.
ENCODED_BYTES = 4 << 20

#: ASCII punctuation that never belongs to the letters before it (an apostrophe may), and a word that ends with it.
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
MARKED = rf"\pL(?P<marks>[{re.escape(MARKS)}]+)$"


class WordTokenizer:
    """Encodes texts with a byte-level tokenizer that drops white space, each distinct word once.

    The tokenizer's rules must ignore case, keep a run of letters together and
    keep punctuation apart from the letters before it.  A run of letters, if
    lower-case and composed, then goes straight to the model.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks in parallel
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}  # each word's place in ``starts`` and ``sizes``
        self.ids, self.starts, self.sizes = np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, np.int64)

    def _learn(self, words: Iterable[str]) -> None:
        letters, others = [], []
        for w in dict.fromkeys(words):
            plain = w.isalpha() and w == w.lower() and is_normalized("NFC", w)
            (letters if plain else others).append(w)
        for tokenizer, new in ((self.letters, letters), (self.tokenizer, others)):
            if new:
                found = tokenizer.encode(new, is_pretokenized=True, add_special_tokens=False)
                sizes = np.bincount(np.array(found.word_ids, np.int64), minlength=len(new))
                self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
                self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
                self.sizes = np.concatenate([self.sizes, sizes])
                self.ids = np.concatenate([self.ids, np.array(found.ids, np.uint32)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and the offsets of each text's ids among them."""
        codes, offsets, words = split_words(pc.ascii_lower(texts))
        if len(self.known) > REMEMBERED:
            self._forget()
        # Marks after letters are tokens of their own, so such a word is looked up in two parts.
        marked = pc.match_substring_regex(words, MARKED)
        bare = pc.if_else(marked, pc.ascii_rtrim(words, MARKS), words)
        marks = pc.struct_field(pc.extract_regex(words.filter(marked), MARKED), "marks")
        parts = [w for part in (bare, marks) for w in part.to_numpy(zero_copy_only=False)]
        self._learn(w for w in parts if w not in self.known)
        places = np.fromiter(map(self.known.__getitem__, parts), np.int64, len(parts))
        after = np.flatnonzero(marked.to_numpy(zero_copy_only=False))
        sizes = self.sizes[places[:len(words)]]
        sizes[after] += self.sizes[places[len(words):]]
        places = np.insert(places[:len(words)], after + 1, places[len(words):])
        flat = gather(self.ids, self.starts[places], self.sizes[places])
        ends = np.concatenate([[0], np.cumsum(sizes[codes])])
        return gather(flat, (np.cumsum(sizes) - sizes)[codes], sizes[codes]), ends[offsets]


def pack_lengths(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place pieces of the given lengths into packs of ``capacity``.

    Returns slots ``(length, first_rank, count, first_sequence, offset)``:
    the pieces of this length with ranks from ``first_rank`` lie at
    ``offset`` of as many sequences from ``first_sequence``.
    """
    slots, packs = [], 0
    open_packs: dict[int, list[tuple[int, int]]] = {}  # room left: runs of (first sequence, count)
    rooms: list[int] = []  # a heap of the rooms, largest first; may hold emptied ones

    def leave(room: int, first: int, count: int) -> None:
        if room not in open_packs:
            open_packs[room] = []
            heapq.heappush(rooms, -room)
        open_packs[room].append((first, count))

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            if rooms and -rooms[0] >= length:
                room = -rooms[0]
                first, count = open_packs[room].pop()
                if count > left:
                    open_packs[room].append((first + left, count - left))
                    count = left
                if not open_packs[room]:
                    del open_packs[room]
                    heapq.heappop(rooms)
            else:
                room, first, count = capacity, packs, left
                packs += left
            slots.append((length, rank, count, first, capacity - room))
            leave(room - length, first, count)
            rank, left = rank + count, left - count
    return slots


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenize all documents and pack them into sequences of at most ``capacity`` ids.

    ``tokenizer`` is the definition (JSON) of a tokenizer that drops white
    space.  Returns one row per piece of a document: ``doc_id``, ``start``
    (the document's ids before it), ``length``, ``ids`` (little-endian
    unsigned 32-bit integers), ``ids_crc32``, ``doc_tokens``, ``sequence_id``
    and ``offset`` (the piece's place there; a sequence has no gaps).

    A null or empty text is a document of the end id alone.  Every row is a
    document of its own, also with a repeated or null id.  Other columns are
    not read.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {kind}, start long, length long, ids binary, ids_crc32 long, doc_tokens long, "
              "task int, task_rank long")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, task, seen = WordTokenizer(tokenizer), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in slices(batches, most=ENCODED_BYTES):
            ids, offsets = words.encode(batch.column("text"))
            ids, offsets = np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
            total = np.diff(offsets)
            pieces = -(-total // capacity)
            doc = np.repeat(np.arange(len(total)), pieces)
            start = gather(np.arange(pieces.max(initial=0)), np.zeros_like(pieces), pieces) * capacity
            length = np.minimum(capacity, total[doc] - start)
            parts = [ids[a:a + n].astype("<u4").tobytes() for a, n in zip(offsets[doc] + start, length)]
            # A piece's rank among those of its length in this task.
            order = np.argsort(length, kind="stable")
            counts = np.bincount(length, minlength=capacity + 1)
            rank = np.empty_like(length)
            rank[order] = np.arange(len(length)) - np.repeat(np.cumsum(counts) - counts, counts)
            rank += seen[length]
            seen += counts
            yield pa.record_batch(
                [batch.column("doc_id").take(pa.array(doc)), pa.array(start), pa.array(length),
                 pa.array(parts, pa.binary()), pa.array([zlib.crc32(p) for p in parts], pa.int64()),
                 pa.array(total[doc]), pa.array(np.full(len(doc), task, np.int32)), pa.array(rank)],
                names=["doc_id", "start", "length", "ids", "ids_crc32", "doc_tokens", "task", "task_rank"])

    path = join_path(run_dir(spark, "packing"), "pieces")
    rows.mapInArrow(cut, schema).write.option("compression", "zstd").parquet(path)
    pieces = spark.read.parquet(path)
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    # At most one row for each length up to the capacity comes to the driver.
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = spark.createDataFrame(
        pack_lengths(histogram, capacity),
        "slot_length long, first_rank long, count long, first_sequence long, offset long")
    rank = F.col("first") + F.col("task_rank")
    # The number of slots depends on the capacity, not on the number of documents.
    return (pieces.join(first, ["length", "task"])
            .join(F.broadcast(slots), (F.col("length") == F.col("slot_length")) & (rank >= F.col("first_rank"))
                  & (rank < F.col("first_rank") + F.col("count")))
            .select("doc_id", "start", "length", "ids", "ids_crc32", "doc_tokens",
                    (F.col("first_sequence") + rank - F.col("first_rank")).alias("sequence_id"), "offset"))
