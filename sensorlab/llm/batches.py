"""Arrow helpers shared by the operators that run Python inside tasks.

A task receives its rows as Arrow batches.  The helpers cut them into slices
of bounded text size, so a task's memory does not depend on how long the
documents are, and turn text into flat numpy arrays of word codes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

#: Bytes of text that a task works on at a time (one document at least).  Work
#: arrays take many times as much, so larger slices cost memory and save no time.
SLICE_BYTES = 1 << 20


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``most`` bytes of text, or a single row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_function(function: Callable[[pa.Array], pa.Array], kind: str):
    """A column function of a text, computed slice by slice.

    Only the texts go to Python and only results of type ``kind`` come back; a
    row's other columns stay with Spark.
    """
    def run(texts: pa.Array) -> pa.Array:
        parts = slices(iter([pa.record_batch([texts], ["text"])]))
        return pa.concat_arrays([function(part.column("text")) for part in parts] or [function(texts)])

    return F.arrow_udf(run, kind)


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words between ASCII white space: codes, offsets of each text's words, and the distinct words.

    A null text has no words.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat, offsets = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
    full = pc.greater(pc.binary_length(flat), 0)
    ends = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
    words = flat.filter(full).dictionary_encode()
    return words.indices.to_numpy().astype(np.int64), ends[offsets - offsets[0]], words.dictionary


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``values[start:start + length]`` for all starts, without a Python loop."""
    ends = np.cumsum(lengths)
    if not len(ends):
        return values[:0]
    shift = np.repeat(starts - (ends - lengths), lengths)
    return values[np.arange(ends[-1]) + shift]


def owners(offsets: np.ndarray) -> np.ndarray:
    """The index of the text that each flat element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that all their bits depend on all input bits."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))
