"""Near-duplicate documents by SuperMinHash signatures.

A document is the set of its word shingles.  SuperMinHash gives every
shingle a random order of the signature's places and values that rise with
the rank, so places are filled evenly (with less variance than independent
minima) and a signature is final as soon as all places are filled.  Documents
that share a band of the signature and agree in enough of its places form
candidate groups; within a group, full shingle sets decide; connected
components of the confirmed links are the result.  Short texts, which bands
miss more often, are also linked exactly: two small sets can only differ in one
shingle, so the larger without it is the smaller.

Documents with the same set are one node from the start.  What shares a band,
and each candidate group, is cut into blocks of bounded size that are compared
in separate tasks.  A task returns a spanning forest of its links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlab.llm.batches import mix, owners, slices, split_words
from sensorlab.llm.components import components, same_component, stored
from sensorlab.workspace import run_dir

#: Two large sets with a similarity of 0.8 miss each other in all bands once in 9,000 times.
BANDS, BAND_SIZE = 30, 6
#: Places of a signature: a prime, so that steps of any width visit all of them.
PLACES = 181
#: Documents and shingles of a block, of which a task compares two.
BLOCK, BLOCK_SHINGLES = 512, 1 << 20
#: Signatures of a block that share a band, and the rows that a task compares in all.
BAND_BLOCK, BAND_ROWS = 2048, 20_000
#: Up to this size of their union, sets that share 80 percent differ in one shingle at most.
SHORT = 9
EMPTY = np.uint64(2**64 - 1)


def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 64-bit shingle codes of every text, sorted, and each text's offsets among them.

    A text with fewer words than ``width`` has its whole word sequence as its
    one shingle; a text without words has none.
    """
    codes, offsets, words = split_words(pc.ascii_lower(texts))
    of_word = pd.util.hash_array(words.to_numpy(zero_copy_only=False).astype(object), categorize=False)[codes]
    sizes, doc = np.diff(offsets), owners(offsets)
    left = np.repeat(offsets[1:], sizes) - np.arange(len(codes))
    chain, found, of = of_word, [], []
    for n in range(1, width + 1):
        if n > 1:
            chain = mix(chain[:-1] * np.uint64(0x9E3779B97F4A7C15) + of_word[n - 1:]) if len(chain) else chain
        head = left[:len(chain)]
        at = np.flatnonzero(head >= n if n == width else (head == n) & (sizes[doc[:len(chain)]] == n))
        found.append(mix(chain[at] + np.uint64(n)))
        of.append(doc[at])
    values, of = np.concatenate(found), np.concatenate(of)
    order = np.lexsort((values, of))
    values, of = values[order], of[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (of[1:] != of[:-1])
    return values[new], np.searchsorted(of[new], np.arange(len(sizes) + 1))


def signatures(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """SuperMinHash signatures: ``PLACES`` values a set; sets without elements stay empty."""
    doc = owners(offsets)
    signs = np.full((len(offsets) - 1) * PLACES, EMPTY)
    step = mix(values ^ np.uint64(0xA5A5A5A5)) % np.uint64(PLACES - 1) + np.uint64(1)
    place = mix(values ^ np.uint64(0x5C5C5C5C)) % np.uint64(PLACES)
    for rank in range(PLACES):
        # Values of this rank are above all of earlier ranks and below all of later ones.
        value = (mix(values + np.uint64(rank)) >> np.uint64(16)) | np.uint64(rank << 48)
        np.minimum.at(signs, doc * PLACES + place.astype(np.int64), value)
        open_docs = (signs.reshape(-1, PLACES) == EMPTY).any(axis=1)
        go = open_docs[doc]
        if not go.any():
            break
        values, doc, step = values[go], doc[go], step[go]
        place = (place[go] + step) % np.uint64(PLACES)
    return signs.reshape(-1, PLACES)


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """Each row's set size, set digest (two numbers), band codes and short signature.

    Empty sets have no bands.  The short signature has four bits of each place.
    Short sets also have the digests of what is left without each of their shingles.
    """
    id_kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {id_kind}, n_shingles long, set_a long, set_b long, bands array<long>, "
              "fewer array<struct<set_a: long, set_b: long>>, sign binary")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values, offsets = shingles(batch.column("text"), width)
            sizes = np.diff(offsets)
            digests, fewer, short = [], [], (sizes <= SHORT)[owners(offsets)]
            for salt in (1, 2):
                mixed = mix(values + np.uint64(salt))
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed)])
                digests.append((sums[offsets[1:]] - sums[offsets[:-1]]).view(np.int64))
                fewer.append(pa.array(digests[-1][owners(offsets)[short]] - mixed[short].view(np.int64)))
            without = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(sizes * (sizes <= SHORT))]).astype(np.int32)),
                pa.StructArray.from_arrays(fewer, ["set_a", "set_b"]))
            signs = signatures(values, offsets)
            brief = np.pad((signs & np.uint64(15)).astype(np.uint8), ((0, 0), (0, 1)))
            brief = brief[:, ::2] << 4 | brief[:, 1::2]
            signs = signs[:, :BANDS * BAND_SIZE].reshape(-1, BANDS, BAND_SIZE)
            bands = np.zeros(signs.shape[:2], np.uint64)
            for i in range(BAND_SIZE):
                bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + signs[:, :, i])
            full = sizes > 0
            lists = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(full * BANDS)]).astype(np.int32)),
                pa.array(bands[full].ravel().view(np.int64)))
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes), *map(pa.array, digests), lists, without,
                                   pa.array(map(bytes, brief), pa.binary())],
                                  names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "fewer", "sign"])

    return docs.mapInArrow(sketch, schema)


def alike(signs: np.ndarray, cells: np.ndarray, least: float) -> np.ndarray:
    """Each row's first row that it is connected to by links within its cell.

    ``signs`` holds short signatures, one place a column; ``cells`` numbers the
    cells in ascending order.  Rows of a cell are linked if they agree in at
    least ``least`` places.
    """
    root = np.arange(len(signs))
    ends = np.searchsorted(cells, cells, side="right")
    row = np.arange(len(signs))
    for apart in range(1, int((ends - row).max(initial=1))):
        row = row[row + apart < ends[row]]
        a = row[root[row] != root[row + apart]]
        a = a[np.count_nonzero(signs[a] == signs[a + apart], axis=1) >= least]
        b = a + apart
        while len(a):
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            np.minimum.at(root, high, low)
            while not np.array_equal(root, above := root[root]):
                root = above
            left = root[a] != root[b]
            a, b = a[left], b[left]
    return root


def candidate_links(sets: DataFrame, percent: int, folder: str) -> DataFrame:
    """Pairs of nodes that connect everything which shares a band and has a similar signature."""
    share = percent / 100 + (1 - percent / 100) / 16  # places agree by chance once in 16 times
    least = PLACES * share - 5 * (PLACES * share * (1 - share)) ** 0.5
    banded = sets.select("node", F.posexplode("bands").alias("band", "code"))
    shared = stored(banded.groupBy("band", "code").agg(F.count("*").alias("n")).where("n > 1")
                    .select("band", "code", "n", F.ceil(F.col("n") / BAND_BLOCK).cast("int").alias("blocks")),
                    folder, "shared")
    lots = (shared.agg(F.sum(F.col("n") * F.col("blocks"))).first()[0] or 0) // BAND_ROWS + 1
    cell = ["band", "code", "first", "second"]
    placed = in_blocks(banded.join(shared, ["band", "code"]), "node").select(
        F.pmod(F.xxhash64(*cell), F.lit(lots)).alias("lot"), *cell, "node")
    kind = sets.schema["node"].dataType.simpleString()

    def connect(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in cell])
        keys = np.stack([table.column(c).to_numpy() for c in cell])
        cells = np.concatenate([[0], np.cumsum((keys[:, 1:] != keys[:, :-1]).any(axis=0))])
        packed = np.frombuffer(b"".join(table.column("sign").to_pylist()), np.uint8).reshape(len(cells), -1)
        signs = np.stack([packed >> 4, packed & 15], axis=2).reshape(len(cells), -1)[:, :PLACES]
        root = alike(signs, cells, least)
        joined, nodes = np.flatnonzero(root != np.arange(len(root))), table.column("node")
        return pa.table({"a": nodes.take(pa.array(joined)), "b": nodes.take(pa.array(root[joined]))})

    return (placed.join(sets.select("node", "sign"), "node").select("lot", *cell, "node", "sign")
            .groupBy("lot").applyInArrow(connect, f"a {kind}, b {kind}"))


def in_blocks(rows: DataFrame, node: str) -> DataFrame:
    """Deal the rows of a group to its ``blocks``, and every row to all pairs of blocks that hold it."""
    return (rows.withColumn("own", F.pmod(F.xxhash64(node), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns({"first": F.least("own", "other"), "second": F.greatest("own", "other")}))


def linked_sets(values: np.ndarray, offsets: np.ndarray, percent: int) -> np.ndarray:
    """Which sets overlap by at least ``percent`` percent of their union, as a boolean matrix."""
    n, doc = len(offsets) - 1, owners(offsets)
    _, element, times = np.unique(values, return_inverse=True, return_counts=True)
    shared = times[element] > 1
    doc, element = doc[shared], np.unique(element[shared], return_inverse=True)[1]
    order = np.argsort(element, kind="stable")
    doc, element = doc[order], element[order]
    both = np.zeros((n, n), np.float32)
    width = 4096
    for start in range(0, int(element[-1]) + 1 if len(element) else 0, width):
        a, b = np.searchsorted(element, [start, start + width])
        held = np.zeros((n, min(width, element[-1] + 1 - start)), np.float32)
        held[doc[a:b], element[a:b] - start] = 1
        both += held @ held.T
    sizes = np.diff(offsets)
    both = both.astype(np.int64)
    linked = 100 * both >= percent * (sizes[:, None] + sizes - both)
    np.fill_diagonal(linked, True)
    return linked


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id reachable by links, itself included)
    and ``kept`` (whether that is the row's own id).

    Texts without words are linked with nothing.  Rows without an id are
    linked with nothing, have no component and are kept.  Rows that repeat an
    id are the same document.  Other columns are not read.
    """
    folder = run_dir(docs.sparkSession, "near_duplicates")
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    sketch = stored(sketches(docs, width), folder, "sketches")
    same_set = ["set_a", "set_b", "n_shingles"]
    sets = stored(sketch.where("n_shingles > 0 and doc_id is not null").groupBy(*same_set)
                  .agg(F.min("doc_id").alias("node"), F.any_value("bands").alias("bands"),
                       F.any_value("fewer").alias("fewer"), F.any_value("sign").alias("sign")), folder, "sets")
    groups = components(candidate_links(sets, percent, folder)).select(F.col("id").alias("node"),
                                                                       F.col("component").alias("candidates"))
    groups = stored(groups.join(sets.select("node", "n_shingles"), "node"), folder, "groups")
    room = F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)
    blocks = stored(groups.groupBy("candidates").agg(F.ceil(room).cast("int").alias("blocks")), folder, "blocks")
    placed = in_blocks(groups.join(blocks, "candidates"), "node").select("candidates", "first", "second", "node")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def confirm(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        values, offsets = shingles(table.column("text").combine_chunks(), width)
        root = same_component(linked_sets(values, offsets, percent))
        at = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": nodes[at], "b": nodes[root[at]]})

    links = (docs.join(placed, F.col("doc_id") == F.col("node")).select("candidates", "first", "second", "node", "text")
             .groupBy("candidates", "first", "second").applyInArrow(confirm, f"a {id_type}, b {id_type}"))
    larger = (sets.where(f"n_shingles <= {SHORT} and 100 * (n_shingles - 1) >= {percent} * n_shingles")
              .select(F.col("node").alias("a"), (F.col("n_shingles") - 1).alias("n_shingles"), F.inline("fewer")))
    short = larger.join(sets.select(*same_set, F.col("node").alias("b")), same_set).select("a", "b")
    found = components(links.unionByName(short))
    merged = stored(sets.drop("bands", "fewer", "sign").join(found, F.col("node") == F.col("id"), "left")
                    .select(*same_set, F.coalesce("component", "node").alias("component_id")), folder, "merged")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (sketch.drop("bands", "fewer", "sign").join(merged, same_set, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
