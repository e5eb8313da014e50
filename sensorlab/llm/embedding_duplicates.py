"""Near-duplicate vectors by an exact metric range join.

On the unit sphere, a cosine of at least ``c`` is a distance of at most
``r = sqrt(2 - 2c)``.  Pivots cut each label's vectors into cells of what is
nearest to them.  By the triangle inequality, a vector can only have
partners in another pivot's cell if it lies within ``r`` of the border
between the two; there it is replicated.  Every cell then finds all partners
of its own vectors independently.

Labels with many vectors need more pivots than a task should compare with.
Their cells are cut again around pivots of their own, level by level, so cells
stay as small as in a small label.

Equal vectors are one node with a count.  Large cells are cut into blocks,
so a task compares a bounded number of vectors and returns counts and a
spanning forest, never pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlab.llm.components import components, stored
from sensorlab.workspace import run_dir

#: Vectors of a block; a task compares two blocks.
BLOCK = 8192
#: Cells that a cell is cut into at most, on each level.
FAN_OUT = 256
CELL = ["label", "size", "cell"]


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as unit rows in double precision."""
    rows = lists.combine_chunks()
    flat = rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.sqrt((flat**2).sum(axis=1, keepdims=True))


def cell_sizes(cells: DataFrame) -> DataFrame:
    """In how many blocks the own vectors and all vectors of each cell fit."""
    return cells.groupBy(*CELL).agg(F.ceil(F.count_if("home") / BLOCK).cast("int").alias("homes"),
                                    F.ceil(F.count("*") / BLOCK).cast("int").alias("all"))


def in_cells(nodes: DataFrame, reach: float, folder: str) -> DataFrame:
    """Every vector in its own cell (``home``) and in all cells where it may have partners within ``reach``.

    Adds ``cell`` and ``home`` to ``label``, ``size``, ``node``, ``copies`` and
    ``vector``.  A vector has one home; its partners are all in that cell.
    """
    cells = nodes.select("label", "size", F.lit(0).cast("long").alias("cell"), F.lit(True).alias("home"), "node",
                         "copies", "vector")
    schema, fan_out = cells.schema, FAN_OUT

    def assign(own: pa.Table, pivots: pa.Table) -> pa.Table:
        own = own.select(schema.names)
        if not own.num_rows:
            return own
        centres = matrix(pivots.sort_by("pivot").column("vector"))
        squares = np.maximum(0, 2 - 2 * matrix(own.column("vector")) @ centres.T)
        nearest = squares.argmin(axis=1)
        between = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))[nearest]
        to_nearest = squares[np.arange(len(nearest)), nearest][:, None]
        # Distance to the border between the nearest pivot's cell and each other cell, at most the reach.
        near = squares - to_nearest <= 2 * reach * between + 1e-9
        near[np.arange(len(nearest)), nearest] = True
        row, inner = np.nonzero(near)
        out = own.take(pa.array(row))
        cell, home = out.column("cell").to_numpy() * fan_out + inner, out.column("home").to_numpy() & (nearest[row] == inner)
        return (out.set_column(schema.names.index("cell"), "cell", pa.array(cell))
                .set_column(schema.names.index("home"), "home", pa.array(home)))

    level, wanted = 0, None
    while not level or fan_out**level < wanted:
        level += 1
        sizes = stored(cell_sizes(cells).where("homes > 0"), folder, f"sizes_{level}")
        wanted = wanted or sizes.agg(F.max("homes")).first()[0] or 1
        spread = cells.join(sizes, CELL).withColumn("part", F.pmod(F.xxhash64("node"), F.col("all")).cast("int"))
        # Pivots are own vectors of the cell: of each share of them, the one with the smallest hash.
        share = F.pmod(F.xxhash64(F.lit(2), "node"), F.least("homes", F.lit(fan_out)))
        pivots = stored(spread.where("home").groupBy(*CELL, share.alias("pivot")).agg(
            F.min_by("vector", F.xxhash64(F.lit(3), "node")).alias("vector"), F.max("all").alias("all")),
            folder, f"pivots_{level}")
        everywhere = pivots.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("all") - 1)))
        cells = stored(spread.groupBy(*CELL, "part").cogroup(everywhere.groupBy(*CELL, "part")).applyInArrow(
            assign, schema), folder, f"cells_{level}")
    return cells


def embedding_duplicates(vectors: DataFrame, cosine: float = 0.93, id_column: str = "vec_id",
                         vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (the smallest id reachable by links, itself
    included) and ``kept`` (whether that is the row's own id).

    Rows with a null label or id, and vectors that are null, empty, zero or
    hold null or non-finite components, link with nothing and are kept.
    Vectors of different lengths never link.  Repeated rows link with each
    other.  Other columns are not read.
    """
    folder = run_dir(vectors.sparkSession, "embedding_duplicates")
    vector = F.col(vector_column)
    good = usable(vector) & F.col(label_column).isNotNull() & F.col(id_column).isNotNull()
    key = ["label", "size", "code_a", "code_b"]
    rows = vectors.select(
        F.col(id_column).alias("vec_id"), F.when(good, F.col(label_column)).alias("label"), vector.alias("vector"),
        F.size(vector).alias("size"), F.xxhash64(vector).alias("code_a"), F.xxhash64(F.lit(1), vector).alias("code_b"))
    nodes = stored(rows.where("label is not null").groupBy(*key).agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.any_value("vector").alias("vector")),
        folder, "nodes")
    cells = in_cells(nodes, math.sqrt(2 - 2 * cosine) + 1e-9, folder)
    placed = cells.join(stored(cell_sizes(cells).where("homes > 0"), folder, "blocks"), CELL)

    def block(n: str) -> Column:
        return F.pmod(F.xxhash64(F.lit(5), "node"), F.col(n)).cast("int")

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    columns = [*CELL, "own", "other", "home", "node", "copies", "vector"]
    compared = (placed.where("home").withColumn("own", block("homes")).withColumn("other", every("all")).select(columns)
                .unionByName(placed.withColumn("home", F.lit(False)).withColumn("other", block("all"))
                             .withColumn("own", every("homes")).select(columns)))

    def partners(table: pa.Table) -> pa.Table:
        mine = table.column("home").to_numpy().astype(bool)
        nodes, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
        units = matrix(table.column("vector"))
        others, weights = units[~mine].T, copies[~mine].astype(float)
        label, homes = np.arange(len(weights)), np.flatnonzero(mine)
        count, peer = np.zeros(len(homes), np.int64), np.full(len(homes), -1)
        for start in range(0, len(homes), 1024):
            linked = units[homes[start:start + 1024]] @ others >= cosine
            count[start:start + 1024] = np.rint(linked @ weights)
            for i, row in enumerate(linked, start):
                found = np.flatnonzero(row)
                if len(found):
                    peer[i], labels = found[0], label[found]
                    if labels.min() != labels.max():
                        label[np.isin(label, labels)] = labels.min()
        theirs = nodes[~mine]
        at, joined = np.flatnonzero(peer >= 0), np.flatnonzero(label != np.arange(len(label)))
        return pa.table({"node": np.concatenate([nodes[homes[at]], theirs[joined]]),
                         "links": np.concatenate([count[at], np.zeros(len(joined), np.int64)]),
                         "peer": np.concatenate([theirs[peer[at]], theirs[label[joined]]])})

    node_type = nodes.schema["node"].dataType.simpleString()
    found = stored(compared.groupBy(*CELL, "own", "other").applyInArrow(
        partners, f"node {node_type}, links long, peer {node_type}"), folder, "found")
    groups = components(found.select("node", "peer")).withColumnRenamed("id", "node")
    merged = stored(nodes.select(*key, "node").join(found.groupBy("node").agg(F.sum("links").alias("links")), "node")
                    .join(groups, "node", "left").select(*key, "links", F.coalesce("component", "node").alias("component")),
                    folder, "merged")
    return (rows.drop("vector").join(merged, key, "left")
            .select("vec_id", F.coalesce(F.col("links") - 1, F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
