"""Rearrange documents so that a model learns to fill in what is missing between two parts.

A document is cut at the ends of two lines into prefix, middle and suffix, and
written in another order with a marker before each part.  The cuts are given
as counts of lines; where they lie in the text is found in an indexable skip
list of its lines.  A node of an express lane skips several nodes of the lane
below and knows how many lines and how many code points that are, so a descent
from the top lane adds up widths and reaches both cuts exactly.

Only the places of the cuts are worked out in Python; Spark puts the texts
together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlab.llm.batches import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Nodes of a lane that one node of the next lane skips.
SKIP = 16


def line_widths(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of every line with its newline, and the number of lines of each text."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data else np.zeros(0, np.uint8)
    ends = ends - ends[0]
    full = np.diff(ends) > 0
    # A line ends after a newline or with its text.
    stops = np.union1d(np.flatnonzero(data == ord("\n")) + 1, ends[1:][full])
    lines = np.diff(np.searchsorted(stops, ends, side="right"))
    starts = np.concatenate([[0], stops[:-1]]).astype(np.int64)
    points = (data & 0xC0) != 0x80
    return np.add.reduceat(points, starts, dtype=np.int64) if len(stops) else stops.astype(np.int64), lines


class SkipLists:
    """The lines of several texts in order, with express lanes above them.

    Each lane has one node a line (lane 0) or one for up to ``SKIP`` nodes of
    the lane below.  ``lanes`` holds, from the lines up, where each text's
    nodes start and the nodes' widths in lines and in code points.
    """

    def __init__(self, texts: pa.Array) -> None:
        points, nodes = line_widths(texts)
        lines = np.ones(len(points), np.int64)
        self.lanes = [(np.concatenate([[0], np.cumsum(nodes)]), lines, points)]
        while nodes.max(initial=0) > SKIP:
            starts = self.lanes[-1][0]
            nodes = -(-nodes // SKIP)
            above = np.concatenate([[0], np.cumsum(nodes)])
            # Where the stretch under each node begins in the lane below.
            first = np.repeat(starts[:-1] - above[:-1] * SKIP, nodes) + np.arange(above[-1]) * SKIP
            lines, points = np.add.reduceat(lines, first), np.add.reduceat(points, first)
            self.lanes.append((above, lines, points))

    def sizes(self) -> np.ndarray:
        """The number of lines of each text."""
        return np.diff(self.lanes[0][0])

    def points_before(self, ranks: np.ndarray) -> np.ndarray:
        """Code points in the first ``ranks[i]`` lines of text ``i``."""
        node, lines, points = (np.zeros(len(ranks), np.int64) for _ in range(3))
        for starts, line_width, point_width in reversed(self.lanes):
            node *= SKIP
            going = np.flatnonzero(node < np.diff(starts))
            while len(going):
                at = starts[going] + node[going]
                fits = lines[going] + line_width[at] <= ranks[going]
                going, at = going[fits], at[fits]
                lines[going] += line_width[at]
                points[going] += point_width[at]
                node[going] += 1
                going = going[node[going] < np.diff(starts)[going]]
        return points


def cuts(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """Lines of each text, and the code points before the earlier cut and between both cuts.

    A cut falls after ``number % (lines + 1)`` lines.
    """
    rows, found = pa.record_batch([pc.fill_null(text, ""), first, second], ["text", "first", "second"]), []
    for part in slices(iter([rows])):
        lists = SkipLists(part.column("text"))
        n = lists.sizes()
        ranks = np.sort([part.column(c).to_numpy() % (n + 1) for c in ("first", "second")], axis=0)
        before, until = lists.points_before(ranks[0]), lists.points_before(ranks[1])
        found.append(pa.StructArray.from_arrays([pa.array(n), pa.array(before), pa.array(until - before)],
                                                ["n", "prefix_chars", "middle_chars"]))
    return pa.concat_arrays(found) if found else pa.array([], pa.struct(
        [("n", pa.int64()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())]))


def draws(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2^32 that depend on the seed and the key only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut and rearrange every document.

    Returns one row per input row: ``doc_id``, ``n`` (lines of the text),
    ``form``, ``prefix_chars`` and ``middle_chars`` (code points) and
    ``output``.  About ``percent`` percent of the texts are rearranged, of these
    ``suffix_first_percent`` percent with the suffix first (``spm``), the others
    with the prefix first (``psm``).  The rest stay as they are (``plain``,
    with null counts), and so do empty texts and texts that hold a marker.

    A null text is empty.  Rows with the same id are cut by the same numbers;
    a null id counts as an empty one.  Other columns are not read.
    """
    cut = F.arrow_udf(cuts, "n long, prefix_chars long, middle_chars long")
    text = F.coalesce(F.col(text_column), F.lit(""))
    first, second, change, order = draws(F.col(id_column), seed)
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked |= F.contains("text", F.lit(marker))
    form = (F.when((F.col("text") == "") | marked | (change % 100 >= percent), "plain")
            .when(order % 100 < suffix_first_percent, "spm").otherwise("psm"))
    rows = (docs.select(F.col(id_column).alias("doc_id"), text.alias("text"))
            .select("doc_id", "text", form.alias("form"), cut("text", first, second).alias("cut")))
    start, length = (F.col(f"cut.{c}").cast("int") for c in ("prefix_chars", "middle_chars"))
    prefix = F.concat(F.lit(PREFIX), F.substring("text", F.lit(1), start))
    middle = F.concat(F.lit(MIDDLE), F.substring("text", start + 1, length))
    suffix = F.concat(F.lit(SUFFIX), F.substring("text", start + length + 1, F.length("text")))
    output = (F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
              .when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(F.col("text")))
    rearranged = F.col("form") != "plain"
    return rows.select("doc_id", F.col("cut.n").alias("n"), "form",
                       F.when(rearranged, F.col("cut.prefix_chars")).alias("prefix_chars"),
                       F.when(rearranged, F.col("cut.middle_chars")).alias("middle_chars"), output.alias("output"))


def restore(output: Column, form: Column) -> Column:
    """The document's own text, from what :func:`fill_in_middle` made of it."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)

    def joined(*order: int) -> Column:
        return F.concat(*[F.get(parts, F.lit(i)) for i in order])

    return F.when(form == "psm", joined(1, 3, 2)).when(form == "spm", joined(2, 3, 1)).otherwise(output)
