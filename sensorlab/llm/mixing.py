"""Mix sources to target weights by entropy balancing.

How often a document is taken (its rate) stays as near to once as the targets
allow, measured by relative entropy.  The solution tilts rates exponentially
with the document's size, one multiplier for each token constraint, and
Newton's method finds the multipliers on the convex dual.  Every source is
constrained in each octave of document sizes, so it keeps its mix of short and
long documents.

All rounds work on counts of documents by source and size.  Rates become whole
copies in order of falling size, and each size makes up for what rounding the
larger ones left over, so a source ends within about one short document of
its target.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from sensorlab.llm.components import stored
from sensorlab.operators.ranking import numbered
from sensorlab.workspace import run_dir

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of one size and source that are ranked together when only some of them get another copy.
SHARE_ROWS = 4096
#: Relative error of a constraint that ends the search.
PRECISION = 1e-9


def targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``source_no`` and ``target``, the words that the mix should take, to sources with a ``source_size``.

    Sources in code point order (null last) get the ``weights`` in turn.  They
    share ``share`` times all words; no target exceeds ``most`` times its
    source, and what a full source leaves is shared among the others.
    """
    weight = F.get(F.lit([float(w) for w in weights]), F.pmod("source_no", F.lit(len(weights))).cast("int"))
    weighed = (numbered(sources, [F.asc_nulls_last("source")], "source_no")
               .withColumn("weight", weight).withColumn("limit", F.col("source_size") * most))
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    # Words for each unit of weight: rises until no open source is above its limit.
    level, full = 0.0, F.lit(False)
    while True:
        sums = weighed.agg(F.sum(F.when(full, F.col("limit"))).alias("taken"),
                           F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        raised = (share * total - (sums["taken"] or 0)) / sums["open"] if sums["open"] else float("inf")
        if raised <= level:
            break
        level, full = raised, F.col("limit") <= F.col("weight") * F.lit(raised)
    return weighed.select("source", "source_no", "source_size", F.least("limit", F.col("weight") * F.lit(level)).alias("target"))


def balance(bins: DataFrame, most: float, folder: str) -> DataFrame:
    """Add ``rate`` to ``bins`` (source, octave, size, n, ratio): how often to take a document.

    In every source and octave, the rates bring the words to ``ratio`` times
    what is there; each is between 0 and ``most`` and depends on the size.
    Each of Newton's steps is one aggregate over the bins.
    """
    by, words = ["source_no", "octave"], F.col("n") * F.col("size")

    def rate(multiplier: Column) -> Column:
        # The tilted rate when one copy costs nothing and more than `most` are impossible.
        return most / (1 + (most - 1) * F.exp(-multiplier * F.col("size")))

    def odds(taken: Column) -> Column:
        """The multiplier, times the size, at which documents of one size are taken so often."""
        return F.log((most - 1) * taken / (most - taken))

    open_bins = F.col("ratio").between(F.lit(0.0), F.lit(most * (1 - 1e-12))) & (F.col("ratio") > 0)
    start = bins.where(open_bins).groupBy(*by).agg(F.sum(words).alias("words"), F.sum("n").alias("documents"),
                                                   F.any_value("ratio").alias("ratio"))
    solved = stored(start.select(*by, "ratio", (odds(F.col("ratio")) * F.col("documents") / F.col("words"))
                                 .alias("multiplier")), folder, "multipliers_0")
    for turn in range(1, 100):
        taken = rate(F.col("multiplier"))
        sums = (bins.join(solved.drop("ratio"), by).groupBy(*by, "multiplier", "ratio").agg(
            (F.sum(words * taken) / F.sum(words)).alias("mean"),
            (F.sum(words * F.col("size") * taken * (1 - taken / most)) / F.sum(words)).alias("slope")))
        # A step on the log-odds scale, where the constraint is nearly linear.
        slope = F.col("slope") / (F.col("mean") * (1 - F.col("mean") / most))
        step = (odds(F.col("ratio")) - odds(F.col("mean"))) / slope
        solved = stored(sums.select(*by, "ratio", (F.col("multiplier") + F.coalesce(step, F.lit(0.0))).alias("multiplier"),
                                    (F.abs(F.col("mean") / F.col("ratio") - 1)).alias("error")), folder, f"multipliers_{turn}")
        worst = solved.agg(F.max("error")).first()[0]
        solved = solved.drop("error")
        if worst is None or worst <= PRECISION:
            break
    return (bins.join(solved.drop("ratio"), by, "left")
            .withColumn("rate", F.coalesce(rate(F.col("multiplier")), "ratio")).drop("multiplier"))


def whole_copies(table: pa.Table, most: int) -> pa.Table:
    """Round the rates of one source's sizes to copies, carrying what is left to the next smaller size.

    A source has few sizes: a thousand different ones need half a million words.
    """
    table = table.sort_by([("size", "descending")])
    sizes, counts, rates = (table.column(c).to_numpy() for c in ("size", "n", "rate"))
    copies, left = np.zeros(len(sizes), np.int64), 0.0
    for i, (size, n, rate) in enumerate(zip(sizes.tolist(), counts.tolist(), rates.tolist())):
        left += n * rate * size
        copies[i] = min(most * n, max(0, round(left / size)))
        left -= int(copies[i]) * size
    return pa.table({"source_no": table["source_no"], "size": table["size"], "n": table["n"],
                     "copies": pa.array(copies)})


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: int = 2,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """How often a mix with weighted sources takes every document.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` (its
    words), ``source_size``, ``target`` (its source's words in the mix) and
    ``copies``, from 0 to ``most`` (2 at least).  See :func:`targets` for the weights.

    A null or empty text has no words and no copies.  Rows without a source
    form a source of their own.  Rows that repeat an id are documents of their
    own; equal rows may get different copies, but the result as a whole is the
    same in every run.  Other columns are not read.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "mixing")
    text = F.coalesce(F.col(text_column), F.lit(""))
    sized = stored(docs.select(
        F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
        # Decides who gets the copies that do not go round.
        (F.shiftrightunsigned(F.xxhash64(F.lit(11), F.col(id_column), text), 11) / F.lit(float(1 << 53))).alias("draw")),
        folder, "sized")
    counts = stored(sized.groupBy("source", "size").agg(F.count("*").alias("n")), folder, "counts")
    sources = counts.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
    sources = stored(targets(sources, weights, share, most), folder, "sources")

    def with_source(rows: DataFrame) -> DataFrame:
        named = sources.withColumnRenamed("source", "name")
        return rows.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("name")

    bins = stored(with_source(counts.where("size > 0")).select(
        "source_no", F.floor(F.log2("size")).cast("int").alias("octave"), "size", "n",
        (F.col("target") / F.col("source_size")).alias("ratio")), folder, "bins")
    rates = balance(bins, float(most), folder).select("source_no", "size", "n", "rate")
    planned = stored(rates.groupBy("source_no").applyInArrow(
        lambda table: whole_copies(table, most), "source_no long, size long, n long, copies long"), folder, "planned")
    # Every document of a size gets the same copies; those left over go to the lowest draws.
    extra = F.col("copies") % F.col("n")
    planned = planned.select("source_no", "size", F.floor(F.col("copies") / F.col("n")).alias("each"),
                             extra.alias("extra"), F.ceil(F.col("n") / SHARE_ROWS).alias("parts"))
    drawn = with_source(sized).join(planned, ["source_no", "size"], "left").withColumn(
        "part", F.when(F.col("extra") > 0, F.floor(F.col("draw") * F.col("parts"))))
    part = ["source_no", "size", "part"]
    rows_of = drawn.where("part is not null").groupBy(*part).agg(F.count("*").alias("rows"))
    earlier = F.sum("rows").over(Window.partitionBy("source_no", "size").orderBy("part")
                                 .rowsBetween(Window.unboundedPreceding, -1))
    before = stored(rows_of.select(*part, F.coalesce(earlier, F.lit(0)).alias("before"), "rows"), folder, "parts")
    kept = ["doc_id", "source", "size", "source_size", "target"]
    # Only the part in which the extra copies run out has to be ranked.
    placed = drawn.join(before, part, "left")
    cut = F.coalesce((F.col("before") < F.col("extra")) & (F.col("extra") < F.col("before") + F.col("rows")), F.lit(False))
    rank = F.row_number().over(Window.partitionBy(*part).orderBy("draw", "doc_id"))
    whole = placed.where(~cut).select(*kept, (F.coalesce("each", F.lit(0)) + F.coalesce(
        (F.col("before") < F.col("extra")).cast("int"), F.lit(0))).cast("int").alias("copies"))
    ranked = placed.where(cut).withColumn("rank", rank).select(
        *kept, (F.col("each") + (F.col("before") + F.col("rank") <= F.col("extra")).cast("int")).cast("int").alias("copies"))
    return whole.unionByName(ranked)
