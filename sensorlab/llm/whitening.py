"""Whiten vectors: turn them into independent components with a variance of one.

Vectors are rounded to whole steps, so many become equal.  Each distinct
vector is one row with its number of copies; it enters the fit with that
number or with one as its weight, is whitened once and joined back to its
copies.  Sums are exact, and the mean is taken off before products are formed.
Every task multiplies its own rows and returns one matrix; Spark adds the
matrices up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlab.llm.components import stored
from sensorlab.workspace import run_dir

#: Vectors that a task multiplies at a time.
ROWS = 4096


def finite(vector: Column) -> Column:
    """Whether a vector and all its entries are there and finite."""
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))), F.lit(False))


def matrix(lists: pa.Array) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Cut batches so that each holds few vectors, all of one length."""
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        for size in np.unique(sizes).tolist():
            own = batch.filter(pa.array(sizes == size))
            for start in range(0, own.num_rows, ROWS):
                yield size, own.slice(start, ROWS)


def weighted_sums(rows: DataFrame) -> dict[int, tuple[int, list[int]]]:
    """For each length of ``vector``: the sum of the weights and the exact weighted sum of each dimension."""
    value = (F.col("value") * F.col("weight")).cast("decimal(38,0)")
    cells = rows.select("size", "weight", F.posexplode("vector").alias("dimension", "value"))
    found = cells.groupBy("size", "dimension").agg(F.sum("weight").alias("n"), F.sum(value).alias("total")).collect()
    sums: dict[int, tuple[int, list[int]]] = {}
    for row in sorted(found):
        sums.setdefault(row["size"], (row["n"], []))[1].append(int(row["total"]))
    return sums


def covariances(rows: DataFrame, means: dict[int, np.ndarray], counts: dict[int, int]) -> dict[int, np.ndarray]:
    """For each length of ``vector``, the weighted covariance of its dimensions.

    The driver sees one matrix for each length.
    """
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for size, part in by_length(batches):
            centred = matrix(part.column("vector")) - means[size]
            weights = part.column("weight").to_numpy()[:, None]
            sums[size] = sums.get(size, 0) + (weights * centred).T @ centred
        for size, products in sums.items():
            yield pa.record_batch([pa.array([size] * len(products), pa.int32()), pa.array(range(len(products)), pa.int32()),
                                   pa.array(list(products), pa.list_(pa.float64()))], ["size", "line", "products"])

    partial = (rows.select("size", "weight", "vector")
               .mapInArrow(multiply, "size int, line int, products array<double>"))
    cells = (partial.select("size", "line", F.posexplode("products").alias("place", "product"))
             .groupBy("size", "line", "place").agg(F.sum("product").alias("product")).toArrow())
    size, line, place, product = (cells.column(i).to_numpy() for i in range(4))
    found = {}
    for length, mean in means.items():
        own = size == length
        found[length] = np.zeros((len(mean), len(mean)))
        found[length][line[own], place[own]] = product[own] / counts[length]
    return found


def whiten(vectors: DataFrame, components: int = 4, steps: int = 256, weigh_copies: bool = False,
           id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The first ``components`` whitened components of every vector, by falling variance.

    Entries are rounded down to whole ``steps`` in a unit.  Returns one row
    for each vector and component: ``vec_id``, ``component`` (from 1), ``n`` (the
    weights of the fit: distinct vectors, or all with ``weigh_copies``),
    ``deviation`` (the exact squared distance of ``n`` times the vector from
    the sum of all, null beyond a long), ``whitened``, ``explained`` (the
    component's share of the variance) and ``identity_error`` (how far the
    whitened components' covariance is from the identity at most).

    Vectors that are null, empty, or hold null or non-finite entries are left
    out.  Vectors of another length are whitened apart from the others; there
    should be few lengths.  A component without variance has a null
    ``whitened``.  Repeated rows are all returned.  Other columns are not read.
    """
    spark, folder = vectors.sparkSession, run_dir(vectors.sparkSession, "whitening")
    stepped = F.transform(vector_column, lambda c: F.floor(c.cast("double") * steps))
    rows = (vectors.where(finite(F.col(vector_column)) & (F.size(vector_column) > 0))
            .select(F.col(id_column).alias("vec_id"), stepped.alias("vector"))
            .select("vec_id", F.size("vector").alias("size"), F.xxhash64("vector").alias("code_a"),
                    F.xxhash64(F.lit(1), "vector").alias("code_b"), "vector"))
    key = ["size", "code_a", "code_b"]
    weight = F.count("*") if weigh_copies else F.lit(1).cast("long")
    distinct = stored(rows.groupBy(*key).agg(F.any_value("vector").alias("vector"), weight.alias("weight")),
                      folder, "distinct")
    sums = weighted_sums(distinct)
    counts = {size: n for size, (n, _) in sums.items()}
    means = {size: np.array([total / n for total in totals]) for size, (n, totals) in sums.items()}
    axes, explained = {}, {}
    for size, covariance in covariances(distinct, means, counts).items():
        variances, directions = np.linalg.eigh(covariance)
        variances, directions = variances[::-1][:components], directions[:, ::-1][:, :components]
        varies = variances > 1e-13 * size * max(variances.max(), 0)
        axes[size] = np.where(varies, directions / np.sqrt(np.where(varies, variances, 1)), 0)
        explained[size] = (variances / (np.trace(covariance) or 1)).tolist(), varies.tolist()
    # Sums are kept modulo 2^64: differences come out right if they fit a long.
    wrapped = {size: np.array([t % 2**64 for t in totals], np.uint64).view(np.int64) for size, (_, totals) in sums.items()}

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, part in by_length(batches):
            own = matrix(part.column("vector"))
            away = own * counts[size] - wrapped[size]
            fits = ((own - means[size]) ** 2).sum(axis=1) * float(counts[size]) ** 2 < 2.0**63 * (1 - 1e-9)
            yield pa.record_batch(
                [*[part.column(c) for c in (*key, "weight")], pa.array((away**2).sum(axis=1), mask=~fits),
                 pa.array(list((own - means[size]) @ axes[size]), pa.list_(pa.float64()))],
                [*key, "weight", "deviation", "whitened"])

    whitened = stored(distinct.mapInArrow(
        project, "size int, code_a long, code_b long, weight long, deviation long, whitened array<double>"), folder, "whitened")
    again = whitened.select("size", "weight", F.col("whitened").alias("vector"))
    centres = {size: np.zeros(axis.shape[1]) for size, axis in axes.items()}
    for row in (again.select("size", "weight", F.posexplode("vector").alias("dimension", "value"))
                .groupBy("size", "dimension").agg(F.sum(F.col("value") * F.col("weight")).alias("total")).collect()):
        centres[row["size"]][row["dimension"]] = row["total"] / counts[row["size"]]
    fits = []
    for size, covariance in covariances(again, centres, counts).items():
        shares, varies = explained[size]
        used = covariance[np.ix_(varies, varies)]
        error = float(np.abs(used - np.eye(len(used))).max()) if len(used) else None
        fits.append((size, counts[size], shares, varies, error))
    fits = spark.createDataFrame(fits, "size int, n long, explained array<double>, varies array<boolean>, identity_error double")
    joined = rows.drop("vector").join(whitened.drop("weight"), key).join(fits, "size")
    parts = F.arrays_zip("whitened", "explained", "varies")
    return (joined.select("vec_id", "n", "deviation", "identity_error", F.posexplode(parts).alias("component", "part"))
            .select("vec_id", (F.col("component") + 1).alias("component"), "n", "deviation",
                    F.when(F.col("part.varies"), F.col("part.whitened")).alias("whitened"),
                    F.col("part.explained").alias("explained"), "identity_error"))
