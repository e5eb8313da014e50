"""Connected components of links that stay distributed.

Each round replaces links by links to smaller ids: first every node's larger
neighbours move to its smallest neighbour, then its smaller ones do.  Paths
halve, stars stay, and the rounds end when nothing changes.  Links and
results are tables; the Spark driver sees two numbers a round.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlab.workspace import join_path, run_dir


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table into a run's folder and read it back.

    It is computed once, survives lost executors, and Spark plans the next
    join by its real size, splitting skewed keys.
    """
    path = join_path(folder, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: ``id`` and ``component``.

    ``links`` holds pairs of ids in its first two columns, in any direction,
    repeated or not.  Links of an id with itself or with null are ignored;
    ids without another link are not in the result.
    """
    folder = run_dir(links.sparkSession, "components")
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    links = stored(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(a != b).distinct(),
                   folder, "links")
    state, turn = None, 0
    while True:
        count, total = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if (count, total) == state:
            return links.select(F.col("high").alias("id"), F.col("low").alias("component")).unionByName(
                links.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct())
        state, turn = (count, total), turn + 1
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        nearest = stored(both.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least")), folder, f"all_{turn}")
        # A node's larger neighbours now link to the smallest of the neighbours and the node.
        links = stored(both.join(nearest, F.col("high") == F.col("node")).where("low > node")
                       .select(F.col("low").alias("high"), F.least("least", "node").alias("low")).distinct(),
                       folder, f"large_{turn}")
        nearest = stored(links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least")), folder, f"low_{turn}")
        # Its smaller neighbours, and the node itself, link to the smallest of them.
        links = stored(links.join(nearest, F.col("high") == F.col("node")).where("low != least")
                       .select(F.col("low").alias("high"), F.col("least").alias("low"))
                       .unionByName(nearest.select(F.col("node").alias("high"), F.col("least").alias("low"))).distinct(),
                       folder, f"small_{turn}")


def same_component(linked: np.ndarray) -> np.ndarray:
    """For a symmetric boolean matrix of links, the first row that each row is connected to."""
    label = np.arange(len(linked))
    for row in range(len(linked)):
        found = label[linked[row]]
        if len(found) and ((low := min(found.min(), label[row])) != max(found.max(), label[row])):
            label[np.isin(label, found) | (label == label[row])] = low
    return label
