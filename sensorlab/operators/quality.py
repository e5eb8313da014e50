"""Data-quality audits: missing values, label values and unusable rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlab.functions.columns import col, is_floating, present, quoted
from sensorlab.functions.labels import CLASSES, is_class
from sensorlab.operators.ranking import numbered


def missing_aggregates(schema, names: Sequence[str]) -> list:
    """The aggregates behind ``missing_counts`` (one wide row)."""
    fields = {f.name: f.dataType for f in schema.fields}
    aggs = []
    for i, name in enumerate(names):
        c = col(name)
        nan = F.count_if(F.isnan(c)) if is_floating(fields[name]) else F.lit(0).cast("long")
        aggs += [nan.alias(f"nan_{i}"), F.count_if(c.isNull()).alias(f"null_{i}")]
    return aggs


def missing_rows(wide: DataFrame, names: Sequence[str]) -> DataFrame:
    """Unpivot the wide counts row into ``column_name, n_nan, n_null`` rows."""
    cells = [F.struct(F.lit(name).alias("column_name"),
                      F.col(f"nan_{i}").cast("long").alias("n_nan"),
                      F.col(f"null_{i}").cast("long").alias("n_null"))
             for i, name in enumerate(names)]
    return wide.select(F.inline(F.array(*cells)))


def missing_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``column_name, n_nan, n_null`` for every column, in one aggregate pass.

    NaN is only tested on float and double columns; a NULL is never NaN.
    """
    names = list(columns) if columns is not None else list(df.columns)
    return missing_rows(df.agg(*missing_aggregates(df.schema, names)), names)


def label_value_counts(df: DataFrame, label: str, classes: Sequence[str] = CLASSES) -> DataFrame:
    """``label, n, is_valid``: every distinct label as written, NULL included."""
    return (df.groupBy(col(label)).agg(F.count(F.lit(1)).alias("n"))
            .withColumn("is_valid", is_class(col(label), classes)))


def label_index(df: DataFrame, label: str) -> DataFrame:
    """``label, n, label_index``: labels numbered from 0 by falling frequency.

    Ties go to the label that sorts first by code points, as the model
    stages' string indexer orders them.  NULL gets no index.
    """
    counts = (df.filter(col(label).isNotNull())
              .groupBy(col(label)).agg(F.count(F.lit(1)).alias("n")))
    ranked = numbered(counts, [F.desc("n"), F.asc(quoted(label))], "label_index")
    return ranked.withColumn("label_index", F.col("label_index").cast("double"))


def missing_features(features: Sequence[str]):
    """The names of the features that are NULL or NaN, in the given order."""
    flagged = F.array(*[F.when(~present(f), F.lit(f)) for f in features])
    return F.filter(flagged, lambda v: v.isNotNull())


def tag_usability(df: DataFrame, label: str, features: Sequence[str],
                  classes: Sequence[str] = CLASSES) -> DataFrame:
    """Add ``bad_label`` and ``missing_features``: why a model cannot take a row."""
    return (df.withColumn("bad_label", ~is_class(col(label), classes))
              .withColumn("missing_features", missing_features(features)))
