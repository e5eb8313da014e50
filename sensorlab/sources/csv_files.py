"""CSV files with a header row, read with inferred or given types.

Inference costs an extra pass over the files; pass a schema to skip it.
Column names are kept exactly as the header writes them, spaces and all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Times with their offset, so that they mean the same instant in every session.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | str | None = None, **options) -> DataFrame:
    """Read CSV files with a header row; types are inferred unless ``schema`` is given.

    ``options`` are those of Spark's CSV reader.
    """
    reader = spark.read.option("header", True).options(**options)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)
