"""Class labels.

A reading belongs to a class only when its label equals the class name
exactly: case, blanks and other characters matter, and NULL is no class.
Normal is the positive class: its index is 1.0 and Abnormal's is 0.0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NORMAL = "Normal"
ABNORMAL = "Abnormal"
# Class names in label-index order: Abnormal is 0.0, Normal is 1.0.
CLASSES = (ABNORMAL, NORMAL)


def is_class(status: Column, classes=CLASSES) -> Column:
    """True for labels that are exactly one of the classes (NULL is false)."""
    return F.coalesce(status.isin(list(classes)), F.lit(False))


def in_classes(status: Column, classes=CLASSES) -> Column:
    """Filter form of ``is_class``: a plain IN, which the Parquet scan can push down."""
    return status.isin(list(classes))


def label_value(status: Column) -> Column:
    """1.0 for Normal, 0.0 for Abnormal, NULL for anything else."""
    return (F.when(status == F.lit(NORMAL), F.lit(1.0))
            .when(status == F.lit(ABNORMAL), F.lit(0.0))
            .otherwise(F.lit(None).cast("double")))
