"""Text-field parsing for delivered CSV lines, as JVM column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent: 12, -3.5,
# .25, 4., 1.2345e+01.
NUMBER_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# An optional sign and digits only.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
NAN_TEXT = "NaN"
BYTE_ORDER_MARK = "\ufeff"


def drop_trailing_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r\\z", "")


def drop_bom(line: Column) -> Column:
    """The line without a leading byte-order mark."""
    return F.regexp_replace(line, "\\A" + BYTE_ORDER_MARK, "")


def unquote(field: Column) -> Column:
    """The field without one pair of surrounding double quotes."""
    return F.regexp_replace(field, '(?s)\\A"(.*)"\\z', "$1")


def split_fields(line: Column) -> Column:
    """Comma-separated fields, each unquoted; empty fields are kept."""
    return F.transform(F.split(line, ",", -1), unquote)


def is_number(text: Column) -> Column:
    return text.rlike(NUMBER_PATTERN)


def parse_sensor(field: Column) -> tuple[Column, Column]:
    """``(value, bad)`` for one sensor field.

    The field is trimmed of spaces; empty gives NULL, 'NaN' gives NaN, a
    decimal number gives its value, and any other text is bad.
    """
    t = F.trim(field)
    empty = t.isNull() | (t == F.lit(""))
    nan = t == F.lit(NAN_TEXT)
    numeric = is_number(t)
    value = (F.when(empty, F.lit(None).cast("double"))
             .when(nan, F.lit(float("nan")))
             .when(numeric, t.try_cast("double"))
             .otherwise(F.lit(None).cast("double")))
    bad = ~(empty | nan | numeric)
    return value, bad


