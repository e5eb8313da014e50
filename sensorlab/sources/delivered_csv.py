"""Parsing delivered CSV reading files stored one line per row.

A delivery is every line sharing ``file_name`` and ``received_at``.  Line 1
is its header; data lines are mapped to columns by the header's positions,
so files with the label first or last parse alike.  Each line loses one
trailing carriage return, and line 1 a leading byte-order mark.  Later lines
that are empty or repeat the header are skipped.  A data line needs exactly
13 fields (``field_count`` otherwise); each field loses one pair of
surrounding quotes; the label keeps its text (empty is NULL); a sensor
field trimmed of spaces is NULL when empty, NaN when 'NaN', its value when
a decimal number, and rejects the line as ``bad_number`` otherwise.

Lines meet their delivery's header through a join on the delivery key.
The header table has one row per delivery; it is broadcast when its
checked size allows, and otherwise the join shuffles, with adaptive
execution splitting a delivery that holds a large share of all lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlab.functions.columns import col
from sensorlab.functions.text import (INTEGER_PATTERN, NAN_TEXT, drop_bom, drop_trailing_cr, is_number,
                                      parse_sensor, split_fields, unquote)

DELIVERY = ["file_name", "received_at"]
LABEL = "status"
FIELD_COUNT = 13


def headers(lines: DataFrame) -> DataFrame:
    """One row per delivery: ``file_name, received_at, header_text, header_names``."""
    first = lines.filter(F.col("line_no") == 1)
    text = drop_bom(drop_trailing_cr(F.col("line")))
    return first.select(*DELIVERY, text.alias("header_text")).withColumn(
        "header_names", F.transform(F.split("header_text", ",", -1), unquote))


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines of every delivery with their header, repeated headers and blanks skipped."""
    body = lines.filter(F.col("line_no") > 1)
    joined = body.join(headers(lines), DELIVERY)
    return skip_non_data(joined)


def skip_non_data(rows: DataFrame) -> DataFrame:
    """Rows of ``line`` with ``header_text``: drop blanks and repeated headers.

    Adds ``_text`` (the line without its trailing carriage return) and, if
    the rows do not carry them yet, the ``header_names``.
    """
    text = rows.withColumn("_text", drop_trailing_cr(F.col("line")))
    if "header_names" not in rows.columns:
        text = text.withColumn("header_names", F.transform(F.split("header_text", ",", -1), unquote))
    return text.filter((F.col("_text") != F.lit("")) & (F.col("_text") != F.col("header_text")))


def parse_lines(lines: DataFrame, features: Sequence[str]) -> DataFrame:
    """Every data line parsed: delivery, line_no, line, reason (NULL if accepted), status, sensors."""
    return parse_data_lines(data_lines(lines), features)


def parse_data_lines(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Parse data lines that carry ``_text`` and ``header_names`` (see ``skip_non_data``).

    The split fields pass through a one-row generator.  Without it, a filter
    on the parse result (the quarantine) is pushed below the projection and
    every reference to a field re-splits and re-unquotes the whole line.
    """
    split = F.struct(split_fields(F.col("_text")).alias("_fields"), F.col("header_names").alias("header_names"))
    rows = rows.select(*DELIVERY, "line_no", "line", F.inline(F.array(split)))

    def field(name: str):
        pos = F.array_position(F.col("header_names"), F.lit(name))
        return F.when(pos > 0, F.try_element_at("_fields", pos.cast("int")))

    raw_status = field(LABEL)
    status = F.when(raw_status == F.lit(""), F.lit(None).cast("string")).otherwise(raw_status)
    values, bads = [], []
    for f in features:
        v, bad = parse_sensor(field(f))
        values.append(v.alias(f))
        bads.append(F.coalesce(bad, F.lit(False)))
    any_bad = bads[0]
    for b in bads[1:]:
        any_bad = any_bad | b
    reason = (F.when(F.size("_fields") != F.lit(FIELD_COUNT), F.lit("field_count"))
              .when(any_bad, F.lit("bad_number")))
    return rows.select(*DELIVERY, "line_no", "line", reason.alias("reason"),
                       status.alias(LABEL), *values)


def accepted(parsed: DataFrame, features: Sequence[str]) -> DataFrame:
    """The typed readings: delivery, line_no, status and the sensors."""
    return parsed.filter(F.col("reason").isNull()).select(*DELIVERY, "line_no", LABEL, *[col(f) for f in features])


def rejected(parsed: DataFrame) -> DataFrame:
    """The quarantine: delivery, line_no, reason and the original line."""
    return parsed.filter(F.col("reason").isNotNull()).select(*DELIVERY, "line_no", "reason", "line")


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """Only the lines of each file's latest delivery."""
    latest = lines.groupBy("file_name").agg(F.max("received_at").alias("_latest"))
    kept = lines.join(latest, ["file_name"])
    return kept.filter(F.col("received_at") == F.col("_latest")).drop("_latest")


def redelivered_changes(lines: DataFrame) -> DataFrame:
    """Lines that differ from the file's previous delivery, matched by line number.

    Returns the newer delivery, ``previous_received_at``, ``line_no``,
    ``change`` ('changed', 'added' or 'removed'), ``old_line`` and ``new_line``.
    """
    before = F.lag("received_at").over(Window.partitionBy("file_name").orderBy("received_at"))
    pairs = (lines.select(*DELIVERY).distinct().withColumn("previous_received_at", before)
             .where(F.col("previous_received_at").isNotNull()))
    # Files that were delivered once drop out here, before any line is compared.
    new = lines.join(pairs, DELIVERY).select(*pairs.columns, "line_no", F.col("line").alias("new_line"))
    old = (lines.withColumnRenamed("received_at", "previous_received_at")
           .join(pairs, ["file_name", "previous_received_at"])
           .select(*pairs.columns, "line_no", F.col("line").alias("old_line")))
    change = (F.when(F.col("old_line").isNull(), "added").when(F.col("new_line").isNull(), "removed")
              .otherwise("changed"))
    return (new.join(old, [*pairs.columns, "line_no"], "full")
            .where(~F.col("old_line").eqNullSafe(F.col("new_line")))
            .select(*pairs.columns, "line_no", change.alias("change"), "old_line", "new_line"))


def header_check(lines: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per delivery: status position, missing and unexpected names, and whether the header is valid."""
    expected = F.array(*[F.lit(n) for n in [LABEL, *features]])
    h = headers(lines)
    names = F.col("header_names")
    pos = F.array_position(names, F.lit(LABEL)).cast("int")
    missing = F.filter(expected, lambda e: ~F.array_contains(names, e))
    unexpected = F.filter(names, lambda n: ~F.array_contains(expected, n))
    return h.select(*DELIVERY,
                    F.when(pos > 0, pos).alias("status_position"),
                    missing.alias("missing_columns"), unexpected.alias("unexpected_columns"),
                    ((F.size(missing) == 0) & (F.size(unexpected) == 0)
                     & (F.size(names) == F.lit(len(features) + 1))).alias("header_ok"))


def schema_inference(lines: DataFrame) -> DataFrame:
    """Per delivery and header position: the type a header-and-infer read gives the column.

    'int' when every non-empty trimmed field is a sign and digits within
    32-bit range, else 'double' when every one is a decimal number or 'NaN',
    else 'string'; 'string' when the column has no non-empty field.
    """
    rows = data_lines(lines).withColumn("_fields", split_fields(F.col("_text")))
    rows = rows.filter(F.size("_fields") == F.lit(FIELD_COUNT))
    cells = rows.select(*DELIVERY, F.posexplode("_fields").alias("_pos", "_v"))
    t = F.trim(F.col("_v"))
    cells = cells.select(*DELIVERY, (F.col("_pos") + 1).alias("position"), t.alias("_t")).filter(F.col("_t") != "")
    is_int = F.col("_t").rlike(INTEGER_PATTERN) & F.col("_t").try_cast("int").isNotNull()
    is_num = is_number(F.col("_t")) | (F.col("_t") == F.lit(NAN_TEXT))
    kinds = cells.groupBy(*DELIVERY, "position").agg(
        F.bool_and(is_int).alias("_all_int"), F.bool_and(is_num).alias("_all_num"))
    positions = headers(lines).select(*DELIVERY, F.posexplode("header_names").alias("_pos", "column_name"))
    positions = positions.select(*DELIVERY, (F.col("_pos") + 1).cast("int").alias("position"), "column_name")
    out = positions.join(kinds, DELIVERY + ["position"], "left")
    kind = (F.when(F.col("_all_int"), F.lit("int")).when(F.col("_all_num"), F.lit("double"))
            .otherwise(F.lit("string")))
    return out.select(*DELIVERY, "position", "column_name", kind.alias("inferred_type"))
