"""Remove lines that many documents share, such as menus and licence notes.

A line's key is the line without white space at its ends and with A-Z in
lower case.  Every line whose key occurs in at least ``min_documents``
documents is dropped from all of them.  Only 128-bit digests of the keys are
counted and joined; texts move once, to meet the positions they lose.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlab.llm.components import stored
from sensorlab.workspace import run_dir

WHITE_SPACE = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """The line as it is compared: trimmed, ASCII letters in lower case."""
    return F.translate(F.trim(line, F.lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def drop_common_lines(docs: DataFrame, min_documents: int = 10, min_chars: int = 1,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Drop the lines found in at least ``min_documents`` documents.

    Returns one row per input row: ``doc`` (the input row, whatever its
    columns are called), ``text`` (the lines left, joined by newlines),
    ``n_lines`` (before dropping) and ``n_dropped``.

    A null or empty text is one empty line.  Keys shorter than ``min_chars``
    code points are never dropped.  Every row counts as a document of its
    own, also rows with a repeated or null id; equal rows get equal results.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.split(text, "\n", -1)
    # Rows are told apart by id and content, since ids may repeat.
    identity = [F.xxhash64(F.col(id_column)).alias("id_code"), F.xxhash64(text).alias("text_code"),
                F.xxhash64(F.lit(1), text).alias("text_code_2")]
    names = ["id_code", "text_code", "text_code_2"]

    def code(line: Column) -> Column:
        key = line_key(line)
        return F.when(F.length(key) >= min_chars, F.md5(key))

    folder = run_dir(docs.sparkSession, "line_codes")
    coded = stored(docs.select(*identity, F.transform(lines, code).alias("codes")), folder, "lines")
    # Once the common lines are a table of known size, Spark can send them to the documents' lines or split a hot one.
    common = stored(coded.select(F.explode(F.array_distinct("codes")).alias("code")).where("code is not null")
                    .groupBy("code").count().where(F.col("count") >= min_documents).select("code"), folder, "common")
    lost = (coded.select(*names, F.posexplode("codes").alias("position", "code"))
            .join(common, "code")
            .groupBy(*names).agg(F.sort_array(F.collect_set("position")).alias("lost")))
    rows = docs.select(F.struct("*").alias("doc"), lines.alias("lines"), *identity)
    lost_here = F.coalesce(F.col("lost"), F.array().cast("array<int>"))
    # What stays are the stretches between lost lines, so the work is linear in the lines.
    before = F.concat(F.array(F.lit(-1)), lost_here)
    after = F.concat(lost_here, F.array(F.size("lines")))
    kept = F.flatten(F.zip_with(before, after, lambda a, b: F.slice(F.col("lines"), a + 2, b - a - 1)))
    return (rows.join(lost, names, "left")
            .select("doc", F.array_join(kept, "\n").alias("text"),
                    F.size("lines").cast("long").alias("n_lines"),
                    F.size(lost_here).cast("long").alias("n_dropped")))
