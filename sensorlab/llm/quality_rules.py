"""Quality rules whose thresholds follow each language and source.

Fixed cutoffs reject whole sources that merely look different.  Here every
language and source gets its own fences, taken from mergeable quantile
sketches of its documents' measures; the sketches of a language's sources
merge into the language's own.  A document fails if a measure lies beyond
the fences of both its source and its language.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlab.llm.batches import owners, split_words, text_function
from sensorlab.workspace import join_path, run_dir

SYMBOLS = "[#*$%&|<>]"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper_words", "n_lines")
WINDOW = 8

#: Measures (SQL over the counts) with the least spread that counts: what differs by less is no outlier.
MEASURES = {
    "word_length": ("word_chars / n_words", 1.0),
    "symbols": ("n_symbols / n_words", 0.05),
    "upper_case": ("n_upper_words / n_words", 0.08),
    "repeated_words": ("n_repeat_words / n_words", 0.08),
    "repeated_lines": ("n_dup_lines / n_lines", 0.1),
}


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts of :data:`COUNTS` for each text; a null text has none."""
    texts = pc.fill_null(texts, "")
    n = len(texts)
    codes, offsets, words = split_words(texts)
    doc = owners(offsets)

    def total(of_word: pa.Array) -> np.ndarray:
        each = of_word.cast(pa.int64()).to_numpy(zero_copy_only=False)
        return np.bincount(doc, weights=each[codes], minlength=n).astype(np.int64)

    upper = pc.and_(pc.utf8_is_upper(words), pc.greater(pc.utf8_length(words), 1))
    lists = pc.split_pattern(texts, "\n")
    lines = lists.flatten().dictionary_encode()
    worded = pc.match_substring_regex(lines.dictionary, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)
    line_codes, line_doc = lines.indices.to_numpy(), owners(lists.offsets.to_numpy())
    full = worded[line_codes]
    distinct = np.unique(line_doc[full] * (len(worded) + 1) + line_codes[full]) // (len(worded) + 1)
    return {
        "n_words": np.diff(offsets), "word_chars": total(pc.utf8_length(words)),
        "n_symbols": total(pc.count_substring_regex(words, SYMBOLS)),
        "n_dup_lines": np.bincount(line_doc[full], minlength=n) - np.bincount(distinct, minlength=n),
        "n_repeat_words": repeated_words(codes, offsets), "n_upper_words": total(upper),
        "n_lines": np.diff(lists.offsets.to_numpy()).astype(np.int64),
    }


def repeated_words(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Words of each text that lie in a window of 8 words found twice or more in the text."""
    # Windows get exact ids by doubling: two ids of half the width make one of the full width.
    ids, width = codes, 1
    while width < WINDOW and len(ids) > width:
        ids = np.unique(ids[:-width] * (len(codes) + 1) + ids[width:], return_inverse=True)[1]
        width *= 2
    covered = np.zeros(len(codes) + 1, np.int64)
    if width == WINDOW and len(ids):
        doc = owners(offsets)
        starts = np.arange(len(ids))
        starts = starts[doc[starts] == doc[starts + WINDOW - 1]]
        _, which, times = np.unique(doc[starts] * (len(codes) + 1) + ids[starts], return_inverse=True,
                                    return_counts=True)
        starts = starts[times[which] > 1]
        covered[starts] += 1
        np.subtract.at(covered, starts + WINDOW, 1)
    inside = np.concatenate([[0], np.cumsum(np.cumsum(covered[:-1]) > 0)])
    return np.diff(inside[offsets])


def measure(docs: DataFrame, carried: Sequence[str], text_column: str = "text", lang_column: str = "lang",
            source_column: str = "source") -> DataFrame:
    """Count words, symbols and repeats: ``doc`` (the carried columns), ``lang``, ``source`` and the counts."""
    def count(texts: pa.Array) -> pa.Array:
        found = text_counts(texts)
        return pa.StructArray.from_arrays([pa.array(found[c]) for c in COUNTS], list(COUNTS))

    counts = text_function(count, ", ".join(f"{c} long" for c in COUNTS))
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in carried]).alias("doc"), F.col(lang_column).alias("lang"),
                       F.col(source_column).alias("source"), counts(F.col(text_column)).alias("counts")
                       ).select("doc", "lang", "source", "counts.*")


def fences(measured: DataFrame, reach: float = 3.0) -> DataFrame:
    """Per language and source, the lowest and highest usual value of each measure.

    A fence lies ``reach`` times the middle half's width (or the measure's
    least spread) beyond that half, in the source or in its language,
    whichever is further out.
    """
    sketch = [F.kll_sketch_agg_double(F.expr(value)).alias(name) for name, (value, _) in MEASURES.items()]
    by_source = measured.groupBy("lang", "source").agg(*sketch)
    by_lang = by_source.groupBy(F.col("lang").alias("of_lang")).agg(
        *[F.kll_merge_agg_double(name).alias(f"all_{name}") for name in MEASURES])

    def ends(name: str, spread: float) -> tuple[Column, Column]:
        low, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.75))
        width = F.greatest(high - low, F.lit(spread)) * reach
        return low - width, high + width

    out = []
    for name, (_, spread) in MEASURES.items():
        own, all_of_lang = ends(name, spread), ends(f"all_{name}", spread)
        out += [F.least(own[0], all_of_lang[0]).alias(f"low_{name}"),
                F.greatest(own[1], all_of_lang[1]).alias(f"high_{name}")]
    return (by_source.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang")))
            .select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *out))


def apply_quality_rules(docs: DataFrame, carried: Sequence[str], min_words: int = 20,
                        max_repeat_percent: int = 30, text_column: str = "text", lang_column: str = "lang",
                        source_column: str = "source") -> DataFrame:
    """Judge every document by the base rules and by its language's and source's fences.

    Returns one row per input row: ``doc`` (the ``carried`` columns), the
    counts, ``base_failed`` (under ``min_words`` words, or over
    ``max_repeat_percent`` percent of them repeated) and ``kept``.

    A null or empty text has no words and fails.  Rows without a language or
    source form groups of their own.  Equal rows get equal verdicts.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "quality_rules")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    (measure(docs, carried, text_column, lang_column, source_column).withColumn("base_failed", failed)
     .write.parquet(join_path(folder, "measured")))
    measured = spark.read.parquet(join_path(folder, "measured"))
    fences(measured.where("not base_failed and n_words > 0")).write.parquet(join_path(folder, "fences"))
    usual = spark.read.parquet(join_path(folder, "fences"))
    outlier = F.lit(False)
    for name, (value, _) in MEASURES.items():
        outlier |= (F.expr(value) < F.col(f"low_{name}")) | (F.expr(value) > F.col(f"high_{name}"))
    same_group = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    kept = F.when(F.col("base_failed"), False).otherwise(~F.coalesce(outlier, F.lit(False)))
    return measured.join(usual, same_group, "left").select("doc", *COUNTS, "base_failed", kept.alias("kept"))
