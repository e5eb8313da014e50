"""Jobs that apply the corpus operators to whole tables.

Each job takes the session and a tables folder and returns one row per
document (or piece, or vector).  Texts, ids and spans stay in the operators'
own outputs; the jobs return digests of them, which are small enough to
compare between runs and releases.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlab.llm import (byte_bpe, embedding_duplicates, fill_in_middle, language_model, line_dedup, line_quality,
                           mixing, near_duplicates, packing, quality_rules, toxicity, whitening)
from sensorlab.sources.tables import table_path

END_ID = 1
SEQUENCE_LENGTH = 2048


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(spark, tables_dir, name))


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's content; the folder defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    packed = packing.pack_documents(read(spark, tables_dir, "documents"),
                                    tokenizer_file("word_bpe_49k.json").decode(), END_ID, SEQUENCE_LENGTH)
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def common_lines_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's digest after the lines shared by ten or more documents are gone."""
    cleaned = line_dedup.drop_common_lines(read(spark, tables_dir, "documents"), min_documents=10, min_chars=1)
    return cleaned.select("doc.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def byte_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's byte-level tokens, encoded and decoded again, as digests."""
    vocabulary = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode_documents(read(spark, tables_dir, "documents"), vocabulary)
    return byte_bpe.decode_documents(encoded, vocabulary).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 percent of their word pairs."""
    return near_duplicates.near_duplicates(read(spark, tables_dir, "documents"), width=2, percent=80)


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's counts and its verdict by the rules of its language and source."""
    judged = quality_rules.apply_quality_rules(read(spark, tables_dir, "documents"), ["doc_id"])
    return judged.select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


def fold(folds: int) -> Column:
    """The part of the documents that a document is in, by the checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality by the line model, fitted without the documents of part 1 of 3."""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    model = line_quality.fit_quality(docs, labels.where(fold(3) != 1))
    return line_quality.score_quality(docs, model).select(
        "doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity by its worst passage, fitted without the documents of part 2 of 4."""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(fold(4) != 2))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of at least 0.93."""
    return embedding_duplicates.embedding_duplicates(read(spark, tables_dir, "embeddings"), cosine=0.93)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's pseudo-likelihood by the words and pairs of all documents."""
    return language_model.score_documents(read(spark, tables_dir, "documents"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes that weighs the sources 3, 1 and 2 in turn."""
    mixed = mixing.mix_sources(read(spark, tables_dir, "documents"), weights=(3, 1, 2), share=1.5, most=2)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def middles_to_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document rearranged for filling in its middle, and restored, as digests."""
    cut = fill_in_middle.fill_in_middle(read(spark, tables_dir, "documents"), seed=7)
    restored = fill_in_middle.restore(F.col("output"), F.col("form"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restored, 256).alias("restored_sha256"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four strongest whitened components of every vector, fitted on the distinct ones."""
    return whitening.whiten(read(spark, tables_dir, "embeddings"), components=4, steps=256)
