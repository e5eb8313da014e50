"""From raw documents to packed training sequences.

Each stage takes the session, the documents its predecessor kept and the
tables folder, and returns the documents it keeps; the last one returns the
packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlab.llm import jobs, line_dedup, line_quality, near_duplicates, packing, quality_rules
from sensorlab.workspace import join_path, materialize, run_dir


def drop_bad_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the line model, fitted on the labelled ones, finds good."""
    return line_quality.keep_good(docs, line_quality.fit_quality(docs, jobs.read(spark, tables_dir, "labels")))


def drop_outliers(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that pass the rules of their language and source."""
    return quality_rules.apply_quality_rules(docs, docs.columns).where("kept").select("doc.*")


def drop_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the lines that ten or more documents share; every document stays."""
    cleaned = line_dedup.drop_common_lines(docs)
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cleaned.select(*[changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent of its five-word shingles.

    Rows that repeat a document's id and text are copies too; one of them stays.
    Rows without an id are all kept.
    """
    found = near_duplicates.near_duplicates(docs).groupBy("doc_id").agg(
        F.every("kept").alias("kept"), F.count("*").alias("rows")).where("rows > 1 or not kept")
    found = materialize(found.select("doc_id", "kept"))
    repeated = docs.join(found.where("kept"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(found, "doc_id", "left_anti").unionByName(repeated).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    return packing.pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json").decode(), jobs.END_ID,
                                  jobs.SEQUENCE_LENGTH)


STAGES = [
    ("quality classifier", drop_bad_documents),
    ("quality rules", drop_outliers),
    ("line dedup", drop_lines),
    ("near dedup", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again."""
    docs, folder = jobs.read(spark, tables_dir, "documents"), run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        path = join_path(folder, name.replace(" ", "_"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
