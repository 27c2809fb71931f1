"""Cleans a document table for language-model training, stage by stage.

Rejected, repeated and contaminated material goes; what is left is encoded as token ids.
Each stage takes (spark, docs, tables_dir) and returns the documents that the next one
reads. All stages but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewin.llm import byte_bpe, contamination, line_dedup, near_duplicates, quality
from quotewin.scratch import fresh_folder
from quotewin.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects. Whole texts travel between Spark
    and Python here and in later stages, so the session's batches are kept short."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    model = quality.fit(docs, quality.good_labels(read_table(spark, tables_dir, "labels")))
    return quality.good_documents(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes out lines that an earlier line repeats, and documents that had no other."""
    left = line_dedup.without_repeated_lines(docs).where("n_removed = 0 or trim(row.text) <> ''").select("row.*")
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else left


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return docs.join(near_duplicates.near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark passage."""
    found = contamination.contaminated(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.join(found.where("not contaminated").select("doc_id"), "doc_id", "left_semi")


def to_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, with the text decoded from them."""
    ranks = byte_bpe.read_ranks()
    return byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).select(
        "doc_id", F.expr("length(ids) div 4").alias("n_tokens"), "ids", F.decode("data", "UTF-8").alias("text")
    )


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", to_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents; each one's result is stored for the next."""
    docs, folder = read_table(spark, tables_dir, "documents"), fresh_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
