"""Token totals kept up to date by signed changes.

Totals by source, language and tokenizer version are sums of small delta rows. An insert
adds a document's count, a delete takes its last known count away, and a revision does
both. Each batch of changes is published once: committing the same batch again changes
nothing, whether the first attempt ended or not.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewin.llm.byte_bpe import codec, read_ranks
from quotewin.llm.texts import slices
from quotewin.scratch import fresh_folder
from quotewin.sources.tables import read_table

KEYS = ["source", "lang", "tokenizer_version"]
COUNTS = ["n_docs", "n_tokens", "n_bytes"]


def count_tokens(changes: DataFrame, ranks: bytes, version: str) -> DataFrame:
    """Token and byte counts of changed documents: ``doc_id, text, source, lang, live``,
    where ``live`` is false for a deleted document. Null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(ranks)
        for part in slices(batches, "text"):
            texts = [text or "" for text in part.column("text").to_pylist()]
            counted = {
                "n_tokens": pa.array([len(ids) // 4 for ids in own.encode(texts)], pa.int64()),
                "n_bytes": pa.array([len(text.encode()) for text in texts], pa.int64()),
            }
            kept = {c: part.column(c) for c in ("doc_id", "source", "lang", "live")}
            yield pa.RecordBatch.from_pydict(kept | counted)

    columns = [F.col("doc_id").cast("long"), F.when(F.col("live"), F.col("text")).alias("text"), "source", "lang", "live"]
    counted = changes.select(*columns).mapInArrow(
        run, "doc_id long, source string, lang string, live boolean, n_tokens long, n_bytes long"
    )
    return counted.select(
        "doc_id", "source", "lang", F.lit(version).alias("tokenizer_version"),
        F.col("live").cast("long").alias("n_docs"), "n_tokens", "n_bytes", "live",
    )


class TokenRollup:
    """Totals stored under one folder that all executors share.

    ``published`` names the attempt that counts for each batch. ``entries`` of an attempt
    hold the new state of its documents, ``deltas`` the signed sums by key."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")

    def attempts(self) -> dict[int, str]:
        """The folder that counts for each committed batch: one short row a batch."""
        try:
            rows = self.spark.read.parquet(f"{self.folder}/published").groupBy("batch").agg(F.min("attempt")).collect()
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        return {r[0]: r[1] for r in rows}

    def commit(self, batch: int, counted: DataFrame) -> bool:
        """Adds a batch of counted changes, the output of ``count_tokens``. Batches come in
        rising order; one that is already published is left alone and gives False. A
        document that occurs more than once in a batch counts once, live if any row is."""
        done = self.attempts()
        if batch in done:
            return False
        if done and batch < max(done):
            raise ValueError(f"batch {batch} comes after batch {max(done)}")
        attempt = f"{self.folder}/{batch}-{uuid.uuid4().hex[:12]}"
        states = ["live", *COUNTS, "source", "lang"]
        now = counted.groupBy("doc_id", "tokenizer_version").agg(F.max(F.struct(*states)).alias("s"))
        now.select("doc_id", "tokenizer_version", "s.*").write.parquet(f"{attempt}/entries")
        now = self.spark.read.parquet(f"{attempt}/entries")
        signed = now.select(*KEYS, *COUNTS)
        if done:
            old = [self.spark.read.parquet(f"{a}/entries").withColumn("batch", F.lit(b)) for b, a in sorted(done.items())]
            earlier = old[0]
            for more in old[1:]:
                earlier = earlier.unionByName(more)
            keys = ["doc_id", "tokenizer_version"]
            same = F.col("a.doc_id").eqNullSafe(F.col("b.doc_id")) & F.col("a.tokenizer_version").eqNullSafe(F.col("b.tokenizer_version"))
            touched = earlier.alias("a").join(now.select(*keys).alias("b"), same, "left_semi")
            last = touched.groupBy(*keys).agg(F.max_by(F.struct(*states), "batch").alias("s")).select("tokenizer_version", "s.*")
            signed = signed.unionByName(last.select(*KEYS, *[(-F.col(c)).alias(c) for c in COUNTS]))
        signed.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in COUNTS]).write.parquet(f"{attempt}/deltas")
        row = self.spark.createDataFrame([(batch, attempt)], "batch long, attempt string")
        row.coalesce(1).write.mode("append").parquet(f"{self.folder}/published")
        return True

    def totals(self) -> DataFrame:
        """Current totals; keys without documents are left out."""
        folders = [f"{a}/deltas" for a in self.attempts().values()]
        schema = "source string, lang string, tokenizer_version string, n_docs long, n_tokens long, n_bytes long"
        deltas = self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)
        return deltas.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in COUNTS]).where("n_docs > 0")


def document_token_totals(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token totals of all documents by source, language and tokenizer version, as the
    first batch of a new rollup."""
    ranks = read_ranks(tokenizer_dir)
    rollup = TokenRollup(spark, fresh_folder(spark, "token-rollup"))
    docs = read_table(spark, tables_dir, "documents").withColumn("live", F.lit(True))
    rollup.commit(1, count_tokens(docs, ranks, sha256(ranks).hexdigest()[:12]))
    return rollup.totals()
