"""Language identification by prediction by partial matching.

For each language a tree of byte contexts, up to three bytes long, holds how often each
next byte followed. A text costs as many bits as the language's tree needs to code it:
the longest context that has seen the byte gives its probability, and each longer known
context that has not adds its escape. The language with the shortest code wins. Counts
are frozen after learning, so every position is scored on its own, in array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotewin.llm.texts import slices, utf8
from quotewin.scratch import fresh_folder
from quotewin.sources.tables import read_table

ORDER = 3
#: Texts learned per language: the classifier is fitted on this bounded sample.
SAMPLE = 1000
#: The most nodes a model may have; rarer strings are left out.
MOST_NODES = 60_000
UNKNOWN = "und"


def count_strings(docs: DataFrame) -> DataFrame:
    """How often each string of one to four bytes occurs in each language's texts; a
    string is packed with its length above its bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            for lang in part.column("lang").unique():
                data, bounds = utf8(part.filter(pc.equal(part.column("lang"), lang)).column("text"))
                packed, left = np.zeros(len(data), np.int64), np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))
                for order in range(ORDER + 1):
                    packed[order:] |= data[: len(data) - order].astype(np.int64) << (8 * order)
                    strings, n = np.unique(packed[left >= order] | (order + 1) << 40, return_counts=True)
                    yield pa.RecordBatch.from_pydict({"lang": pa.array([lang.as_py()] * len(n), pa.string()), "string": strings, "n": n})

    return docs.select("text", "lang").mapInArrow(run, "lang string, string long, n long").groupBy("lang", "string").agg(F.sum("n").alias("n"))


@dataclass
class ContextTrees:
    """The languages' trees over one set of nodes. Node 0 stands for strings not kept."""

    languages: list[str]
    symbol: np.ndarray
    child: np.ndarray
    code: np.ndarray
    escape: np.ndarray

    @classmethod
    def build(cls, counts: list[tuple[str, int, int]]) -> ContextTrees:
        """From (language, packed string, count) rows that hold all parts of each string."""
        languages = sorted({c[0] for c in counts})
        strings = sorted({c[1] for c in counts})
        node = {s: i + 1 for i, s in enumerate(strings)}
        n = np.zeros((len(strings) + 1, len(languages)))
        for lang, string, count in counts:
            n[node[string], languages.index(lang)] = count
        length = np.array([0] + [s >> 40 for s in strings])
        raw = np.array([0] + strings) & (1 << 40) - 1
        parent = np.array([0] + [node.get((s >> 8) & 0xFFFFFFFF | (s >> 40) - 1 << 40, 0) for s in strings])
        shorter = np.array([0] + [node.get(s & (1 << 8 * ((s >> 40) - 1)) - 1 | (s >> 40) - 1 << 40, 0) for s in strings])
        seen, kinds = np.zeros_like(n), np.zeros_like(n)
        np.add.at(seen, parent[1:], n[1:])
        np.add.at(kinds, parent[1:], n[1:] > 0)
        # Row 0 gathered the strings of one byte: it is the empty context until here.
        escape = np.log2(np.maximum(seen + kinds, 1) / np.maximum(kinds, 1))
        code = np.tile(escape[0] + 8, (len(strings) + 1, 1))
        for size in range(1, ORDER + 2):
            at = np.flatnonzero(length == size)
            found = np.log2(np.maximum(seen + kinds, 1)[parent[at]] / np.maximum(n[at], 0.5))
            code[at] = np.where(n[at] > 0, found, escape[parent[at]] * (size > 1) + code[shorter[at]])
        escape[0] = 0
        symbol = np.zeros(256, np.int64)
        used = np.unique(raw[length == 1])
        symbol[used] = np.arange(1, len(used) + 1)
        child = np.zeros((len(strings) + 1, len(used) + 1), np.int32)
        child[parent[1:], symbol[raw[1:] & 255]] = np.arange(1, len(strings) + 1)
        return cls(languages, symbol, child, code.astype(np.float32), escape.astype(np.float32))

    def bits(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Code length of each text in each language."""
        total = np.zeros((len(bounds) - 1, len(self.languages)))
        if not len(data):
            return total
        symbols = self.symbol[data]
        first = bounds[:-1][np.diff(bounds) > 0]
        nodes = self.child[0][symbols]
        cost = self.code[nodes]
        for _ in range(ORDER):
            context = np.roll(nodes, 1)
            context[first] = 0
            nodes = np.where(context > 0, self.child[context, symbols], 0)
            cost = np.where((nodes > 0)[:, None], self.code[nodes], cost + self.escape[context])
        total[np.diff(bounds) > 0] = np.add.reduceat(cost, first, axis=0, dtype=np.float64)
        return total


def learn(docs: DataFrame, sample: int = SAMPLE, most_nodes: int = MOST_NODES) -> ContextTrees:
    """Fits the trees to about ``sample`` texts of each non-null language, and no more, chosen
    by a hash of the document's id. ``most_nodes`` bounds the model: of the sample's strings,
    it holds the most frequent ones."""
    spark, folder = docs.sparkSession, fresh_folder(docs.sparkSession, "languages")
    usable = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    sizes = usable.groupBy("lang").agg(F.count("*").alias("size"))
    # The hash leaves few more than the sample of each language, so no task orders all its ids.
    mark = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    few = usable.select("doc_id", "lang").join(sizes, "lang").where(mark * F.col("size") < 1.2 * sample)
    nth = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    few.withColumn("nth", nth).where(F.col("nth") <= sample).select("doc_id").write.parquet(f"{folder}/chosen")
    # Stored tables have known sizes: the few ids can go to the texts.
    count_strings(usable.join(spark.read.parquet(f"{folder}/chosen"), "doc_id", "left_semi")).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    sums = counts.groupBy("string").agg(F.sum("n").alias("total"))
    top = sums.orderBy(F.desc("total"), "string").limit(most_nodes + 1).collect()
    # A string's parts are at least as frequent, so a threshold keeps them.
    least = top[-1].total + 1 if len(top) > most_nodes else 1
    kept = sums.where(F.col("total") >= least)
    return ContextTrees.build([tuple(r) for r in counts.join(kept, "string", "left_semi").select("lang", "string", "n").collect()])


def identify(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the winner's share of the probability. Texts
    that are null or hold no letter are ``und`` with score 0."""
    letters = np.zeros(256, bool)
    letters[[*range(65, 91), *range(97, 123)]] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", 1 << 18):
            data, bounds = utf8(part.column("text"))
            plain = np.concatenate([[0], np.cumsum(letters[data])])[bounds]
            lettered = np.diff(plain) > 0
            for i in np.flatnonzero(~lettered):
                lettered[i] = any(map(str.isalpha, part.column("text")[i].as_py() or ""))
            bits = trees.bits(data, bounds)
            best = bits.argmin(axis=1) if trees.languages else np.zeros(len(bits), int)
            share = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True, initial=np.inf) - bits, -1000)).sum(axis=1).clip(1)
            known = lettered & bool(trees.languages)
            names = [trees.languages[b] if ok else UNKNOWN for b, ok in zip(best, known)]
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "lang_pred": pa.array(names, pa.string()), "score": np.where(known, share, 0.0)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document. A fifth of the documents, by checksum of the
    id, is held out from learning to measure accuracy on."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return identify(docs, learn(docs.where(~held_out))).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
