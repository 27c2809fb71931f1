"""Quality classifier by co-training two views of a document.

One view sees the text's words, word beginnings and word endings; the other sees the
page's metadata and layout: source, language, size, lines, and the shares of capitals,
signs and repeated words. Both learn from a bounded sample of labelled documents. In each
round a view labels the unlabelled documents it is sure of, for the other view to learn
from. A small model fitted on held-back labels then calibrates and combines the two.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewin.llm.texts import SPACE, mixed, slices, utf8, words
from quotewin.sources.tables import read_table

ROUNDS = 3
FEATURES = 1 << 18
#: A view passes on a label when it gives it at least this probability.
SURE = 0.98
#: Documents below this probability of being good are rejected; in doubt they stay.
REJECT_BELOW = 0.4


def text_view(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each text, as document * FEATURES + feature: every word, its
    first four and first five bytes, and its last two; and the number of distinct words."""
    at, hashes, before = words(data, bounds)
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(before))
    spaced = np.concatenate([data, np.full(8, 32, np.uint8)])
    lower = spaced | ((spaced >= 65) & (spaced <= 90)).astype(np.uint8) << 5
    ends = np.flatnonzero(~SPACE[data] & np.append(SPACE[data[1:]], True))
    ends = np.union1d(ends, bounds[1:][np.diff(bounds) > 0] - 1) if len(data) else ends
    last = ends[np.searchsorted(ends, at)] if len(at) else at
    head = sum(lower[at + i].astype(np.uint64) << np.uint64(8 * i) for i in range(4))
    longer = head | lower[at + 4].astype(np.uint64) << np.uint64(32)
    tail = lower[last].astype(np.uint64) | lower[np.maximum(last - 1, 0)].astype(np.uint64) << np.uint64(8) | np.uint64(1 << 60)
    own = np.unique(doc * FEATURES + (hashes % np.uint64(FEATURES)).astype(np.int64))
    kinds = [own] + [np.unique(doc * FEATURES + (mixed(k) % np.uint64(FEATURES)).astype(np.int64)) for k in (head, longer, tail)]
    return np.unique(np.concatenate(kinds)), np.bincount(own // FEATURES, minlength=len(bounds) - 1)


def page_view(part: pa.RecordBatch, data: np.ndarray, bounds: np.ndarray, distinct: np.ndarray) -> np.ndarray:
    """Metadata and layout features: one for each field's value or step."""
    rows = np.arange(len(bounds) - 1)

    def count(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(mask)])[bounds])

    size = np.maximum(np.diff(bounds), 1)
    n_words = np.diff(words(data, bounds)[2])
    signs = ((data > 32) & (data < 127)) & ~(((data | 32) >= 97) & ((data | 32) <= 122)) & ~((data >= 48) & (data <= 57))
    fields = [
        np.log2(size), np.log2(1 + count(data == 10)), 40 * count((data >= 65) & (data <= 90)) / size, 40 * count(signs) / size,
        20 * distinct / np.maximum(n_words, 1), np.minimum(size / np.maximum(n_words, 1), 40),
    ]
    names = [np.array([hash_text(f"{c}={v}") for v in part.column(c).to_pylist()], np.int64) for c in ("source", "lang")]
    steps = [i * 64 + np.asarray(f, np.int64).clip(0, 63) for i, f in enumerate(fields)]
    return np.sort(np.concatenate([rows * FEATURES + f for f in names + steps]))


@lru_cache(maxsize=100_000)
def hash_text(text: str) -> int:
    """A feature number for a metadata value, above those of the layout steps."""
    return 1024 + crc32(text.encode()) % (FEATURES - 1024)


@dataclass
class View:
    """Logistic regression over sets of features."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(FEATURES, np.float32))
    bias: float = 0.0

    def logits(self, row: np.ndarray, feature: np.ndarray, rows: int) -> np.ndarray:
        """The evidence for each of ``rows`` documents, which hold the features in pairs."""
        weighty = (self.weights != 0)[feature]
        return self.bias + np.bincount(row[weighty], self.weights[feature[weighty]], rows)

    def fit(self, row: np.ndarray, feature: np.ndarray, labels: np.ndarray, evidence: float = 4.0, steps: int = 150) -> View:
        """Learns from rows whose label is 0 or 1 and passes over those with -1. Features
        that tell the classes apart by less than ``evidence`` standard errors stay out, so
        that the many rare words of a long text do not drown a telling one."""
        used = labels >= 0
        good, bad = max(1, (labels == 1).sum()), max(1, (labels == 0).sum())
        n_good = np.bincount(feature[(labels == 1)[row]], minlength=FEATURES)
        n_bad = np.bincount(feature[(labels == 0)[row]], minlength=FEATURES)
        share = (n_good + n_bad + 1) / (good + bad + 2)
        z = np.abs(n_good / good - n_bad / bad) / np.sqrt(share * (1 - share) * (1 / good + 1 / bad))
        telling = (z >= evidence)[feature] & used[row]
        row, feature = row[telling].astype(np.int64), feature[telling].astype(np.int64)
        target, rate = labels.clip(0), np.zeros(FEATURES)
        weights, bias, bias_rate = np.zeros(FEATURES), 0.0, 0.0
        for _ in range(steps):
            error = (target - 1 / (1 + np.exp(-(bias + np.bincount(row, weights[feature], len(labels)))).clip(1e-9, 1e9))) * used
            slope = np.bincount(feature, error[row], FEATURES) - 0.5 * weights
            rate += slope**2
            weights += 0.3 * slope / np.sqrt(rate + 1e-9)
            bias_rate += error.sum() ** 2
            bias += 0.3 * error.sum() / np.sqrt(bias_rate + 1e-9)
        return View(weights.astype(np.float32), float(bias))


@dataclass
class QualityModel:
    text: View
    page: View
    mix: np.ndarray

    def score(self, text_logits: np.ndarray, page_logits: np.ndarray) -> np.ndarray:
        """Probability that a document is good, from both views."""
        z = self.mix[0] + self.mix[1] * text_logits + self.mix[2] * page_logits
        return 1 / (1 + np.exp(-z.clip(-30, 30)))


def calibrate(text: np.ndarray, page: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights that combine the two views' logits, by Newton's method with a mild pull
    towards their plain mean."""
    x = np.column_stack([np.ones(len(text)), text, page])
    start = mix = np.array([0.0, 0.5, 0.5])
    for _ in range(20 if len(labels) else 0):
        p = 1 / (1 + np.exp(-(x @ mix).clip(-30, 30)))
        slope = x.T @ (labels - p) - (mix - start)
        mix = mix + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(3), slope)
    return mix


def features(docs: DataFrame) -> DataFrame:
    """Both views' features of each document, with its label."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            data, bounds = utf8(part.column("text"))
            text, distinct = text_view(data, bounds)
            lists = []
            for keys in (text, page_view(part, data, bounds, distinct)):
                cuts = np.searchsorted(keys, np.arange(len(bounds)) * FEATURES).astype(np.int32)
                lists.append(pa.ListArray.from_arrays(cuts, (keys % FEATURES).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([part.column("label"), *lists], ["label", "text", "page"])

    return docs.select("text", "source", "lang", "label").mapInArrow(run, "label int, text array<int>, page array<int>")


def fit(docs: DataFrame, labels: DataFrame, labelled: int = 10_000, unlabelled: int = 4_000) -> QualityModel:
    """Co-trains on documents with a row in ``labels(doc_id, label)``, 1 for good and 0 for
    bad, and on others without. Null labels count as none.

    The model is fitted in the driver, to at most ``labelled`` and ``unlabelled`` documents of
    the two kinds, chosen by a hash of their ids. Scores then cover all documents."""
    by_hash = [F.xxhash64("doc_id"), "doc_id"]
    docs = docs.select("doc_id", "text", "source", "lang")
    labels = labels.where("label is not null").groupBy("doc_id").agg(F.min("label").cast("int").alias("label"))
    ids = docs.select("doc_id").distinct()
    known = ids.join(labels, "doc_id").orderBy(*by_hash).limit(labelled)
    others = ids.join(labels, "doc_id", "left_anti").orderBy(*by_hash).limit(unlabelled).withColumn("label", F.lit(-1))
    # The chosen ids are bounded in number, so they go to the texts and not the texts to them.
    rows = features(docs.join(F.broadcast(known.unionByName(others)), "doc_id")).toArrow()
    label = np.asarray(rows["label"], np.int64)
    views = []
    for name in ("text", "page"):
        lists = rows[name].combine_chunks()
        rows = rows.drop_columns(name)
        views.append((np.repeat(np.arange(len(label), dtype=np.int32), np.diff(np.asarray(lists.offsets))), np.asarray(lists.flatten())))
    held_back = (label >= 0) & (np.arange(len(label)) % 5 == 0)
    taught = [np.where(held_back, -1, label) for _ in views]
    pool = label < 0
    for turn in range(ROUNDS):
        models = [View().fit(*pairs, known_labels) for pairs, known_labels in zip(views, taught)]
        if turn < ROUNDS - 1:
            for own, other in ((0, 1), (1, 0)):
                p = 1 / (1 + np.exp(-models[own].logits(*views[own], len(label)).clip(-30, 30)))
                taught[other] = np.where(pool & (p >= SURE), 1, np.where(pool & (p <= 1 - SURE), 0, taught[other]))
    logits = [m.logits(*pairs, len(label))[held_back] for m, pairs in zip(models, views)]
    return QualityModel(*models, calibrate(*logits, label[held_back]))


def probabilities(part: pa.RecordBatch, model: QualityModel) -> np.ndarray:
    """How likely each document of a batch is good. Blank and null texts hold nothing to
    learn from and score 0."""
    data, bounds = utf8(part.column("text"))
    text, distinct = text_view(data, bounds)
    page = page_view(part, data, bounds, distinct)
    p = model.score(*(view.logits(*np.divmod(keys, FEATURES), part.num_rows) for view, keys in ((model.text, text), (model.page, page))))
    return np.where(distinct > 0, p, 0.0)


def good_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of good documents as they are, with all their columns, in one pass."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            yield part.filter(pa.array(probabilities(part, model) >= REJECT_BELOW))

    return docs.mapInArrow(run, docs.schema)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, the probability that it is good, and ``kept``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            p = probabilities(part, model)
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "score": p, "kept": p >= REJECT_BELOW})

    return docs.select(F.col("doc_id").cast("long"), "text", "source", "lang").mapInArrow(run, "doc_id long, score double, kept boolean")


def good_labels(labels: DataFrame) -> DataFrame:
    """One label from the reviewers' two: good means of quality and not toxic."""
    return labels.select("doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int").alias("label"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document and whether to keep it."""
    docs = read_table(spark, tables_dir, "documents")
    return score(docs, fit(docs, good_labels(read_table(spark, tables_dir, "labels"))))
