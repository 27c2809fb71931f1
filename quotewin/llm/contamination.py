"""Documents that hold benchmark passages, found by latent semantic retrieval.

Passages are TF-IDF vectors over hashed terms, weighted by the frequencies of the whole
corpus. A randomised singular value decomposition of the benchmark's passages, summed over
tasks, gives small spaces that keep what tells the items apart; each holds no more passages
than it has room for. Every passage of every document is compared with every item there, by
cosine. For the close ones the longest common
subsequence of words decides, and for a looser match, as in a paraphrase, the item's
closing words, which hold its answer, must be there as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewin.llm.texts import slices, utf8, words
from quotewin.sources.tables import read_table

TERMS = 1 << 15
#: A passage is two neighbouring blocks of words, so passages overlap by half.
BLOCK = 16
#: Size of the space, and the further directions that make the random projection exact.
DIMENSIONS, SPARE = 320, 16
PARTS = 2
#: Passages of items that share one space: fewer than its dimensions, so that none shrinks
#: in the projection.
PASSAGES = 256
#: Spaces searched while the documents are read once; more of them take further passes.
SPACES = 8
CLOSE = 0.25
#: Passages of the items whose likeness is bounded together before each is worked out.
NEIGHBOURS = 16
SAME, SIMILAR = 0.8, 0.5


def _terms(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(TERMS)).astype(np.int64)


def _blocks(before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of every block of up to 16 words, and each text's first block."""
    counts = -(-np.diff(before) // BLOCK)
    first = np.concatenate([[0], np.cumsum(counts)])
    nth = np.arange(first[-1]) - np.repeat(first[:-1], counts)
    return np.repeat(before[:-1], counts) + nth * BLOCK, first


def _passages(blocks: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Adds to each block the next one of the same text."""
    joined = blocks.copy()
    joined[:-1] += blocks[1:]
    ends = first[1:][np.diff(first) > 0] - 1
    joined[ends] = blocks[ends]
    return joined


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many documents each term occurs, over all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(TERMS, np.int64)
        for part in slices(batches, "text", 1 << 19):
            _, hashes, before = words(*utf8(part.column("text")))
            for start in range(0, part.num_rows, 256):
                own = before[start : start + 257]
                seen = np.zeros((len(own) - 1, TERMS), bool)
                seen[np.repeat(np.arange(len(own) - 1), np.diff(own)), _terms(hashes[own[0] : own[-1]])] = True
                found += np.count_nonzero(seen, axis=0)
        terms = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"term": terms, "n": found[terms]})

    sums = docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(TERMS)
    out[np.asarray(sums["term"])] = np.asarray(sums["n"])
    return out


@dataclass
class LatentSpace:
    """Each term's direction scaled by its weight, and in the last column the square of the
    weight. ``length2`` keeps the squares of all terms, which add up to a passage's squared
    length outside the space as well."""

    terms: np.ndarray
    #: The row of ``terms`` that holds each term's direction, or -1 where it does not count.
    row_of: np.ndarray = field(default_factory=lambda: np.arange(TERMS))
    length2: np.ndarray | None = None

    def __post_init__(self) -> None:
        if self.length2 is None:
            self.length2 = self.terms[:, -1].copy()

    def place(self, hashes: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Vectors of all passages, scaled to unit length before their projection, the
        blocks' first words and the texts' first blocks."""
        starts, first = _blocks(before)
        if not len(starts):
            return np.zeros((0, self.terms.shape[1] - 1), np.float32), starts, first
        term = _terms(hashes)
        length2 = _passages(np.add.reduceat(self.length2[term], starts), first)
        at = np.flatnonzero(self.row_of[term] >= 0)
        block = np.searchsorted(starts, at, "right") - 1
        new = np.flatnonzero(np.diff(block, prepend=-1))
        vectors = np.zeros((len(starts), self.terms.shape[1] - 1), np.float32)
        if len(at):
            vectors[block[new]] = np.add.reduceat(self.terms[self.row_of[term[at]], :-1], new, axis=0)
        return _passages(vectors, first) / np.sqrt(length2)[:, None], starts, first

    def lightened(self, hashes: np.ndarray, before: np.ndarray) -> LatentSpace:
        """The space without the directions of terms that the items lack and of common
        ones, as far as every item keeps nine tenths of its likeness to itself. Most words
        of a corpus then cost a look-up only."""
        whole = self.place(hashes, before)[0]
        theirs = (self.terms[:, :-1] != 0).any(axis=1) & np.isin(np.arange(TERMS), _terms(hashes))
        for least in (1.5, 1.0, 0.5, 0.0):
            used = theirs & (self.length2 >= least**2)
            light = LatentSpace(self.terms[used], np.where(used, np.cumsum(used) - 1, -1), self.length2)
            if ((light.place(hashes, before)[0] * whole).sum(1) >= 0.9 * (whole**2).sum(1)).all():
                break
        return light


def fit_space(items: DataFrame, frequencies: np.ndarray, n_docs: int) -> LatentSpace:
    """Randomised SVD of the items' TF-IDF passages A. Tasks project their passages on
    random directions, Y = A R, and sum Y'Y and Y'A; the small factors are solved here."""
    weight = np.log((n_docs + 1) / (frequencies + 1)).clip(0).astype(np.float32)[:, None] + 0.1
    wide = DIMENSIONS + SPARE

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions = np.random.default_rng(3).standard_normal((TERMS, wide), np.float32)
        random = LatentSpace(np.hstack([directions * weight, weight**2]))
        inner, outer = np.zeros((wide, wide)), np.zeros((TERMS, wide), np.float32)
        for part in slices(batches, "text", 1 << 17):
            _, hashes, before = words(*utf8(part.column("text")))
            y, starts, first = random.place(hashes, before)
            if not len(y):
                continue
            lengths = np.sqrt(_passages(np.add.reduceat(weight[_terms(hashes)] ** 2, starts, axis=0), first))
            inner += y.T @ y
            # A word counts in its own block's passage and in the one before it.
            both = y / lengths
            heads = first[:-1][np.diff(first) > 0]
            own = both[heads]
            both[1:] += both[:-1].copy()
            both[heads] = own
            block = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(hashes))))
            np.add.at(outer, _terms(hashes), both[block])
        terms = np.flatnonzero(outer.any(axis=1))
        yield pa.RecordBatch.from_pydict({"inner": [inner.tobytes()], "terms": [terms.tobytes()], "outer": [outer[terms].tobytes()]})

    inner, outer = np.zeros((wide, wide)), np.zeros((TERMS, wide), np.float32)
    for row in items.select("text").repartition(PARTS).mapInArrow(run, "inner binary, terms binary, outer binary").toLocalIterator():
        inner += np.frombuffer(row.inner).reshape(wide, wide)
        outer[np.frombuffer(row.terms, np.int64)] += np.frombuffer(row.outer, np.float32).reshape(-1, wide)
    values, vectors = np.linalg.eigh(inner)
    sound = values > 1e-5 * max(values.max(), 1e-9)
    small = (outer * weight) @ (vectors[:, sound] / np.sqrt(values[sound])).astype(np.float32)
    squares, turn = np.linalg.eigh((small.T @ small).astype(float))
    kept = np.argsort(-squares)[:DIMENSIONS]
    kept = kept[squares[kept] > 1e-6 * max(squares.max(initial=0), 1e-9)]
    directions = small @ (turn[:, kept] / np.sqrt(squares[kept])).astype(np.float32)
    return LatentSpace(np.hstack([directions * weight, weight**2]).astype(np.float32))


def common_subsequence(x: np.ndarray, y: np.ndarray) -> int:
    """Length of the longest common subsequence of words."""
    row = np.zeros(len(y) + 1, np.int64)
    for word in x:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (y == word)))
    return int(row[-1])


def repeated_share(item: np.ndarray, region: np.ndarray) -> float:
    """The share of an item's words that occur in a region. Short ones, as nearly all are,
    are compared word by word, which takes less time than sorting them."""
    small = len(item) * len(region) < 1 << 16
    return float(((item[:, None] == region).any(1) if small else np.isin(item, region)).mean())


def holds(region: np.ndarray, item: np.ndarray) -> float:
    """The share of an item's words that a region repeats in order, or 0 when it is too
    small: under one half, or under 0.8 without the item's closing words in a row."""
    if repeated_share(item, region) < SIMILAR:
        return 0.0
    share = common_subsequence(item, region) / len(item)
    answer = item[-max(2, len(item) // 5) :]
    if share >= SAME:
        return share
    rows = np.lib.stride_tricks.sliding_window_view(region, len(answer)) if len(region) >= len(answer) else region[:0, None]
    return share if share >= SIMILAR and len(item) > len(answer) and (rows == answer).all(1).any() else 0.0


def _groups(items: DataFrame) -> Iterator[pa.Table]:
    """Items that share a space, as ``item_id, text, whole``. An item with more passages than
    a space takes is cut into several texts, and ``whole`` is all of it. Neighbouring texts
    share a block, so no passage is lost."""
    rows, size = [], 0
    for item_id, whole in items.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        found = re.findall(r"[^ \t-\r]+", whole or "")
        for start in range(0, max(len(found) - BLOCK, min(len(found), 1)), (PASSAGES - 1) * BLOCK):
            text = found[start : start + PASSAGES * BLOCK]
            passages = -(-len(text) // BLOCK)
            if size + passages > PASSAGES:
                yield _table(rows)
                rows, size = [], 0
            rows.append((item_id, " ".join(text), whole))
            size += passages
    if rows:
        yield _table(rows)


def _table(rows: list[tuple[int, str, str]]) -> pa.Table:
    ids, texts, wholes = zip(*rows)
    return pa.table({"item_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string()), "whole": pa.array(wholes, pa.string())})


def contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, contaminated, item_id, share`` for every document: the benchmark item that
    it repeats most fully, if any. ``items`` has ``item_id`` and ``text``; items and
    documents without words match nothing."""
    spark = docs.sparkSession
    frequencies, n_docs = document_frequencies(docs), docs.count()
    schema = "doc_id long, item_id long, share double"
    found = spark.createDataFrame([], schema)
    groups = _groups(items)
    while some := list(islice(groups, SPACES)):
        search = _search([_placed(fit_space(spark.createDataFrame(g.select(["text"])), frequencies, n_docs), g) for g in some])
        found = found.unionByName(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, schema))
    best = found.groupBy("doc_id").agg(F.max(F.struct("share", (-F.col("item_id")).alias("item"))).alias("m"))
    return docs.select(F.col("doc_id").cast("long")).join(best, "doc_id", "left").select(
        "doc_id", F.col("m").isNotNull().alias("contaminated"), (-F.col("m.item")).alias("item_id"), F.col("m.share").alias("share")
    )


@dataclass
class Likeness:
    """What each word of a passage adds to its likeness with every passage of the items. By
    linearity, the sum over its words is the dot product of the two projections."""

    space: LatentSpace
    #: One row for each term with a direction, one column for each passage of the items.
    shares: np.ndarray
    #: The largest share among neighbouring passages. Their sums bound the likeness from above.
    bounds: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.bounds = np.maximum.reduceat(self.shares, np.arange(0, self.shares.shape[1], NEIGHBOURS), axis=1)

    def close(self, hashes: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of a text's passage and an item's with a cosine of at least ``CLOSE``, the
        blocks' first words and the texts' first blocks."""
        none = np.zeros(0, np.int64)
        starts, first = _blocks(before)
        term = _terms(hashes)
        rows = self.space.row_of[term]
        at = np.flatnonzero(rows >= 0)
        if not len(at):
            return none, none, starts, first
        rows = rows[at]
        least = CLOSE * np.sqrt(_passages(np.add.reduceat(self.space.length2[term], starts), first))
        block = np.searchsorted(starts, at, "right") - 1
        new = np.flatnonzero(np.diff(block, prepend=-1))
        most = np.zeros((len(starts), self.bounds.shape[1]), np.float32)
        most[block[new]] = np.add.reduceat(self.bounds[rows], new, axis=0)
        # A little slack, as rounding must not rule out a passage.
        hopeful = np.flatnonzero(_passages(most, first).max(axis=1) >= 0.999 * least)
        ends = np.minimum(hopeful + 2, first[np.searchsorted(first, hopeful, "right")])
        low = np.searchsorted(at, starts[hopeful])
        sizes = np.searchsorted(at, np.append(starts, len(hashes))[ends]) - low
        if not len(hopeful):
            return none, none, starts, first
        cuts = np.cumsum(sizes) - sizes
        word = np.arange(sizes.sum()) + np.repeat(low - cuts, sizes)
        passage, item = np.nonzero(np.add.reduceat(self.shares[rows[word]], cuts, axis=0) >= least[hopeful, None])
        return hopeful[passage], item, starts, first


def _placed(space: LatentSpace, items: pa.Table) -> tuple[Likeness, np.ndarray, list[int], list[np.ndarray]]:
    """The likeness to the items' passages, the row of ``items`` that owns each passage, and
    each row's id and words."""
    _, hashes, before = words(*utf8(items["text"].combine_chunks()))
    placed, _, first = space.place(hashes, before)
    _, all_words, bounds = words(*utf8(items["whole"].combine_chunks()))
    known = [all_words[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
    light = space.lightened(hashes, before)
    return Likeness(light, light.terms[:, :-1] @ placed.T), np.repeat(np.arange(len(known)), np.diff(first)), items["item_id"].to_pylist(), known


def _search(spaces: list[tuple[Likeness, np.ndarray, list[int], list[np.ndarray]]]):
    """Compares all passages of a task's documents with the items of some spaces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", 1 << 18):
            _, own, counts = words(*utf8(part.column("text")))
            hits = []
            for likeness, owner, ids, known in spaces:
                passage, item, starts, heads = likeness.close(own, counts)
                doc = np.searchsorted(heads, passage, "right") - 1
                rows: dict[tuple[int, int], float] = {}
                for p, i, d in zip(passage.tolist(), owner[item].tolist(), doc.tolist()):
                    if rows.get((d, i), 0) < SAME:
                        reach = len(known[i])
                        region = own[max(counts[d], starts[p] - reach) : min(counts[d + 1], starts[p] + 2 * BLOCK + reach)]
                        rows[d, i] = max(rows.get((d, i), 0), holds(region, known[i]))
                hits += [(d, ids[i], share) for (d, i), share in rows.items() if share > 0]
            ids_of = part.column("doc_id").take(pa.array([h[0] for h in hits], pa.int64()))
            yield pa.RecordBatch.from_pydict({"doc_id": ids_of, "item_id": pa.array([h[1] for h in hits], pa.int64()), "share": pa.array([h[2] for h in hits], pa.float64())})

    return run


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document, with the benchmark item that it holds, if any."""
    return contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
