"""Groups the spelling variants of words.

Two words are near if one letter inserted, deleted or replaced turns one into the other.
Letters are hashed to a few symbols, which makes the one-edit neighbourhood of a word small
enough to be written out in full. If two words are near, so are their reduced forms, or
these are equal; so every near word is found where a neighbourhood meets the reduced
vocabulary. The original spellings then decide.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewin.llm.texts import mixed, powers, slices
from quotewin.scratch import fresh_folder
from quotewin.sources.tables import read_table

SYMBOLS = 8
#: The symbol, from 1, of each letter of Latin-1.
SYMBOL = ((np.arange(256, dtype=np.uint64) * np.uint64(2654435761) >> np.uint64(7)) % np.uint64(SYMBOLS)) + np.uint64(1)
#: Reduced words are marked in this many bits, whatever their number.
FILTER_BITS = 27
#: Words a task counts before it hands them on.
HELD = 1 << 18

_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def count_words(docs: DataFrame, slip_every: int, shortest: int, least: int) -> DataFrame:
    """``word`` and its number ``n`` of occurrences, for words of at least ``shortest`` letters
    that occur at least ``least`` times.

    A word is a whole run of Latin letters; A-Z count as a-z. To model slips of the pen, a
    word loses one letter in every document where ``slip_every`` divides the checksum of
    ``<doc_id>:<word>``. Null texts hold no words; a null ``doc_id`` counts as empty text."""
    run_of_letters = re.compile(f"[A-Za-zÀ-ÿ]{{{shortest},}}")

    def as_written(doc_id: int | None, word: str) -> str:
        mark = crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
        if mark % slip_every:
            return word
        at = mark % len(word)
        return word[:at] + word[at + 1 :]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for part in slices(batches, "text"):
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                for word, n in Counter(run_of_letters.findall(text or "")).items():
                    counts[as_written(doc_id, word if word.islower() else word.translate(_LOWER))] += n
            if len(counts) > HELD:
                yield table(counts)
                counts.clear()
        yield table(counts)

    def table(counts: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})

    counted = docs.select("doc_id", "text").mapInArrow(run, "word string, n long").where(F.length("word") >= shortest)
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _by_length(words: list[str], most: int = 1 << 22) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of equally long words with their symbols, a row for each word. The words of a
    group have neighbourhoods of about ``most`` entries at the most, unless it is one word."""
    lengths = np.array([len(w) for w in words], np.int64)
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        step = max(1, int(most // (2 * SYMBOLS * length + 1)))
        for start in range(0, len(places), step):
            some = places[start : start + step]
            letters = np.frombuffer("".join(words[i] for i in some).encode("latin-1"), np.uint8)
            yield some, SYMBOL[letters].reshape(len(some), length)


def _keys(symbols: np.ndarray) -> np.ndarray:
    """The hash of each reduced word: a polynomial of its symbols."""
    return mixed((symbols * powers(symbols.shape[1])[0]).sum(1))


def _neighbourhood(symbols: np.ndarray) -> np.ndarray:
    """Hashes of each reduced word and of all strings that one edit makes of it."""
    count, length = symbols.shape
    up, down = powers(length + 2)
    terms = symbols * up[:length]
    upto = np.hstack([np.zeros((count, 1), np.uint64), np.cumsum(terms, axis=1)])
    whole, every = upto[:, -1:], np.arange(1, SYMBOLS + 1, dtype=np.uint64)
    deleted = upto[:, :-1] + (whole - upto[:, 1:]) * down[1]
    replaced = (whole - terms)[:, :, None] + up[:length, None] * every
    inserted = (upto + (whole - upto) * up[1])[:, :, None] + up[: length + 1, None] * every
    return mixed(np.hstack([deleted, replaced.reshape(count, -1), inserted.reshape(count, -1)]))


def _reduced(words: DataFrame) -> DataFrame:
    """Adds ``key``, the hash of the reduced word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.zeros(batch.num_rows, np.uint64)
            for places, symbols in _by_length(batch.column("word").to_pylist()):
                keys[places] = _keys(symbols)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys.view(np.int64))], ["word", "n", "key"])

    return words.mapInArrow(run, "word string, n long, key long")


def _marked(vocabulary: DataFrame) -> np.ndarray:
    """One bit for each reduced word's hash: 16 MB, however many words there are."""
    place = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    bits = vocabulary.groupBy(F.shiftright(place, 6).alias("at")).agg(F.expr(f"bit_or(shiftleft(1L, cast(shiftrightunsigned(key, {64 - FILTER_BITS}) & 63 as int)))").alias("bits"))
    rows = bits.toArrow()
    marked = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    marked[np.asarray(rows["at"])] = np.asarray(rows["bits"])
    return marked.view(np.uint64)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of near words, each in both directions: ``word, near, near_n``. The vocabulary
    has ``word``, ``n`` and ``key``. Neighbours that no word reduces to are dropped before the
    shuffle; the filter lets through some others, but holds back no match."""
    marked = vocabulary.sparkSession.sparkContext.broadcast(_marked(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            for places, symbols in _by_length(words):
                keys = _neighbourhood(symbols)
                at = keys >> np.uint64(64 - FILTER_BITS)
                held = marked.value[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)
                row, column = np.nonzero(held)
                # One string may come from several edits of a word.
                found = np.unique(np.stack([row.astype(np.uint64), keys[row, column]], 1), axis=0)
                yield pa.RecordBatch.from_pydict({
                    "word": batch.column("word").take(pa.array(places[found[:, 0].astype(np.int64)])),
                    "key": np.ascontiguousarray(found[:, 1]).view(np.int64),
                })

    neighbours = vocabulary.select("word").mapInArrow(run, "word string, key long")
    others = vocabulary.select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    return neighbours.join(others, "key").where(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n")


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """Follows ``word, form`` links to their ends: ``word, root``. Every round doubles the
    steps taken; forms are far more frequent from step to step, so a few rounds do."""
    spark = forms.sparkSession
    forms.select("word", F.col("form").alias("root")).write.parquet(f"{folder}/0")
    step = 0
    while True:
        links = spark.read.parquet(f"{folder}/{step}")
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if onward.join(links, "root", "left_semi").isEmpty():
            return links
        step += 1
        links.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")).write.parquet(f"{folder}/{step}")


def spelling_groups(docs: DataFrame, folder: str, slip_every: int = 31, shortest: int = 7, least: int = 2, times: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each word of ``count_words``.

    A word's form is its most frequent near word, the first in code-point order of equals, if
    it occurs at least ``times`` as often as the word; ``root`` is where the forms of forms
    end. Without a form both ``form`` and ``form_n`` are null and the word is its own root."""
    spark = docs.sparkSession
    _reduced(count_words(docs, slip_every, shortest, least)).write.parquet(f"{folder}/vocabulary")
    vocabulary = spark.read.parquet(f"{folder}/vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("rarity"), "near"))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    fits = -F.col("best.rarity") >= times * F.col("n")
    vocabulary.join(near, "word", "left").select(
        "word", F.when(fits, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(fits, -F.col("best.rarity")).alias("form_n"),
    ).write.parquet(f"{folder}/forms")
    words = spark.read.parquet(f"{folder}/forms")
    roots = _roots(words.where("form is not null"), f"{folder}/roots")
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spelling variants among the words of all documents."""
    return spelling_groups(read_table(spark, tables_dir, "documents"), fresh_folder(spark, "spelling"))
