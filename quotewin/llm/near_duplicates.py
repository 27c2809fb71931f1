"""Near-duplicate documents by MinHash, banding and connected components.

A document is the set of its word shingles. Each band of minima puts it in one bucket;
documents that share a bucket are candidates, and a link counts only once the two full
sets confirm it. Equal sets are one class from the start. In a bucket everyone is first
compared with a few pivots, so a group of thousands of copies costs thousands of
comparisons and not their square. Only members that stay apart are held against everyone
else in their buckets, by a few bits of their minima and of their rarest shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewin.llm.components import components
from quotewin.llm.texts import mixed, slices, utf8, words
from quotewin.scratch import fresh_folder
from quotewin.sources.tables import read_table

#: 25 bands of 5 minima miss a pair at similarity 0.85 once in two million times, and one
#: at 0.8 once in twenty thousand.
BANDS, ROWS = 25, 5
PIVOTS = 4
#: Bits kept of each minimum, and the 64-bit values that hold them.
BITS = 4
PACKED = -(-BANDS * ROWS * BITS // 64)
_RNG = np.random.default_rng(7)
_FACTORS = _RNG.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RNG.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64)


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, back to back, and the offsets between
    them. A text of fewer words than ``width`` is one shingle; one without words has none."""
    _, hashes, bounds = words(*utf8(column))
    rolled = np.zeros(len(hashes), np.uint64)
    for i in range(width):
        rolled[: len(hashes) - i] = rolled[: len(hashes) - i] * np.uint64(0x5851F42D4C957F2D) + hashes[i:]
    rolled = mixed(rolled)
    sets = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= width:
            sets.append(np.unique(rolled[start : end - width + 1]))
        elif end > start:
            whole = np.uint64(end - start)
            for h in hashes[start:end]:
                whole = mixed(np.array([whole ^ h]))[0]
            sets.append(np.array([whole]))
        else:
            sets.append(np.zeros(0, np.uint64))
    return np.concatenate(sets) if sets else rolled[:0], np.cumsum([0] + [len(s) for s in sets])


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, n_shingles``, two sums that tell sets apart, the hash of each band, and
    a few bits of each minimum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", 1 << 19):
            values, bounds = shingle_sets(part.column("text"), width)
            sizes = np.diff(bounds)
            full, first = sizes > 0, bounds[:-1][sizes > 0]
            keys = np.zeros((len(sizes), 2), np.uint64)
            bands = np.zeros((len(sizes), BANDS), np.uint64)
            minima = np.zeros((len(sizes), PACKED), np.uint64)
            if len(first):
                keys[full, 0] = np.add.reduceat(values, first)
                keys[full, 1] = np.add.reduceat(mixed(values ^ _SHIFTS[0]), first)
                for i, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS)):
                    low = np.minimum.reduceat(values * factor + shift, first)
                    bands[full, i // ROWS] = mixed(bands[full, i // ROWS] + low + np.uint64(i))
                    word, bit = divmod(i * BITS, 64)
                    minima[full, word] |= (low >> np.uint64(8) & np.uint64((1 << BITS) - 1)) << np.uint64(bit)
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "n_shingles": sizes.astype(np.int64),
                "key_1": keys[:, 0].copy().view(np.int64),
                "key_2": keys[:, 1].copy().view(np.int64), "bands": _lists(bands), "minima": _lists(minima),
            })

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, key_1 long, key_2 long, bands array<long>, minima array<long>"
    )


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32), rows.view(np.int64).ravel())


def full_sets(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id`` and ``shingles``, the whole set, to confirm links on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            values, bounds = shingle_sets(part.column("text"), width)
            sets = pa.ListArray.from_arrays(bounds.astype(np.int32), values.view(np.int64))
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "shingles": sets})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, shingles array<long>")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets share at least ``percent`` of their union."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    small, large = F.least(F.size("set_a"), F.size("set_b")), F.greatest(F.size("set_a"), F.size("set_b"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    joined = pairs.join(left, "a").join(right, "b").where(100 * small >= percent * large)
    return joined.where(100 * shared >= percent * (small + large - shared)).select("a", "b")


def _ordered(x: Column, y: Column) -> list[Column]:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def rare_sketches(sets: DataFrame, percent: int) -> DataFrame:
    """``doc_id, few`` and four words of bits for each document's ``few`` rarest shingles.
    Sets that are ``percent`` alike share so many of these that few bits differ."""
    each = sets.select("doc_id", F.explode("shingles").alias("shingle"))
    common = each.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    ranked = each.join(common, "shingle", "left").groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(1)).alias("n"), "shingle"))).alias("ranked")
    )
    size = F.size("ranked")
    first = F.slice("ranked", F.lit(1), (size - F.ceil(size * percent / 100) + 1).cast("int"))
    bits = [F.expr(f"aggregate(first, 0L, (a, r) -> if((r.shingle >> 6 & 3) = {i}, a | shiftleft(1L, cast(r.shingle & 63 as int)), a)) as bits_{i}") for i in range(4)]
    return ranked.select("doc_id", first.alias("first")).select("doc_id", F.size("first").alias("few"), *bits)


def still_apart(members: DataFrame, signed: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs of one bucket that lie in different components and whose minima and rare
    shingles leave room for a link. A pair of several buckets comes out once, in the smallest. Two documents that are
    ``percent`` alike differ in more bits than allowed about once in ten million times."""
    apart = 1 - percent / 100
    most = BITS / 2 * apart * BANDS * ROWS
    most += 6 * math.sqrt(BANDS * ROWS * (apart * BITS * (BITS + 1) / 4 - (apart * BITS / 2) ** 2))
    buckets = members.groupBy("doc_id").agg(F.collect_list("bucket").alias("buckets"))
    rows = members.join(buckets, "doc_id").join(signed.select("doc_id", "n_shingles", "minima"), "doc_id").join(sketches, "doc_id")
    need = f"ceil({percent} * (x.n_shingles + y.n_shingles) / {100 + percent})"
    shared = f"greatest(0, least(x.few - x.n_shingles, y.few - y.n_shingles) + {need})"
    rare = " + ".join(f"bit_count(x.bits_{i} ^ y.bits_{i})" for i in range(4))
    differ = " + ".join(f"bit_count(x.minima[{i}] ^ y.minima[{i}])" for i in range(PACKED))
    return rows.where("component <> main").alias("x").join(rows.alias("y"), F.expr(
        "x.bucket = y.bucket and x.component <> y.component and (y.component = y.main or x.doc_id < y.doc_id)"
        f" and 100 * least(x.n_shingles, y.n_shingles) >= {percent} * greatest(x.n_shingles, y.n_shingles)"
        f" and {rare} <= x.few + y.few - 2 * {shared} and {differ} <= {math.ceil(most)}"
        " and array_min(array_intersect(x.buckets, y.buckets)) = x.bucket"
    )).select(*_ordered(F.col("x.doc_id"), F.col("y.doc_id")))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document: components of the
    links between documents at least ``percent`` alike, named by their smallest id, which
    is the one kept. Null and blank texts have no shingles and no links."""
    spark = docs.sparkSession
    folder = fresh_folder(spark, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    signed = stored(signatures(docs, width), "signatures")
    key = ["key_1", "key_2", "n_shingles"]
    classes = signed.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("first_id"))
    firsts = signed.where("n_shingles > 0").join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    members = firsts.select("doc_id", F.posexplode("bands").alias("band", "value")).select(
        "doc_id", "band", F.xxhash64("band", "value").alias("bucket")
    )
    turn = F.struct(F.xxhash64("doc_id", F.col("band") % PIVOTS), F.col("doc_id").alias("id"))
    pivots = members.groupBy("bucket").agg(F.count("*").alias("n"), F.min(turn).alias("p")).where("n > 1")
    shared = stored(members.join(pivots.select("bucket", "n", F.col("p.id").alias("pivot")), "bucket"), "buckets")
    pairs = stored(shared.where("doc_id <> pivot").select(*_ordered(F.col("doc_id"), F.col("pivot"))).distinct(), "pairs")
    crowd = shared.select("doc_id").distinct()
    sets = stored(full_sets(docs.join(crowd, "doc_id", "left_semi"), width), "sets")
    links = stored(confirmed(pairs, sets, percent), "links")

    # Buckets whose members are still apart: those outside the bucket's main component
    # meet one other member drawn from it, and then everyone there who can be alike.
    for turn in ("drawn", "rest"):
        found = components(links).withColumnRenamed("node", "doc_id")
        placed = shared.where("n > 2").join(found, "doc_id", "left").select(
            "bucket", "doc_id", F.coalesce("component", "doc_id").alias("component")
        )
        parts = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
        main = parts.groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("m"), F.count("*").alias("parts")).where("parts > 1")
        apart = stored(placed.join(main.select("bucket", F.col("m.component").alias("main")), "bucket"), f"apart-{turn}")
        if turn == "drawn":
            drawn = F.min(F.struct(F.xxhash64("doc_id", "bucket"), "doc_id")).alias("d")
            others = apart.where("component = main").groupBy("bucket").agg(drawn).select("bucket", F.col("d.doc_id").alias("other"))
            met = apart.where("component <> main").join(others, "bucket").select(*_ordered(F.col("doc_id"), F.col("other")))
        else:
            sketches = rare_sketches(sets.join(apart, "doc_id", "left_semi"), percent)
            met = still_apart(apart, signed, sketches, percent)
        fresh = stored(met.distinct().join(pairs, ["a", "b"], "left_anti"), f"pairs-{turn}")
        pairs, links = pairs.unionByName(fresh), links.unionByName(stored(confirmed(fresh, sets, percent), f"links-{turn}"))
    found = components(links)

    named = classes.join(found, F.col("first_id") == F.col("node"), "left").select(
        *key, F.coalesce("component", "first_id").alias("component_id")
    )
    component = F.coalesce("component_id", "doc_id")
    return signed.drop("bands", "minima").join(named, key, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents over shingles of three words, linked from a
    similarity of 0.85 on."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), width=3, percent=85)
