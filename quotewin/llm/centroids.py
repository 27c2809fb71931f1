"""K-means over whole-number vectors that are stored as codes into subvector dictionaries.

A chunk of vectors is cut into blocks of two dimensions. Each block has a dictionary of its
distinct subvectors, and each vector holds a code for each block; nothing is lost. A round
computes the distance of every dictionary entry to every centroid once, and a vector's
distance is the sum of what its codes point to. Sums for the new centroids come from how
often each centroid's vectors use an entry. All arithmetic is exact, so results do not
depend on the order or the partitions of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewin.scratch import fresh_folder
from quotewin.sources.tables import read_table

#: Most vectors that share dictionaries, which bounds what a task holds.
CHUNK = 1 << 16
#: Components stay below this, so that squared distances fit 64 bits.
LARGEST = 1 << 27
ENCODED = "vec_ids array<long>, codes binary, entries binary, sizes array<int>"


def whole_vectors(table: DataFrame, width: int = 64, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``vector``: each component times ``scale``, rounded down. Vectors of another
    width, null ones, and those with a null or non-finite component are left out. Components
    too large for exact distances are an error."""
    usable = (F.size("embedding") == width) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
    fits = F.forall("embedding", lambda x: F.abs(scale * x.cast("double")) < LARGEST)
    vector = F.when(fits, whole.cast("array<int>")).otherwise(F.raise_error(F.lit("a component is too large for exact distances")))
    return table.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))


def first_centroids(vectors: DataFrame, count: int, salt: str = "3") -> np.ndarray:
    """The vectors whose salted ids have the smallest hashes; equal ids go by their vector."""
    key = F.sha2(F.concat(F.lit(f"{salt}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(key.asc_nulls_last(), "vector").limit(count).collect()
    return np.array([r.vector for r in rows], np.int64)


def encode(vectors: DataFrame, width: int) -> DataFrame:
    """The vectors as chunks of codes with the dictionaries of their blocks."""

    def chunk(ids: list[pa.Array], parts: list[np.ndarray]) -> pa.RecordBatch:
        values = np.vstack(parts)
        codes, entries = [], []
        for at in range(0, width, 2):
            pairs = np.zeros((len(values), 2), np.int32)
            pairs[:, : min(2, width - at)] = values[:, at : at + 2]
            distinct, code = np.unique(pairs.view(np.int64).ravel(), return_inverse=True)
            codes.append(code.astype(np.uint16))
            entries.append(distinct)
        all_ids = pa.concat_arrays(ids)
        row = {
            "vec_ids": pa.ListArray.from_arrays(pa.array([0, len(all_ids)], pa.int32()), all_ids),
            "codes": pa.array([np.concatenate(codes).tobytes()], pa.binary()),
            "entries": pa.array([np.concatenate(entries).tobytes()], pa.binary()),
            "sizes": pa.array([[len(e) for e in entries]], pa.list_(pa.int32())),
        }
        return pa.RecordBatch.from_pydict(row)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, parts, held = [], [], 0
        for batch in batches:
            values = np.asarray(batch.column("vector").flatten()).reshape(-1, width)
            start = 0
            while start < len(values):
                end = min(len(values), start + CHUNK - held)
                ids.append(batch.column("vec_id").slice(start, end - start))
                parts.append(values[start:end])
                held, start = held + end - start, end
                if held == CHUNK:
                    yield chunk(ids, parts)
                    ids, parts, held = [], [], 0
        if held:
            yield chunk(ids, parts)

    return vectors.mapInArrow(run, ENCODED)


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[tuple[np.ndarray, np.ndarray]]]]:
    """Each chunk's ids, and the codes and dictionary of each of its blocks."""
    for batch in batches:
        for i in range(batch.num_rows):
            ids = batch.column("vec_ids")[i].values
            codes = np.frombuffer(batch.column("codes")[i].as_py(), np.uint16).reshape(-1, len(ids))
            entries = np.frombuffer(batch.column("entries")[i].as_py(), np.int32).reshape(-1, 2).astype(np.int64)
            cuts = np.cumsum(batch.column("sizes")[i].as_py())[:-1]
            yield ids, list(zip(codes, np.split(entries, cuts)))


def _nearest(blocks: list[tuple[np.ndarray, np.ndarray]], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid, the first of equals, and squared distance of each vector of a chunk."""
    apart = np.zeros((len(blocks[0][0]), len(centroids)), np.int64)
    for at, (codes, entries) in enumerate(blocks):
        part = centroids[:, 2 * at : 2 * at + 2]
        apart += ((entries[:, None, : part.shape[1]] - part) ** 2).sum(2)[codes]
    near = apart.argmin(1)
    return near, apart[np.arange(len(near)), near]


def next_centroids(encoded: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Assigns every vector and moves each centroid to its vectors' mean, rounded down. The
    driver receives one total for each centroid and dimension."""
    count, width = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((count, width + 1), np.int64)
        for _, blocks in _decoded(batches):
            near, _ = _nearest(blocks, centroids)
            totals[:, width] += np.bincount(near, minlength=count)
            for at, (codes, entries) in enumerate(blocks):
                uses = np.bincount(codes * np.int64(count) + near, minlength=len(entries) * count).reshape(-1, count)
                totals[:, 2 * at : min(2 * at + 2, width)] += uses.T @ entries[:, : min(2, width - 2 * at)]
        cluster, place = np.indices(totals.shape)
        yield pa.RecordBatch.from_pydict({"cluster": cluster.ravel(), "place": place.ravel(), "total": totals.ravel()})

    sums = encoded.mapInArrow(run, "cluster long, place long, total long").groupBy("cluster", "place").agg(F.sum("total"))
    totals = np.zeros((count, width + 1), np.int64)
    for cluster, place, total in sums.collect():
        totals[cluster, place] = total
    filled = totals[:, width] > 0
    moved = centroids.copy()
    moved[filled] = totals[filled, :width] // totals[filled, width:]
    return moved


def assign(encoded: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, ``cluster`` and squared ``distance`` of every vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, blocks in _decoded(batches):
            near, apart = _nearest(blocks, centroids)
            yield pa.RecordBatch.from_pydict({"vec_id": ids, "cluster": near.astype(np.int32), "distance": apart})

    return encoded.mapInArrow(run, "vec_id long, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, folder: str, count: int = 8, rounds: int = 10) -> tuple[DataFrame, np.ndarray]:
    """Clusters ``vec_id, vector`` rows and returns their assignment with the final centroids.
    Fewer vectors than ``count`` start as many clusters as there are; none give an empty
    result. Rows of equal id are vectors of their own. ``folder`` takes the encoded table."""
    centroids = first_centroids(vectors, count)
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], "vec_id long, cluster int, distance long"), centroids
    encode(vectors, centroids.shape[1]).write.parquet(f"{folder}/encoded")
    encoded = vectors.sparkSession.read.parquet(f"{folder}/encoded")
    for _ in range(rounds):
        centroids = next_centroids(encoded, centroids)
    assign(encoded, centroids).write.parquet(f"{folder}/assigned")
    return vectors.sparkSession.read.parquet(f"{folder}/assigned"), centroids


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight clusters of all embeddings, with the distance sums and hashes of the centroids."""
    vectors = whole_vectors(read_table(spark, tables_dir, "embeddings"))
    assigned, centroids = cluster_vectors(vectors, fresh_folder(spark, "centroids"))
    within = {r[0]: r[1] for r in assigned.groupBy("cluster").agg(F.sum("distance")).collect()}
    marks = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    rows = [(c, within.get(c, 0), sum(within.values()), mark) for c, mark in enumerate(marks)]
    sums = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(sums), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
