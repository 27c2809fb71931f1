"""Exact top-k search by inner product over a pivot-distance index.

Vectors are lifted onto a sphere, where the largest inner product is the smallest
distance. The index keys each vector by its nearest pivot and its distance to it and
stores them in that order, so that neighbouring rows form thin rings around a pivot. A
query looks at the rings of a task from the closest one outward. The triangle inequality
bounds what a ring can hold, and the search stops at the first ring that cannot improve
the query's result; nothing is skipped without that proof.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotewin.scratch import fresh_folder
from quotewin.sources.tables import read_table

#: The pivots are fitted to at most this many vectors; every vector is indexed.
SAMPLE = 4096
PIVOTS = 48
RING = 512
#: Queries searched at once; what a task holds of them is bounded by it.
BLOCK = 8192


def whole_vectors(table: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``vector``: every component times ``scale``, rounded down. Vectors that
    are null, empty, or hold a null or non-finite component are left out."""
    values = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")).cast("double"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & usable).select(F.col("vec_id").cast("long"), values.alias("vector"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows; shorter ones are filled up with zeros."""
    sizes, flat = np.asarray(pc.list_value_length(column)), np.asarray(column.flatten())
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def _lifted(vectors: np.ndarray, radius2: float) -> np.ndarray:
    """Adds the component that gives each vector the length of the longest one."""
    return np.hstack([vectors, np.sqrt(np.maximum(radius2 - (vectors**2).sum(1), 0))[:, None]])


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((x**2).sum(1)[:, None] + (y**2).sum(1) - 2 * x @ y.T, 0))


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores of each row, ties to the smaller id."""
    if scores.shape[1] > 4 * k and np.abs(scores[np.isfinite(scores)]).max(initial=0) < 2**40:
        order = np.argsort(np.argsort(ids, axis=1), axis=1)
        whole = np.where(np.isfinite(scores), scores, -(2.0**41)).astype(np.int64)
        at = np.argpartition(order - whole * scores.shape[1], k, axis=1)[:, :k]
        scores, ids = np.take_along_axis(scores, at, 1), np.take_along_axis(ids, at, 1)
    at = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, at, 1), np.take_along_axis(ids, at, 1)


class PivotIndex:
    """Index of a table of ``vec_id, vector`` rows, stored in ``folder``."""

    def __init__(self, vectors: DataFrame, folder: str) -> None:
        self.folder, self.spark = folder, vectors.sparkSession
        norm2 = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
        self.width, self.radius2 = vectors.agg(F.max(F.size("vector")), F.max(norm2)).first()
        if self.width is None:
            return
        rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
        self.sample_ids = np.asarray(rows["vec_id"])
        self.sample = _matrix(rows["vector"].combine_chunks(), self.width)
        self.pivots = self._fit(_lifted(self.sample, self.radius2))
        pivots, width, radius2 = self.pivots, self.width, self.radius2

        def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                apart = _distances(_lifted(_matrix(batch.column("vector"), width), radius2), pivots)
                near = apart.argmin(1)
                keys = [pa.array(near.astype(np.int32)), pa.array(apart[np.arange(len(near)), near])]
                yield pa.RecordBatch.from_arrays([*batch.columns, *keys], ["vec_id", "vector", "pivot", "distance"])

        keyed = vectors.mapInArrow(key, "vec_id long, vector array<double>, pivot int, distance double")
        order = ["pivot", "distance", "vec_id"]
        keyed.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(f"{folder}/index")

    @staticmethod
    def _fit(sample: np.ndarray) -> np.ndarray:
        """Pivots as centres of the sample, after a few rounds of k-means."""
        pivots = sample[:PIVOTS].copy()
        for _ in range(8):
            near = _distances(sample, pivots).argmin(1)
            for p in np.unique(near):
                pivots[p] = sample[near == p].mean(0)
        return pivots

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """``query_id, vec_id, score``: the k best vectors of each query but itself, and a
        few more that other tasks have beaten. Queries go in blocks of bounded size."""
        schema = "query_id long, vec_id long, score long"
        if self.width is None:
            return self.spark.createDataFrame([], schema)
        blocks = -(-queries.count() // BLOCK)
        index = self.spark.read.parquet(f"{self.folder}/index")
        for block in range(blocks):
            rows = queries.where(F.pmod(F.xxhash64("vec_id", F.lit("block")), F.lit(blocks)) == block).toArrow()
            if rows.num_rows:
                task = self._task(np.asarray(rows["vec_id"]), _matrix(rows["vector"].combine_chunks(), self.width), k)
                index.mapInArrow(task, schema).write.mode("append").parquet(f"{self.folder}/found")
        return self.spark.read.schema(schema).parquet(f"{self.folder}/found") if blocks else self.spark.createDataFrame([], schema)

    def _task(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        """Searches one partition of the index for a block of queries."""
        width, radius2 = self.width, self.radius2
        to_pivot = _distances(_lifted(queries, radius2), self.pivots)
        length2 = (queries**2).sum(1)
        # The sample's k-th best score is a floor for the final one.
        scores = np.where(query_ids[:, None] == self.sample_ids, -np.inf, queries @ self.sample.T)
        floor = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] >= k else np.full(len(queries), -np.inf)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = np.full((len(queries), k), -np.inf)
            best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
            for batch in batches:
                pivot, distance = np.asarray(batch.column("pivot")), np.asarray(batch.column("distance"))
                ids, vectors = np.asarray(batch.column("vec_id")), _matrix(batch.column("vector"), width)
                cuts = np.flatnonzero(np.diff(pivot)) + 1
                cuts = np.unique(np.concatenate([np.arange(0, len(ids), RING), cuts, [len(ids)]]))
                rings = list(zip(cuts[:-1], cuts[1:]))
                own = to_pivot[:, pivot[cuts[:-1]]]
                # A batch may run across index files, so a ring's rows need not be in order.
                inner, outer = np.minimum.reduceat(distance, cuts[:-1]), np.maximum.reduceat(distance, cuts[:-1])
                gap = np.maximum(np.maximum(inner - own, own - outer), 0)
                # No vector of a ring scores above this; the margin covers rounding.
                most = (length2[:, None] + radius2 - gap**2) / 2 + 1e-6 * radius2
                outward = np.argsort(gap, axis=1)
                searching = np.arange(len(queries))
                for step in range(len(rings)):
                    ring_of = outward[searching, step]
                    worth = most[searching, ring_of] >= np.maximum(best[searching, -1], floor[searching])
                    searching, ring_of = searching[worth], ring_of[worth]
                    for ring in np.unique(ring_of):
                        start, end = rings[ring]
                        who = searching[ring_of == ring]
                        found = np.where(query_ids[who, None] == ids[start:end], -np.inf, queries[who] @ vectors[start:end].T)
                        found, found_ids = _best(found, np.broadcast_to(ids[start:end], found.shape), k)
                        both = np.hstack([best[who], found]), np.hstack([best_ids[who], found_ids])
                        best[who], best_ids[who] = _best(*both, k)
            query, place = np.nonzero(np.isfinite(best) & (best >= floor[:, None]))
            yield pa.RecordBatch.from_pydict({"query_id": query_ids[query], "vec_id": best_ids[query, place], "score": best[query, place].astype(np.int64)})

        return run


def nearest_embeddings(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth embedding."""
    vectors = whole_vectors(read_table(spark, tables_dir, "embeddings"))
    found = PivotIndex(vectors, fresh_folder(spark, "vectors")).search(vectors.where("vec_id % 100 = 0"), k)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
