"""Clusters against plain k-means on exact whole numbers. The vectors are made up."""

from __future__ import annotations

from hashlib import sha256
from math import floor, isfinite

import numpy as np
import pytest

from quotewin.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string, total int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x", 1) for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def expected(vectors, width, count, rounds):
    kept = {i: [floor(1024 * float(np.float32(x))) for x in v] for i, v in enumerate(vectors)
            if v is not None and len(v) == width and all(x is not None and isfinite(x) for x in v)}
    means = [kept[i] for i in sorted(kept, key=lambda i: sha256(f"3:{i}".encode()).hexdigest())[:count]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, m)), k) for k, m in enumerate(means))

    for _ in range(rounds):
        own = {i: nearest(v)[1] for i, v in kept.items()}
        for k in set(own.values()):
            members = [kept[i] for i in own if own[i] == k]
            means[k] = [sum(xs) // len(members) for xs in zip(*members)]
    return {i: nearest(v)[::-1] for i, v in kept.items()}, means


def odd_vectors(width):
    rng = np.random.default_rng(5)
    vectors = [list(map(float, v)) for v in rng.normal(size=(120, width)).round(2)]
    # Copies, ties, a far one, and vectors that take no part.
    vectors += [vectors[0]] * 40 + [[0.0] * width] * 3 + [[100.0] * width]
    return vectors + [None, [], [1.0] * (width + 1), [float("nan")] * width, [float("inf")] + [0.0] * (width - 1), [None] * width]


@pytest.mark.parametrize("width, chunk", [(6, 1 << 16), (5, 7)])
def test_clusters_equal_plain_k_means(spark, tmp_path, monkeypatch, width, chunk):
    monkeypatch.setattr(centroids, "CHUNK", chunk)
    vectors = odd_vectors(width)
    whole = centroids.whole_vectors(table(spark, vectors), width)
    assigned, means = centroids.cluster_vectors(whole, str(tmp_path / "c"), count=4, rounds=6)
    want, want_means = expected(vectors, width, 4, 6)
    assert means.tolist() == want_means
    assert {r.vec_id: (r.cluster, r.distance) for r in assigned.collect()} == want


def test_few_or_no_vectors(spark, tmp_path):
    two = centroids.whole_vectors(table(spark, [[0.0, 1.0], [5.0, 5.0]]), 2)
    assigned, means = centroids.cluster_vectors(two, str(tmp_path / "two"))
    assert len(means) == 2 and {r.distance for r in assigned.collect()} == {0}
    nothing, _ = centroids.cluster_vectors(centroids.whole_vectors(table(spark, [None]), 2), str(tmp_path / "none"))
    assert nothing.count() == 0


def test_too_large_components_are_an_error(spark):
    with pytest.raises(Exception, match="too large"):
        centroids.whole_vectors(table(spark, [[1e30, 0.0]]), 2).collect()
