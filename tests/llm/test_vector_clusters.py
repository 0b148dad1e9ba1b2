"""Clustering against plain Python over the same small rows."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from lendwise.llm import vector_clusters as vc

SCHEMA = "vec_id bigint, embedding array<float>, cluster string, cells int"


def plain_clusters(vectors: dict[int, list[float]], k: int, rounds: int) -> dict[int, tuple]:
    cells = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v in vectors.items()}
    first = sorted(cells, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:k]
    centroids = [cells[i] for i in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        groups = [[v for v in cells.values() if nearest(v)[1] == j] for j in range(len(centroids))]
        centroids = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    found = {i: nearest(v) for i, v in cells.items()}
    inertia = [sum(d for d, j in found.values() if j == c) for c in range(len(centroids))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {i: (j, d, inertia[j], sum(inertia), digests[j]) for i, (d, j) in found.items()}


def clusters(df) -> dict[int, tuple]:
    return {r[0]: tuple(r)[1:] for r in df.collect()}


@pytest.mark.parametrize("distinct", [3, 500])
def test_clusters_match_plain_python(spark, distinct):
    rng = random.Random(distinct)
    shapes = [[rng.gauss(0, 0.2) for _ in range(6)] for _ in range(distinct)]
    vectors = {i: shapes[i % distinct] for i in range(500)}
    odd = [(900, None), (901, [0.1] * 5), (902, [0.1] * 7), (903, [None] + [0.1] * 5), (904, [float("nan")] * 6), (905, [float("inf")] * 6), (906, [])]
    rows = spark.createDataFrame([(i, v, "x", 1) for i, v in [*vectors.items(), *odd]], SCHEMA).repartition(5)
    assert clusters(vc.cluster_vectors(rows, dimensions=6, clusters=4, rounds=5)) == plain_clusters(vectors, 4, 5)


def test_few_and_no_vectors(spark):
    few = {1: [0.5, 0.25], 2: [0.5, 0.25], 3: [-1.0, 0.0]}
    rows = spark.createDataFrame([(i, v, "x", 1) for i, v in few.items()], SCHEMA)
    assert clusters(vc.cluster_vectors(rows, dimensions=2)) == plain_clusters(few, 8, 10)
    doubled = vc.cluster_vectors(rows.unionByName(rows), dimensions=2, clusters=1).collect()
    assert len(doubled) == 6 and {r.cluster for r in doubled} == {0}
    assert vc.cluster_vectors(rows.limit(0), dimensions=2).count() == 0


def test_blocks_keep_every_vector():
    rng = np.random.default_rng(1)
    vectors = np.hstack([rng.integers(-2, 3, (2000, 4)), rng.integers(-(10**6), 10**6, (2000, 3))])
    blocks = vc.encode(vectors)
    assert np.array_equal(np.hstack([values[codes] for values, codes in blocks]), vectors)
    assert len(blocks) < 7, "repeated subvectors share a wider block"
