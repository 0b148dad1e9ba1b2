"""K-means clustering of vectors over dictionaries of subvectors, in whole numbers.

Vectors are read as whole numbers, so every distance, sum and centroid is exact and a run gives
the same clusters however the rows are spread.

Each chunk of vectors is stored without loss as dictionaries: the distinct subvectors of a block
of neighbouring dimensions, and one code per vector. Blocks are as wide as repetition allows. In
each round the squared distances between a centroid and the distinct subvectors are taken once,
and the distance of a vector is the sum of what its codes point at. Sums of members are taken by
code as well.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise.llm.common import stored
from lendwise.sources.tables import read_input

DIMENSIONS = 64
CLUSTERS = 8
ROUNDS = 10
SCALE = 1024
SEED = 3
# Vectors to a chunk. Codes take two bytes, so it must not exceed 65,536.
CHUNK = 16_384
# Two blocks are merged when the subvectors of the wider one still occur this often on average.
MIN_REPEATS = 8
# Larger components could overflow the 64-bit distances.
MAX_COMPONENT = 2**27

# A block of dimensions: its distinct subvectors and the code of each vector.
type Block = tuple[np.ndarray, np.ndarray]


def encode(vectors: np.ndarray) -> list[Block]:
    """The vectors (one per row) as blocks of neighbouring dimensions, in order."""
    blocks = []
    for column in vectors.T:
        values, codes = np.unique(column, return_inverse=True)
        blocks.append((values[:, None], codes))
    merged = True
    while merged:
        merged, wider = False, []
        while blocks:
            (left, left_codes), *blocks = blocks
            if blocks:
                right, right_codes = blocks[0]
                pairs, codes = np.unique(left_codes * len(right) + right_codes, return_inverse=True)
                if len(pairs) * MIN_REPEATS <= len(vectors):
                    left, left_codes = np.hstack([left[pairs // len(right)], right[pairs % len(right)]]), codes
                    merged, blocks = True, blocks[1:]
            wider.append((left, left_codes))
        blocks = wider
    return blocks


def nearest(blocks: list[Block], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first on ties, and its squared distance."""
    total, first = 0, 0
    for values, codes in blocks:
        part = centroids[:, first : first + values.shape[1]]
        total = total + ((values[:, None, :] - part) ** 2).sum(axis=2)[codes]
        first += values.shape[1]
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(cluster)), cluster]


def member_sums(blocks: list[Block], cluster: np.ndarray, clusters: int) -> np.ndarray:
    """The sum of each cluster's vectors, one row per cluster."""
    parts = [np.bincount(cluster * len(values) + codes, minlength=clusters * len(values)).reshape(clusters, -1) @ values for values, codes in blocks]
    return np.hstack(parts)


def _usable(vector: Column, dimensions: int) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == dimensions) & finite, F.lit(False))


def encoded_chunks(vectors: DataFrame) -> DataFrame:
    """Chunks of ``vectors`` (``vec_id``, ``cells``): their ids and their blocks."""
    id_type = vectors.schema["vec_id"].dataType.simpleString()

    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), CHUNK):
                part = batch.iloc[i : i + CHUNK]
                cells = np.stack(part["cells"].to_list())
                if np.abs(cells).max() > MAX_COMPONENT:
                    raise ValueError(f"a scaled component exceeds {MAX_COMPONENT}")
                blocks = [{"width": v.shape[1], "subvectors": v.tobytes(), "codes": c.astype(np.uint16).tobytes()} for v, c in encode(cells)]
                yield pd.DataFrame({"ids": [part["vec_id"].to_list()], "blocks": [blocks]})

    return vectors.mapInPandas(chunks, f"ids array<{id_type}>, blocks array<struct<width:int,subvectors:binary,codes:binary>>")


def _decoded(blocks: list) -> list[Block]:
    return [(np.frombuffer(b["subvectors"], np.int64).reshape(-1, b["width"]), np.frombuffer(b["codes"], np.uint16).astype(np.int64)) for b in blocks]


def moved_centroids(chunks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floored mean of each centroid's nearest vectors; a centroid without any stays."""

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        k = len(centroids)
        counts, total = np.zeros(k, np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            for blocks in map(_decoded, batch["blocks"]):
                cluster, _ = nearest(blocks, centroids)
                counts += np.bincount(cluster, minlength=k)
                total += member_sums(blocks, cluster, k)
        yield pd.DataFrame({"cluster": range(k), "n": counts, "total": list(total)})

    parts = chunks.select("blocks").mapInPandas(sums, "cluster int, n bigint, total array<bigint>")
    cells = parts.select("cluster", "n", F.posexplode("total").alias("dimension", "total"))
    moved = centroids.copy()
    for r in cells.groupBy("cluster", "dimension").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        if r.n:
            moved[r.cluster, r.dimension] = int(r.total) // r.n
    return moved


def assigned(chunks: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, ``cluster`` and ``distance`` (squared) of every vector."""
    id_type = chunks.schema["ids"].dataType.elementType.simpleString()

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, blocks in zip(batch["ids"], batch["blocks"]):
                cluster, distance = nearest(_decoded(blocks), centroids)
                yield pd.DataFrame({"vec_id": ids, "cluster": cluster, "distance": distance})

    return chunks.mapInPandas(assign, f"vec_id {id_type}, cluster int, distance bigint")


def cluster_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
    clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, scale: int = SCALE, seed: int = SEED,
) -> DataFrame:
    """The cluster of every usable vector after ``rounds`` rounds of k-means.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia``
    (distances summed over the cluster and over all) and ``centroid_sha256`` (of the components
    as decimal numbers joined by commas). A component ``x`` counts as ``floor(scale * x)``. The
    first centroids are the vectors whose ids, with the seed before them, have the smallest
    hashes.

    Vectors of another length, and those with a NULL or non-finite component, are left out.
    Repeated rows are vectors of their own. With fewer vectors than ``clusters``, each starts a
    centroid. An empty table gives an empty result.
    """
    cells = F.transform(vector_col, lambda x: F.floor(F.lit(scale) * x.cast("double")))
    kept = vectors.where(_usable(F.col(vector_col), dimensions)).select(F.col(id_col).alias("vec_id"), cells.alias("cells"))
    chunks = stored(encoded_chunks(kept), "vector-chunks")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    centroids = np.array([r.cells for r in kept.orderBy(order.asc_nulls_last(), "cells").limit(clusters).collect()], np.int64).reshape(-1, dimensions)
    if len(centroids):
        for _ in range(rounds):
            centroids = moved_centroids(chunks, centroids)
    rows = stored(assigned(chunks, centroids), "vector-clusters")
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    named = vectors.sparkSession.createDataFrame(digests, "cluster int, centroid_sha256 string")
    sums = rows.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    sums = sums.join(named, "cluster").withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    return rows.join(F.broadcast(sums), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight clusters of the document embeddings."""
    return cluster_vectors(read_input(spark, data_dir, "embeddings"))
