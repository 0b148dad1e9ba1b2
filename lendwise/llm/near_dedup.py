"""Near-duplicate detection with DartMinHash signatures.

A document is the weighted set of its runs of five words, weighted by how often each occurs.
Random darts, the same for every document, fall on a plane of weight by rank for each run. A
document keeps the darts inside its weights, and of those that are hashed to one coordinate
of its signature the one with the earliest rank. Two documents agree at a coordinate with a
probability equal to their weighted Jaccard similarity. One throw of about k ln k darts fills
a signature of k coordinates, however many runs the document has.

Bands of four coordinates put similar documents into common buckets: a pair at the threshold
of 0.8 misses all 24 bands with a probability of 3 in a million. Within a bucket documents
first meet pivots, the members with the most company over all bands, which stand in the middle
of their group: one per bucket, then several from random shares of the bucket, until they bring
no new link. That joins the bulk of a group with few pairs.

What is still apart in a bucket is then compared in full. Each document has a sketch, the
parities of its runs over 2,048 cells. The cells in which two sketches differ are a lower bound
for the runs that only one of the documents has, so most pairs are ruled out without reading
their texts, and none that reaches the threshold is.

Each remaining pair is confirmed by its exact similarity, and confirmed links are joined into
classes. Exact copies take part as one document.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm.common import body, broadcast_if_small, stored
from lendwise.llm.components import connected_components
from lendwise.llm.exact_dedup import copy_groups
from lendwise.llm.shingles import mix, run_hashes, word_hashes
from lendwise.sources.tables import read_input

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 24, 4
PIVOT_SHARES = 8
SKETCH_LONGS = 32
BROADCAST_IDS = 500_000

# Cumulative probabilities of a Poisson count with mean 1: how many darts a unit square has.
_DARTS = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)]))


def _unit(h: np.ndarray) -> np.ndarray:
    return (h >> np.uint64(11)) * 2.0**-53


def shingles(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of five words of a text and their counts; a shorter text is one run."""
    words = word_hashes(text)
    return np.unique(run_hashes(words, min(SHINGLE_WORDS, len(words))), return_counts=True) if len(words) else (words, words)


def _units(elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One hash for each time that an element occurs."""
    nth = np.arange(weights.sum()) - np.repeat(np.cumsum(weights) - weights, weights)
    return mix(np.repeat(elements, weights) + nth.astype(np.uint64) * np.uint64(0xA24BAED4963EE407))


def sketch(elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The total weight, then the parity of the number of units in each cell, 64 cells to a value."""
    odd = np.bincount((_units(elements, weights) % np.uint64(64 * SKETCH_LONGS)).astype(np.int64), minlength=64 * SKETCH_LONGS) % 2
    return np.concatenate([[weights.sum()], np.packbits(odd.astype(np.uint8)).view(np.int64)]).astype(np.int64)


def dart_signature(elements: np.ndarray, weights: np.ndarray, size: int = BANDS * BAND_ROWS) -> np.ndarray:
    """The DartMinHash signature of a set with whole-number weights (empty for an empty set)."""
    if not len(elements):
        return elements
    units = _units(elements, weights)
    reach = size * (np.log(size) + 3) / len(units)
    while True:
        ranks = np.arange(int(np.ceil(reach)), dtype=np.uint64)
        squares = mix(units[:, None] ^ mix(ranks + np.uint64(1))[None, :]).ravel()
        counts = np.searchsorted(_DARTS, _unit(squares))
        square = np.repeat(np.arange(len(squares)), counts)
        dart = np.arange(len(square)) - np.repeat(np.cumsum(counts) - counts, counts)
        ids = mix(squares[square] + (dart.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9FB21C651E98DF25))
        rank = square % len(ranks) + _unit(ids)
        inside = np.flatnonzero(rank < reach)
        latest_first = inside[np.argsort(-rank[inside], kind="stable")]
        coordinate = (mix(ids[latest_first]) % np.uint64(size)).astype(np.int64)
        signature = np.zeros(size, np.uint64)
        signature[coordinate] = ids[latest_first]
        if len(np.unique(coordinate)) == size:
            return signature
        reach *= 2


def similarity(a: str, b: str) -> float:
    """Weighted Jaccard similarity of the five-word runs of two texts; 0 if one has no words."""
    (x, n), (y, m) = shingles(a), shingles(b)
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    common = np.minimum(n[i], m[j]).sum()
    return float(common / max(1, n.sum() + m.sum() - common))


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``bands``, one hash per band, and ``sketch`` of every document with words."""

    @F.pandas_udf("bands array<bigint>, sketch array<bigint>")
    def sign(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            runs = shingles(text)
            s = dart_signature(*runs)
            rows.append((run_hashes(s, BAND_ROWS)[::BAND_ROWS].view(np.int64), sketch(*runs)) if len(s) else ([], []))
        return pd.DataFrame(rows, columns=["bands", "sketch"])

    return docs.select("doc_id", sign("text").alias("_s")).select("doc_id", "_s.*")


def bucket_members(signed: DataFrame) -> DataFrame:
    """Documents that share a band with another: ``bucket``, ``doc_id``, ``sketch`` and ``company``.

    ``company`` is the total size of a document's buckets.
    """
    rows = signed.select("doc_id", F.posexplode("bands").alias("band", "key")).select("doc_id", F.xxhash64("band", "key").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    rows = stored(rows.join(shared, "bucket"), "shared-buckets")
    own = rows.groupBy("doc_id").agg(F.sum("size").alias("company"), F.collect_set("bucket").alias("buckets"))
    own = own.join(signed.groupBy("doc_id").agg(F.first("sketch").alias("sketch")), "doc_id")
    return rows.drop("size").join(own, "doc_id")


def may_reach(threshold: float, x: str, y: str) -> Column:
    """Whether two documents may reach the threshold, by the cells in which their sketches differ."""
    differing = sum((F.bit_count(F.col(x)[i].bitwiseXOR(F.col(y)[i])) for i in range(1, SKETCH_LONGS + 1)), F.lit(0))
    total = F.col(x)[0] + F.col(y)[0]
    # The slack keeps rounding from ruling out a pair that is right at the threshold.
    return total - differing >= (threshold - 1e-9) * (total + differing)


def outlying(members: DataFrame) -> DataFrame:
    """The members of each bucket with ``inner``: whether they are in its largest part. Buckets of one part are left out."""
    parts = members.groupBy("bucket", "part").agg(F.count(F.lit(1)).alias("size"))
    largest = parts.groupBy("bucket").agg(F.max(F.struct("size", "part"))["part"].alias("largest"), F.count(F.lit(1)).alias("parts"))
    return members.join(largest.where("parts > 1").drop("parts"), "bucket").withColumn("inner", F.col("part") == F.col("largest")).drop("largest")


def pivot_pairs(members: DataFrame, threshold: float, shares: int, draw: int = 0) -> DataFrame:
    """Pairs ``a`` < ``b`` of the outlying members with the pivots of their bucket that may reach the threshold.

    Each random share of a bucket has one pivot; another ``draw`` deals other shares. Pairs in
    one ``part`` are left out, and members of the largest part wait for the others to come to
    them.
    """
    pivots = members.groupBy("bucket", F.pmod(F.xxhash64("doc_id", F.lit(draw)), F.lit(shares)).alias("share")).agg(
        F.max(F.struct("company", "doc_id", "part", "sketch")).alias("pivot"))
    pivots = pivots.select(F.col("bucket").alias("in_bucket"), F.col("pivot.doc_id").alias("pivot"), F.col("pivot.part").alias("pivot_part"), F.col("pivot.sketch").alias("pivot_sketch"))
    seeking = outlying(members).where("NOT inner") if draw else members
    apart = (F.col("bucket") == F.col("in_bucket")) & (F.col("part") != F.col("pivot_part"))
    return seeking.join(pivots, apart & may_reach(threshold, "sketch", "pivot_sketch")).select(
        F.least("doc_id", "pivot").alias("a"), F.greatest("doc_id", "pivot").alias("b")).distinct()


def pairs_apart(members: DataFrame, threshold: float) -> DataFrame:
    """All pairs ``a`` < ``b`` that share a bucket but no ``part`` and may reach the threshold.

    Only the members outside the largest part of a bucket look for partners. A pair is
    returned for the smallest bucket that it shares, so once.
    """
    rows = stored(outlying(members), "open-buckets")
    x, y = rows.where("NOT inner").alias("x"), rows.alias("y")
    return x.join(
        y,
        (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.part") != F.col("y.part"))
        & (F.col("y.inner") | (F.col("x.doc_id") < F.col("y.doc_id")))
        & may_reach(threshold, "x.sketch", "y.sketch")
        & (F.array_min(F.array_intersect("x.buckets", "y.buckets")) == F.col("x.bucket")),
    ).select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct()


def confirmed(pairs: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose exact similarity reaches the threshold."""

    @F.pandas_udf("double")
    def score(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([similarity(x, y) for x, y in zip(a, b)], dtype=float)

    a, b = docs.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), docs.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(a, "a").join(b, "b").where(score("text_a", "text_b") >= threshold).select("a", "b")


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` and ``class_size``.

    A class holds the documents that links of at least ``threshold`` join, directly or through
    others, and is named by its smallest id. A document without near copies is a class of its
    own. NULL and empty texts are equal to each other, and so are blank ones. Rows with a NULL id are left out of
    the comparison and have a NULL class.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), body(text_col).alias("text"))
    copies = stored(copy_groups(rows).select("doc_id", "keep_id"), "copies")
    later = stored(copies.where("doc_id <> keep_id").select("doc_id").distinct(), "later-copies")
    distinct = rows.where("doc_id IS NOT NULL").join(broadcast_if_small(later, BROADCAST_IDS), "doc_id", "left_anti")
    members = stored(bucket_members(stored(signatures(distinct), "signatures")), "bucket-members")
    ids = stored(members.select("doc_id").distinct(), "bucketed-ids")
    texts = stored(distinct.join(broadcast_if_small(ids, BROADCAST_IDS), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "bucketed-texts")

    placed = members.withColumn("part", F.col("doc_id"))
    tested = stored(pivot_pairs(placed, threshold, 1), "tested-pairs")
    links = found = stored(confirmed(tested, texts, threshold), "links")
    draw = 0
    while not found.isEmpty():
        draw += 1
        parts = connected_components(links).select(F.col("node").alias("doc_id"), "component")
        placed = members.join(parts, "doc_id", "left").withColumn("part", F.coalesce("component", "doc_id"))
        pairs = stored(pivot_pairs(placed, threshold, PIVOT_SHARES, draw).join(tested, ["a", "b"], "left_anti"), "tested-pairs")
        found = stored(confirmed(pairs, texts, threshold), "links")
        tested, links = tested.unionByName(pairs), links.unionByName(found)
    rest = stored(pairs_apart(placed, threshold).join(tested, ["a", "b"], "left_anti"), "pairs-apart")
    classes = connected_components(links.unionByName(stored(confirmed(rest, texts, threshold), "links")))

    named = copies.join(classes.withColumnRenamed("node", "keep_id"), "keep_id", "left").select(
        "doc_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "keep_id")).alias("class_id"))
    named = stored(named, "classes")
    sizes = named.groupBy("class_id").agg(F.count(F.lit(1)).alias("class_size"))
    return named.join(sizes, "class_id", "left").select("doc_id", "class_id", "class_size")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` with the smallest id left of each class, all columns unchanged.

    Rows with a NULL id stay. Rows that share an id stay or go together.
    """
    classes = near_duplicate_classes(docs, id_col, text_col, threshold)
    gone = stored(classes.where("doc_id <> class_id").select("doc_id").distinct(), "near-copies")
    return docs.join(broadcast_if_small(gone, BROADCAST_IDS), docs[id_col] == gone["doc_id"], "left_anti")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicate texts that every document belongs to."""
    return near_duplicate_classes(read_input(spark, data_dir, "documents"))
