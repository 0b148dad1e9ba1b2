"""Substring deduplication: remove passages that an earlier document already has.

A passage is a window of consecutive words, 13 by default. Windows are found level by level,
and only what repeats at one length is extended to twice that length:

1. At half the length, each document gives its seeds: of all half-length runs inside a window,
   the one with the smallest hash. Equal windows have equal seeds, and neighbouring windows
   mostly share theirs, so a quarter of the runs cover every window.
2. Windows whose seed occurs once in the corpus cannot repeat and end here. The others are
   extended to the full length and grouped by their 64-bit hash, for the smallest document id.

The search stops at the requested length, since longer repeats are made of the windows found.
Exact copies of a document are settled before, as one repeat of the whole text.

Grouping combines on the map side and only ids and hashes are shuffled, never whole texts of
untouched documents. The repeated seeds travel as a Bloom filter of bounded size; a corpus
with more of them than the filter serves sends them to their documents by a join.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm.common import body, broadcast_if_small, stored
from lendwise.llm.exact_dedup import copy_groups
from lendwise.llm.shingles import run_hashes, word_hashes
from lendwise.sources.tables import read_input

PASSAGE_WORDS = 13
# Up to this many repeated seeds go into the broadcast filter, of 16 MB at most.
FILTER_SEEDS = 8_000_000
BROADCAST_COPIES = 500_000

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_NOTHING = hashlib.sha256(b"").hexdigest()


def window_seeds(words: np.ndarray, length: int) -> np.ndarray:
    """For each window of ``length`` words, the smallest hash of its runs of half the length."""
    half = (length + 1) // 2
    runs = run_hashes(words, half)
    windows = max(0, len(words) - length + 1)
    least = runs[:windows]
    for i in range(1, length - half + 1):
        least = np.minimum(least, runs[i : i + windows])
    return least


def _seeds(length: int) -> Column:
    """The distinct seeds of the windows of column ``text``."""

    @F.pandas_udf("array<bigint>")
    def seeds(texts: pd.Series) -> pd.Series:
        return pd.Series([np.unique(window_seeds(word_hashes(t), length)).view(np.int64) for t in texts], dtype=object)

    return seeds("text")


def repeated_seeds(docs: DataFrame, length: int) -> DataFrame:
    """Seeds that occur in more than one row of ``docs``: one column ``seed``."""
    return docs.select(F.explode(_seeds(length)).alias("seed")).groupBy("seed").count().where("count > 1").select("seed")


class SeedFilter:
    """A Bloom filter with two bits per seed, both in one 64-bit cell."""

    def __init__(self, cells: np.ndarray) -> None:
        self.cells = cells

    @staticmethod
    def places(seeds: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
        one, low = np.uint64(1), np.uint64(63)
        return seeds & np.uint64(cells - 1), (one << (seeds >> np.uint64(52) & low)) | (one << (seeds >> np.uint64(58)))

    @classmethod
    def build(cls, seeds: DataFrame, count: int) -> SeedFilter:
        """OR the bits of each cell on the executors and gather the cells, about four seeds to each."""
        size = 1 << max(10, (count // 4).bit_length())
        bit = lambda shift: F.call_function("shiftleft", F.lit(1).cast("bigint"), F.shiftrightunsigned("seed", shift).bitwiseAND(F.lit(63)).cast("int"))
        cells = seeds.groupBy(F.col("seed").bitwiseAND(F.lit(size - 1)).alias("cell")).agg(F.bit_or(bit(52).bitwiseOR(bit(58))).alias("bits")).toPandas()
        filled = np.zeros(size, np.uint64)
        filled[cells["cell"].to_numpy(np.int64)] = cells["bits"].to_numpy(np.int64).view(np.uint64)
        return cls(filled)

    def test(self, seeds: np.ndarray) -> np.ndarray:
        """Whether each seed may be in the filter."""
        cell, bits = self.places(seeds, len(self.cells))
        return self.cells[cell] & bits == bits


def _split(docs: DataFrame, length: int, seeds: DataFrame, filter_seeds: int) -> DataFrame:
    """Per row: its word count, the digest of all its words, and the windows that may repeat."""
    count = seeds.count()
    if count <= filter_seeds:
        shared = docs.sparkSession.sparkContext.broadcast(SeedFilter.build(seeds, count))
        own = F.lit(None).cast("array<bigint>")
    else:
        shared, own = None, F.col("own")
        found = docs.select("doc_id", F.explode(_seeds(length)).alias("seed")).join(seeds, "seed")
        docs = docs.join(found.groupBy("doc_id").agg(F.collect_set("seed").alias("own")), "doc_id", "left")

    @F.pandas_udf("n_words bigint, kept_sha256 string, at array<int>, hash array<bigint>")
    def split(texts: pd.Series, copies: pd.Series, own: pd.Series) -> pd.DataFrame:
        rows = []
        for text, copy, mine in zip(texts, copies, own):
            words = word_hashes(text)
            at = np.zeros(0, np.int64)
            if len(words) >= length and not copy:
                least = window_seeds(words, length)
                if shared is not None:
                    at = np.flatnonzero(shared.value.test(least))
                elif mine is not None:
                    at = np.flatnonzero(np.isin(least, np.asarray(mine, np.int64).view(np.uint64)))
            kept = _NOTHING if copy and len(words) >= length else _digest(_WORD.findall(text))
            rows.append((len(words), kept, at.astype(np.int32), run_hashes(words, length)[at].view(np.int64) if len(at) else at))
        return pd.DataFrame(rows, columns=["n_words", "kept_sha256", "at", "hash"])

    return docs.select("doc_id", "text", "copy", split("text", "copy", own).alias("s")).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "copy", "s.*",
        F.when(F.size("s.at") > 0, F.col("text")).alias("text"))


def _digest(words: list[str]) -> str:
    return hashlib.sha256(" ".join(words).encode()).hexdigest()


def _without(length: int) -> Column:
    @F.pandas_udf("n_removed bigint, kept_sha256 string")
    def without(texts: pd.Series, windows: pd.Series) -> pd.DataFrame:
        rows = []
        for text, at in zip(texts, windows):
            words = _WORD.findall(text)
            kept = keep_uncovered(words, at, length)
            rows.append((len(words) - len(kept), _digest(kept)))
        return pd.DataFrame(rows, columns=["n_removed", "kept_sha256"])

    return without("text", "windows")


def keep_uncovered(words: list[str], windows: np.ndarray, length: int) -> list[str]:
    """The words outside all windows of ``length`` words that start at the given places."""
    edges = np.zeros(len(words) + length + 1, np.int64)
    np.add.at(edges, np.asarray(windows), 1)
    np.add.at(edges, np.asarray(windows) + length, -1)
    return [w for w, n in zip(words, np.cumsum(edges)) if n == 0]


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = PASSAGE_WORDS, filter_seeds: int = FILTER_SEEDS
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256``.

    A word is removed when a window over it also starts in a document with a smaller id. All
    windows are judged on the input. The digest is of the kept words joined by single spaces.
    NULL texts have no words. Rows that share an id do not remove words from each other, and
    rows with a NULL id keep all their words and remove none.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), body(text_col).alias("text"))
    later = stored(copy_groups(rows).where("NOT kept AND doc_id IS NOT NULL").select("doc_id", F.lit(True).alias("copy")).distinct(), "later-copies")
    rows = rows.join(broadcast_if_small(later, BROADCAST_COPIES), "doc_id", "left").withColumn("copy", F.coalesce("copy", F.lit(False)))
    seeds = stored(repeated_seeds(rows.where("NOT copy"), length), "repeated-seeds")
    split = stored(_split(rows, length, seeds, filter_seeds), "split-documents")
    windows = split.where("size(at) > 0 AND doc_id IS NOT NULL").select("row", "doc_id", F.explode(F.arrays_zip("at", "hash")).alias("w")).select("row", "doc_id", "w.at", "w.hash")
    first = windows.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select("hash", "first")
    removed = windows.join(first, "hash").where("first < doc_id").groupBy("row").agg(F.collect_list("at").alias("windows"))
    gone = F.when(F.col("copy") & (F.col("n_words") >= length), F.col("n_words")).otherwise(0).cast("bigint")
    settled = split.where("text IS NULL").select("doc_id", "n_words", gone.alias("n_removed"), "kept_sha256")
    touched = split.where("text IS NOT NULL").join(removed, "row", "left").withColumn("windows", F.coalesce("windows", F.array().cast("array<int>")))
    return settled.unionByName(touched.select("doc_id", "n_words", _without(length).alias("w")).select("doc_id", "n_words", "w.*"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages of earlier documents, and what is left."""
    return remove_repeats(read_input(spark, data_dir, "documents"))
