"""Ranked lexical search with bit-sliced Bloom signatures.

The index holds blocks of documents of similar size. Each document sets bits for its terms in a
Bloom filter, once more for every count that the term reaches. A block stores these filters by
bit position: one slice holds the same bit of all its documents. Joining the slices of a query
term gives the documents that may hold it, never fewer, so the weighted sum over the terms of a
query is an upper bound of every document's score.

A search scores the documents with the highest bounds exactly. The lowest of their best scores
is what any other document has to reach, and all whose bound does so are scored exactly as well.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise.llm.common import body, stored
from lendwise.llm.prefix_bpe import in_groups
from lendwise.llm.shingles import mix, word_hashes
from lendwise.session import run_dir
from lendwise.sources.tables import read_input

TOP = 10
# Counts of a term that have a filter entry of their own.
COUNT_STEPS = np.array([1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 64, 128, 256, 1024])
BITS_PER_ENTRY, SLICES_PER_ENTRY = 24, 8
# Documents of a block, and its size in bits.
BLOCK_DOCUMENTS, BLOCK_BITS = 1024, 2**24
# Queries are searched together up to so many bytes of text, which bounds what each task holds.
QUERY_BYTES = 16_000_000
BROADCAST_PAIRS = 500_000

# Letters and digits stay, A-Z in lower case, and so do all bytes of other characters. The rest separates terms.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def term_text(text: str) -> bytes:
    """The terms of a text in UTF-8, in order, with spaces between them."""
    return text.encode().translate(_TERM_BYTES)


def entry_hashes(text: str) -> tuple[int, np.ndarray]:
    """The number of terms of a text, and one hash for each count step that each distinct term reaches."""
    words = word_hashes(term_text(text).decode())
    terms, counts = np.unique(words, return_counts=True)
    steps = np.searchsorted(COUNT_STEPS, counts, "right")
    nth = np.arange(steps.sum()) - np.repeat(np.cumsum(steps) - steps, steps)
    return len(words), _entries(np.repeat(terms, steps), nth)


def _entries(terms: np.ndarray, step: np.ndarray | int) -> np.ndarray:
    return mix(terms + np.asarray(step, np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _slices(entries: np.ndarray, width: int) -> np.ndarray:
    """The slices, out of ``width``, that each entry sets: one row per entry."""
    first, step = entries & np.uint64(0xFFFFFFFF), (entries >> np.uint64(32)) | np.uint64(1)
    return (first[:, None] + step[:, None] * np.arange(SLICES_PER_ENTRY, dtype=np.uint64)) % np.uint64(width)


def signature_blocks(docs: DataFrame) -> DataFrame:
    """The index of ``docs`` (``doc_id``, ``text``): ids and term counts of the documents of each block, and its slices.

    Documents without terms are left out.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = iter(batch["doc_id"].to_list())
            for group in in_groups(batch["text"], 4_000_000):
                signed = [(next(ids), *entry_hashes(text)) for text in group]
                signed = sorted((s for s in signed if s[1]), key=lambda s: len(s[2]))
                while signed:
                    # Ordered by size, the last document of a block sets the width of its filters.
                    size = next((n for n, s in enumerate(signed[:BLOCK_DOCUMENTS]) if n and (n + 1) * len(s[2]) * BITS_PER_ENTRY > BLOCK_BITS), BLOCK_DOCUMENTS)
                    yield pd.DataFrame([_block(signed[:size])])
                    signed = signed[size:]

    return docs.mapInPandas(blocks, f"ids array<{id_type}>, lengths array<bigint>, width int, slices binary")


def _block(signed: list[tuple]) -> dict:
    width = len(signed[-1][2]) * BITS_PER_ENTRY
    bits = np.zeros((width, len(signed)), bool)
    for i, (_, _, entries) in enumerate(signed):
        bits[_slices(entries, width), i] = True
    return {"ids": [s[0] for s in signed], "lengths": [s[1] for s in signed], "width": width, "slices": np.packbits(bits, axis=1).tobytes()}


def document_frequencies(docs: DataFrame, vocabulary: frozenset[bytes]) -> dict[bytes, int]:
    """How many documents hold each term of ``vocabulary``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(vocabulary.intersection(term_text(text).split()))
        yield pd.DataFrame({"term": list(found), "n": list(found.values())})

    return {bytes(r.term): r.n for r in docs.select("text").mapInPandas(count, "term binary, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect()}


@dataclass
class Queries:
    """Weighted terms of some queries, with the corpus counts that scores need."""

    weights: list[dict[bytes, int]]
    n_documents: int
    n_terms: int

    def share(self, count: np.ndarray | int, length: np.ndarray | int) -> np.ndarray | int:
        """What a term adds for each unit of its weight, by its count in a document of ``length`` terms."""
        return 1_000_000_000 * count // (1000 * count + 8 * (10 + 90 * length * self.n_documents // self.n_terms))

    def score(self, query: int, counts: Counter[bytes], length: int) -> int:
        """The exact score of a document."""
        return sum(w * self.share(counts[t], length) for t, w in self.weights[query].items() if t in counts)

    def flat(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query number, term hash and weight of every term with a weight, by query."""
        rows = [(i, t, w) for i, terms in enumerate(self.weights) for t, w in terms.items() if w]
        return np.array([r[0] for r in rows], int), word_hashes(b" ".join(r[1] for r in rows).decode()), np.array([r[2] for r in rows], float)


def upper_bounds(queries: Queries, flat: tuple[np.ndarray, np.ndarray, np.ndarray], lengths: np.ndarray, width: int, slices: bytes) -> np.ndarray:
    """For each query and document of a block, a number that the score doesn't exceed."""
    query, terms, weights = flat
    by_bit = np.frombuffer(slices, np.uint8).reshape(width, -1)
    bounds = np.zeros((len(queries.weights), len(lengths)), np.int64)
    below = np.zeros(len(lengths), np.int64)
    for step, most in enumerate([*(COUNT_STEPS[1:] - 1), 2**32]):
        if not len(terms):
            break
        distinct, place = np.unique(terms, return_inverse=True)
        present = np.bitwise_and.reduce(by_bit[_slices(_entries(distinct, step), width)], axis=1)
        held = np.unpackbits(present, axis=1, count=len(lengths))
        firsts = np.flatnonzero(np.diff(query, prepend=-1))
        share = queries.share(most, lengths)
        for a, b in pairwise([*firsts, len(query)]):
            bounds[query[a]] += (weights[a:b] @ held[place[a:b]].astype(float)).astype(np.int64) * (share - below)
        below = share
        more = present.any(axis=1)[place]
        query, terms, weights = query[more], terms[more], weights[more]
    return bounds


def stored_blocks(docs: DataFrame) -> DataFrame:
    """The index of ``docs``, written to the shared scratch area.

    A block takes up to megabytes, so a session of its own hands Python only a few at once.
    """
    blocks, path = signature_blocks(docs), run_dir(docs.sparkSession, "signature-blocks")
    blocks.write.parquet(path)
    session = docs.sparkSession.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "8")
    return session.read.schema(blocks.schema).parquet(path)


def _ranked(rows: DataFrame, by: str, top: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc(by), F.asc("doc_id"))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def highest_bounds(blocks: DataFrame, queries: Queries, top: int) -> DataFrame:
    """The documents with the highest bounds of each query: ``query``, ``doc_id`` and ``bound``."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        flat, best = queries.flat(), None
        for batch in batches:
            for b in batch.itertuples():
                bounds = upper_bounds(queries, flat, np.asarray(b.lengths), b.width, b.slices)
                ids = np.broadcast_to(np.asarray(b.ids), bounds.shape)
                if best:
                    bounds, ids = np.hstack([best[0], bounds]), np.hstack([best[1], ids])
                keep = np.argsort(-bounds, axis=1, kind="stable")[:, :top]
                best = np.take_along_axis(bounds, keep, 1), np.take_along_axis(ids, keep, 1)
        if best:
            query, place = np.nonzero(best[0])
            yield pd.DataFrame({"query": query, "doc_id": best[1][query, place], "bound": best[0][query, place]})

    id_type = blocks.schema["ids"].dataType.elementType.simpleString()
    return _ranked(blocks.mapInPandas(search, f"query int, doc_id {id_type}, bound bigint"), "bound", top)


def reaching(blocks: DataFrame, queries: Queries, least: np.ndarray) -> DataFrame:
    """All documents whose bound is at least what their query asks for: ``query`` and ``doc_id``."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        flat = queries.flat()
        for batch in batches:
            for b in batch.itertuples():
                query, place = np.nonzero(upper_bounds(queries, flat, np.asarray(b.lengths), b.width, b.slices) >= least[:, None])
                yield pd.DataFrame({"query": query, "doc_id": np.asarray(b.ids)[place]})

    id_type = blocks.schema["ids"].dataType.elementType.simpleString()
    return blocks.mapInPandas(search, f"query int, doc_id {id_type}")


def exact_scores(pairs: DataFrame, docs: DataFrame, queries: Queries) -> DataFrame:
    """The scores above 0 of the stored ``pairs`` of ``query`` and ``doc_id``."""
    vocabulary = frozenset().union(*queries.weights)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, wanted in zip(batch["doc_id"], batch["text"], batch["queries"]):
                terms = term_text(text).split()
                counts = Counter(filter(vocabulary.__contains__, terms))
                rows += [(q, doc_id, queries.score(q, counts, len(terms))) for q in wanted]
            yield pd.DataFrame(rows, columns=["query", "doc_id", "score"])

    wanted = pairs.groupBy(F.col("doc_id").alias("wanted_id")).agg(F.collect_set("query").alias("queries"))
    if pairs.limit(BROADCAST_PAIRS + 1).count() <= BROADCAST_PAIRS:
        wanted = F.broadcast(wanted)
    texts = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted_id"))).select("doc_id", "text", "queries")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInPandas(score, f"query int, doc_id {id_type}, score bigint").where("score > 0")


def search(docs: DataFrame, items: DataFrame, top: int = TOP, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``top`` documents of each item by score: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    The score of a document grows with the rarity of the terms that it shares with the item and
    with their counts, less so in long documents. Equal scores rank by ascending id, and
    documents that share no weighted term are left out.

    NULL texts have no terms, so they neither find nor are found. Repeated documents are
    documents of their own; equal items are searched once, and items that share only their id
    each have their own ranks.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("doc_id"), body(text_col).alias("text"))
    items = stored(items.select(F.col(item_id_col).alias("item_id"), body(item_text_col).alias("text")).distinct(), "search-items")
    blocks = stored_blocks(docs)
    size = blocks.agg(F.sum(F.size("ids")).alias("documents"), F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, x: a + x)).alias("terms")).first()
    groups = math.ceil((items.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0) / QUERY_BYTES) if size.documents else 0

    found = spark.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score bigint")
    for group in range(groups):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).collect()
        terms = [frozenset(term_text(r.text).split()) for r in chosen]
        frequency = document_frequencies(docs, frozenset().union(*terms))
        weight = {t: math.floor(1000 * math.log((2 * size.documents + 2) / (2 * n + 1))) for t, n in frequency.items()}
        queries = Queries([{t: weight[t] for t in ts if t in weight} for ts in terms], size.documents, size.terms)

        first = exact_scores(stored(highest_bounds(blocks, queries, top), "highest-bounds"), docs, queries)
        least = np.ones(len(chosen), np.int64)
        for r in first.groupBy("query").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("least")).collect():
            if r.n >= top:
                least[r.query] = r.least
        scores = exact_scores(stored(reaching(blocks, queries, least), "search-candidates"), docs, queries)
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(chosen)], f"query int, item_id {items.schema['item_id'].dataType.simpleString()}")
        ranked = _ranked(scores, "score", top).join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
        found = found.unionByName(stored(ranked, "search-results"))
    return found


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that are lexically closest to each benchmark item."""
    return search(read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "benchmark"))
