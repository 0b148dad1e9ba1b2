"""Benchmark decontamination with a positional inverted index.

A benchmark item is searched for window by window: every run of ten consecutive words, or the
whole item when it is shorter. The corpus is indexed for the rarest terms of each window only,
by their frequency in the whole corpus. An index row is a posting: term, document, position.

Subtracting a term's offset in the window from its position gives the place where the window
would start. Documents whose offset-adjusted posting lists meet at one place are candidates,
and comparing the words there confirms an exact phrase. Lists that meet within a few words of
each other are proximity matches, which catch passages with a word inserted or left out.

Words are runs of ASCII letters, ASCII digits and all non-ASCII characters, with A to Z in
lower case. The benchmark is broadcast only when its row count is under a fixed bound; beyond
it the same joins shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm.common import body, broadcast_if_small, stored
from lendwise.sources.tables import read_input

WINDOW_WORDS = 10
RAREST_TERMS = 2
# Benchmark-side tables with more rows than this are shuffled, not broadcast (about 20 MB).
BROADCAST_ROWS = 200_000

_NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: str | Column) -> Column:
    """The words of a text in order; NULL has none."""
    t = body(text)
    # lower() also changes non-ASCII letters, so it serves pure ASCII texts only.
    lowered = F.when(F.octet_length(t) == F.length(t), F.lower(t)).otherwise(F.translate(t, _UPPER, _LOWER))
    return F.array_remove(F.split(lowered, _NOT_WORD), "")


def benchmark_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text", size: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of all items: ``phrase``, its ``n`` words and the ``items`` that hold it."""
    tokens = items.select(F.col(id_col).alias("item_id"), words(text_col).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - (size - 1), F.lit(1)))
    return (
        tokens.select("item_id", "w", F.explode(starts).alias("at"))
        .select("item_id", F.slice("w", F.col("at"), F.lit(size)).alias("w"))
        .groupBy(F.array_join("w", " ").alias("phrase"), F.size("w").alias("n"))
        .agg(F.collect_set("item_id").alias("items"))
    )


def rarest_terms(windows: DataFrame, corpus: DataFrame, terms: int = RAREST_TERMS) -> DataFrame:
    """The rarest terms of each window by corpus frequency: ``phrase``, ``term``, ``offset``, ``wanted``.

    Windows with a term that the corpus lacks cannot occur and are left out. ``wanted`` is
    how many terms the window has here; a repeated term counts once, at its first place.
    """
    spots = windows.select("phrase", F.posexplode(F.split("phrase", " ")).alias("offset", "term")).groupBy("phrase", "term").agg(F.min("offset").alias("offset"))
    vocabulary = stored(spots.select("term").distinct(), "benchmark-terms")
    counts = corpus.select(F.explode("words").alias("term")).join(
        broadcast_if_small(vocabulary, BROADCAST_ROWS), "term").groupBy("term").count()
    ranked = spots.join(counts, "term", "left").groupBy("phrase").agg(
        F.array_sort(F.collect_list(F.struct("count", "term", "offset"))).alias("by_count"),
        F.count("count").alias("known"))
    return (
        ranked.where(F.col("known") == F.size("by_count"))
        .select("phrase", F.slice("by_count", 1, terms).alias("rare"))
        .select("phrase", F.size("rare").alias("wanted"), F.inline("rare"))
        .select("phrase", "wanted", "term", "offset")
    )


def postings(corpus: DataFrame, terms: DataFrame) -> DataFrame:
    """Inverted index of ``corpus`` for the given ``term`` rows: ``term``, ``doc_id``, ``position`` from 0."""
    places = corpus.select("doc_id", F.posexplode("words").alias("position", "term"))
    return places.join(broadcast_if_small(terms, BROADCAST_ROWS), "term").select("term", "doc_id", "position")


def phrase_candidates(index: DataFrame, rare: DataFrame) -> DataFrame:
    """Places where all offset-adjusted lists of a window meet: ``phrase``, ``doc_id``, ``start``."""
    return (
        index.join(broadcast_if_small(rare, BROADCAST_ROWS), "term")
        .groupBy("phrase", "doc_id", (F.col("position") - F.col("offset")).alias("start"))
        .agg(F.count(F.lit(1)).alias("found"), F.first("wanted").alias("wanted"))
        # Rows that share an id add up, so there can be more than wanted.
        .where("found >= wanted AND start >= 0")
        .select("phrase", "doc_id", "start")
    )


def proximity_matches(index: DataFrame, rare: DataFrame, slop: int = 3) -> DataFrame:
    """Documents where the two rarest terms of a window lie up to ``slop`` words off their distance.

    Returns ``phrase``, ``doc_id`` and ``shift``, the smallest deviation (0 for a phrase
    candidate). Windows with a single distinct term have none. Starts are compared by blocks
    of ``slop`` + 1 words and their neighbours, so frequent terms form no pairs of all positions.
    """
    block = slop + 1
    starts = index.join(rare.where("wanted > 1"), "term").select(
        "phrase", "doc_id", "term", (F.col("position") - F.col("offset")).alias("start"))
    spread = starts.withColumn("block", F.explode(F.array(*[F.floor(F.col("start") / block) + d for d in (-1, 0, 1)])))
    here = starts.withColumn("block", F.floor(F.col("start") / block))
    a, b = here.alias("a"), spread.alias("b")
    gap = F.abs(F.col("a.start") - F.col("b.start"))
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("phrase", "doc_id", "block")]
    return (
        a.join(b, [*same, F.col("a.term") < F.col("b.term"), gap <= slop])
        .groupBy("a.phrase", "a.doc_id").agg(F.min(gap).alias("shift"))
    )


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    size: int = WINDOW_WORDS,
) -> DataFrame:
    """One row per document: its words, how many lie in benchmark windows, and which items leaked.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256``,
    ``contaminated`` and ``item_ids`` (sorted as strings). NULL and empty texts have no
    words; an item without words matches nothing; an empty benchmark leaves every document
    clean. Repeated items are reported once each. Ids should be unique: rows that share one
    are each judged by their own text.
    """
    corpus = docs.select(F.col(id_col).alias("doc_id"), words(text_col).alias("words"))
    windows = stored(benchmark_windows(benchmark, item_col, "text", size), "benchmark-windows")
    rare = stored(rarest_terms(windows, corpus), "rarest-terms")
    index = stored(postings(corpus, stored(rare.select("term").distinct(), "index-terms")), "postings")
    places = (
        phrase_candidates(index, rare)
        .join(broadcast_if_small(windows, BROADCAST_ROWS), "phrase")
        .groupBy("doc_id").agg(F.collect_set(F.struct("start", "n", "phrase", "items")).alias("places"))
    )
    found = F.filter("places", lambda p: F.array_join(F.slice("words", p["start"] + 1, p["n"]), " ") == p["phrase"])
    hit = F.array_distinct(F.flatten(F.transform("found", lambda p: F.sequence(p["start"], p["start"] + p["n"] - 1))))
    items = F.array_sort(F.array_distinct(F.flatten(F.transform("found", lambda p: F.transform(p["items"], lambda i: i.cast("string"))))))
    # Only the ids are broadcast: the places of a long document can be many. Documents without
    # any are not shuffled.
    places = stored(places, "candidate-places")
    places = places.withColumnRenamed("doc_id", "place_id")
    ids = broadcast_if_small(places.select("place_id"), BROADCAST_ROWS)
    same = F.col("doc_id").eqNullSafe(F.col("place_id"))
    judged = corpus.join(ids, same, "left_semi").join(places, same, "left").drop("place_id").unionByName(
        corpus.join(ids, same, "left_anti"), allowMissingColumns=True)
    return (
        judged.select("doc_id", F.size("words").cast("bigint").alias("n_words"), F.coalesce(found, F.array()).alias("found"))
        .select("doc_id", "n_words", F.size(hit).cast("bigint").alias("n_hit"), items.alias("item_ids"))
        .select(
            "doc_id", "n_words", "n_hit",
            F.size("item_ids").cast("bigint").alias("n_items"),
            F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
            (F.col("n_hit") > 0).alias("contaminated"),
            "item_ids",
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without any benchmark passage, all columns unchanged.

    Rows that share an id go together; rows with a NULL id stay.
    """
    leaks = stored(contamination(docs, benchmark, id_col, text_col).where("contaminated").select("doc_id").distinct(), "leaks")
    return docs.join(broadcast_if_small(leaks, BROADCAST_ROWS), docs[id_col] == leaks["doc_id"], "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far every document repeats passages of the benchmark items."""
    return contamination(read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "benchmark"))
