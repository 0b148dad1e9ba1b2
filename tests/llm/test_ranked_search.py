"""Ranked search against a plain scan over the same small rows."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lendwise.llm import ranked_search


def plain_search(docs: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    counted = [(i, Counter(terms(t))) for i, t in docs]
    n_all, length_all = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    found = []
    for item, text in items:
        scores = []
        for i, c in counted:
            m = 100 - 90 + 90 * c.total() * n_all // length_all
            score = sum(math.floor(1000 * math.log((2 * n_all + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) & c.keys())
            if score > 0:
                scores.append((-score, i))
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("query_bytes", [ranked_search.QUERY_BYTES, 500])
def test_search_matches_a_plain_scan(spark, docs, texts, monkeypatch, query_bytes):
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", query_bytes)
    monkeypatch.setattr(ranked_search, "BLOCK_DOCUMENTS", 5)
    items = [(1, texts[1]), (2, "One, two! THREE_ha"), (3, None), (4, "..."), (5, texts[8][300:] + " ha"), (6, texts[7][:2000]), (7, "absent")]
    benchmark = spark.createDataFrame(items, "item_id int, text string").withColumn("rank", F.lit("x"))
    for top in (3, 10):
        found = ranked_search.search(docs, benchmark.unionByName(benchmark), top=top)
        assert sorted(map(tuple, found.collect())) == plain_search(list(texts.items()), items, top)


def test_repeated_rows_and_empty_tables(spark, docs, texts, no_docs):
    items = spark.createDataFrame([(1, "one three")], "item_id int, text string")
    found = ranked_search.search(docs.unionByName(docs), items, top=3)
    assert sorted(map(tuple, found.collect())) == plain_search([*texts.items()] * 2, [(1, "one three")], 3)
    assert ranked_search.search(no_docs, items).count() == ranked_search.search(docs, items.limit(0)).count() == 0
