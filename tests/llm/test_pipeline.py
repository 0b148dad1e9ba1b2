"""The corpus pipeline over odd rows: what each stage drops and what stays."""

from __future__ import annotations

import os

import corpus_pipeline
from tests.llm.conftest import prose


def test_stages_drop_what_they_should(spark, texts, tmp_path):
    # Made-up sentences, toxic and not, to learn from.
    rude = ["You are a stupid idiot.", "Shut up, you worthless fool.", "Nobody likes you, idiot."]
    kind = ["The garden is lovely today.", "We walked along the river.", "She reads a book at night."]
    labelled = {100 + i: f"{prose(i, 12)}. {(rude if i % 2 else kind)[i % 3]} {prose(i + 50, 10)}." for i in range(60)}
    leak = prose(900, 40)
    docs = texts | labelled | {200: f"{prose(901, 30)} {leak} {prose(902, 30)}"}
    spark.createDataFrame([(i, t, "en", 1) for i, t in docs.items()], "doc_id bigint, text string, lang string, component int").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, i % 2) for i in labelled] + [(1, None)], "doc_id bigint, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, leak), (2, None)], "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert 200 not in found, "a benchmark passage"
    assert {1, 4, 6, 7, 8, 9, 10, 11, 14} <= found.keys() and not {2, 3, 5, 12} & found.keys(), "one of each group of copies"
    kept = [i for i in labelled if i in found]
    assert sum(i % 2 for i in kept) <= 5 and sum(1 - i % 2 for i in kept) >= 25
    assert found[4].n_tokens == 0 and found[1].n_tokens == len(found[1].token_ids) > 200 and found[1].component == 1
    assert os.environ["TOKENIZER_DIR"]
