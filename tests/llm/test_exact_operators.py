"""Operators with one right answer, against plain Python over the same small rows."""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lendwise.llm import bpe_codec, decontaminate, exact_dedup, repeated_passages, secret_scan, token_counts


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_copy_groups(docs, texts, no_docs):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    want = sorted((i, min(ids), len(ids), i == min(ids), sha(t)) for t, ids in groups.items() for i in ids)
    # A filter of a single cell flags every row, and the result stays the same.
    for cells in (exact_dedup.FILTER_CELLS, 1):
        assert rows(exact_dedup.copy_groups(docs, cells=cells), "*") == want
    kept = exact_dedup.drop_copies(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert rows(kept, "doc_id") == sorted((min(ids),) for ids in groups.values())
    assert exact_dedup.copy_groups(no_docs).count() == exact_dedup.drop_copies(no_docs).count() == 0


def test_secret_spans_and_ledger(spark, tmp_path):
    # Made-up credentials.
    texts = {
        1: "é🙂 api_key = 'abcdef123' and password:short token=secret: abcdefgh", 2: "AKIA" + "Z" * 16 + " AKIASHORT", 3: "f" * 24 + "x" + "0" * 23,
        4: None, 5: "PASSWORD=aaaaaa token : 'bbbbbb", 6: "token=" + "0123456789abcdef" * 2, 7: "x" * 300_000 + " secret=longenough",
    }
    versions = spark.createDataFrame([(f"file{i}", i, t) for i, t in texts.items()], "path string, version int, text string")
    ledger = secret_scan.BlobLedger(spark, str(tmp_path / "ledger"))
    found = {r.path: r.spans for r in secret_scan.secret_report(ledger.scan(versions, ["path", "version"])).collect()}
    assert found == {
        "file1": "assign:3:23,assign:44:56", "file2": "access:0:20", "file3": "hex:0:24", "file4": "",
        "file5": "assign:0:15,assign:16:31", "file6": "assign:0:38,hex:6:38", "file7": "assign:300001:300018",
    }
    scanned = ledger.rows().count()
    moved = versions.withColumn("version", F.col("version") + 1).unionByName(spark.createDataFrame([("new", 1, "token=zzzzzzz")], versions.schema))
    again = secret_scan.secret_report(ledger.scan(moved, ["path", "version"])).collect()
    assert ledger.rows().count() == scanned + 1, "known blobs are not scanned again"
    assert {r.path: r.spans for r in again} == found | {"new": "assign:0:13"}
    ledger.scan(versions, ["path", "version"], rule_version="2")
    assert ledger.rows().where("rule_version = '2'").count() == scanned, "a new rule version scans every blob again"


def leaks(text: str | None, items: dict[int, str | None]):
    def cut(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    words, hit, found = cut(text), set(), set()
    for item, t in items.items():
        w = cut(t)
        for window in [w[i : i + 10] for i in range(max(1, len(w) - 9))] if w else []:
            for i in range(len(words) - len(window) + 1):
                if words[i : i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    found.add(str(item))
    return len(words), len(hit), len(found), sha(",".join(sorted(found))), bool(hit)


def test_contamination(spark, docs, texts, no_docs):
    items = {1: texts[9][-90:].upper(), 2: "One, two THREE", 3: None, 4: "...", 5: "ha " * 12, 10: texts[14], 11: "ÉA éa"}
    extra = docs.unionByName(spark.createDataFrame([(20, "Éa éa ÉA, éA", "fr", "", 0, 0, "")], docs.schema))
    benchmark = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    got = rows(decontaminate.contamination(extra, benchmark), "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert got == sorted((i, *leaks(t, items)) for i, t in (texts | {20: "Éa éa ÉA, éA"}).items())
    clean = decontaminate.drop_contaminated(extra, benchmark)
    assert clean.columns == docs.columns and rows(clean, "doc_id") == [(g[0],) for g in got if not g[-1]]
    assert decontaminate.contamination(no_docs, benchmark).count() == 0
    assert not decontaminate.contamination(docs, benchmark.where("item_id = 3")).where("contaminated").count()


def test_contamination_of_rows_that_share_an_id_or_have_none(spark):
    passage = "one two three four five six seven eight nine ten"
    given = [(1, f"a {passage}"), (1, f"a {passage}"), (2, passage), (2, "clean"), (None, passage), (None, "clean"), (3, "clean")]
    docs = spark.createDataFrame(given, "doc_id bigint, text string")
    found = decontaminate.contamination(docs, spark.createDataFrame([(7, passage)], "item_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_hit) for r in found) == [(0, 0), (0, 10), (1, 10), (1, 10), (2, 0), (2, 10), (3, 0)]


def test_proximity_matches(spark):
    corpus = spark.createDataFrame([(1, "a rare b gem c"), (2, "rare x y gem"), (3, "gem a b c d e f g rare"), (4, "rare b gem")], "doc_id bigint, text string")
    tokens = corpus.select("doc_id", decontaminate.words("text").alias("words"))
    rare = spark.createDataFrame([("rare b gem", 2, "rare", 0), ("rare b gem", 2, "gem", 2)], "phrase string, wanted int, term string, offset int")
    index = decontaminate.postings(tokens, rare.select("term"))
    assert rows(decontaminate.proximity_matches(index, rare), "doc_id", "shift") == [(1, 0), (2, 1), (4, 0)]


@pytest.mark.parametrize("filter_seeds", [repeated_passages.FILTER_SEEDS, 0])
def test_removed_passages(docs, texts, no_docs, filter_seeds):
    def cut(t):
        return re.findall(r"[^\x20\x09-\x0D]+", t or "")

    first: dict = {}
    for i, t in texts.items():
        for k in range(len(cut(t)) - 12):
            key = tuple(cut(t)[k : k + 13]) if len(cut(t)) < 5000 else (i, k)
            first[key] = min(first.get(key, i), i)
    want = []
    for i, t in texts.items():
        words, gone = cut(t), set()
        for k in range(len(words) - 12 if len(words) < 5000 else 0):
            if first[tuple(words[k : k + 13])] < i:
                gone.update(range(k, k + 13))
        want.append((i, len(words), len(gone), sha(" ".join(w for k, w in enumerate(words) if k not in gone))))
    assert rows(repeated_passages.remove_repeats(docs, filter_seeds=filter_seeds), "*") == sorted(want)
    assert sum(w[2] > 0 for w in want) >= 3
    assert repeated_passages.remove_repeats(no_docs).count() == 0


ODD = ["", " ", "  a  b ", "\n\n", "don't we'll", "x" * 5000, "é́🙂　\x00\x85|>", "<|endoftext|>a<|endoftext|>", "<s> <0x0A>", "1234 56.7", "▁▁a", " " * 300]


def test_byte_codec_matches_the_library(spark, texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = bpe_codec.default_vocabulary()
    library = tokenizers.Tokenizer.from_file(path)
    given = [*ODD, *(t or "" for t in texts.values())]
    want = [library.encode(t, add_special_tokens=False).ids for t in given]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(given)] + [(99, None)], "doc_id bigint, text string")
    got = rows(bpe_codec.round_trip(df, path), "*")
    assert got == [(i, len(ids), sha(",".join(map(str, ids))), sha(t)) for i, (ids, t) in enumerate(zip(want, given))] + [(99, 0, sha(""), sha(""))]
    back = df.select("text", bpe_codec.decode_column(bpe_codec.encode_column("text", path), path).alias("back"))
    assert not back.where("coalesce(text, '') <> back").count()
    assert bpe_codec.codec(path).decode([bpe_codec.codec(path).ids["\xc3"]]) == "�"


def test_token_ids_of_a_batch_leave_in_parts():
    path, texts = bpe_codec.default_vocabulary(), ["one two " * 100_000, "", "three " * 100_000, "four"]
    parts = [part.to_pylist() for part in bpe_codec.encode_batch(pa.array(texts), path)]
    assert [len(part) for part in parts] == [3, 1]
    assert [ids for part in parts for ids in part] == list(bpe_codec.codec(path).encode(texts))


def test_token_counts_match_the_library_at_every_prefix(spark, texts):
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    given = [*ODD, *(t or "" for t in texts.values())]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(given)] + [(99, None)], "doc_id bigint, text string")
    got = {r.doc_id: r for r in token_counts.prefix_counts(df, path, limit=50).collect()}
    assert (got[99].n_bytes, got[99].n_tokens, got[99].over_limit) == (0, 0, False)
    for i, text in enumerate(given):
        n = len(library.encode(text))
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len(text.encode()), n, n > 50)
        for k in range(min(len(text), 40) + 1):
            assert token_counts.count_at(got[i].steps, k) == len(library.encode(text[:k]))
        if n > 50:
            assert len(library.encode(text[: got[i].fitting_chars])) <= 50
