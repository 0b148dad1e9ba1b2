"""Language identification: exact inference against full enumeration, and accuracy on held-out texts."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from lendwise.llm import word_languages as wl

# Made-up languages, told apart by their syllables.
SYLLABLES = {"aa": ["ka", "to", "mi", "ra"], "bb": ["sch", "en", "ung", "er"], "cc": ["что", "за", "ли", "но"]}
SCHEMA = "doc_id bigint, text string, lang string, score int"


def sentence(rng: random.Random, language: str, words: int = 8) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4))) for _ in range(words)).capitalize() + "."


def document(rng: random.Random, language: str) -> str:
    return " ".join(sentence(rng, language) for _ in range(rng.randint(1, 12)))


def test_inference_matches_enumeration():
    rng = np.random.default_rng(2)
    model = wl.LanguageModel(["a", "b", "c"], np.zeros((3, 1)), rng.normal(size=(3, 3)))
    evidence = rng.random((9, 3)) + 0.01
    first = np.isin(np.arange(9), [0, 1, 5])
    forward, backward = model.passes(evidence, first)
    belief = forward * backward / evidence
    belief /= belief.sum(axis=1, keepdims=True)
    for start, end in [(0, 1), (1, 5), (5, 9)]:
        want = np.zeros((end - start, 3))
        for labels in itertools.product(range(3), repeat=end - start):
            weight = np.prod([evidence[start + i, label] for i, label in enumerate(labels)]) * np.exp(sum(model.transitions[a, b] for a, b in itertools.pairwise(labels)))
            want[range(end - start), labels] += weight
        assert np.allclose(belief[start:end], want / want.sum(axis=1, keepdims=True))


def test_features_are_those_of_each_word_alone():
    together, words, starts = wl.word_features(wl.letter_codes("Één, twee-drie 4 ß!"))
    assert len(starts) == 4
    for i, word in enumerate(["één", "twee", "drie", "ß"]):
        alone, _, _ = wl.word_features(wl.letter_codes(word))
        assert sorted(together[words == i]) == sorted(alone)


def test_long_texts_are_read_whole(monkeypatch):
    rng = random.Random(5)
    model = wl.train([(language, document(rng, language)) for language in SYLLABLES for _ in range(20)])
    text = " ".join([sentence(rng, "aa", 300), sentence(rng, "bb", 700)])
    whole = model.shares([text, "", "x"])
    assert whole[0].round(1).tolist() == [0.3, 0.7, 0] and not whole[1].any()
    monkeypatch.setattr(wl, "PIECE", 50)
    assert np.allclose(model.shares([text, "", "x"]), whole)


@pytest.mark.parametrize("rows", ["all", "none", "no labels"])
def test_documents(spark, rows):
    rng = random.Random(1)
    languages = [*SYLLABLES, "aa"]
    docs = [(i, document(rng, languages[i % 4]), languages[i % 4], 1) for i in range(400)]
    odd = [(1000, None, "aa", 1), (1001, "", "bb", 1), (1002, "12 + 34 = ?", None, 1), (1003, document(rng, "bb"), None, 1), (None, document(rng, "aa"), "aa", 1)]
    table = spark.createDataFrame([(i, t, None if rows == "no labels" else lang, s) for i, t, lang, s in docs + odd], SCHEMA)
    found = wl.identify_languages(table.limit(0) if rows == "none" else table.unionByName(table)).collect()
    if rows != "all":
        assert {(r.lang_pred, r.score) for r in found} <= {("und", 0.0)} and len(found) == (0 if rows == "none" else 810)
        return
    truth = {i: lang for i, _, lang, _ in docs} | {1000: "und", 1001: "und", 1002: "und", 1003: "bb", None: "aa"}
    held = [r for r in found if r.held_out]
    assert len(found) == 810 and len(held) > 100 and all(0 <= r.score <= 1 for r in found)
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in held]) > 0.98
    assert {r.lang_pred for r in found if r.doc_id in (1000, 1001, 1002)} == {"und"}
