"""Language identification for texts that switch between languages.

A linear-chain conditional random field labels every word with a language. A word is scored by
its affixes, its letter n-grams and the word itself, as the lexicon of the training texts knows
it; learned transitions say how readily languages change from one word to the next. The
forward-backward algorithm gives the probability of each language at each word, and a text has
the language with the largest share over all its words.
"""

from __future__ import annotations

import functools
import random
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise.llm.common import body
from lendwise.llm.prefix_bpe import in_groups
from lendwise.llm.shingles import mix
from lendwise.sources.tables import read_input

UNKNOWN = "und"
# The model learns from at most this many texts of a language, and one excerpt of each.
SAMPLE_TEXTS, EXCERPT = 120, 1000
NGRAMS = (2, 3, 4)
# Features share this many weights per language by their hashes.
WEIGHTS = 2**18
STEPS, RATE, DECAY = 40, 0.1, 1e-6
# Characters whose features are held at once.
PIECE = 1_000_000
SENTENCE_END = re.compile(r"(?<=[.!?])\s+")


@functools.cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def letter_codes(text: str) -> np.ndarray:
    """The code points of the lower-cased text with 0 for all that is no letter, and one 0 around it."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(_letters()[codes], codes, 0).astype(np.uint64)


def word_features(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The weight number and the word of each feature, and where the words start.

    The 0 beside a word is part of its n-grams, so those at its ends are its affixes.
    """
    inside = codes > 0
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    if not len(starts):
        return starts, starts, starts
    word = np.zeros(len(codes), np.int64)
    word[starts] = 1
    word = np.cumsum(word) - 1
    letters = np.flatnonzero(inside)
    place = (letters - starts[word[letters]]).astype(np.uint64)
    whole = np.add.reduceat(mix(codes[letters] + (place << np.uint64(32))), np.searchsorted(letters, starts))
    hashes, owners = [whole], [np.arange(len(starts))]
    for n in NGRAMS:
        # Only the first and the last character may lie outside the word.
        middle = np.logical_and.reduce([inside[i : len(codes) - n + 1 + i] for i in range(1, n - 1)]) if n > 2 else inside[:-1] | inside[1:]
        at = np.flatnonzero(middle)
        hashes.append(sum((codes[at + i] << np.uint64(21 * i % 64) for i in range(n)), np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15))
        owners.append(word[at + 1])
    return (mix(np.concatenate(hashes)) % np.uint64(WEIGHTS)).astype(np.int64), np.concatenate(owners), starts


def messages(evidence: np.ndarray, change: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each word, the weight of all labellings of its text up to it, by its own label and scaled to a sum of 1.

    ``evidence`` holds a weight for each word and label, ``change`` one for each pair of labels
    and ``first`` marks the words that start a text. Words are handled in rows of equal length,
    all rows at once: first for every label that may stand before a row, then for the real one.
    """
    n, k = evidence.shape
    length = max(1, int(np.sqrt(n)))
    rows = -(-n // length)
    padded = np.ones((rows * length, k))
    padded[:n] = evidence
    padded = padded.reshape(rows, length, k)
    reset = np.zeros(rows * length, bool)
    reset[:n] = first
    reset = reset.reshape(rows, length)

    through = np.broadcast_to(np.eye(k), (rows, k, k))
    for i in range(length):
        through = np.where(reset[:, i, None, None], 1.0, through @ change) * padded[:, i, None, :]
        through = through / through.sum(axis=(1, 2), keepdims=True)
    before = np.ones((rows, k))
    for r in range(1, rows):
        before[r] = before[r - 1] @ through[r - 1]
        before[r] /= before[r].sum()
    found = np.empty_like(padded)
    for i in range(length):
        before = np.where(reset[:, i, None], 1.0, before @ change) * padded[:, i]
        before /= before.sum(axis=1, keepdims=True)
        found[:, i] = before
    return found.reshape(-1, k)[:n]


@dataclass
class LanguageModel:
    """Feature weights by language, and the weights of changing from one language to another."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def evidence(self, features: np.ndarray, words: np.ndarray, n_words: int) -> np.ndarray:
        """The weight of each language at each word, 1 for the best."""
        scores = np.stack([np.bincount(words, w[features], n_words) for w in self.weights], axis=1)
        # The floor keeps a long word from ruling a language out beyond what doubles can hold.
        return np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -50))

    def passes(self, evidence: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward and backward messages; both include the evidence of the word itself."""
        change = np.exp(self.transitions)
        last = np.append(first[1:], True)
        return messages(evidence, change, first), messages(evidence[::-1], change.T, last[::-1])[::-1]

    def shares(self, texts: list[str]) -> np.ndarray:
        """The mean probability of each language over the words of each text; zeros without words."""
        evidence, counts = [], []
        for text in texts if self.languages else []:
            codes, n, start = letter_codes(text), 0, 0
            while start < len(codes) - 1:
                rest = codes[start + PIECE :]
                end = start + PIECE + int((rest == 0).argmax()) + 1 if len(rest) else len(codes)
                features, words, starts = word_features(codes[start:end])
                if len(starts):
                    evidence.append(self.evidence(features, words, len(starts)))
                n, start = n + len(starts), end - 1
            counts.append(n)
        shares = np.zeros((len(texts), len(self.languages)))
        if evidence:
            evidence, text = np.concatenate(evidence), np.repeat(np.arange(len(texts)), counts)
            forward, backward = self.passes(evidence, np.diff(text, prepend=-1) > 0)
            belief = forward * backward / evidence
            belief /= belief.sum(axis=1, keepdims=True)
            for i, b in enumerate(belief.T):
                shares[:, i] = np.bincount(text, b, len(texts)) / np.maximum(counts, 1)
        return shares


def train(texts: Iterable[tuple[str, str]]) -> LanguageModel:
    """A model from pairs of language and text.

    The sentences of all texts are mixed into one text that switches languages, on which the
    likelihood of the labels is maximised with Adam steps.
    """
    sentences = sorted((language, s) for language, text in texts for s in SENTENCE_END.split(text))
    random.Random(0).shuffle(sentences)
    languages = sorted({language for language, _ in sentences})
    k = len(languages)
    model = LanguageModel(languages, np.zeros((k, WEIGHTS)), np.zeros((k, k)))
    cut = [(language, word_features(letter_codes(s))) for language, s in sentences]
    counts = [len(starts) for _, (_, _, starts) in cut]
    n = sum(counts)
    if not n:
        return model
    offsets = np.cumsum([0, *counts[:-1]])
    features = np.concatenate([f for _, (f, _, _) in cut])
    words = np.concatenate([w + o for (_, (_, w, _)), o in zip(cut, offsets)])
    truth = np.repeat([languages.index(language) for language, _ in cut], counts)
    gold = np.eye(k)[truth]
    gold_changes = gold[:-1].T @ gold[1:]
    first = np.arange(n) == 0

    values = [model.weights, model.transitions]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, STEPS + 1):
        evidence = model.evidence(features, words, n)
        forward, backward = model.passes(evidence, first)
        belief = forward * backward / evidence
        error = belief / belief.sum(axis=1, keepdims=True) - gold
        total = np.einsum("ti,ij,tj->t", forward[:-1], np.exp(model.transitions), backward[1:])
        changes = (forward[:-1] / total[:, None]).T @ backward[1:] * np.exp(model.transitions)
        slopes = [np.stack([np.bincount(features, e[words], WEIGHTS) for e in error.T]) / n, (changes - gold_changes) / n]
        for value, mean, square, slope in zip(values, means, squares, slopes):
            slope = slope + DECAY * value
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            value -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    model.weights = model.weights.astype(np.float32)
    return model


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a row is kept from training to measure accuracy: a fifth of all ids."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def labelled_excerpts(docs: DataFrame, texts: int = SAMPLE_TEXTS, excerpt: int = EXCERPT) -> list[tuple[str, str]]:
    """Language and excerpt of up to ``texts`` texts of each language of ``docs`` (``doc_id``, ``text``, ``lang``).

    Texts are chosen by a hash of their ids, and so is the place of the excerpt.
    """
    chance = F.xxhash64("doc_id")
    order = Window.partitionBy("lang").orderBy(chance, "doc_id")
    chosen = docs.where("lang IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "lang").withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= texts)
    chosen = F.broadcast(chosen.select("doc_id").distinct())
    place = F.pmod(chance, F.greatest(F.length("text") - excerpt + 1, F.lit(1))) + 1
    rows = docs.where("lang IS NOT NULL").join(chosen, "doc_id", "left_semi").select("lang", F.substring("text", place.cast("int"), F.lit(excerpt)).alias("text"))
    return [tuple(r) for r in rows.collect()]


def identify_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The language of every text, learned from the rows that name one and are not held out.

    Returns ``doc_id``, ``held_out``, ``lang_pred`` and ``score``, the share of the language in
    the text. NULL texts and those without letters get ``und`` and 0, and so do all texts when
    no row names a language. Repeated rows give one result each.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), body(text_col).alias("text"), F.col(lang_col).alias("lang"))
    model = train(labelled_excerpts(rows.where(~held_out())))

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        def predictions() -> Iterator[tuple[str, float]]:
            for group in in_groups(texts):
                for share in model.shares(group):
                    yield (model.languages[share.argmax()], min(1.0, share.max())) if share.any() else (UNKNOWN, 0.0)

        return pd.DataFrame(list(predictions()), columns=["lang_pred", "score"])

    return rows.select("doc_id", held_out().alias("held_out"), identify("text").alias("_p")).select("doc_id", "held_out", "_p.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document."""
    return identify_languages(read_input(spark, data_dir, "documents"))
