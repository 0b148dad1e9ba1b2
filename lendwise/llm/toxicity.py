"""Toxicity scoring with a subsequence-kernel support vector machine.

Words are compared by the runs of three letters they share in order, with up to two letters
between them, each letter in between halving the weight. An insult with inserted or dropped
letters therefore stays close to its plain form. The kernel of two words is their normalised
similarity cubed, and that of two sentences is the sum over their words.

The Nyström method replaces the kernel by each word's similarity to a fixed set of landmark
words, so a linear machine in that space is a kernel machine. Its decision for a sentence is
a sum over words: every worker keeps the values of the words it has met. The score of a text
is the calibrated value of its worst sentence.

The machine learns from a bounded sample of labelled texts, cut into sentences. A sentence of a toxic text
need not be toxic itself, so after a first fit each toxic text is represented by the sentence
that the machine finds worst, and the fit is repeated.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm.common import body, broadcast_if_small, stored
from lendwise.llm.prefix_bpe import in_groups
from lendwise.sources.tables import read_input

# The sample that the machine is fitted on: at most so many whole texts of each label.
TOXIC_TEXTS, CLEAN_TEXTS = 800, 1_200
# Hashes of toxic texts are broadcast up to this many; beyond it the documents are shuffled once.
BROADCAST_TEXTS = 500_000
LANDMARKS = 256
REFITS = 6
COST = 3000.0
GAP, GAP_WEIGHT, SHARPNESS = 2, 0.5, 3
BUCKETS = 1 << 14
MAX_CACHED_WORDS = 600_000
SENTENCE_END = r"[.!?]+(?:\s|$)|\n"

_SPELLED = re.compile(r"(?<!\w)\w(?: \w(?!\w)){2,}")
_MARKS = re.compile(r"[\W_]+")


def sentences(text: str) -> list[list[str]]:
    """The words of each sentence; letters spelled out one by one are joined to a word."""
    joined = _SPELLED.sub(lambda m: m[0].replace(" ", ""), text)
    return [w for s in re.split(SENTENCE_END, joined) if (w := s.split())]


def plain(word: str) -> str:
    """A word in lower case without the punctuation around and inside it."""
    return _MARKS.sub("", word.lower())


def subsequences(vocabulary: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The gapped letter triples of all words: number of the word, bucket of the triple, weight.

    The weights of a word have length one. Its start and end count as letters.
    """
    marked = [f"^{plain(w)}$" for w in vocabulary]
    codes = np.frombuffer("".join(marked).encode("utf-32-le"), np.uint32).astype(np.int64)
    sizes = np.fromiter(map(len, marked), np.int64, len(marked))
    word, left = np.repeat(np.arange(len(marked)), sizes), np.repeat(np.cumsum(sizes), sizes) - np.arange(len(codes))
    keys, weights = [], []
    for i, j in combinations(range(1, 3 + GAP), 2):
        at = np.flatnonzero(left > j)
        key = (codes[at] * 1_000_003 + codes[at + i]) * 1_000_003 + codes[at + j]
        keys.append(word[at] * BUCKETS + (key ^ (key >> 17)) % BUCKETS)
        weights.append(np.full(len(at), GAP_WEIGHT ** (j - 2)))
    keys, same = np.unique(np.concatenate(keys), return_inverse=True)
    weights = np.bincount(same, np.concatenate(weights), len(keys))
    word = keys // BUCKETS
    return word, keys % BUCKETS, weights / np.sqrt(np.bincount(word, weights**2, len(marked)))[word]


class Landmarks:
    """The landmark words that all words are compared with."""

    def __init__(self, chosen: Sequence[str]) -> None:
        mark, bucket, weight = subsequences(list(chosen))
        by_bucket = np.argsort(bucket, kind="stable")
        self.count, self.mark, self.weight = len(chosen), mark[by_bucket], weight[by_bucket]
        self.first = np.searchsorted(bucket[by_bucket], np.arange(BUCKETS + 1))

    def similarities(self, vocabulary: list[str]) -> np.ndarray:
        """Kernel values of each word with each landmark."""
        rows = np.zeros((len(vocabulary), self.count), np.float32)
        for start in range(0, len(vocabulary), 2000):
            part = vocabulary[start : start + 2000]
            word, bucket, weight = subsequences(part)
            # Each triple of a word meets the landmarks that have it too.
            shared = self.first[bucket + 1] - self.first[bucket]
            triple = np.repeat(np.arange(len(bucket)), shared)
            entry = np.arange(len(triple)) - np.repeat(np.cumsum(shared) - shared - self.first[bucket], shared)
            cell = word[triple] * self.count + self.mark[entry]
            rows[start : start + len(part)] = np.bincount(cell, weight[triple] * self.weight[entry], len(part) * self.count).reshape(-1, self.count)
        return rows**SHARPNESS


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted machine: the weight of each landmark, the bias, and the curve from values to scores."""

    landmarks: tuple[str, ...]
    weights: tuple[float, ...]
    bias: float = 0.0
    slope: float = 1.0
    offset: float = 0.0


class Scorer:
    """Scores texts with a model and remembers the values of words."""

    def __init__(self, model: ToxicityModel) -> None:
        self.model, self.landmarks, self.known = model, Landmarks(model.landmarks), {}

    def learn(self, vocabulary: set[str]) -> None:
        """Work out the values of the words not met before."""
        if len(self.known) > MAX_CACHED_WORDS:
            self.known.clear()
        new = [w for w in vocabulary if w not in self.known]
        self.known.update(zip(new, (self.landmarks.similarities(new) @ np.array(self.model.weights)).tolist()))

    def worst(self, split: list[list[str]]) -> float:
        """The highest decision for any of the sentences; the bias alone if there are none."""
        return max((sum(map(self.known.__getitem__, s)) for s in split), default=0.0) + self.model.bias

    def score(self, texts: Iterable[str]) -> np.ndarray:
        """The calibrated probability that each text is toxic."""
        values = []
        for group in in_groups(texts):
            split = [sentences(t) for t in group]
            self.learn({w for text in split for s in text for w in s})
            values += map(self.worst, split)
        return 1 / (1 + np.exp(-np.clip(self.model.slope * np.array(values, float) + self.model.offset, -700, 700)))


@functools.lru_cache(maxsize=2)
def scorer(model: ToxicityModel) -> Scorer:
    """The scorer of a model, set up once in each Python process."""
    return Scorer(model)


def fit_svm(x: np.ndarray, y: np.ndarray, keep: np.ndarray, beta: np.ndarray | None = None, cost: float = COST) -> np.ndarray:
    """A linear machine with squared hinge loss and balanced classes, by Newton steps from ``beta``.

    Rows outside ``keep`` are left out. The last column of ``x`` is constant and its weight, the bias, is not penalised.
    """
    sign = np.where(y, 1, -1).astype(x.dtype)
    share = (np.where(y, 0.5 / max(1, (y & keep).sum()), 0.5 / max(1, (~y & keep).sum())) * cost * keep).astype(x.dtype)
    ridge = np.diag(np.append(np.ones(x.shape[1] - 1), 1e-6))
    active = np.ones(len(x), bool) if beta is None else sign * (x @ beta) < 1
    for _ in range(20):
        weight, hessian = share * active, ridge.copy()
        for first in range(0, len(x), 8192):  # in slices, which keeps the copies small
            part = x[first : first + 8192]
            hessian += (part * weight[first : first + 8192, None]).T @ part
        beta = np.linalg.solve(hessian, x.T @ (weight * sign)).astype(x.dtype)
        before, active = active, sign * (x @ beta) < 1
        if (active != before).mean() < 1e-3:
            break
    return beta


def fit_calibration(values: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from values to labels, balanced and slightly smoothed."""
    target = np.where(y, (y.sum() + 1) / (y.sum() + 2), 1 / ((~y).sum() + 2))
    share = np.where(y, 0.5 / max(1, y.sum()), 0.5 / max(1, (~y).sum()))
    x = np.column_stack([values, np.ones(len(values))])
    b = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        h = (x * (share * p * (1 - p))[:, None]).T @ x + np.eye(2) * 1e-6
        b += np.clip(np.linalg.solve(h, x.T @ (share * (target - p)) - 1e-6 * b), -5, 5)
    return float(b[0]), float(b[1])


def pick_landmarks(texts: list[set[str]], toxic: np.ndarray, count: int) -> list[str]:
    """Half the landmarks stand out in toxic texts, half are the most common words."""
    bad, every = Counter(), Counter()
    for found, t in zip(texts, toxic):
        every.update(found)
        if t:
            bad.update(found)
    rate = toxic.mean()
    surprise = {w: (n - every[w] * rate) / np.sqrt(every[w] * rate * (1 - rate) + 1) for w, n in bad.items()}
    telling = sorted(surprise, key=lambda w: (-surprise[w], w))[: count // 2]
    common = sorted(every.keys() - set(telling), key=lambda w: (-every[w], w))[: count - len(telling)]
    return telling + common


def train(rows: pd.DataFrame, landmarks: int = LANDMARKS) -> ToxicityModel:
    """Fit on labelled sentences: columns ``doc``, ``sentence`` and ``toxic`` of the whole text.

    Without both labels there is nothing to learn, and every text gets the label there is.
    """
    rows = rows.assign(words=[[w for s in sentences(t) for w in s] for t in rows["sentence"]])
    rows = rows[rows["words"].map(bool).astype(bool)].sort_values(["doc", "sentence"], ignore_index=True)
    toxic, split = rows["toxic"].to_numpy(bool), rows["words"].tolist()
    if toxic.all() or not toxic.any():
        return ToxicityModel(("",), (0.0,), offset=5.0 if toxic.any() else -5.0)
    texts = rows.groupby("doc").agg(words=("words", lambda g: {plain(w) for s in g for w in s} - {""}), toxic=("toxic", "max"))
    chosen = pick_landmarks(texts["words"].tolist(), texts["toxic"].to_numpy(bool), landmarks)
    marks = Landmarks(chosen)
    values, vectors = np.linalg.eigh(marks.similarities(chosen).astype(float))
    whiten = vectors / np.sqrt(np.maximum(values, 1e-3))

    x = np.ones((len(split), len(chosen) + 1), np.float32)
    for first in range(0, len(split), 4000):
        part = split[first : first + 4000]
        index = {w: i for i, w in enumerate(dict.fromkeys(w for s in part for w in s))}
        similar = marks.similarities(list(index))
        for row, sentence in enumerate(part, first):
            x[row, :-1] = similar[[index[w] for w in sentence]].sum(axis=0)
        x[first : first + 4000, :-1] = x[first : first + 4000, :-1] @ whiten.astype(np.float32)
    # Each toxic text answers for its worst sentence only, judged by the machine before.
    beta = fit_svm(x, toxic, np.ones(len(x), bool))
    for _ in range(REFITS):
        worst = pd.Series((x @ beta)[toxic], rows.index[toxic]).groupby(rows["doc"][toxic]).idxmax().to_numpy()
        keep = ~toxic
        keep[worst] = True
        beta = fit_svm(x, toxic & keep, keep, beta)
    worst = rows.assign(value=x @ beta).groupby("doc").agg(value=("value", "max"), toxic=("toxic", "max"))
    slope, offset = fit_calibration(worst["value"].to_numpy(), worst["toxic"].to_numpy(bool))
    return ToxicityModel(tuple(chosen), tuple((whiten @ beta[:-1]).tolist()), float(beta[-1]), slope, offset)


def labelled_sentences(docs: DataFrame, labels: DataFrame, toxic_texts: int = TOXIC_TEXTS, clean_texts: int = CLEAN_TEXTS) -> pd.DataFrame:
    """A sample of whole labelled texts, chosen by a hash of their ids and cut into sentences.

    ``labels`` has ``doc_id`` and ``toxic``; rows without a label are left out, and a text with
    both labels counts as toxic.
    """
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    known = known.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    pick = lambda rows, n: rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    chosen = pick(known.where("toxic"), toxic_texts).unionByName(pick(known.where("NOT toxic"), clean_texts))
    texts = docs.select("doc_id", body("text").alias("text")).join(F.broadcast(chosen), "doc_id")
    return texts.select(F.col("doc_id").alias("doc"), F.explode(F.split("text", SENTENCE_END)).alias("sentence"), "toxic").toPandas()


def score_column(text: str | Column, model: ToxicityModel) -> Column:
    """The toxicity of a text column, from 0 to 1; NULL counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        # Texts become Python strings one group at a time, not all of a batch at once.
        return pa.array(scorer(model).score(text.as_py() for text in texts))

    return score(body(text))


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a row is kept from training to measure accuracy: a fifth of all ids."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def fitted_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The model learned from the labelled rows that are not held out."""
    return train(labelled_sentences(docs, labels.where(~held_out())))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    Empty and NULL texts get the score of a sentence without words. Repeated rows give one
    result each.
    """
    return docs.select("doc_id", held_out().alias("held_out"), score_column("text", fitted_model(docs, labels)).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score below 0.5, all columns unchanged.

    Python only returns the hashes of toxic texts, which are stored. The documents are then
    dropped without it, so no task holds Python's model and a Parquet writer's buffers at once.
    """
    text = body("text")
    key = F.struct(F.xxhash64(text), F.xxhash64(F.reverse(text)))
    toxic = docs.select(key.alias("toxic_text"), score_column("text", fitted_model(docs, labels)).alias("score")).where("score >= 0.5")
    toxic = stored(toxic.select("toxic_text").distinct(), "toxic-texts")
    return docs.join(broadcast_if_small(toxic, BROADCAST_TEXTS), key == F.col("toxic_text"), "left_anti")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labelled ones."""
    return score_documents(read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "labels"))
