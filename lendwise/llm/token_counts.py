"""Exact token counts at every prefix of a text.

One pass of dynamic programming over last-token states (``prefix_bpe``) gives the number of
tokens of every prefix, as if that prefix were encoded by itself. The counts are stored as
steps: one signed byte per character, the change that the character makes. Their running sum
answers later questions without encoding again: how many tokens a text cut at some character
has, or how much of a text fits a token budget.

The vocabulary is a SentencePiece BPE model with byte fallback whose pieces hold a space mark
only at their start. Merges then never cross from a word to the space after it, so every
distinct word is worked out once per worker.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Iterator
from itertools import pairwise
from math import inf

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm.bpe_codec import MAX_CACHED_WORDS, default_vocabulary
from lendwise.llm.common import body
from lendwise.llm.prefix_bpe import PrefixEncoder, in_groups
from lendwise.sources.tables import read_input

MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
SPACE = "\N{LOWER ONE EIGHTH BLOCK}"


class PrefixCounter:
    """Counts the tokens of every prefix under a SentencePiece BPE model."""

    def __init__(self, path: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        scores = {model.id_to_piece(i): model.get_score(i) for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in scores) or model.normalize(" ﬁ  a\n") != f"{SPACE * 2}ﬁ{SPACE * 2}a\n":
            raise ValueError("the model must keep texts as they are and mark spaces only at the start of its pieces")

        def rank(a: str, b: str) -> float:
            return -scores.get(a + b, -inf)

        # A character outside the vocabulary stands for its UTF-8 bytes.
        self.encoder = PrefixEncoder(scores, rank, lambda t: 1 if t in scores else len(t.encode()))
        self.words = re.compile(f"{SPACE}*[^{SPACE}\n]+|\n|{SPACE}+")
        self.known: dict[str, bytes] = {}

    def learn(self, words: set[str]) -> None:
        """Work out the steps of the words not met before, on one trie."""
        if len(self.known) > MAX_CACHED_WORDS:
            self.known.clear()
        for word, path in self.encoder.states(words - self.known.keys()):
            self.known[word] = bytes((b[2] - a[2]) & 255 for a, b in pairwise(path))

    def steps(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Per text, the change in the token count that each character makes, as signed bytes."""
        for group in in_groups(texts):
            # A space is put before every text, as the model does.
            split = [self.words.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in group]
            self.learn({w for words in split for w in words})
            for words in split:
                steps = b"".join(map(self.known.__getitem__, words))
                yield _join_first(steps)


def _join_first(steps: bytes) -> bytes:
    """Add the step of the space put before the text to that of its first character."""
    if not steps:
        return steps
    first = np.frombuffer(steps[:2], np.int8).sum()
    return np.int8(first).tobytes() + steps[2:]


def count_at(steps: bytes, characters: int | None = None) -> int:
    """Tokens of the first ``characters`` characters, or of the whole text."""
    return int(np.frombuffer(steps[:characters], np.int8).sum(dtype=np.int64))


def fitting_characters(steps: bytes, budget: int) -> int:
    """Length of the longest prefix with at most ``budget`` tokens."""
    fits = np.flatnonzero(np.frombuffer(steps, np.int8).cumsum(dtype=np.int64) <= budget)
    return int(fits[-1]) + 1 if len(fits) else 0


@functools.cache
def counter(path: str) -> PrefixCounter:
    """The counter of a model file, loaded once in each Python process."""
    return PrefixCounter(path)


def prefix_counts(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", limit: int = TOKEN_LIMIT) -> DataFrame:
    """Token counts of every text, with the stored steps that answer questions on its prefixes.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit``, ``fitting_chars``
    (length of the longest prefix within ``limit`` tokens) and ``steps`` (for ``count_at`` and
    ``fitting_characters``). NULL counts as empty: no bytes and no tokens. Repeated rows give
    one result each.
    """

    @F.pandas_udf("n_tokens bigint, fitting_chars bigint, steps binary")
    def count(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for steps in counter(path).steps(texts):
            n = count_at(steps)
            rows.append((n, fitting_characters(steps, limit) if n > limit else len(steps), steps))
        return pd.DataFrame(rows, columns=["n_tokens", "fitting_chars", "steps"])

    return docs.select(
        F.col(id_col).alias("doc_id"), F.octet_length(body(text_col)).cast("bigint").alias("n_bytes"), count(body(text_col)).alias("_c")
    ).select("doc_id", "n_bytes", "_c.n_tokens", (F.col("_c.n_tokens") > limit).alias("over_limit"), "_c.fitting_chars", "_c.steps")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, and whether it exceeds the context of 4096 tokens."""
    return prefix_counts(read_input(spark, data_dir, "documents"), default_vocabulary(MODEL))
