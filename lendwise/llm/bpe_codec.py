"""Byte-level BPE encoding and decoding of whole texts.

A text is split at the special tokens and then into words by the byte-level pattern. Each
Python worker keeps the ids of the words it has met, and encodes the new distinct words of a
batch together on one trie (``prefix_bpe``). No word is shuffled, and an executor that is
lost costs only its own partitions.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from collections.abc import Iterable, Iterator
from itertools import chain
from math import inf

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm.common import body
from lendwise.llm.prefix_bpe import PrefixEncoder, in_groups, tokens
from lendwise.sources.tables import read_input

VOCABULARY = "byte_bpe_50k.json"
# The split pattern of byte-level pre-tokenisation.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A worker forgets its words beyond this many, which bounds its memory at about 200 MB.
MAX_CACHED_WORDS = 400_000

type Ids = tuple[int, ...]


def _byte_letters() -> dict[str, str]:
    """The printable letter that vocabulary files write for each byte, mapped to that byte as a character.

    Printable Latin-1 characters stand for themselves; all other bytes, in order, for the
    characters from U+0100.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): chr(b) for b in printable} | {chr(256 + i): chr(b) for i, b in enumerate(others)}


class ByteCodec:
    """Encodes and decodes with a byte-level BPE vocabulary file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, letters = spec["model"], str.maketrans(_byte_letters())
        self.ids = {t.translate(letters): i for t, i in model["vocab"].items()}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        ranks = {(a.translate(letters), b.translate(letters)): r for r, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids = {t: i for t, i in self.ids.items() if i not in self.special.values()}
        self.bytes_of = {i: t.encode("latin-1") for t, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.encoder = PrefixEncoder(self.ids, lambda a, b: ranks.get((a, b), inf))
        self.words = regex.compile(WORD_PATTERN)
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.known: dict = {}

    def split(self, text: str) -> list[str]:
        """Words and special tokens of ``text`` in order."""
        if self.at_special is None or not self.at_special.search(text):
            return self.words.findall(text)
        parts = self.at_special.split(text)
        return list(chain.from_iterable([p] if i % 2 else self.words.findall(p) for i, p in enumerate(parts)))

    def learn(self, words: set[str]) -> None:
        """Encode the words not met before, on one trie."""
        if len(self.known) > MAX_CACHED_WORDS:
            self.known.clear()
        self.known |= {t: self.word((i,)) for t, i in self.special.items()}
        new = {w.encode().decode("latin-1"): w for w in words if w not in self.known}
        for word, path in self.encoder.states(new):
            self.known[new[word]] = self.word(tuple([self.ids[t] for t in tokens(path[-1])]))

    def word(self, ids: Ids) -> Ids:
        """What is remembered of a word."""
        return ids

    def words_of(self, texts: Iterable[str]) -> Iterator[list]:
        """What is remembered of the words of each text."""
        for group in in_groups(texts):
            split = [self.split(t) for t in group]
            self.learn(set(chain.from_iterable(split)))
            for words in split:
                yield list(map(self.known.__getitem__, words))

    def encode(self, texts: Iterable[str]) -> Iterator[list[int]]:
        """The ids of each text."""
        for words in self.words_of(texts):
            yield list(chain.from_iterable(words))

    def decode(self, ids: Iterable[int]) -> str:
        """The text of a sequence of ids; bytes that are not valid UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


class DigestCodec(ByteCodec):
    """Remembers of each word what digests are made of, which takes more memory than its ids."""

    def word(self, ids: Ids) -> tuple[str, bytes]:
        """The ids as decimal numbers joined by commas, and the bytes that they decode to."""
        return ",".join(map(str, ids)), b"".join([self.bytes_of[i] for i in ids])

    def digests(self, texts: Iterable[str]) -> Iterator[tuple[int, str, str]]:
        """Per text, the number of its ids, their SHA-256 and that of the text they decode to."""
        for words in self.words_of(texts):
            ids = ",".join([w[0] for w in words])
            decoded = b"".join([w[1] for w in words]).decode("utf-8", "replace")
            yield ids.count(",") + 1 if words else 0, hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()


@functools.cache
def codec[C: ByteCodec](path: str, kind: type[C] = ByteCodec) -> C:
    """The codec of a vocabulary file, loaded once in each Python process."""
    return kind(path)


def default_vocabulary(name: str = VOCABULARY) -> str:
    """A file of the tokenizer folder that ``TOKENIZER_DIR`` names on every node."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_batch(texts: pa.Array, path: str) -> Iterator[pa.Array]:
    """The token ids of a batch in order, in parts of about a million characters of text.

    A batch can hold thousands of long texts, so neither all of its strings nor all of its ids
    are held at once.
    """
    for group in in_groups(text.as_py() for text in texts):
        yield pa.array([np.array(ids, np.int32) for ids in codec(path).encode(group)], pa.list_(pa.int32()))


def encode_column(text: str | Column, path: str) -> Column:
    """The token ids of a text column; NULL and empty texts give an empty array."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from encode_batch(batch, path)

    return encode(body(text))


def decode_column(ids: str | Column, path: str) -> Column:
    """The text of an array of token ids."""

    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        return rows.map(codec(path).decode)

    return decode(ids)


def round_trip(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text: its id, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    The ids are hashed as decimal numbers joined by commas. Both digests are taken beside the
    codec, so token ids never leave the worker. NULL counts as empty and has no tokens; repeated
    rows give one result each.
    """

    @F.pandas_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(codec(path, DigestCodec).digests(texts)), columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col(id_col).alias("doc_id"), digests(body(text_col)).alias("_d")).select("doc_id", "_d.*")


def with_tokens(docs: DataFrame, path: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the token ids of each text as ``token_ids`` and their number as ``n_tokens``.

    Columns that already have these names are replaced.
    """
    encoded = docs.withColumn("token_ids", encode_column(text_col, path))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, with a digest of what they decode to."""
    return round_trip(read_input(spark, data_dir, "documents"), default_vocabulary())
