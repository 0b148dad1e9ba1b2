"""The corpus pipeline: from raw documents to a clean, deduplicated and encodable training set.

Each stage takes the documents that the one before kept and returns a DataFrame, which is
written as Parquet and read again for the next stage. A lost executor therefore never sends
the run back further than the stage it is in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendwise.llm import bpe_codec, decontaminate, exact_dedup, near_dedup, toxicity
from lendwise.llm.common import stored
from lendwise.sources.tables import read_input


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that read as toxic, learned from the labelled ones."""
    return toxicity.drop_toxic(docs, read_input(spark, sf_dir, "labels"))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    return near_dedup.drop_near_copies(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that repeat a passage of a benchmark item."""
    return decontaminate.drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text, ready for training."""
    return bpe_codec.with_tokens(docs, bpe_codec.default_vocabulary())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
