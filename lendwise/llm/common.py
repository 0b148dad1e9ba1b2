"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.session import run_dir


def body(text: str | Column) -> Column:
    """The text column with NULL read as the empty string."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a new folder of the shared scratch area and read it back.

    This cuts the lineage. Later passes read only the columns they need, and the
    rows outlive any executor.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` with a broadcast hint when it holds at most ``max_rows`` rows, else unchanged.

    Without the hint the join shuffles both sides, so a large table costs time, not memory.
    Pass a stored table: its rows are counted first.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
