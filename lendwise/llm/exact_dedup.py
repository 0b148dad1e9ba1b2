"""Exact deduplication with a two-pass Bloom filter.

The first pass enters the hash of every text into a blocked Bloom filter that counts: each
hash picks one 64-bit cell and a mask of two bits in it, and only masks entered at least
twice are kept, OR-ed together per cell. The second pass looks every row up in that filter.
Rows that miss it are certainly unique and pass straight through. Only the rows that hit it,
true copies and a few false alarms, are shuffled and grouped by their full SHA-256.

The filter has a fixed number of cells, so its broadcast size is bounded whatever the input.
A corpus that fills it only sends more rows through the shuffle. Grouping combines on the map
side, so a text that makes up a third of the corpus costs one row per task.

Texts count as equal when they are identical after each run of ASCII white space is replaced
by one space. NULL texts count as empty and are copies of each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm.common import body, stored
from lendwise.sources.tables import read_input

# 2**20 cells of 64 bits: at most a million (bigint, bigint) rows, 16 MB, are broadcast.
FILTER_CELLS = 1 << 20

# Runs of white space that differ from a single space; replacing only these gives the same
# text as replacing every run, with far fewer replacements.
_UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def text_sha256(text: str | Column) -> Column:
    """SHA-256 (lowercase hex) of the text with every white-space run made one space."""
    return F.sha2(F.regexp_replace(body(text), _UNEVEN_SPACE, " "), 256)


def _cell(digest: str, cells: int) -> tuple[Column, Column]:
    h = F.xxhash64(digest)
    one = F.lit(1).cast("bigint")

    def bit(shift: int) -> Column:
        return F.call_function("shiftleft", one, F.shiftrightunsigned(h, shift).bitwiseAND(F.lit(63)).cast("int"))

    return h.bitwiseAND(F.lit(cells - 1)), bit(52).bitwiseOR(bit(58))


def mark_possible_copies(rows: DataFrame, digest: str, cells: int = FILTER_CELLS) -> DataFrame:
    """``rows`` plus ``_repeated``: false only if no other row has the same ``digest``."""
    cell, mask = _cell(digest, cells)
    entered = rows.select(cell.alias("_cell"), mask.alias("_mask"))
    twice = (
        entered.groupBy("_cell", "_mask").count().where("count > 1")
        .groupBy("_cell").agg(F.bit_or("_mask").alias("_filter"))
    )
    return (
        rows.withColumns({"_cell": cell, "_mask": mask})
        .join(F.broadcast(twice), "_cell", "left")
        .withColumn("_repeated", F.coalesce(F.col("_filter").bitwiseAND(F.col("_mask")) == F.col("_mask"), F.lit(False)))
        .drop("_cell", "_mask", "_filter")
    )


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", cells: int = FILTER_CELLS) -> DataFrame:
    """One row per input row: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``keep_id`` is the smallest id among the rows with an equal text. Rows repeated with the
    same id count in ``group_size`` and share the value of ``kept``. A NULL id never wins over
    another id; a group of NULL ids only keeps NULL. An empty table gives no rows.
    """
    digests = stored(docs.select(F.col(id_col).alias("doc_id"), text_sha256(text_col).alias("text_sha256")), "text-digests")
    marked = mark_possible_copies(digests, "text_sha256", cells)
    unique = marked.where(~F.col("_repeated")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), F.lit(True).alias("kept"), "text_sha256")
    repeated = marked.where("_repeated").drop("_repeated")
    groups = repeated.groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    grouped = repeated.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    return unique.unionByName(grouped)


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", cells: int = FILTER_CELLS) -> DataFrame:
    """The rows of ``docs`` with one row left of each group of equal texts, all columns unchanged.

    The row with the smallest id stays; of several such rows one is chosen by content.
    """
    rows = docs.select(F.struct("*").alias("_row"), F.col(id_col).alias("_id"), text_sha256(text_col).alias("_sha"))
    marked = mark_possible_copies(rows, "_sha", cells)
    repeated = marked.where("_repeated")
    first = repeated.groupBy("_sha").agg(F.min("_id").alias("_keep"))
    left = repeated.alias("r").join(
        first.alias("f"), (F.col("r._sha") == F.col("f._sha")) & F.col("r._id").eqNullSafe(F.col("f._keep")), "left_semi")
    one = left.groupBy("_sha", "_id").agg(F.min_by("_row", F.to_json("_row")).alias("_row"))
    return marked.where(~F.col("_repeated")).select("_row.*").unionByName(one.select("_row.*"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies, and which document of each group stays."""
    return copy_groups(read_input(spark, data_dir, "documents"))
