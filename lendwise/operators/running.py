"""Running totals over all rows of a table, or over large groups, without a task that holds them all."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.session import materialize


def running_totals(rows: DataFrame, order: list[Column], totals: list[str], group: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` with ``before_<column>`` for each of ``totals``: its sum over the earlier rows of the group.

    Rows are dealt to tasks by ranges of the order. The sums of the ranges, one row per task and
    group, give each range its offset, and a window inside the range does the rest. NULL is a
    group of its own. Rows that are equal in the order count in any order.
    """
    parts = materialize(rows.repartitionByRange(*group, *order).withColumn("_part", F.spark_partition_id()))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = parts.groupBy(*group, "_part").agg(*[F.sum(c).alias(c) for c in totals])
    offsets = sums.select(
        F.col("_part").alias("_range"),
        *[F.col(g).alias(f"_of_{g}") for g in group],
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_before_{c}") for c in totals],
    )
    same = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"_of_{g}")) for g in group], F.col("_part") == F.col("_range"))
    inside = Window.partitionBy(*group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    found = parts.join(F.broadcast(offsets), same)
    return found.select(
        *rows.columns, *[(F.col(f"_before_{c}") + F.coalesce(F.sum(c).over(inside), F.lit(0))).alias(f"before_{c}") for c in totals])
