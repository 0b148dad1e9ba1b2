"""Scorecard bins: features cut into groups whose default rate only rises or only falls."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.functions.parsing import finite_or_null
from lendwise.operators.model import LABEL, ModelError, column_roles
from lendwise.operators.running import running_totals

# Equal groups of a numeric feature before neighbours are merged.
GROUPS = 20


@dataclass
class Bin:
    """Rows of one bin; the bounds are those of its values."""

    n_rows: int
    n_defaults: int
    low: float | None = None
    high: float | None = None
    level: str | None = None

    def merged(self, later: Bin) -> Bin:
        return Bin(self.n_rows + later.n_rows, self.n_defaults + later.n_defaults, self.low, later.high)


def monotone(groups: list[Bin], rising: bool) -> list[Bin]:
    """Merge neighbours until the default rate rises (or falls) strictly from bin to bin."""
    found: list[Bin] = []
    for group in groups:
        found.append(group)
        while len(found) > 1:
            a, b = found[-2:]
            # The rates a / n and b / m compare as whole numbers.
            step = b.n_defaults * a.n_rows - a.n_defaults * b.n_rows
            if (step if rising else -step) > 0:
                break
            found[-2:] = [a.merged(b)]
    return found


def evidence(b: Bin, n_good: int, n_bad: int) -> tuple[float, float]:
    """A bin's weight of evidence, and its part of the feature's information value."""
    p, q = (b.n_rows - b.n_defaults + 0.5) / n_good, (b.n_defaults + 0.5) / n_bad
    return math.log(p / q), (p - q) * math.log(p / q)


def scorecard_bins(dataset: DataFrame, label: str = LABEL, groups: int = GROUPS) -> DataFrame:
    """One row per feature and bin with its rows, defaults, weight of evidence and information value.

    Bin 0 holds the NULLs of a feature. A categorical feature has one bin per value, in
    code-point order. A numeric one is cut into ``groups`` equal groups by exact rank, and
    neighbours are merged until the default rate only rises or only falls, whichever keeps more
    information. Only the counts of the groups leave the cluster.
    """
    spark = dataset.sparkSession
    numeric, categorical = column_roles(dataset.schema, label)
    counted = [F.count(F.lit(1)).alias("n"), F.sum("y").alias("bad")]
    n_rows, n_bad = dataset.agg(F.count(F.lit(1)), F.coalesce(F.sum((F.col(label) == 1).cast("int")), F.lit(0))).first()
    if not 0 < n_bad < n_rows:
        raise ModelError("scorecard bins need both defaults and non-defaults")

    y = (F.col(label) == 1).cast("int").alias("y")
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), finite_or_null(f).alias("v")) for f in numeric])).alias("_p")
    values = dataset.select(y, pairs).select("y", "_p.*").where("v IS NOT NULL").groupBy("feature", "v").agg(*counted)
    ranked = running_totals(values, [F.col("v")], ["n"], ("feature",))
    sizes = values.groupBy("feature").agg(F.sum("n").alias("m"))
    cut = ranked.join(F.broadcast(sizes), "feature").groupBy("feature", F.floor(F.lit(groups) * F.col("before_n") / F.col("m")).alias("g"))
    numeric_groups = cut.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.min("v").alias("low"), F.max("v").alias("high")).orderBy("g").collect()
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in categorical])).alias("_p")
    levels = dataset.select(y, pairs).select("y", "_p.*").where("value IS NOT NULL").groupBy("feature", "value").agg(*counted).collect()

    rows = []
    for f in numeric + categorical:
        bins = [Bin(r["n"], r["bad"], r["low"], r["high"]) for r in numeric_groups if r["feature"] == f]
        bins += sorted((Bin(r["n"], r["bad"], level=r["value"]) for r in levels if r["feature"] == f), key=lambda b: b.level)
        missing = Bin(n_rows - sum(b.n_rows for b in bins), n_bad - sum(b.n_defaults for b in bins))
        choices = [monotone(bins, True), monotone(bins, False)] if f in numeric else [bins]
        numbered = [[(i, b) for i, b in enumerate([missing, *choice]) if b.n_rows] for choice in choices]
        worth = [sum(evidence(b, n_rows - n_bad, n_bad)[1] for _, b in choice) for choice in numbered]
        best = worth.index(max(worth))
        rows += [(f, i, b.low, b.high, b.level, b.n_rows, b.n_defaults, evidence(b, n_rows - n_bad, n_bad)[0], worth[best]) for i, b in numbered[best]]
    schema = "feature string, bin int, low double, high double, level string, n_rows bigint, n_defaults bigint, woe double, iv double"
    return spark.createDataFrame(rows, schema)
