"""Fit-set statistics for preprocessing: medians, scales, modes and category levels.

Every statistic is a distributed aggregate whose result is small (one row per
feature, or per feature level). Features are first unpivoted into
(feature, value) rows so one scan serves all features.

The exact median never gathers a column into one buffer. A quantile sketch
brackets the middle values; one more pass counts the values below the bracket
and those inside it in equal-width buckets (a map-side combined aggregate),
which nearly always isolates the middle values. If not, the bucket that holds
them is the bracket of another pass.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lendwise.functions.parsing import finite_or_null
from lendwise.operators.features import MODEL_DATASET_SQL

# Buckets per narrowing pass of the exact median.
MEDIAN_BUCKETS = 4096
# Rank accuracy of the approximate median: relative rank error 1 / accuracy.
APPROX_MEDIAN_ACCURACY = 10_000


def long_values(df: DataFrame, features: list[str]) -> DataFrame:
    """Unpivot numeric features into (feature, v) rows of finite, non-NULL doubles."""
    if not features:
        return df.sparkSession.createDataFrame([], "feature string, v double")
    pairs = ", ".join(f"'{f}', `_v_{f}`" for f in features)
    wide = df.select([finite_or_null(F.col(f"`{f}`")).alias(f"_v_{f}") for f in features])
    return wide.selectExpr(f"stack({len(features)}, {pairs}) AS (feature, v)").where(F.col("v").isNotNull())


def long_text(df: DataFrame, features: list[str]) -> DataFrame:
    """Unpivot text features into (feature, value) rows, NULLs kept."""
    pairs = ", ".join(f"'{f}', `{f}`" for f in features)
    return df.selectExpr(f"stack({len(features)}, {pairs}) AS (feature, value)")


def exact_medians(df: DataFrame, features: list[str], buckets: int = MEDIAN_BUCKETS) -> DataFrame:
    """Exact median per numeric feature (mean of the two middle values for an even count).

    Features with no finite value give no row.
    """
    spark = df.sparkSession
    values = long_values(df, features)
    # The sketch is at most one part in the accuracy off, so twice that on both sides brackets the middle.
    margin = 2 / APPROX_MEDIAN_ACCURACY
    summary = values.groupBy("feature").agg(
        F.count(F.lit(1)).alias("m"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
        F.percentile_approx("v", [0.5 - margin, 0.5 + margin], APPROX_MEDIAN_ACCURACY).alias("bracket"),
    ).collect()
    ranks = {r["feature"]: ((r["m"] - 1) // 2, r["m"] // 2) for r in summary}
    whole = {r["feature"]: (r["min"], r["max"]) for r in summary}
    brackets = {r["feature"]: tuple(r["bracket"]) for r in summary}
    result = {}
    while brackets:
        ranges = spark.createDataFrame(
            [(f, lo, hi, *ranks[f]) for f, (lo, hi) in brackets.items()],
            "feature string, lo double, hi double, t1 long, t2 long",
        )
        # Halved arithmetic keeps (hi - lo) finite for any pair of finite doubles.
        width = F.col("hi") / 2 - F.col("lo") / 2
        pos = F.coalesce(F.try_divide(F.col("v") / 2 - F.col("lo") / 2, width), F.lit(0.0)) * buckets
        inside = F.least(F.floor(pos), F.lit(buckets - 1)).cast("int")
        hist = (
            values.join(F.broadcast(ranges), "feature")
            .where(F.col("v") <= F.col("hi"))
            .groupBy("feature", "t1", "t2", F.when(F.col("v") < F.col("lo"), -1).otherwise(inside).alias("b"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("bmin"), F.max("v").alias("bmax"))
        )
        w = Window.partitionBy("feature").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
        hist = hist.withColumn("before", F.coalesce(F.sum("n").over(w), F.lit(0)))
        holds = [(F.col(t) >= F.col("before")) & (F.col(t) < F.col("before") + F.col("n")) for t in ("t1", "t2")]
        hit = {f: [] for f in brackets}
        for h in hist.where(holds[0] | holds[1]).orderBy("b").collect():
            hit[h["feature"]].append(h)
        for f, rows in hit.items():
            t1, t2 = ranks[f]
            found = [_value_at(h, t) for t in (t1, t2) for h in rows if h["before"] <= t < h["before"] + h["n"]]
            if len(found) == 2 and None not in found:
                result[f] = found[0] if found[0] == found[1] else (found[0] + found[1]) / 2
                del brackets[f]
            elif len(found) == 2 and rows[0]["b"] >= 0:
                brackets[f] = (rows[0]["bmin"], rows[-1]["bmax"])
            else:
                brackets[f] = whole[f]
    rows = [(f, float(result[f])) for f in features if f in result]
    return spark.createDataFrame(rows, "feature string, median double")


def _value_at(bucket, rank: int) -> float | None:
    """The value of a rank inside a bucket, if its smallest and largest values tell."""
    if rank == bucket["before"] or bucket["bmin"] == bucket["bmax"]:
        return bucket["bmin"]
    return bucket["bmax"] if rank == bucket["before"] + bucket["n"] - 1 else None


def approx_medians(df: DataFrame, features: list[str], accuracy: int = APPROX_MEDIAN_ACCURACY) -> DataFrame:
    """Median estimate per feature with rank error at most ``1 / accuracy`` of the count.

    One pass of mergeable quantile sketches; every estimate is a value of the data.
    """
    return (
        long_values(df, features)
        .groupBy("feature")
        .agg(F.percentile_approx("v", 0.5, accuracy).alias("median"))
    )


def medians_dict(medians: DataFrame) -> dict[str, float]:
    """The (small) median table as a dict."""
    return {r["feature"]: float(r["median"]) for r in medians.collect()}


def imputed_numeric(df: DataFrame, medians: dict[str, float]) -> list:
    """Columns of the numeric features with NULL, NaN and infinities replaced by the median."""
    return [
        F.coalesce(finite_or_null(F.col(f"`{f}`")), F.lit(float(m))).alias(f) for f, m in medians.items()
    ]


def population_scales(df: DataFrame, medians: dict[str, float]) -> DataFrame:
    """Population standard deviation of each median-imputed feature, 1 where it is 0."""
    if not medians:
        return df.sparkSession.createDataFrame([], "feature string, scale double")
    imputed = df.select(imputed_numeric(df, medians))
    aggs = [F.stddev_pop(f"`{f}`").alias(f) for f in medians]
    wide = imputed.agg(*aggs)
    pairs = ", ".join(f"'{f}', `{f}`" for f in medians)
    return wide.selectExpr(f"stack({len(medians)}, {pairs}) AS (feature, sd)").select(
        "feature", F.when(F.col("sd") == 0, F.lit(1.0)).otherwise(F.col("sd")).alias("scale")
    )


def category_counts(df: DataFrame, features: list[str]) -> DataFrame:
    """Rows ``n`` per text feature and non-NULL value (a combined aggregate)."""
    values = long_text(df, features).where(F.col("value").isNotNull())
    return values.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))


def category_modes(df: DataFrame, features: list[str]) -> DataFrame:
    """Most frequent non-NULL value per text feature; ties go to the smallest value.

    The winner is the minimum of (-count, value), so no value list is gathered.
    """
    counts = category_counts(df, features)
    best = counts.groupBy("feature").agg(F.min(F.struct((-F.col("n")).alias("k"), F.col("value"))).alias("best"))
    return best.select("feature", F.col("best.value").alias("mode"))


def modes_dict(modes: DataFrame) -> dict[str, str]:
    """The (small) mode table as a dict."""
    return {r["feature"]: r["mode"] for r in modes.collect()}


def category_levels(df: DataFrame, modes: dict[str, str]) -> DataFrame:
    """Distinct mode-imputed values per text feature, with 0-based slots in code-point order."""
    if not modes:
        return df.sparkSession.createDataFrame([], "feature string, level string, slot int, n_rows bigint")
    imputed = df.select([F.coalesce(F.col(f"`{f}`"), F.lit(m)).alias(f) for f, m in modes.items()])
    counts = (
        long_text(imputed, list(modes))
        .groupBy("feature", F.col("value").alias("level"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    w = Window.partitionBy("feature").orderBy("level")
    return counts.select(
        "feature", "level", (F.row_number().over(w) - 1).cast("int").alias("slot"), "n_rows"
    )


def levels_dict(levels: DataFrame, features: list[str]) -> dict[str, list[str]]:
    """Ordered level lists per feature from the (small) level table."""
    out: dict[str, list[str]] = {f: [] for f in features}
    for r in levels.orderBy("feature", "slot").collect():
        out[r["feature"]].append(r["level"])
    return out


def is_close(a: float, b: float, rel: float = 1e-12) -> bool:
    """Relative float comparison used by tests of the statistics."""
    return math.isclose(a, b, rel_tol=rel, abs_tol=rel)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the modelling dataset of the raw tables.
# ---------------------------------------------------------------------------

NUMERIC_FEATURES = [
    "income",
    "region_rating",
    "principal",
    "annuity",
    "goods_price",
    "n_instalments",
    "avg_dpd",
    "max_dpd",
    "cnt_dpd30p",
    "cnt_dpd60p",
    "cnt_dpd90p",
    "cnt_underpay",
    "cnt_missed",
]
CATEGORICAL_FEATURES = ["gender", "education", "family_status", "product_type"]

_NUM_LONG = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, CAST({f} AS DOUBLE) AS v FROM m" for f in NUMERIC_FEATURES
)
_CAT_LONG = " UNION ALL ".join(f"SELECT '{f}' AS feature, {f} AS value FROM m" for f in CATEGORICAL_FEATURES)

NUMERIC_MEDIANS_SQL = f"""
WITH m AS ({MODEL_DATASET_SQL}), l AS ({_NUM_LONG})
SELECT feature, median(v) AS median FROM l WHERE v IS NOT NULL GROUP BY feature
"""

NUMERIC_SCALES_SQL = f"""
WITH m AS ({MODEL_DATASET_SQL}), l AS ({_NUM_LONG}),
med AS (SELECT feature, median(v) AS med FROM l WHERE v IS NOT NULL GROUP BY feature)
SELECT l.feature,
  CASE WHEN stddev_pop(coalesce(l.v, med.med)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(l.v, med.med)) END AS scale
FROM l JOIN med ON med.feature = l.feature GROUP BY l.feature
"""

CATEGORY_MODES_SQL = f"""
WITH m AS ({MODEL_DATASET_SQL}), l AS ({_CAT_LONG}),
c AS (SELECT feature, value, count(*) AS n FROM l WHERE value IS NOT NULL GROUP BY feature, value)
SELECT feature, arg_min(value, (-n, value)) AS mode FROM c GROUP BY feature
"""

CATEGORY_LEVELS_SQL = f"""
WITH m AS ({MODEL_DATASET_SQL}), l AS ({_CAT_LONG}),
c AS (SELECT feature, value, count(*) AS n FROM l WHERE value IS NOT NULL GROUP BY feature, value),
md AS (SELECT feature, arg_min(value, (-n, value)) AS mode FROM c GROUP BY feature),
i AS (SELECT l.feature, coalesce(l.value, md.mode) AS level FROM l JOIN md ON md.feature = l.feature)
SELECT feature, level,
  CAST(row_number() OVER (PARTITION BY feature ORDER BY level) - 1 AS INTEGER) AS slot,
  CAST(count(*) AS BIGINT) AS n_rows
FROM i GROUP BY feature, level
"""

CLASS_WEIGHTS_SQL = f"""
WITH m AS ({MODEL_DATASET_SQL})
SELECT default_flag, CAST(count(*) AS BIGINT) AS n_rows,
  (SELECT count(*) FROM m) / (2.0 * count(*)) AS weight
FROM m GROUP BY default_flag
"""
