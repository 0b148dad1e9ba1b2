"""Portfolio reports on scores: equal risk classes, and the drift between two scoring runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.operators.running import running_totals
from lendwise.operators.typing import TYPED_APPLICATIONS_SQL
from lendwise.session import materialize

RISK_CLASSES = 10
# A segment has moved when its mean score changed by at least this much.
MOVED_SHIFT = 0.05


def valid_scores(scores: DataFrame, name: str = "pd_score") -> DataFrame:
    """``loan_id`` and score, as ``name``, of the rows whose score is a number in [0, 1]."""
    s = F.col("pd_score").cast("double")
    return scores.where((s >= 0) & (s <= 1)).select(F.col("loan_id").try_cast("int").alias("loan_id"), s.alias(name))


def _equal_class(rank: Column, n: int, classes: int) -> Column:
    """The class, from 1, of a 0-based rank among ``n``; sizes differ by at most one, larger classes first."""
    size, larger = divmod(n, classes)
    in_larger = larger * (size + 1)
    return (F.when(rank < in_larger, F.floor(rank / (size + 1))).otherwise(larger + F.floor((rank - in_larger) / max(size, 1))) + 1).cast("int")


def risk_deciles(loans: DataFrame, scores: DataFrame, classes: int = RISK_CLASSES) -> DataFrame:
    """Predicted and observed default of ``classes`` equal groups of scored loans, from the highest scores down.

    Equal scores are ordered by loan id. Loans without a valid score and scores of unknown loans
    are left out.
    """
    scored = loans.select("loan_id", "status_default").join(valid_scores(scores), "loan_id").withColumn("n", F.lit(1))
    scored = materialize(scored)
    ranked = running_totals(scored, [F.desc("pd_score"), F.asc("loan_id")], ["n"])
    groups = ranked.groupBy(_equal_class(F.col("before_n"), scored.count(), classes).alias("decile")).agg(
        F.count(F.lit(1)).alias("n_loans"), F.count_if(F.col("status_default") == 1).alias("n_defaults"), F.avg("pd_score").alias("pd_mean"))
    # One row per class is left, so these windows are small.
    so_far = F.sum("n_defaults").over(Window.orderBy("decile"))
    return groups.select(
        "decile", "n_loans", "n_defaults", "pd_mean", (F.col("n_defaults") / F.col("n_loans")).alias("default_rate"),
        F.try_divide(so_far, F.sum("n_defaults").over(Window.partitionBy())).alias("defaults_captured"))


def score_drift(loans: DataFrame, old: DataFrame, new: DataFrame, moved_shift: float = MOVED_SHIFT) -> DataFrame:
    """Change between two sets of scores per product type and region rating.

    ``max_gap`` is the largest distance between the cumulative distributions of the old and the
    new scores. Only loans with both scores are compared. Each distinct score of a segment is
    one row of the running totals, and a large segment is spread over many tasks.
    """
    segment = ("product_type", "region_rating")
    # Filters on a model's long score expression take the optimizer minutes, so the scores are stored first.
    both = valid_scores(old, "old").join(valid_scores(materialize(new), "new"), "loan_id")
    rows = materialize(loans.select("loan_id", *segment).join(both, "loan_id", "left"))
    compared = F.col("old").isNotNull()
    summary = rows.groupBy(*segment).agg(
        F.count(F.lit(1)).alias("n_loans"), F.count_if(compared).alias("n_compared"), F.avg("old").alias("mean_old"), F.avg("new").alias("mean_new"))

    sides = F.explode(F.array(F.struct(F.col("old").alias("score"), F.lit(1).alias("lead")), F.struct(F.col("new").alias("score"), F.lit(-1).alias("lead"))))
    steps = rows.where(compared).select(*segment, sides.alias("_s")).groupBy(*segment, "_s.score").agg(F.sum("_s.lead").alias("lead"))
    gaps = running_totals(steps, [F.col("score")], ["lead"], segment).groupBy(*segment).agg(F.max(F.abs(F.col("before_lead") + F.col("lead"))).alias("gap"))
    gaps = gaps.select(*[F.col(c).alias(f"_{c}") for c in segment], "gap")
    shift = F.col("mean_new") - F.col("mean_old")
    return summary.join(gaps, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in segment], "left").select(
        *segment, "n_loans", "n_compared", "mean_old", "mean_new", shift.alias("shift"),
        F.try_divide("gap", "n_compared").alias("max_gap"), F.coalesce(F.abs(shift) >= moved_shift, F.lit(False)).alias("moved"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

RISK_DECILES_SQL = f"""
WITH s AS (
  SELECT a.status_default AS y, p.pd_score, ntile(10) OVER (ORDER BY p.pd_score DESC, a.loan_id) AS decile
  FROM ({TYPED_APPLICATIONS_SQL}) a JOIN stg_pd_scores p ON p.loan_id = a.loan_id
  WHERE p.pd_score BETWEEN 0 AND 1 AND NOT isnan(p.pd_score)
)
SELECT CAST(decile AS INTEGER) AS decile, count(*) AS n_loans, CAST(sum(y) AS BIGINT) AS n_defaults, avg(pd_score) AS pd_mean, avg(y) AS default_rate,
  CASE WHEN (SELECT sum(y) FROM s) > 0 THEN (SELECT sum(y) FROM s b WHERE b.decile <= s.decile) / (SELECT sum(y) FROM s) END AS defaults_captured
FROM s GROUP BY decile
"""
