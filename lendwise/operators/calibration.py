"""Probabilities of default rescaled to the observed default rate.

A model fitted with balanced class weights overstates the odds of default by one factor. Scaling
the odds back by a single factor keeps the order of the loans and makes the mean probability equal
the share of defaults.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Factors tried in each pass over the scores; ten passes fix the factor to double precision.
FACTORS_PER_PASS = 128


def scaled_odds(p: Column, factor: float) -> Column:
    """The probability whose odds are ``factor`` times those of ``p``; 0 and 1 stay as they are."""
    return factor * p / (1 - p + factor * p)


def odds_factor(scored: DataFrame) -> float:
    """The factor that makes the mean of ``pd_score`` equal the share of ``status_default`` = 1.

    Raises ``ValueError`` when there is none, for instance without any default.
    """
    p = F.col("pd_score")
    n, rate, none, sure = scored.agg(
        F.count(F.lit(1)), F.avg(F.coalesce(F.col("status_default"), F.lit(0)).cast("double")), F.count_if(p == 0), F.count_if(p == 1)).first()
    if n and none + sure == n and sure == round(rate * n):
        return 1.0
    if not n or not sure / n < rate < 1 - none / n:
        raise ValueError("no factor makes the mean probability equal the default rate")
    low, high = -700.0, 700.0
    while high - low > 1e-13:
        logs = [low + (high - low) * i / FACTORS_PER_PASS for i in range(FACTORS_PER_PASS + 1)]
        means = scored.agg(*[F.avg(scaled_odds(p, math.exp(x))).alias(f"m{i}") for i, x in enumerate(logs)]).first()
        above = next((i for i, m in enumerate(means) if m >= rate), FACTORS_PER_PASS)
        narrowed = logs[max(above - 1, 0)], logs[above]
        if narrowed == (low, high) or narrowed[0] == narrowed[1]:
            break
        low, high = narrowed
    return math.exp((low + high) / 2)


def calibrated_scores(loans: DataFrame, scores: DataFrame) -> DataFrame:
    """``loan_id`` and the rescaled ``pd_score`` of every known loan with a score from 0 to 1."""
    valid = scores.select(F.col("loan_id").try_cast("int").alias("loan_id"), "pd_score").where("pd_score BETWEEN 0 AND 1")
    scored = loans.select("loan_id", "status_default").join(valid, "loan_id")
    return scored.select("loan_id", scaled_odds(F.col("pd_score"), odds_factor(scored)).alias("pd_score"))
