"""Rescaled probabilities of default."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lendwise import jobs
from lendwise.operators.calibration import calibrated_scores


def test_mean_equals_default_rate(spark, sf0001):
    el = jobs.calibrated_expected_loss(spark, sf0001)
    scored = jobs.model_dataset(spark, sf0001).select("loan_id", "default_flag").join(jobs.stored_scores(spark, sf0001).where("pd_score IS NOT NULL"), "loan_id")
    mean, rate = el.join(scored, "loan_id").agg(F.avg("PD"), F.avg((F.coalesce("default_flag", F.lit(0)) == 1).cast("double"))).first()
    assert mean == pytest.approx(rate, abs=1e-12)


def test_known_factor_and_ignored_scores(spark):
    loans = spark.createDataFrame([(1, 1), (2, 0), (3, 0), (4, None), (5, 1)], "loan_id int, status_default int")
    scores = spark.createDataFrame([(1, 0.5), (2, 0.5), (3, 0.5), (4, 0.5), (5, 1.5), (9, 0.9), (3_000_000_000, 0.1)], "loan_id bigint, pd_score double")
    got = {r.loan_id: r.pd_score for r in calibrated_scores(loans, scores).collect()}
    assert got == pytest.approx({1: 0.25, 2: 0.25, 3: 0.25, 4: 0.25})
    with pytest.raises(ValueError):
        calibrated_scores(loans.where("loan_id = 2"), scores)
