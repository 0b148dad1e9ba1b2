"""Scoring runs that replace database rows, compare models or rescore with a saved one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lendwise import jobs
from lendwise.functions.parsing import safe_int
from lendwise.operators import model as md


@pytest.fixture(scope="module")
def fit(spark, sf0001):
    return jobs.fit_set(spark, sf0001)


@pytest.fixture(scope="module")
def model(fit):
    return md.train_pd_model(fit)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_extreme_loans_do_not_stall_the_fit(spark):
    """Two loans thousands of times beyond all others, one of them a default."""
    i = F.col("id")
    extreme, share, other = i % 30_000 == 1, i % 100 / 100, i * 31 % 89 / 89
    default = F.when(extreme, i > 30_000).otherwise(i * 7919 % 1000 < 1000 * (0.1 + 0.5 * share + 0.2 * other))
    fit = spark.range(60_000).select(
        i.alias("loan_id"), F.when(extreme, 3000.0).otherwise(share).alias("amount"), F.when(extreme, 3000.0).otherwise(other).alias("other"),
        (i % 3).cast("string").alias("kind"), default.cast("int").alias("default_flag"))
    model = md.train_pd_model(fit, max_iter=12)
    scored = md.with_class_weight(fit).join(model.score(fit), "loan_id")
    error = F.col("class_weight") * (F.col("pd_score") - F.col("default_flag"))
    slopes = scored.agg(F.sum(error), *[F.sum(F.when(F.col("kind") == k, error)) for k in "012"]).first()
    assert slopes == pytest.approx([0, *[-b for b in model.beta[-3:]]], abs=1e-6)


def test_saved_model_scores_alike(fit, model, tmp_path):
    md.save_model(model, str(tmp_path / "pd"))
    assert rows(md.score_with(md.load_model(str(tmp_path / "pd")), fit)) == rows(model.score(fit))
