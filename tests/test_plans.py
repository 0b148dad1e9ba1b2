"""Plan checks: no Python UDFs, no cartesian products, pruned scans, partial aggregation."""

from __future__ import annotations

import contextlib
import io

import pytest

from lendwise import jobs

JOBS = [
    jobs.loan_pay_features,
    jobs.model_dataset,
    jobs.pd_scores_view,
    jobs.expected_loss,
    jobs.expected_loss_by_segment,
    jobs.rejected_instalments,
    jobs.repeated_instalment_keys,
    jobs.top_risk,
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_stays_in_the_jvm_without_cartesian_products(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    for bad in ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_feature_scan_is_pruned_and_partially_aggregated(spark, sf001):
    plan = plan_text(jobs.loan_pay_features(spark, sf001))
    assert "ReadSchema: struct<SK_ID_CURR:string,DAYS_INSTALMENT:string,DAYS_ENTRY_PAYMENT:string," in plan
    assert "SK_ID_PREV" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert plan.count("HashAggregate") >= 2


def test_top_risk_is_a_bounded_top_k(spark, sf001):
    assert "TakeOrderedAndProject" in plan_text(jobs.top_risk(spark, sf001))
