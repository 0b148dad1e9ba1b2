"""Each job against its DuckDB reference query, over the sf0.01 tables."""

from __future__ import annotations

import pytest

from lendwise import jobs
from lendwise.operators import evaluation as ev
from lendwise.operators import features as fx
from lendwise.operators import integrity as ig
from lendwise.operators import typing as ty
from tests.compare import assert_same_rows, duck

CASES = [
    (jobs.null_token_normalize, ty.NULL_TOKEN_NORMALIZE_SQL),
    (jobs.typed_applications, ty.TYPED_APPLICATIONS_SQL),
    (jobs.typed_instalments, ty.TYPED_INSTALMENTS_SQL),
    (jobs.rejected_applications, ty.REJECTED_APPLICATIONS_SQL),
    (jobs.rejected_instalments, ty.REJECTED_INSTALMENTS_SQL),
    (jobs.parse_failure_report, ty.PARSE_FAILURE_REPORT_SQL),
    (jobs.repeated_instalment_keys, ty.REPEATED_INSTALMENT_KEYS_SQL),
    (jobs.primary_key_check, ig.PRIMARY_KEY_CHECK_SQL),
    (jobs.foreign_key_check, ig.FOREIGN_KEY_CHECK_SQL),
    (jobs.column_contract_check, ig.COLUMN_CONTRACT_CHECK_SQL),
    (jobs.loan_pay_features, fx.LOAN_PAY_FEATURES_SQL),
    (jobs.model_dataset, fx.MODEL_DATASET_SQL),
    (jobs.pd_scores_view, fx.PD_SCORES_SQL),
    (jobs.expected_loss, fx.EXPECTED_LOSS_SQL),
    (jobs.expected_loss_by_segment, fx.EXPECTED_LOSS_BY_SEGMENT_SQL),
    (jobs.dataset_preview, fx.DATASET_PREVIEW_SQL),
    (jobs.threshold_predict, ev.THRESHOLD_PREDICT_SQL),
    (jobs.confusion_matrix, ev.CONFUSION_MATRIX_SQL),
    (jobs.classification_report, ev.CLASSIFICATION_REPORT_SQL),
    (jobs.roc_auc, ev.ROC_AUC_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duck(odd_dir), sql)
