"""Payment histories against their reference SQL, also with a loan that owns most payments."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lendwise import jobs
from lendwise.operators import history as hs
from lendwise.operators.typing import typed_instalments
from lendwise.sources.tables import raw_instalments
from tests.compare import assert_same_rows, duck

CASES = [
    (jobs.arrears_as_of, hs.ARREARS_AS_OF_SQL),
    (jobs.delinquency_transitions, hs.DELINQUENCY_TRANSITIONS_SQL),
    (jobs.payment_allocation, hs.PAYMENT_ALLOCATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf0001, odd_dir, job, sql):
    for folder in (sf0001, odd_dir):
        assert_same_rows(job(spark, folder), duck(folder), sql)


def test_other_cutoffs_and_later_payments_change_nothing(spark, sf0001):
    loans = jobs.typed_applications(spark, sf0001)
    payments = typed_instalments(raw_instalments(spark, sf0001))
    every = hs.arrears_as_of(payments, loans).where("cutoff_day = -360")
    known = payments.where("due_day_offset <= -360").withColumn("pay_day_offset", F.when(F.col("pay_day_offset") <= -360, F.col("pay_day_offset")))
    unpaid = F.col("pay_day_offset").isNull()
    for c in ("dpd_days", "paid_amount"):
        known = known.withColumn(c, F.when(~unpaid, F.col(c)))
    alone = hs.arrears_as_of(known, loans, cutoffs=(-360,))
    assert every.count() > 0 and every.exceptAll(alone).count() == alone.exceptAll(every).count() == 0


def test_allocation_adds_up(spark, sf0001):
    found = hs.payment_allocation(raw_instalments(spark, sf0001), jobs.typed_applications(spark, sf0001)).cache()
    assert found.where("amount <= 0 OR (due_day IS NULL AND pay_day IS NULL)").count() == 0
    left = found.groupBy("loan_id").agg(F.max(F.col("due_day").isNull()).alias("money"), F.max(F.col("pay_day").isNull()).alias("debt"))
    assert left.where("money AND debt").count() == 0
    assert hs.payment_allocation(raw_instalments(spark, sf0001).limit(0), jobs.typed_applications(spark, sf0001)).count() == 0
