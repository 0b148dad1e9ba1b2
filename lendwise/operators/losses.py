"""What defaulted credits cost: loss given default per product type, and expected loss restated with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.operators.features import DEFAULT_LGD, EXPECTED_LOSS_SQL, expected_loss
from lendwise.operators.typing import INSTALMENT_RAW_COLUMNS, TYPED_APPLICATIONS_SQL, duck_int, duck_money, typed_instalments

# A credit is in default this many days after a due day that was not met by then.
DEFAULT_AFTER_DAYS = 90


def defaulted_credits(raw_instalments: DataFrame, after_days: int = DEFAULT_AFTER_DAYS) -> DataFrame:
    """The earlier credits that defaulted: ``loan_id``, ``default_day``, ``exposure`` and ``recovered``.

    The exposure is all debt of the credit less what was paid until the default day, and the
    recovery is what was paid later, up to the exposure. Equal raw rows are one record delivered
    again, and an instalment that was paid in parts is owed once.

    Payments and debts are added up per credit and day before a credit's days come together, so
    a credit with many payments is no more than its days.
    """
    credit = ["loan_id", "SK_ID_PREV"]
    due, paid_on = F.col("due_day_offset"), F.col("pay_day_offset")
    rows = typed_instalments(raw_instalments.select(INSTALMENT_RAW_COLUMNS).distinct(), keep=("SK_ID_PREV",))
    owed = rows.where(due.isNotNull()).groupBy(*credit, "instalment_no", due.alias("day")).agg(F.max("due_amount").alias("debt"))
    missed = paid_on.isNull() | (F.col("dpd_days") >= after_days)
    daily = rows.groupBy(*credit, paid_on.alias("day")).agg(
        F.sum(F.when(paid_on.isNotNull() & (F.col("paid_amount") > 0), F.col("paid_amount"))).alias("paid"), F.min(F.when(missed, due)).alias("missed"))
    debts = owed.where("debt > 0").groupBy(*credit, "day").agg(F.sum("debt").alias("debt"))
    days = daily.unionByName(debts, allowMissingColumns=True)
    days = days.withColumn("default_day", F.min("missed").over(Window.partitionBy(*credit)) + after_days).where("default_day IS NOT NULL")
    sums = days.groupBy(*credit).agg(F.first("default_day").alias("default_day"), *(
        F.coalesce(F.sum(F.when(when, F.col(c))), F.lit(0)).cast("decimal(28,2)").alias(name)
        for name, c, when in (("debt", "debt", F.lit(True)), ("before", "paid", F.col("day") <= F.col("default_day")), ("later", "paid", F.col("day") > F.col("default_day")))))
    exposure = F.greatest(F.col("debt") - F.col("before"), F.lit(0)).cast("decimal(28,2)")
    return sums.select("loan_id", "default_day", exposure.alias("exposure"), F.least("later", exposure).alias("recovered"))


def loss_given_default(raw_instalments: DataFrame, loans: DataFrame, scores: DataFrame, default_lgd: float = DEFAULT_LGD) -> DataFrame:
    """Per product type, the share of defaulted exposure that was lost, and expected loss with that share.

    A type without exposure takes ``default_lgd``. NULL is a product type of its own.
    """
    per_loan = defaulted_credits(raw_instalments).groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("n_credits"), F.sum("exposure").alias("exposure"), F.sum("recovered").alias("recovered"))
    lost = loans.select("loan_id", "product_type").distinct().join(per_loan, "loan_id").drop("loan_id")
    # Expected loss at a loss of one is the amount at risk.
    at_risk = expected_loss(loans, scores, 1.0, keep=("product_type",)).select("product_type", F.col("EL").alias("at_risk"))
    types = at_risk.unionByName(lost, allowMissingColumns=True).groupBy("product_type").agg(
        F.coalesce(F.sum("n_credits"), F.lit(0).cast("bigint")).alias("n_credits"),
        *(F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)").alias(c) for c in ("exposure", "recovered")), F.sum("at_risk").alias("at_risk"))
    share = F.when(F.col("exposure") > 0, 1 - F.col("recovered").cast("double") / F.col("exposure").cast("double")).otherwise(F.lit(float(default_lgd)))
    return types.withColumn("lgd", share).select("product_type", "n_credits", "exposure", "recovered", "lgd", (F.col("at_risk") * F.col("lgd")).alias("el_sum"))


# Reference SQL (DuckDB).
LOSS_GIVEN_DEFAULT_SQL = f"""
WITH a AS ({TYPED_APPLICATIONS_SQL}),
r AS (
  SELECT {duck_int('SK_ID_CURR')} AS loan_id, coalesce('=' || SK_ID_PREV, '') AS credit, {duck_int('NUM_INSTALMENT_NUMBER')} AS no, {duck_int('DAYS_INSTALMENT')} AS due_day,
    {duck_int('DAYS_ENTRY_PAYMENT')} AS pay_day, {duck_money('AMT_INSTALMENT')} AS owed, {duck_money('AMT_PAYMENT')} AS paid
  FROM (SELECT DISTINCT {', '.join(INSTALMENT_RAW_COLUMNS)} FROM installments_payments)
),
d AS (SELECT loan_id, credit, min(due_day) + 90 AS day FROM r WHERE due_day IS NOT NULL AND (pay_day IS NULL OR pay_day - due_day >= 90) AND loan_id IS NOT NULL GROUP BY loan_id, credit),
o AS (SELECT loan_id, credit, max(owed) AS debt FROM r WHERE due_day IS NOT NULL GROUP BY loan_id, credit, no, due_day HAVING max(owed) > 0),
c AS (
  SELECT loan_id, coalesce((SELECT sum(paid) FROM r WHERE r.loan_id = d.loan_id AND r.credit = d.credit AND paid > 0 AND pay_day > d.day), 0) AS later,
    greatest(coalesce((SELECT sum(debt) FROM o WHERE o.loan_id = d.loan_id AND o.credit = d.credit), 0)
      - coalesce((SELECT sum(paid) FROM r WHERE r.loan_id = d.loan_id AND r.credit = d.credit AND paid > 0 AND pay_day <= d.day), 0), 0) AS exposure
  FROM d
),
t AS (SELECT product_type, count(*) AS n, sum(exposure) AS exposure, sum(least(later, exposure)) AS recovered
      FROM (SELECT DISTINCT loan_id, product_type FROM a) JOIN c USING (loan_id) GROUP BY product_type),
e AS (SELECT a.product_type, sum(e.PD * CAST(e.EAD AS DOUBLE)) AS at_risk FROM (SELECT DISTINCT loan_id, product_type FROM a) a JOIN ({EXPECTED_LOSS_SQL}) e USING (loan_id) GROUP BY a.product_type),
s AS (SELECT e.product_type, coalesce(n, 0) AS n_credits, coalesce(exposure, 0) AS exposure, coalesce(recovered, 0) AS recovered, at_risk,
        CASE WHEN exposure > 0 THEN 1 - CAST(recovered AS DOUBLE) / CAST(exposure AS DOUBLE) ELSE 0.45 END AS lgd
      FROM e LEFT JOIN t ON t.product_type IS NOT DISTINCT FROM e.product_type)
SELECT product_type, CAST(n_credits AS BIGINT) AS n_credits, CAST(exposure AS DECIMAL(28,2)) AS exposure, CAST(recovered AS DECIMAL(28,2)) AS recovered,
  CAST(lgd AS DOUBLE) AS lgd, at_risk * lgd AS el_sum FROM s
"""
