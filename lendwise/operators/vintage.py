"""Delinquency curves by instalment number, for portfolio monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.operators.typing import TYPED_APPLICATIONS_SQL, TYPED_INSTALMENTS_SQL

DPD_STEPS = (30, 60, 90)


def vintage_curves(payments: DataFrame, loans: DataFrame) -> DataFrame:
    """Per product type and instalment number, the share of loans that reached 30, 60 and 90 days past due.

    Payments shrink to one row per loan before any join: its instalment numbers and the first
    one at each step. Payments without an instalment number and of unknown loans are ignored.
    """
    number = F.col("instalment_no")
    per_loan = payments.where(number.isNotNull()).groupBy("loan_id").agg(
        F.collect_set(number).alias("numbers"),
        *[F.min(F.when(F.col("dpd_days") >= d, number)).alias(f"first_{d}") for d in DPD_STEPS],
    )
    typed = per_loan.join(loans.select("loan_id", "product_type").distinct(), "loan_id")
    counts = (
        typed.select("product_type", F.explode("numbers").alias("instalment_no"), F.array_min("numbers").alias("first_0"), *[f"first_{d}" for d in DPD_STEPS])
        .groupBy("product_type", "instalment_no")
        .agg(*[F.count_if(F.col(f"first_{d}") == number).alias(f"new_{d}") for d in (0, *DPD_STEPS)])
    )
    product = Window.partitionBy("product_type")
    so_far = product.orderBy("instalment_no").rowsBetween(Window.unboundedPreceding, 0)
    n_loans = F.sum("new_0").over(product)
    return counts.select(
        "product_type", "instalment_no", n_loans.alias("n_loans"),
        *[(F.sum(f"new_{d}").over(so_far) / n_loans).alias(f"share_{d}") for d in DPD_STEPS])


VINTAGE_CURVES_SQL = f"""
WITH a AS ({TYPED_APPLICATIONS_SQL}), i AS ({TYPED_INSTALMENTS_SQL}),
p AS (SELECT a.product_type, i.loan_id, i.instalment_no, i.dpd_days
      FROM i JOIN a ON a.loan_id = i.loan_id WHERE i.instalment_no IS NOT NULL),
g AS (SELECT DISTINCT product_type, instalment_no FROM p)
SELECT g.product_type, g.instalment_no, CAST(count(DISTINCT p.loan_id) AS BIGINT) AS n_loans,
  count(DISTINCT CASE WHEN p.dpd_days >= 30 AND p.instalment_no <= g.instalment_no THEN p.loan_id END) / count(DISTINCT p.loan_id) AS share_30,
  count(DISTINCT CASE WHEN p.dpd_days >= 60 AND p.instalment_no <= g.instalment_no THEN p.loan_id END) / count(DISTINCT p.loan_id) AS share_60,
  count(DISTINCT CASE WHEN p.dpd_days >= 90 AND p.instalment_no <= g.instalment_no THEN p.loan_id END) / count(DISTINCT p.loan_id) AS share_90
FROM g JOIN p ON p.product_type IS NOT DISTINCT FROM g.product_type
GROUP BY g.product_type, g.instalment_no
"""
