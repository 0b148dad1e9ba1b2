"""Repayment features, the modelling dataset and the risk marts built on it.

Features are aggregated per loan before any join, so the skewed repayment rows
are reduced by a map-side combined aggregate (at most one partial row per loan
and task) and the joins that follow see one row per loan on each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.operators.typing import TYPED_APPLICATIONS_SQL, TYPED_INSTALMENTS_SQL

# Days-past-due thresholds of the delinquency bucket counts.
DPD_THRESHOLDS = (30, 60, 90)
# Loss given default applied to every loan unless the caller gives another.
DEFAULT_LGD = 0.45

FEATURE_COLUMNS = [
    "n_instalments",
    "avg_dpd",
    "max_dpd",
    "cnt_dpd30p",
    "cnt_dpd60p",
    "cnt_dpd90p",
    "cnt_underpay",
    "cnt_missed",
]
MODEL_DATASET_COLUMNS = [
    "loan_id",
    "client_id",
    "gender",
    "income",
    "education",
    "family_status",
    "region_rating",
    "product_type",
    "principal",
    "annuity",
    "goods_price",
    *FEATURE_COLUMNS,
    "default_flag",
]
PD_SCORES_COLUMNS = [
    "loan_id",
    "client_id",
    "gender",
    "income",
    "education",
    "family_status",
    "region_rating",
    "product_type",
    "amt_credit",
    "amt_annuity",
    "amt_goods_price",
    *FEATURE_COLUMNS,
    "pd_score",
    "default_flag",
]
# Report names of loan columns in the scored rows.
REPORT_NAMES = {"principal": "amt_credit", "annuity": "amt_annuity", "goods_price": "amt_goods_price"}
EXPECTED_LOSS_COLUMNS = ["loan_id", "client_id", "PD", "EAD", "LGD", "EL"]


def feature_expressions(thresholds: tuple[int, int, int] = DPD_THRESHOLDS) -> dict[str, str]:
    """The SQL aggregates over payment rows that the repayment features are made of."""
    return {
        "n_instalments": "count(*)",
        "_dpd_sum": "sum(bigint(coalesce(dpd_days, 0)))",
        "max_dpd": "max(coalesce(dpd_days, 0))",
        **{f"cnt_dpd{name}p": f"count_if(dpd_days >= {days})" for name, days in zip(DPD_THRESHOLDS, thresholds)},
        "cnt_underpay": "count_if(coalesce(paid_amount, 0) < coalesce(due_amount, 0))",
        "cnt_missed": "count_if(coalesce(paid_amount, 0) = 0)",
    }


# The aggregates above as feature columns. The integer mean is truncated, as an integer average of days is.
FEATURE_SELECT = ["int(_dpd_sum div n_instalments) AS avg_dpd" if c == "avg_dpd" else c for c in FEATURE_COLUMNS]


def feature_aggregates(thresholds: tuple[int, int, int] = DPD_THRESHOLDS) -> list:
    """The aggregate expressions of the repayment features, over payment rows."""
    return [F.expr(sql).alias(name) for name, sql in feature_expressions(thresholds).items()]


def loan_pay_features(
    payments: DataFrame, thresholds: tuple[int, int, int] = DPD_THRESHOLDS
) -> DataFrame:
    """Eight repayment-behaviour features per loan, one row per loan with payments.

    Every payment row counts, exact repeats and split payments included; the
    integer mean of days past due takes NULL as 0 and truncates.
    """
    agg = payments.groupBy("loan_id").agg(*feature_aggregates(thresholds))
    return agg.selectExpr("loan_id", *FEATURE_SELECT)


def features_of_known_loans(typed_inst: DataFrame, loans: DataFrame) -> DataFrame:
    """Features of the payments of existing loans, aggregated before the key join.

    Aggregating first reduces every loan, however many rows it owns, to one row,
    so the semi join that drops orphan loans is balanced.
    """
    feats = loan_pay_features(typed_inst)
    return feats.join(loans.select("loan_id").distinct(), "loan_id", "left_semi")


def model_dataset(loans: DataFrame, clients: DataFrame, features: DataFrame) -> DataFrame:
    """One modelling row per loan: ids, client and loan attributes, features and label.

    A loan with no payments keeps NULL features; they are imputed at fit time.
    """
    c = clients.select(
        "client_id", "gender", "income", "education", "family_status", "region_rating"
    )
    return (
        loans.join(c, "client_id", "left")
        .join(features, "loan_id", "left")
        .withColumnRenamed("status_default", "default_flag")
        .select(*MODEL_DATASET_COLUMNS)
    )


def model_dataset_from_applications(typed_apps: DataFrame, features: DataFrame) -> DataFrame:
    """The modelling dataset straight from typed applications, whose rows carry client and loan."""
    return (
        typed_apps.join(features, "loan_id", "left")
        .withColumnRenamed("status_default", "default_flag")
        .select(*MODEL_DATASET_COLUMNS)
    )


def pd_scores(dataset: DataFrame, scores: DataFrame) -> DataFrame:
    """The modelling rows with each loan's stored score and report names for the amounts."""
    s = scores.select(F.col("loan_id").try_cast("int").alias("loan_id"), "pd_score")
    return (
        dataset.join(s, "loan_id", "left").withColumnsRenamed(REPORT_NAMES).select(*PD_SCORES_COLUMNS)
    )


def expected_loss(loans: DataFrame, scores: DataFrame, lgd: float = DEFAULT_LGD, keep: tuple[str, ...] = ()) -> DataFrame:
    """Expected loss per loan: PD (stored score, or 0) times LGD times EAD (the principal).

    ``keep`` names further loan columns to return.
    Reads only loans and scores, so no repayment aggregate runs for it.
    """
    s = scores.select(F.col("loan_id").try_cast("int").alias("loan_id"), "pd_score")
    pd_ = F.coalesce(F.col("pd_score"), F.lit(0.0))
    lgd_ = F.lit(float(lgd))
    return loans.select("loan_id", "client_id", "principal", *keep).join(s, "loan_id", "left").select(
        "loan_id",
        "client_id",
        pd_.alias("PD"),
        F.col("principal").alias("EAD"),
        lgd_.alias("LGD"),
        (pd_ * lgd_ * F.col("principal").cast("double")).alias("EL"),
        *keep,
    )


def expected_loss_by_segment(el: DataFrame, loans: DataFrame) -> DataFrame:
    """Expected loss rolled up by product type and region rating (partial aggregation)."""
    seg = loans.select("loan_id", "product_type", "region_rating")
    return (
        el.join(seg, "loan_id", "left")
        .groupBy("product_type", "region_rating")
        .agg(
            F.count(F.lit(1)).alias("n_loans"),
            F.coalesce(F.sum("EAD"), F.lit(0).cast("decimal(28,2)")).alias("ead_sum"),
            F.sum("EL").alias("el_sum"),
            F.avg("PD").alias("pd_mean"),
        )
    )


def top_risk(scored: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` loans with the highest score; NULL scores rank below every number.

    Planned as a bounded top-k (each task keeps ``k`` rows), not a full sort.
    NaN scores are rejected upstream by score validation.
    """
    return scored.orderBy(F.desc_nulls_last("pd_score"), F.asc("loan_id")).limit(k)


def dataset_preview(dataset: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows with the smallest loan id, each with the dataset's row and column counts."""
    n_rows = dataset.count()
    return (
        dataset.orderBy("loan_id")
        .limit(k)
        .withColumn("n_rows", F.lit(n_rows).cast("bigint"))
        .withColumn("n_columns", F.lit(len(dataset.columns)).cast("int"))
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables.
# ---------------------------------------------------------------------------

LOAN_PAY_FEATURES_SQL = f"""
WITH a AS ({TYPED_APPLICATIONS_SQL}), p AS ({TYPED_INSTALMENTS_SQL})
SELECT loan_id,
  CAST(count(*) AS BIGINT) AS n_instalments,
  CAST(sum(COALESCE(dpd_days, 0)) // count(*) AS INTEGER) AS avg_dpd,
  CAST(max(COALESCE(dpd_days, 0)) AS INTEGER) AS max_dpd,
  CAST(count(*) FILTER (WHERE dpd_days >= 30) AS BIGINT) AS cnt_dpd30p,
  CAST(count(*) FILTER (WHERE dpd_days >= 60) AS BIGINT) AS cnt_dpd60p,
  CAST(count(*) FILTER (WHERE dpd_days >= 90) AS BIGINT) AS cnt_dpd90p,
  CAST(count(*) FILTER (WHERE COALESCE(paid_amount, 0) < COALESCE(due_amount, 0)) AS BIGINT)
    AS cnt_underpay,
  CAST(count(*) FILTER (WHERE COALESCE(paid_amount, 0) = 0) AS BIGINT) AS cnt_missed
FROM p WHERE loan_id IN (SELECT loan_id FROM a)
GROUP BY loan_id
"""

MODEL_DATASET_SQL = f"""
WITH a AS ({TYPED_APPLICATIONS_SQL}), f AS ({LOAN_PAY_FEATURES_SQL})
SELECT a.loan_id, a.client_id, a.gender, a.income, a.education, a.family_status,
  a.region_rating, a.product_type, a.principal, a.annuity, a.goods_price,
  f.n_instalments, f.avg_dpd, f.max_dpd, f.cnt_dpd30p, f.cnt_dpd60p, f.cnt_dpd90p,
  f.cnt_underpay, f.cnt_missed, a.status_default AS default_flag
FROM a LEFT JOIN f ON f.loan_id = a.loan_id
"""

PD_SCORES_SQL = f"""
WITH m AS ({MODEL_DATASET_SQL})
SELECT m.loan_id, m.client_id, m.gender, m.income, m.education, m.family_status,
  m.region_rating, m.product_type, m.principal AS amt_credit, m.annuity AS amt_annuity,
  m.goods_price AS amt_goods_price, m.n_instalments, m.avg_dpd, m.max_dpd, m.cnt_dpd30p,
  m.cnt_dpd60p, m.cnt_dpd90p, m.cnt_underpay, m.cnt_missed, s.pd_score, m.default_flag
FROM m LEFT JOIN stg_pd_scores s ON s.loan_id = m.loan_id
"""

EXPECTED_LOSS_SQL = f"""
WITH a AS ({TYPED_APPLICATIONS_SQL})
SELECT a.loan_id, a.client_id, COALESCE(s.pd_score, 0.0) AS PD, a.principal AS EAD,
  CAST(0.45 AS DOUBLE) AS LGD,
  COALESCE(s.pd_score, 0.0) * CAST(0.45 AS DOUBLE) * CAST(a.principal AS DOUBLE) AS EL
FROM a LEFT JOIN stg_pd_scores s ON s.loan_id = a.loan_id
"""

EXPECTED_LOSS_BY_SEGMENT_SQL = f"""
WITH a AS ({TYPED_APPLICATIONS_SQL}), e AS ({EXPECTED_LOSS_SQL})
SELECT a.product_type, a.region_rating, CAST(count(*) AS BIGINT) AS n_loans,
  CAST(COALESCE(sum(e.EAD), 0) AS DECIMAL(28,2)) AS ead_sum, sum(e.EL) AS el_sum,
  avg(e.PD) AS pd_mean
FROM e JOIN a ON a.loan_id = e.loan_id
GROUP BY a.product_type, a.region_rating
"""

DATASET_PREVIEW_SQL = f"""
WITH m AS ({MODEL_DATASET_SQL})
SELECT *, (SELECT CAST(count(*) AS BIGINT) FROM m) AS n_rows, CAST(20 AS INTEGER) AS n_columns
FROM m ORDER BY loan_id LIMIT 5
"""

TOP_RISK_SQL = f"""
WITH v AS ({PD_SCORES_SQL})
SELECT * FROM v ORDER BY pd_score DESC NULLS LAST, loan_id LIMIT 10
"""
