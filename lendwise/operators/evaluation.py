"""Model evaluation on scored loans: predictions, ROC AUC, confusion counts and report.

The exact AUC is computed without gathering the scores anywhere: scores are
counted per distinct value, distinct values are range-bucketed by approximate
quantiles, per-bucket totals are prefix-summed on a small table and broadcast
back, and a window within each bucket finishes the cumulative counts.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lendwise.operators.features import PD_SCORES_SQL
from lendwise.session import materialize

DEFAULT_CUTOFF = 0.5
# Range buckets used to spread the distinct scores of the exact AUC over tasks:
# at most this many, and enough that a bucket holds about SCORES_PER_BUCKET.
AUC_BUCKETS = 4096
SCORES_PER_BUCKET = 20_000
# Score bins of the approximate AUC.
APPROX_AUC_BINS = 1000


def scored_loans(scored: DataFrame) -> DataFrame:
    """Loans that carry a score: ``loan_id``, ``pd_score``, ``default_flag``."""
    return scored.where(F.col("pd_score").isNotNull()).select("loan_id", "pd_score", "default_flag")


def threshold_predict(scored: DataFrame, cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """Predict default (1) when the score is at least ``cutoff``; unscored loans are left out."""
    return scored_loans(scored).withColumn(
        "predicted", (F.col("pd_score") >= F.lit(float(cutoff))).cast("int")
    )


def confusion_counts(predictions: DataFrame, label: str = "default_flag") -> DataFrame:
    """One row with ``tn``, ``fp``, ``fn``, ``tp`` (one aggregate pass)."""
    y, p = F.col(label), F.col("predicted")
    return predictions.agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    )


def confusion_matrix(predictions: DataFrame, label: str = "default_flag") -> DataFrame:
    """Four rows (actual, predicted, n); an empty cell shows 0."""
    return confusion_counts(predictions, label).selectExpr(
        "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, n)"
    )


def _safe_div(a, b):
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def classification_report_from_counts(counts: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted averages.

    Any 0 / 0 gives 0.
    """
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n1, n0 = fn + tp, tn + fp
    n = n0 + n1
    p1, r1 = _safe_div(tp, tp + fp), _safe_div(tp, n1)
    p0, r0 = _safe_div(tn, tn + fn), _safe_div(tn, n0)
    f1 = _safe_div(2 * p1 * r1, p1 + r1)
    f0 = _safe_div(2 * p0 * r0, p0 + r0)
    acc = _safe_div(tn + tp, n)
    wide = counts.select(
        p0.alias("p0"), r0.alias("r0"), f0.alias("f0"), n0.alias("s0"),
        p1.alias("p1"), r1.alias("r1"), f1.alias("f1"), n1.alias("s1"),
        acc.alias("acc"), n.alias("n"),
        ((p0 + p1) / 2).alias("mp"), ((r0 + r1) / 2).alias("mr"), ((f0 + f1) / 2).alias("mf"),
        _safe_div(p0 * n0 + p1 * n1, n).alias("wp"),
        _safe_div(r0 * n0 + r1 * n1, n).alias("wr"),
        _safe_div(f0 * n0 + f1 * n1, n).alias("wf"),
    )
    return wide.selectExpr(
        "stack(5,"
        " '0', p0, r0, f0, s0,"
        " '1', p1, r1, f1, s1,"
        " 'accuracy', CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), acc, n,"
        " 'macro avg', mp, mr, mf, n,"
        " 'weighted avg', wp, wr, wf, n)"
        " AS (label, precision, recall, f1, support)"
    )


def classification_report(predictions: DataFrame, label: str = "default_flag") -> DataFrame:
    """The classification report of thresholded predictions."""
    return classification_report_from_counts(confusion_counts(predictions, label))


def _score_buckets(spark: SparkSession, per_score: DataFrame, n_buckets: int) -> DataFrame:
    """Assign each distinct score a range bucket from approximate quantile splits."""
    if n_buckets <= 1:
        return per_score.withColumn("_bucket", F.lit(0.0))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    row = per_score.agg(
        F.percentile_approx("pd_score", probs, max(10_000, 10 * n_buckets)).alias("q")
    ).first()
    inner = sorted({float(v) for v in (row["q"] or [])})
    splits = [float("-inf"), *inner, float("inf")]
    return Bucketizer(
        splits=splits, inputCol="pd_score", outputCol="_bucket", handleInvalid="keep"
    ).transform(per_score)


def _auc_from_groups(groups: DataFrame, order_col: str, within_bucket: bool) -> DataFrame:
    """AUC from rows (bucket, order value, pos, neg), exact over the given grouping."""
    totals = groups.groupBy("_bucket").agg(F.sum("neg").alias("_bneg"))
    w_b = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_bucket", F.coalesce(F.sum("_bneg").over(w_b), F.lit(0)).alias("_neg_before"))
    g = groups.join(F.broadcast(offsets), "_bucket")
    if within_bucket:
        w_in = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
        below = F.col("_neg_before") + F.coalesce(F.sum("neg").over(w_in), F.lit(0))
    else:
        below = F.col("_neg_before")
    credit = F.col("pos").cast("decimal(18,0)") * (2 * below + F.col("neg")).cast("decimal(19,0)")
    agg = g.select(credit.alias("_credit"), "pos", "neg").agg(
        F.sum("_credit").alias("_num2"),
        F.sum("pos").alias("n_pos"),
        F.sum("neg").alias("n_neg"),
    )
    auc = F.when(
        (F.col("n_pos") > 0) & (F.col("n_neg") > 0),
        F.col("_num2").cast("double") / (F.lit(2.0) * F.col("n_pos").cast("double") * F.col("n_neg").cast("double")),
    )
    return agg.select(
        auc.alias("auc"),
        F.coalesce(F.col("n_pos"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.col("n_neg"), F.lit(0)).cast("bigint").alias("n_neg"),
    )


def roc_auc(scored: DataFrame, label: str = "default_flag", n_buckets: int = AUC_BUCKETS) -> DataFrame:
    """Exact area under the ROC curve; tied scores earn half credit. NULL when a class is empty."""
    spark = scored.sparkSession
    s = scored.where(F.col("pd_score").isNotNull())
    per_score = materialize(
        s.groupBy("pd_score").agg(
            F.count_if(F.col(label) == 1).alias("pos"),
            F.count_if(F.col(label) != 1).alias("neg"),
        )
    )
    n_distinct = per_score.count()
    buckets = min(n_buckets, max(1, math.ceil(n_distinct / SCORES_PER_BUCKET)))
    groups = _score_buckets(spark, per_score, buckets)
    return _auc_from_groups(groups, "pd_score", within_bucket=True)


def approx_roc_auc(scored: DataFrame, label: str = "default_flag", n_bins: int = APPROX_AUC_BINS) -> DataFrame:
    """AUC estimated from at most ``n_bins`` quantile score bins, each bin scored as a tie."""
    spark = scored.sparkSession
    s = scored.where(F.col("pd_score").isNotNull()).select(
        "pd_score",
        (F.col(label) == 1).cast("int").alias("pos"),
        (F.col(label) != 1).cast("int").alias("neg"),
    )
    binned = _score_buckets(spark, s, n_bins)
    groups = binned.groupBy("_bucket").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    return _auc_from_groups(groups, "_bucket", within_bucket=False)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

THRESHOLD_PREDICT_SQL = f"""
WITH v AS ({PD_SCORES_SQL})
SELECT loan_id, pd_score, default_flag, CAST(pd_score >= 0.5 AS INTEGER) AS predicted
FROM v WHERE pd_score IS NOT NULL
"""

CONFUSION_MATRIX_SQL = f"""
WITH t AS ({THRESHOLD_PREDICT_SQL}),
cells AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) c(actual, predicted))
SELECT c.actual, c.predicted,
  CAST((SELECT count(*) FROM t WHERE t.default_flag = c.actual AND t.predicted = c.predicted) AS BIGINT) AS n
FROM cells c
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH t AS ({THRESHOLD_PREDICT_SQL}),
k AS (
  SELECT
    CAST(count(*) FILTER (WHERE default_flag = 0 AND predicted = 0) AS DOUBLE) AS tn,
    CAST(count(*) FILTER (WHERE default_flag = 0 AND predicted = 1) AS DOUBLE) AS fp,
    CAST(count(*) FILTER (WHERE default_flag = 1 AND predicted = 0) AS DOUBLE) AS fn,
    CAST(count(*) FILTER (WHERE default_flag = 1 AND predicted = 1) AS DOUBLE) AS tp
  FROM t
),
m AS (
  SELECT *,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
    CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0,
    CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0,
    tn + fp AS s0, fn + tp AS s1, tn + fp + fn + tp AS n
  FROM k
),
f AS (
  SELECT *,
    CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1,
    CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0
  FROM m
)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n = 0 THEN 0.0 ELSE (tn + tp) / n END, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg',
  CASE WHEN n = 0 THEN 0.0 ELSE (p0 * s0 + p1 * s1) / n END,
  CASE WHEN n = 0 THEN 0.0 ELSE (r0 * s0 + r1 * s1) / n END,
  CASE WHEN n = 0 THEN 0.0 ELSE (f0 * s0 + f1 * s1) / n END, CAST(n AS BIGINT) FROM f
"""

ROC_AUC_SQL = f"""
WITH t AS ({THRESHOLD_PREDICT_SQL}),
pos AS (SELECT pd_score FROM t WHERE default_flag = 1),
neg AS (SELECT pd_score FROM t WHERE default_flag <> 1),
c AS (SELECT (SELECT count(*) FROM pos) AS n_pos, (SELECT count(*) FROM neg) AS n_neg),
credit AS (
  SELECT sum(CASE WHEN p.pd_score > n.pd_score THEN 1.0 WHEN p.pd_score = n.pd_score THEN 0.5 ELSE 0.0 END)
    AS s
  FROM pos p, neg n
)
SELECT CASE WHEN n_pos > 0 AND n_neg > 0 THEN CAST(s AS DOUBLE) / (n_pos * n_neg) END AS auc,
  CAST(n_pos AS BIGINT) AS n_pos, CAST(n_neg AS BIGINT) AS n_neg
FROM c, credit
"""


HOLDOUT_METRICS = [
    "auc",
    "accuracy",
    "precision_1",
    "recall_1",
    "f1_1",
    "precision_0",
    "recall_0",
    "f1_0",
    "weighted_f1",
    "tn",
    "fp",
    "fn",
    "tp",
    "n_test",
]


def holdout_metrics(scored: DataFrame, cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """One row per metric of scored holdout rows: AUC, threshold metrics and confusion counts.

    The scored rows are materialised once, since every metric pass reads them.
    """
    scored = materialize(scored.select("loan_id", "pd_score", "default_flag"))
    preds = threshold_predict(scored, cutoff)
    counts = confusion_counts(preds)
    report = classification_report_from_counts(counts)
    auc = roc_auc(scored)
    r = {row["label"]: row for row in report.collect()}
    c = counts.first()
    a = auc.first()["auc"]
    values = {
        "auc": a,
        "accuracy": r["accuracy"]["f1"],
        "precision_1": r["1"]["precision"],
        "recall_1": r["1"]["recall"],
        "f1_1": r["1"]["f1"],
        "precision_0": r["0"]["precision"],
        "recall_0": r["0"]["recall"],
        "f1_0": r["0"]["f1"],
        "weighted_f1": r["weighted avg"]["f1"],
        "tn": c["tn"],
        "fp": c["fp"],
        "fn": c["fn"],
        "tp": c["tp"],
        "n_test": c["tn"] + c["fp"] + c["fn"] + c["tp"],
    }
    rows = [(m, None if values[m] is None else float(values[m])) for m in HOLDOUT_METRICS]
    return scored.sparkSession.createDataFrame(rows, "metric string, value double")
