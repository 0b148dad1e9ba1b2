"""The past of each loan: arrears on earlier days, moves between arrears classes, and what each payment settled.

A loan can own a third of all payments, but it has few distinct days. Payments are therefore
added up per loan and day, or per interval between cut-off days, before anything is ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.operators.features import FEATURE_COLUMNS, feature_aggregates
from lendwise.operators.typing import INSTALMENT_RAW_COLUMNS, TYPED_APPLICATIONS_SQL, TYPED_INSTALMENTS_SQL, duck_int, duck_money, typed_instalments

CUTOFF_DAYS = tuple(range(-2700, 1, 90))
ARREARS_CLASSES = ("current", "30-59", "60-89", "90+", "unpaid")


def arrears_as_of(payments: DataFrame, loans: DataFrame, cutoffs: tuple[int, ...] = CUTOFF_DAYS) -> DataFrame:
    """The repayment features of each loan as they stood on each cut-off day, and its ``overdue_days``.

    On a cut-off day only payments that were due by then exist, and one that was not yet paid
    counts as unpaid. ``overdue_days`` runs from the earliest due day still unpaid. Loans have no
    row for days before their first payment was due.

    Payments are added up by the first cut-off day on which they exist and the first on which
    they are paid. Each such group changes the features on these two days, and running sums over
    the changes give the features on all days.
    """
    days = sorted(set(cutoffs))
    as_array = F.array(*map(F.lit, days))

    def first_day(day: str) -> Column:
        return F.size(F.filter(as_array, lambda c: c < F.col(day)))

    due = payments.where(F.col("due_day_offset") <= days[-1]).withColumn("start", first_day("due_day_offset"))
    paid = F.when(F.col("pay_day_offset").isNull(), len(days)).otherwise(F.greatest("start", first_day("pay_day_offset")))
    groups = due.withColumn("paid", paid).groupBy("loan_id", "start", "paid").agg(
        *feature_aggregates(), F.count_if(F.col("due_amount") > 0).alias("open_underpay"), F.min("due_day_offset").alias("oldest"))
    groups = groups.join(loans.select("loan_id").distinct(), "loan_id", "left_semi")

    # One row for the first day, one for each further day on which the group is unpaid, and one for the day it is paid.
    at = groups.withColumn("at", F.explode(F.sequence("start", F.least("paid", F.lit(len(days) - 1)))))
    starts, settles = (F.col("at") == F.col("start")).cast("int"), (F.col("at") == F.col("paid")).cast("int")
    settled = ["_dpd_sum", "cnt_dpd30p", "cnt_dpd60p", "cnt_dpd90p"]
    changes = at.groupBy("loan_id", "at").agg(
        F.sum(starts * F.col("n_instalments")).alias("n_instalments"),
        *[F.sum(settles * F.col(c)).alias(c) for c in settled],
        F.sum(settles * F.col("cnt_underpay") + (starts - settles) * F.col("open_underpay")).alias("cnt_underpay"),
        F.sum(settles * F.col("cnt_missed") + (starts - settles) * F.col("n_instalments")).alias("cnt_missed"),
        F.max(settles * F.col("max_dpd")).alias("max_dpd"),
        F.min(F.when(settles == 0, F.col("oldest"))).alias("oldest"),
    )
    loan = Window.partitionBy("loan_id").orderBy("at")
    so_far = loan.rowsBetween(Window.unboundedPreceding, 0)
    states = changes.select(
        "loan_id", "at", "oldest", F.max("max_dpd").over(so_far).alias("max_dpd"), F.lead("at", 1, len(days)).over(loan).alias("next"),
        *[F.sum(c).over(so_far).alias(c) for c in ("n_instalments", *settled, "cnt_underpay", "cnt_missed")])
    # A state lasts until the next change. Nothing is unpaid on the days in between.
    states = states.withColumn("day", F.explode(F.sequence("at", F.col("next") - 1))).withColumn("cutoff_day", F.element_at(as_array, F.col("day") + 1))
    overdue = F.when(F.col("day") == F.col("at"), F.col("cutoff_day").cast("bigint") - F.col("oldest"))
    return states.withColumn("avg_dpd", F.expr("_dpd_sum div n_instalments").cast("int")).select(
        "loan_id", "cutoff_day", *FEATURE_COLUMNS, F.coalesce(overdue, F.lit(0).cast("bigint")).alias("overdue_days"))


def delinquency_transitions(payments: DataFrame, loans: DataFrame) -> DataFrame:
    """How often a loan in one arrears class on a due day is in another on its next due day.

    A due day has the worst class of its payments. All pairs of classes are returned, also those
    without a move.
    """
    dpd = F.col("dpd_days")
    rank = F.when(F.col("pay_day_offset").isNull(), 4).when(dpd < 30, 0).when(dpd < 60, 1).when(dpd < 90, 2).otherwise(3)
    per_day = payments.where(F.col("due_day_offset").isNotNull()).groupBy("loan_id", "due_day_offset").agg(F.max(rank).alias("from"))
    per_day = per_day.join(loans.select("loan_id").distinct(), "loan_id", "left_semi")
    moves = per_day.withColumn("to", F.lead("from").over(Window.partitionBy("loan_id").orderBy("due_day_offset"))).where(F.col("to").isNotNull())
    counts = moves.groupBy("from", "to").agg(F.count(F.lit(1)).alias("n"))
    pairs = [(i, a, j, b) for i, a in enumerate(ARREARS_CLASSES) for j, b in enumerate(ARREARS_CLASSES)]
    table = payments.sparkSession.createDataFrame(pairs, "from int, from_class string, to int, to_class string")
    n = F.coalesce("n", F.lit(0).cast("bigint"))
    return table.join(counts, ["from", "to"], "left").select(
        "from_class", "to_class", n.alias("n_pairs"), F.try_divide(n, F.sum(n).over(Window.partitionBy("from_class"))).alias("share"))


def payment_allocation(raw_instalments: DataFrame, loans: DataFrame) -> DataFrame:
    """What each day's payments settled: ``loan_id``, ``due_day``, ``pay_day`` and ``amount``.

    Payments settle the oldest debts first. Debt that is never settled has a NULL ``pay_day`` and
    money left over a NULL ``due_day``. Equal raw rows are one record delivered again, and an
    instalment that was paid in parts is owed once.

    Debts and payments are laid end to end on one line of money. The ends of both cut it into
    pieces, and each piece belongs to the debt and to the payment that end next.
    """
    rows = typed_instalments(raw_instalments.select(INSTALMENT_RAW_COLUMNS).distinct(), keep=("SK_ID_PREV",))
    owed = rows.groupBy("loan_id", "SK_ID_PREV", "instalment_no", "due_day_offset").agg(F.max("due_amount").alias("amount"))
    line = Window.partitionBy("loan_id").orderBy("day")

    def ends(amounts: DataFrame, day: str, name: str) -> DataFrame:
        daily = amounts.where(F.col(day).isNotNull() & (F.col("amount") > 0)).groupBy("loan_id", F.col(day).alias("day")).agg(F.sum("amount").alias("amount"))
        return daily.select("loan_id", F.sum("amount").over(line).alias("end"), F.col("day").alias(name))

    debts = ends(owed, "due_day_offset", "due_day")
    paid = ends(rows.withColumnRenamed("paid_amount", "amount"), "pay_day_offset", "pay_day")
    pieces = debts.unionByName(paid, allowMissingColumns=True).groupBy("loan_id", "end").agg(F.max("due_day").alias("due_day"), F.max("pay_day").alias("pay_day"))
    pieces = pieces.join(loans.select("loan_id").distinct(), "loan_id", "left_semi")
    along = Window.partitionBy("loan_id").orderBy("end")
    ahead = along.rowsBetween(0, Window.unboundedFollowing)
    return pieces.select(
        "loan_id", F.first("due_day", ignorenulls=True).over(ahead).alias("due_day"), F.first("pay_day", ignorenulls=True).over(ahead).alias("pay_day"),
        (F.col("end") - F.lag("end", 1, 0).over(along)).cast("decimal(28,2)").alias("amount"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

_KNOWN_PAYMENTS_SQL = f"SELECT * FROM ({TYPED_INSTALMENTS_SQL}) WHERE due_day_offset IS NOT NULL AND loan_id IN (SELECT loan_id FROM ({TYPED_APPLICATIONS_SQL}))"

ARREARS_AS_OF_SQL = f"""
WITH p AS (
  SELECT i.loan_id, c.day AS cutoff_day, i.due_day_offset AS due, coalesce(i.due_amount, 0) AS owed, coalesce(i.pay_day_offset <= c.day, false) AS is_paid,
    CASE WHEN i.pay_day_offset <= c.day THEN i.dpd_days END AS dpd, CASE WHEN i.pay_day_offset <= c.day THEN i.paid_amount END AS paid
  FROM ({_KNOWN_PAYMENTS_SQL}) i JOIN (SELECT CAST(range AS INTEGER) AS day FROM range({CUTOFF_DAYS[0]}, 1, 90)) c ON i.due_day_offset <= c.day
)
SELECT loan_id, cutoff_day, count(*) AS n_instalments, CAST(sum(coalesce(dpd, 0)) // count(*) AS INTEGER) AS avg_dpd, max(coalesce(dpd, 0)) AS max_dpd,
  count(*) FILTER (WHERE dpd >= 30) AS cnt_dpd30p, count(*) FILTER (WHERE dpd >= 60) AS cnt_dpd60p, count(*) FILTER (WHERE dpd >= 90) AS cnt_dpd90p,
  count(*) FILTER (WHERE coalesce(paid, 0) < owed) AS cnt_underpay, count(*) FILTER (WHERE coalesce(paid, 0) = 0) AS cnt_missed,
  CAST(coalesce(cutoff_day - min(due) FILTER (WHERE NOT is_paid), 0) AS BIGINT) AS overdue_days
FROM p GROUP BY loan_id, cutoff_day
"""

DELINQUENCY_TRANSITIONS_SQL = f"""
WITH c AS (SELECT unnest({list(ARREARS_CLASSES)}) AS class, unnest(range({len(ARREARS_CLASSES)})) AS rank),
d AS (
  SELECT loan_id, due_day_offset AS day,
    max(CASE WHEN pay_day_offset IS NULL THEN 4 WHEN dpd_days < 30 THEN 0 WHEN dpd_days < 60 THEN 1 WHEN dpd_days < 90 THEN 2 ELSE 3 END) AS rank
  FROM ({_KNOWN_PAYMENTS_SQL}) GROUP BY loan_id, due_day_offset
),
m AS (SELECT a.rank AS a, (SELECT arg_min(b.rank, b.day) FROM d b WHERE b.loan_id = a.loan_id AND b.day > a.day) AS b FROM d a)
SELECT f.class AS from_class, t.class AS to_class, count(m.a) AS n_pairs,
  CASE WHEN (SELECT count(b) FROM m WHERE a = f.rank) > 0 THEN count(m.a) / (SELECT count(b) FROM m WHERE a = f.rank) END AS share
FROM c f CROSS JOIN c t LEFT JOIN m ON m.a = f.rank AND m.b = t.rank GROUP BY f.class, f.rank, t.class
"""

PAYMENT_ALLOCATION_SQL = f"""
WITH r AS (
  SELECT {duck_int('SK_ID_CURR')} AS loan_id, SK_ID_PREV AS credit, {duck_int('NUM_INSTALMENT_NUMBER')} AS no, {duck_int('DAYS_INSTALMENT')} AS due_day,
    {duck_int('DAYS_ENTRY_PAYMENT')} AS pay_day, {duck_money('AMT_INSTALMENT')} AS owed, {duck_money('AMT_PAYMENT')} AS paid
  FROM (SELECT DISTINCT {', '.join(INSTALMENT_RAW_COLUMNS)} FROM installments_payments)
),
k AS (SELECT * FROM r WHERE loan_id IN (SELECT loan_id FROM ({TYPED_APPLICATIONS_SQL}))),
o AS (SELECT loan_id, due_day, max(owed) AS amount FROM k WHERE due_day IS NOT NULL GROUP BY loan_id, credit, no, due_day HAVING max(owed) > 0),
d AS (SELECT loan_id, due_day, sum(amount) AS amount, sum(sum(amount)) OVER (PARTITION BY loan_id ORDER BY due_day) AS till FROM o GROUP BY loan_id, due_day),
p AS (SELECT loan_id, pay_day, sum(paid) AS amount, sum(sum(paid)) OVER (PARTITION BY loan_id ORDER BY pay_day) AS till
      FROM k WHERE pay_day IS NOT NULL AND paid > 0 GROUP BY loan_id, pay_day),
a AS (SELECT d.loan_id, d.due_day, p.pay_day, least(d.till, p.till) - greatest(d.till - d.amount, p.till - p.amount) AS amount
      FROM d JOIN p ON p.loan_id = d.loan_id AND p.till > d.till - d.amount AND d.till > p.till - p.amount)
SELECT loan_id, due_day, pay_day, CAST(amount AS DECIMAL(28,2)) AS amount FROM (
  SELECT * FROM a
  UNION ALL SELECT loan_id, due_day, NULL, amount - coalesce((SELECT sum(amount) FROM a WHERE a.loan_id = d.loan_id AND a.due_day = d.due_day), 0) FROM d
  UNION ALL SELECT loan_id, NULL, pay_day, amount - coalesce((SELECT sum(amount) FROM a WHERE a.loan_id = p.loan_id AND a.pay_day = p.pay_day), 0) FROM p
) WHERE amount > 0
"""
