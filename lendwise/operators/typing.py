"""Typing of the raw application and repayment tables, and their quarantine.

Raw tables hold every field as text. These operators apply the warehouse's
parsing rules once, in a single projection per table, so the typed rows can be
joined, aggregated and written without re-parsing. Rows the warehouse drops are
kept aside with a reason, so every raw row is accounted for exactly once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.functions.parsing import (
    MISSING_TOKENS,
    days_past_due,
    default_flag,
    gender_code,
    is_missing,
    null_if_missing,
    safe_int,
    safe_money,
)
from lendwise.operators.joins import DEFAULT_HOT_KEY_ROWS, keyed_join

CLIENT_COLUMNS = ["client_id", "gender", "income", "education", "family_status", "region_rating"]
LOAN_COLUMNS = [
    "loan_id",
    "client_id",
    "product_type",
    "principal",
    "annuity",
    "goods_price",
    "status_default",
]
APPLICATION_COLUMNS = [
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
    "status_default",
]
PAYMENT_COLUMNS = [
    "loan_id",
    "instalment_no",
    "due_day_offset",
    "pay_day_offset",
    "due_amount",
    "paid_amount",
    "dpd_days",
]
PAYMENT_KEY = ["loan_id", "instalment_no", "due_day_offset", "pay_day_offset"]
INSTALMENT_RAW_COLUMNS = [
    "SK_ID_PREV",
    "SK_ID_CURR",
    "NUM_INSTALMENT_VERSION",
    "NUM_INSTALMENT_NUMBER",
    "DAYS_INSTALMENT",
    "DAYS_ENTRY_PAYMENT",
    "AMT_INSTALMENT",
    "AMT_PAYMENT",
]


def typed_applications(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Client and loan attributes of every application whose key is an integer.

    ``loan_id`` and ``client_id`` both come from ``SK_ID_CURR``; amounts are money,
    the rating an int, text columns stay verbatim (missing tokens as NULL).
    """
    key = safe_int("SK_ID_CURR", strict)
    typed = raw.select(
        key.alias("loan_id"),
        key.alias("client_id"),
        gender_code("CODE_GENDER").alias("gender"),
        safe_money("AMT_INCOME_TOTAL").alias("income"),
        null_if_missing("NAME_EDUCATION_TYPE").alias("education"),
        null_if_missing("NAME_FAMILY_STATUS").alias("family_status"),
        safe_int("REGION_RATING_CLIENT", strict).alias("region_rating"),
        null_if_missing("NAME_CONTRACT_TYPE").alias("product_type"),
        safe_money("AMT_CREDIT").alias("principal"),
        safe_money("AMT_ANNUITY").alias("annuity"),
        safe_money("AMT_GOODS_PRICE").alias("goods_price"),
        default_flag("TARGET").alias("status_default"),
    )
    return typed.where(F.col("loan_id").isNotNull())


def client_rows(typed_apps: DataFrame) -> DataFrame:
    """The client columns of typed applications, one row per application."""
    return typed_apps.select(*CLIENT_COLUMNS)


def loan_rows(typed_apps: DataFrame) -> DataFrame:
    """The loan columns of typed applications, one row per application."""
    return typed_apps.select(*LOAN_COLUMNS)


def loan_keys(raw_apps: DataFrame) -> DataFrame:
    """Distinct integer loan keys of the raw applications."""
    return (
        raw_apps.select(safe_int("SK_ID_CURR").alias("loan_id"))
        .where(F.col("loan_id").isNotNull())
        .distinct()
    )


def typed_instalments(raw: DataFrame, strict: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed payments with days past due, for every record whose loan key is an integer.

    Whether the loan exists is not checked; exact repeats stay as separate rows. Raw columns
    named in ``keep`` are passed on unchanged.
    """
    due = safe_int("DAYS_INSTALMENT", strict)
    pay = safe_int("DAYS_ENTRY_PAYMENT", strict)
    typed = raw.select(
        safe_int("SK_ID_CURR", strict).alias("loan_id"),
        safe_int("NUM_INSTALMENT_NUMBER", strict).alias("instalment_no"),
        due.alias("due_day_offset"),
        pay.alias("pay_day_offset"),
        safe_money("AMT_INSTALMENT").alias("due_amount"),
        safe_money("AMT_PAYMENT").alias("paid_amount"),
        *keep,
    )
    typed = typed.withColumn("dpd_days", days_past_due("pay_day_offset", "due_day_offset"))
    return typed.where(F.col("loan_id").isNotNull())


def known_loan_payments(
    typed_inst: DataFrame,
    loans: DataFrame,
    hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS,
) -> DataFrame:
    """Typed payments whose loan exists; orphans are dropped silently."""
    return keyed_join(typed_inst, loans.select("loan_id").distinct(), "loan_id", "left_semi", hot_key_rows)


def rejected_applications(raw: DataFrame) -> DataFrame:
    """Raw applications whose key is not an integer, with how many fields are missing."""
    n_missing = reduce(
        lambda a, b: a + b,
        [F.when(is_missing(F.col(f"`{c}`")), 1).otherwise(0) for c in raw.columns],
    )
    return raw.where(safe_int("SK_ID_CURR").isNull()).select(
        null_if_missing("SK_ID_CURR").alias("raw_key"),
        F.lit("bad_key").alias("reason"),
        n_missing.cast("int").alias("n_fields_missing"),
    )


def rejected_instalments(
    raw_inst: DataFrame,
    raw_apps: DataFrame,
    hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS,
) -> DataFrame:
    """Raw repayment records the payment load drops: ``bad_key`` or ``no_loan``."""
    parsed = raw_inst.select(
        *[null_if_missing(c).alias(c) for c in INSTALMENT_RAW_COLUMNS],
        safe_int("SK_ID_CURR").alias("_loan_id"),
    )
    bad = parsed.where(F.col("_loan_id").isNull()).withColumn("reason", F.lit("bad_key"))
    keys = loan_keys(raw_apps).withColumnRenamed("loan_id", "_loan_id")
    orphans = keyed_join(
        parsed.where(F.col("_loan_id").isNotNull()), keys, "_loan_id", "left_anti", hot_key_rows
    ).withColumn("reason", F.lit("no_loan"))
    return bad.unionByName(orphans).select(*INSTALMENT_RAW_COLUMNS, "reason")


# Which parser checks each typed raw column: (table, column, parser).
PARSED_COLUMNS = [
    ("application_train", "SK_ID_CURR", "int"),
    ("application_train", "TARGET", "int"),
    ("application_train", "CODE_GENDER", "gender"),
    ("application_train", "AMT_INCOME_TOTAL", "money"),
    ("application_train", "AMT_CREDIT", "money"),
    ("application_train", "AMT_ANNUITY", "money"),
    ("application_train", "AMT_GOODS_PRICE", "money"),
    ("application_train", "REGION_RATING_CLIENT", "int"),
    ("installments_payments", "SK_ID_CURR", "int"),
    ("installments_payments", "NUM_INSTALMENT_NUMBER", "int"),
    ("installments_payments", "DAYS_INSTALMENT", "int"),
    ("installments_payments", "DAYS_ENTRY_PAYMENT", "int"),
    ("installments_payments", "AMT_INSTALMENT", "money"),
    ("installments_payments", "AMT_PAYMENT", "money"),
]

_PARSERS = {"int": safe_int, "money": safe_money, "gender": gender_code}


def _failure_counts(raw: DataFrame, table_name: str) -> DataFrame:
    cols = [(c, p) for t, c, p in PARSED_COLUMNS if t == table_name]
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c, p in cols:
        missing = is_missing(c)
        aggs.append(F.count_if(missing).alias(f"m_{c}"))
        aggs.append(F.count_if(~missing & _PARSERS[p](c).isNull()).alias(f"b_{c}"))
    wide = raw.agg(*aggs)
    pairs = ", ".join(f"'{c}', m_{c}, b_{c}" for c, _ in cols)
    return wide.selectExpr(
        f"'{table_name}' AS table_name",
        "n_rows",
        f"stack({len(cols)}, {pairs}) AS (column_name, n_missing, n_bad)",
    ).select("table_name", "column_name", "n_rows", "n_missing", "n_bad")


def parse_failure_report(raw_apps: DataFrame, raw_inst: DataFrame) -> DataFrame:
    """Per typed raw column: rows, missing values and present values that fail to parse.

    One aggregate pass per table; the per-column counts are then unpivoted.
    """
    return _failure_counts(raw_apps, "application_train").unionByName(
        _failure_counts(raw_inst, "installments_payments")
    )


def repeated_instalment_keys(typed_inst: DataFrame) -> DataFrame:
    """Groups of typed payments sharing the four-part payment key (NULL equal to NULL).

    Distinct full rows are counted by first collapsing exact repeats with a
    grouped count, so no group's rows are ever gathered into one buffer.
    """
    per_row = typed_inst.groupBy(*PAYMENT_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_row.groupBy(*PAYMENT_KEY)
        .agg(
            F.sum("_copies").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct"),
        )
        .where(F.col("n_rows") >= 2)
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the typing rules, used to test the operators above.
# ---------------------------------------------------------------------------

_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def duck_text(c: str) -> str:
    """DuckDB: the raw text, NULL for a missing token."""
    return f"CASE WHEN {c} IN ({_TOKENS_SQL}) THEN NULL ELSE {c} END"


def duck_missing(c: str) -> str:
    """DuckDB: whether the raw text is NULL or a missing token."""
    return f"({c} IS NULL OR {c} IN ({_TOKENS_SQL}))"


def duck_int(c: str) -> str:
    """DuckDB: the integer parse of raw text."""
    return f"TRY_CAST(regexp_extract({c}, '^\\s*([+-]?[0-9]+)(?:\\.0+)?\\s*$', 1) AS INTEGER)"


def duck_money(c: str) -> str:
    """DuckDB: the money parse of raw text."""
    return (
        f"TRY_CAST(regexp_extract({c}, '^\\s*([+-]?[0-9]{{1,16}}(?:\\.[0-9]+)?)\\s*$', 1)"
        " AS DECIMAL(18,2))"
    )


def duck_gender(c: str) -> str:
    """DuckDB: the gender code of raw text."""
    return f"CASE WHEN upper(rtrim({c})) IN ('M', 'F') THEN upper(rtrim({c})) END"


TYPED_APPLICATIONS_SQL = f"""
SELECT * FROM (
  SELECT
    {duck_int('SK_ID_CURR')} AS loan_id,
    {duck_int('SK_ID_CURR')} AS client_id,
    {duck_gender('CODE_GENDER')} AS gender,
    {duck_money('AMT_INCOME_TOTAL')} AS income,
    {duck_text('NAME_EDUCATION_TYPE')} AS education,
    {duck_text('NAME_FAMILY_STATUS')} AS family_status,
    {duck_int('REGION_RATING_CLIENT')} AS region_rating,
    {duck_text('NAME_CONTRACT_TYPE')} AS product_type,
    {duck_money('AMT_CREDIT')} AS principal,
    {duck_money('AMT_ANNUITY')} AS annuity,
    {duck_money('AMT_GOODS_PRICE')} AS goods_price,
    CASE WHEN {duck_int('TARGET')} = 1 THEN 1 ELSE 0 END AS status_default
  FROM application_train
) WHERE loan_id IS NOT NULL
"""

TYPED_INSTALMENTS_SQL = f"""
SELECT loan_id, instalment_no, due_day_offset, pay_day_offset, due_amount, paid_amount,
  CASE WHEN pay_day_offset IS NULL OR due_day_offset IS NULL THEN NULL
       WHEN CAST(pay_day_offset AS BIGINT) - due_day_offset > 0
         THEN TRY_CAST(CAST(pay_day_offset AS BIGINT) - due_day_offset AS INTEGER)
       ELSE 0 END AS dpd_days
FROM (
  SELECT
    {duck_int('SK_ID_CURR')} AS loan_id,
    {duck_int('NUM_INSTALMENT_NUMBER')} AS instalment_no,
    {duck_int('DAYS_INSTALMENT')} AS due_day_offset,
    {duck_int('DAYS_ENTRY_PAYMENT')} AS pay_day_offset,
    {duck_money('AMT_INSTALMENT')} AS due_amount,
    {duck_money('AMT_PAYMENT')} AS paid_amount
  FROM installments_payments
) WHERE loan_id IS NOT NULL
"""

NULL_TOKEN_NORMALIZE_SQL = (
    "SELECT "
    + ", ".join(
        f"{duck_text(c)} AS {c}"
        for c in [
            "SK_ID_CURR",
            "TARGET",
            "NAME_CONTRACT_TYPE",
            "CODE_GENDER",
            "CNT_CHILDREN",
            "AMT_INCOME_TOTAL",
            "AMT_CREDIT",
            "AMT_ANNUITY",
            "AMT_GOODS_PRICE",
            "NAME_EDUCATION_TYPE",
            "NAME_FAMILY_STATUS",
            "DAYS_BIRTH",
            "DAYS_EMPLOYED",
            "OCCUPATION_TYPE",
            "REGION_RATING_CLIENT",
        ]
    )
    + " FROM application_train"
)

NORMALIZED_INSTALMENTS_SQL = (
    "SELECT "
    + ", ".join(f"{duck_text(c)} AS {c}" for c in INSTALMENT_RAW_COLUMNS)
    + " FROM installments_payments"
)

_APP_RAW = [
    "SK_ID_CURR",
    "TARGET",
    "NAME_CONTRACT_TYPE",
    "CODE_GENDER",
    "CNT_CHILDREN",
    "AMT_INCOME_TOTAL",
    "AMT_CREDIT",
    "AMT_ANNUITY",
    "AMT_GOODS_PRICE",
    "NAME_EDUCATION_TYPE",
    "NAME_FAMILY_STATUS",
    "DAYS_BIRTH",
    "DAYS_EMPLOYED",
    "OCCUPATION_TYPE",
    "REGION_RATING_CLIENT",
]

REJECTED_APPLICATIONS_SQL = f"""
SELECT {duck_text('SK_ID_CURR')} AS raw_key, 'bad_key' AS reason,
  CAST({' + '.join(f'CASE WHEN {duck_missing(c)} THEN 1 ELSE 0 END' for c in _APP_RAW)} AS INTEGER)
    AS n_fields_missing
FROM application_train
WHERE {duck_int('SK_ID_CURR')} IS NULL
"""

REJECTED_INSTALMENTS_SQL = f"""
WITH loans AS (
  SELECT DISTINCT {duck_int('SK_ID_CURR')} AS loan_id FROM application_train
  WHERE {duck_int('SK_ID_CURR')} IS NOT NULL
), p AS (
  SELECT {', '.join(f'{duck_text(c)} AS {c}' for c in INSTALMENT_RAW_COLUMNS)},
         {duck_int('SK_ID_CURR')} AS k
  FROM installments_payments
)
SELECT {', '.join(INSTALMENT_RAW_COLUMNS)},
  CASE WHEN k IS NULL THEN 'bad_key' ELSE 'no_loan' END AS reason
FROM p WHERE k IS NULL OR k NOT IN (SELECT loan_id FROM loans)
"""


def _duck_failure_rows(table: str) -> str:
    parts = []
    parsers = {"int": duck_int, "money": duck_money, "gender": duck_gender}
    for t, c, p in PARSED_COLUMNS:
        if t != table:
            continue
        parts.append(
            f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, "
            f"CAST(count(*) FILTER (WHERE {duck_missing(c)}) AS BIGINT) AS n_missing, "
            f"CAST(count(*) FILTER (WHERE NOT {duck_missing(c)} AND {parsers[p](c)} IS NULL) AS BIGINT)"
            f" AS n_bad FROM {t}"
        )
    return "\nUNION ALL\n".join(parts)


PARSE_FAILURE_REPORT_SQL = (
    _duck_failure_rows("application_train")
    + "\nUNION ALL\n"
    + _duck_failure_rows("installments_payments")
)

REPEATED_INSTALMENT_KEYS_SQL = f"""
WITH t AS ({TYPED_INSTALMENTS_SQL}),
r AS (
  SELECT loan_id, instalment_no, due_day_offset, pay_day_offset, count(*) AS copies
  FROM t GROUP BY loan_id, instalment_no, due_day_offset, pay_day_offset,
    due_amount, paid_amount, dpd_days
)
SELECT loan_id, instalment_no, due_day_offset, pay_day_offset,
  CAST(sum(copies) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct
FROM r GROUP BY loan_id, instalment_no, due_day_offset, pay_day_offset
HAVING sum(copies) >= 2
"""
