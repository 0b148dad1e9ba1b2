"""Incremental warehouse loads, the feature views and the per-loan feature table.

Loads run in key order (clients, then loans, then payments). Each load types
the raw rows, keeps only keys not yet stored (a left anti join, never an
update), validates the whole batch (keys, references, column limits),
materialises it in the shared checkpoint folder, counts it and appends it
through the catalog. A failing check raises before anything is written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.operators import features as fx
from lendwise.operators import typing as ty
from lendwise.operators.integrity import (
    IntegrityError,
    foreign_key_violations,
    primary_key_violations,
    require_contract,
    require_empty,
    with_surrogate_ids,
)
from lendwise.operators.joins import DEFAULT_HOT_KEY_ROWS, keyed_join
from lendwise.session import materialize
from lendwise.sources.store import ColumnSpec as C
from lendwise.sources.store import Store, TableSpec, contract_report

MONEY = "decimal(18,2)"

CLIENTS = TableSpec(
    "dwh",
    "clients",
    (
        C("client_id", "int", required=True),
        C("gender", "string", max_length=1),
        C("income", MONEY),
        C("education", "string", max_length=100),
        C("family_status", "string", max_length=100),
        C("region_rating", "int"),
    ),
    key=("client_id",),
)
LOANS = TableSpec(
    "dwh",
    "loans",
    (
        C("loan_id", "int", required=True),
        C("client_id", "int", required=True),
        C("product_type", "string", max_length=50),
        C("principal", MONEY),
        C("annuity", MONEY),
        C("goods_price", MONEY),
        C("status_default", "int"),
    ),
    key=("loan_id",),
)
PAYMENTS = TableSpec(
    "dwh",
    "payments",
    (
        C("payment_id", "bigint", required=True),
        C("loan_id", "int", required=True),
        C("instalment_no", "int"),
        C("due_day_offset", "int"),
        C("pay_day_offset", "int"),
        C("due_amount", MONEY),
        C("paid_amount", MONEY),
        C("dpd_days", "int"),
    ),
    key=("payment_id",),
)
SCORES = TableSpec(
    "dwh",
    "stg_pd_scores",
    (C("loan_id", "int", required=True), C("pd_score", "double")),
    key=("loan_id",),
)
LOAN_FEATURES = TableSpec(
    "dwh",
    "loan_pay_features",
    (
        C("loan_id", "int", required=True),
        C("n_instalments", "bigint"),
        C("avg_dpd", "int"),
        C("max_dpd", "int"),
        C("cnt_dpd30p", "bigint"),
        C("cnt_dpd60p", "bigint"),
        C("cnt_dpd90p", "bigint"),
        C("cnt_underpay", "bigint"),
        C("cnt_missed", "bigint"),
    ),
    key=("loan_id",),
)
REJECTED_APPLICATIONS = TableSpec("quarantine", "applications", (C("raw_key", "string"), C("reason", "string"), C("n_fields_missing", "int")))
REJECTED_INSTALMENTS = TableSpec("quarantine", "instalments", tuple(C(c, "string") for c in (*ty.INSTALMENT_RAW_COLUMNS, "reason")))
WAREHOUSE_TABLES = (CLIENTS, LOANS, PAYMENTS, SCORES)


def create_warehouse(store: Store) -> None:
    """Create the ``dwh`` namespace and its tables when absent."""
    for spec in WAREHOUSE_TABLES:
        store.create(spec)


@dataclass
class LoadResult:
    """Rows appended by one load, materialised, and how many there are."""

    table: str
    rows: DataFrame
    n_added: int


def load_clients(store: Store, raw_apps: DataFrame, strict: bool = False) -> LoadResult:
    """Append new, distinct, typed clients; a stored client is never changed.

    Two different candidate rows for one new ``client_id`` fail the load.
    """
    store.create(CLIENTS)
    typed = ty.typed_applications(raw_apps, strict)
    candidates = ty.client_rows(typed).distinct()
    stored = store.table(CLIENTS).select("client_id")
    new = materialize(candidates.join(stored, "client_id", "left_anti"))
    require_empty(primary_key_violations(new, "client_id"), "conflicting new clients")
    require_contract(contract_report(new, CLIENTS), "client column limits")
    n = new.count()
    store.insert(CLIENTS, new)
    return LoadResult("clients", new, n)


def load_loans(store: Store, raw_apps: DataFrame, strict: bool = False) -> LoadResult:
    """Append new typed loans with the default label, after clients.

    A new ``loan_id`` on two candidate rows, or a loan whose client is not
    stored, fails the load.
    """
    store.create(LOANS)
    typed = ty.typed_applications(raw_apps, strict)
    candidates = ty.loan_rows(typed)
    stored = store.table(LOANS).select("loan_id")
    new = materialize(candidates.join(stored, "loan_id", "left_anti"))
    require_empty(primary_key_violations(new, "loan_id"), "repeated new loan keys")
    clients = store.table(CLIENTS).select("client_id")
    require_empty(foreign_key_violations(new, clients, "client_id"), "loans of unknown clients")
    require_contract(contract_report(new, LOANS), "loan column limits")
    n = new.count()
    store.insert(LOANS, new)
    return LoadResult("loans", new, n)


def new_payments(
    store: Store,
    raw_inst: DataFrame,
    strict: bool = False,
    null_safe: bool = True,
    hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS,
) -> DataFrame:
    """Typed payments of stored loans whose four-part key is not stored yet.

    The loan filter uses the skew-aware key join; the stored-key anti join
    shuffles on all four key parts, which spreads even a loan that owns a
    large share of the records. Candidates are never deduplicated among
    themselves.
    """
    typed = ty.typed_instalments(raw_inst, strict)
    loans = store.table(LOANS).select("loan_id")
    known = keyed_join(typed, loans, "loan_id", "left_semi", hot_key_rows)
    stored = store.table(PAYMENTS).select(*[F.col(k).alias(f"_s_{k}") for k in ty.PAYMENT_KEY])
    if null_safe:
        cond = [known[k].eqNullSafe(stored[f"_s_{k}"]) for k in ty.PAYMENT_KEY]
    else:
        cond = [known[k] == stored[f"_s_{k}"] for k in ty.PAYMENT_KEY]
    return known.join(stored, cond, "left_anti")


def load_payments(
    store: Store,
    raw_inst: DataFrame,
    strict: bool = False,
    null_safe: bool = True,
    hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS,
) -> LoadResult:
    """Append new typed payments of known loans with fresh ids above the stored maximum."""
    store.create(PAYMENTS)
    new = materialize(new_payments(store, raw_inst, strict, null_safe, hot_key_rows))
    top = store.table(PAYMENTS).agg(F.max("payment_id")).first()[0]
    start = (top or 0) + 1
    with_ids = materialize(with_surrogate_ids(new, start).select(*PAYMENTS.names))
    require_contract(contract_report(with_ids, PAYMENTS), "payment column limits")
    n = with_ids.count()
    store.insert(PAYMENTS, with_ids)
    return LoadResult("payments", with_ids, n)


# --- quarantine ------------------------------------------------------------


def quarantine(store: Store, raw_apps: DataFrame, raw_inst: DataFrame | None = None) -> None:
    """Write the raw rows that the loads drop to tables beside the warehouse, replacing those of the last run.

    Without ``raw_inst`` only applications are written.
    """
    rejected = {REJECTED_APPLICATIONS: ty.rejected_applications(raw_apps)}
    if raw_inst is not None:
        rejected[REJECTED_INSTALMENTS] = ty.rejected_instalments(raw_inst, raw_apps)
    for spec, rows in rejected.items():
        store.create(spec)
        store.insert(spec, rows, overwrite=True)


# --- views -----------------------------------------------------------------


def _views_sql(store: Store, lgd: float) -> dict[str, str]:
    """The marts as SQL, put together from the column lists and expressions of the features module."""

    def select(columns: list[str], renamed: dict[str, str], source: str) -> str:
        given = {new: f"{old} AS {new}" for old, new in renamed.items()}
        return f"SELECT {', '.join(given.get(c, c) for c in columns)} FROM {source}"

    table, mart = store.qualified, lambda name: store.qualified(MARTS, name)
    sums = ", ".join(f"{sql} AS {name}" for name, sql in fx.feature_expressions().items())
    payments = f"(SELECT loan_id, {sums} FROM {table(PAYMENTS)} GROUP BY loan_id)"
    loans = f"{table(LOANS)} LEFT JOIN {table(CLIENTS)} USING (client_id) LEFT JOIN {mart('loan_pay_features')} USING (loan_id)"
    loss = {"coalesce(pd_score, 0D)": "PD", "principal": "EAD", f"{float(lgd)!r}D": "LGD", "PD * LGD * double(EAD)": "EL"}
    return {
        "loan_pay_features": select(["loan_id", *fx.FEATURE_SELECT], {}, payments),
        "model_dataset": select(fx.MODEL_DATASET_COLUMNS, {"status_default": "default_flag"}, loans),
        "pd_scores": select(fx.PD_SCORES_COLUMNS, fx.REPORT_NAMES, f"{mart('model_dataset')} LEFT JOIN {table(SCORES)} USING (loan_id)"),
        "expected_loss": select(fx.EXPECTED_LOSS_COLUMNS, loss, f"{table(LOANS)} LEFT JOIN {table(SCORES)} USING (loan_id)"),
    }


# Views have a namespace of their own, since a stored feature table has the name of one.
MARTS = "marts"
RISK_VIEWS = ("loan_pay_features", "model_dataset", "pd_scores", "expected_loss")


def publish_views(store: Store, lgd: float = fx.DEFAULT_LGD, views: tuple[str, ...] = RISK_VIEWS) -> None:
    """Create or replace the risk marts as stored views in the ``marts`` namespace.

    Any session of the same catalog can read them. The calling session also gets
    them under their plain names. The views hold SQL text, so every read
    re-resolves the tables and sees the latest loads without republishing. (A
    session that cached a table's file list sees them after ``REFRESH TABLE``.) Expected loss reads loans and scores
    only, skipping the repayment aggregate it does not need.
    """
    store.create_namespace(MARTS)
    for name, sql in _views_sql(store, lgd).items():
        if name in views:
            stored = store.qualified(MARTS, name)
            store.spark.sql(f"CREATE OR REPLACE VIEW {stored} AS {sql}")
            store.spark.sql(f"CREATE OR REPLACE TEMP VIEW `{name}` AS SELECT * FROM {stored}")


# --- builds ----------------------------------------------------------------


def build_warehouse(store: Store, raw_apps: DataFrame, raw_inst: DataFrame, **opts) -> dict[str, int]:
    """Load clients, loans and payments in order, then publish the feature views.

    Returns the rows appended per table. A validation failure raises before
    that table is written and stops the build.
    """
    create_warehouse(store)
    added = {
        "clients": load_clients(store, raw_apps, opts.get("strict", False)).n_added,
        "loans": load_loans(store, raw_apps, opts.get("strict", False)).n_added,
    }
    added["payments"] = load_payments(store, raw_inst, **opts).n_added
    publish_views(store, views=("loan_pay_features", "model_dataset"))
    return added


def table_counts(store: Store, specs=(CLIENTS, LOANS, PAYMENTS)) -> dict[str, int]:
    return {s.name: store.table(s).count() for s in specs}


# --- stored feature table --------------------------------------------------


def store_features(store: Store) -> int:
    """Compute the per-loan features of all stored payments into the feature table."""
    store.create(LOAN_FEATURES)
    feats = materialize(fx.loan_pay_features(store.table(PAYMENTS)))
    store.insert(LOAN_FEATURES, feats, overwrite=True)
    return feats.count()


def upsert_features(
    store: Store, changed_payments: DataFrame, hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS
) -> int:
    """Recompute features of loans that gained payments and merge them by ``loan_id``.

    Only the changed loans' payments are aggregated (selected with the
    skew-aware key join); other rows of the stored table are carried over
    unchanged. The merged table is materialised before it replaces the stored
    one, so the overwrite never reads the files it replaces. Returns the
    number of loans recomputed.
    """
    store.create(LOAN_FEATURES)
    changed = changed_payments.select("loan_id").distinct()
    changed = materialize(changed)
    payments = store.table(PAYMENTS)
    fresh = fx.loan_pay_features(keyed_join(payments, changed, "loan_id", "left_semi", hot_key_rows))
    kept = store.table(LOAN_FEATURES).join(changed, "loan_id", "left_anti")
    merged = materialize(kept.unionByName(fresh.select(*LOAN_FEATURES.names)))
    require_empty(primary_key_violations(merged, "loan_id"), "feature table keys")
    store.insert(LOAN_FEATURES, merged, overwrite=True)
    return changed.count()


__all__ = [
    "CLIENTS",
    "LOANS",
    "PAYMENTS",
    "SCORES",
    "LOAN_FEATURES",
    "IntegrityError",
    "LoadResult",
    "build_warehouse",
    "create_warehouse",
    "load_clients",
    "load_loans",
    "load_payments",
    "new_payments",
    "publish_views",
    "store_features",
    "table_counts",
    "upsert_features",
]


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables.
# ---------------------------------------------------------------------------

_TA = ty.TYPED_APPLICATIONS_SQL
_TI = ty.TYPED_INSTALMENTS_SQL

WAREHOUSE_BUILD_SQL = f"""
WITH a AS ({_TA}), p AS ({_TI})
SELECT 'clients' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM (
  SELECT DISTINCT client_id, gender, income, education, family_status, region_rating FROM a)
UNION ALL SELECT 'loans', CAST(count(*) AS BIGINT) FROM a
UNION ALL SELECT 'payments', CAST(count(*) AS BIGINT) FROM p WHERE loan_id IN (SELECT loan_id FROM a)
"""

RISK_VIEWS_PUBLISH_SQL = f"""
WITH a AS ({_TA}), p AS ({_TI})
SELECT 'loan_pay_features' AS view_name,
  CAST(count(DISTINCT loan_id) AS BIGINT) AS n_rows FROM p WHERE loan_id IN (SELECT loan_id FROM a)
UNION ALL SELECT 'model_dataset', CAST(count(*) AS BIGINT) FROM a
UNION ALL SELECT 'pd_scores', CAST(count(*) AS BIGINT) FROM a
UNION ALL SELECT 'expected_loss', CAST(count(*) AS BIGINT) FROM a
"""
