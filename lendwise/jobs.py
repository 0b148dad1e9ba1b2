"""Runnable jobs over an input folder of raw tables.

Each job takes a Spark session and the folder that holds the raw application
and repayment tables (and the stored score table), and returns a lazy
DataFrame with the job's result. Jobs that write tables, files or models put
them in a fresh run folder under the session's checkpoint directory, the
shared folder a cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.functions.parsing import normalize_nulls
from lendwise.operators import evaluation as ev
from lendwise.operators import features as fx
from lendwise.operators import history as hs
from lendwise.operators import integrity as ig
from lendwise.operators import model as md
from lendwise.operators import losses
from lendwise.operators import portfolio as pf
from lendwise.operators import stats as st
from lendwise.operators import typing as ty
from lendwise.operators.calibration import calibrated_scores
from lendwise.operators.reasons import score_reasons as reasons_of
from lendwise.operators.scorecard import scorecard_bins as bins_of
from lendwise.operators.vintage import vintage_curves
from lendwise.plans import scoring as sc
from lendwise.plans import warehouse as wh
from lendwise.session import materialize, run_dir
from lendwise.sources.files import export_csv, read_export
from lendwise.sources.store import Store
from lendwise.sources.tables import raw_applications, raw_instalments, stored_scores


# --- typing and quarantine -------------------------------------------------


def null_token_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw applications with every missing-value token turned into NULL."""
    return normalize_nulls(raw_applications(spark, data_dir))


def typed_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed client and loan attributes of every application with an integer key."""
    return ty.typed_applications(raw_applications(spark, data_dir))


def typed_instalments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed payments with days past due of every record with an integer loan key."""
    return ty.typed_instalments(raw_instalments(spark, data_dir))


def rejected_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications dropped for a non-integer key, with their raw key text, as stored in quarantine."""
    store = new_store(spark)
    wh.quarantine(store, raw_applications(spark, data_dir))
    return store.table(wh.REJECTED_APPLICATIONS)


def rejected_instalments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repayment records dropped by the payment load, with the reason, as stored in quarantine."""
    store = new_store(spark)
    wh.quarantine(store, raw_applications(spark, data_dir), raw_instalments(spark, data_dir))
    return store.table(wh.REJECTED_INSTALMENTS)


def parse_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and unparsable value counts per typed raw column."""
    return ty.parse_failure_report(raw_applications(spark, data_dir), raw_instalments(spark, data_dir))


def repeated_instalment_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment-key groups with more than one record."""
    return ty.repeated_instalment_keys(ty.typed_instalments(raw_instalments(spark, data_dir)))


# --- integrity -------------------------------------------------------------


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL or repeated loan keys in the typed loan batch and in the stored scores."""
    loans = ty.typed_applications(raw_applications(spark, data_dir)).select("loan_id")
    scores = stored_scores(spark, data_dir).select("loan_id")
    return (
        ig.primary_key_violations(loans, "loan_id")
        .select(F.lit("loans").alias("table_name"), F.col("loan_id").cast("bigint"), "n_rows")
        .unionByName(
            ig.primary_key_violations(scores, "loan_id").select(
                F.lit("scores").alias("table_name"), F.col("loan_id").cast("bigint"), "n_rows"
            )
        )
    )


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment and score rows that name a loan that does not exist."""
    loans = ty.typed_applications(raw_applications(spark, data_dir)).select("loan_id")
    payments = ty.typed_instalments(raw_instalments(spark, data_dir)).select(
        F.col("loan_id").cast("bigint").alias("loan_id")
    )
    scores = stored_scores(spark, data_dir).select("loan_id")
    parents = loans.select(F.col("loan_id").cast("bigint").alias("loan_id"))
    return (
        ig.foreign_key_violations(payments, parents, "loan_id")
        .select(F.lit("payments").alias("child"), "loan_id", "n_rows")
        .unionByName(
            ig.foreign_key_violations(scores, parents, "loan_id").select(
                F.lit("scores").alias("child"), "loan_id", "n_rows"
            )
        )
    )


# Declared limits of the client and loan tables: (column, required, max length).
CLIENT_CHECKS = [("client_id", True, None), ("gender", False, 1), ("education", False, 100), ("family_status", False, 100)]
LOAN_CHECKS = [("loan_id", True, None), ("client_id", True, None), ("product_type", False, 50)]


def column_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs in required columns and over-long strings of the typed client and loan rows."""
    typed = ty.typed_applications(raw_applications(spark, data_dir))
    return ig.column_contract_violations(typed, "clients", CLIENT_CHECKS).unionByName(
        ig.column_contract_violations(typed, "loans", LOAN_CHECKS)
    )


# --- features and marts ----------------------------------------------------


def _typed_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    return ty.typed_applications(raw_applications(spark, data_dir))


def _features(spark: SparkSession, data_dir: str, typed_apps: DataFrame) -> DataFrame:
    inst = ty.typed_instalments(raw_instalments(spark, data_dir))
    return fx.features_of_known_loans(inst, typed_apps)


def loan_pay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight repayment features per loan with payments."""
    apps = _typed_apps(spark, data_dir)
    return _features(spark, data_dir, apps)


def model_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """One modelling row per loan with attributes, repayment features and the label."""
    apps = _typed_apps(spark, data_dir)
    return fx.model_dataset_from_applications(apps, _features(spark, data_dir, apps))


def pd_scores_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelling rows joined to the stored scores, amounts under their report names."""
    return fx.pd_scores(model_dataset(spark, data_dir), stored_scores(spark, data_dir))


def expected_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected loss per loan from the stored scores, LGD 0.45 and the principal."""
    return fx.expected_loss(_typed_apps(spark, data_dir), stored_scores(spark, data_dir))


def calibrated_expected_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected loss per loan with the stored scores rescaled to the observed default rate."""
    apps = _typed_apps(spark, data_dir)
    return fx.expected_loss(apps, calibrated_scores(apps, stored_scores(spark, data_dir)))


def expected_loss_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected loss rolled up by product type and region rating."""
    apps = _typed_apps(spark, data_dir)
    return fx.expected_loss_by_segment(fx.expected_loss(apps, stored_scores(spark, data_dir)), apps)


def loss_given_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of defaulted earlier credits was lost per product type, and expected loss with that."""
    return losses.loss_given_default(raw_instalments(spark, data_dir), _typed_apps(spark, data_dir), stored_scores(spark, data_dir))


def payment_vintage_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of loans past due by 30, 60 and 90 days at each instalment number, per product type."""
    return vintage_curves(ty.typed_instalments(raw_instalments(spark, data_dir)), _typed_apps(spark, data_dir))


def arrears_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repayment features of every loan on every 90th day before its application."""
    return hs.arrears_as_of(ty.typed_instalments(raw_instalments(spark, data_dir)), _typed_apps(spark, data_dir))


def delinquency_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves between arrears classes from one due day of a loan to the next."""
    return hs.delinquency_transitions(ty.typed_instalments(raw_instalments(spark, data_dir)), _typed_apps(spark, data_dir))


def payment_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which day's payments settled which day's debts, oldest debt first."""
    return hs.payment_allocation(raw_instalments(spark, data_dir), _typed_apps(spark, data_dir))


def risk_decile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted and observed default of ten equal classes of scored loans."""
    return pf.risk_deciles(_typed_apps(spark, data_dir), stored_scores(spark, data_dir))


def top_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-scored loans with their full scored rows."""
    return fx.top_risk(pd_scores_view(spark, data_dir))


def dataset_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five modelling rows by loan id, with the dataset's row and column counts."""
    return fx.dataset_preview(model_dataset(spark, data_dir))


# --- evaluation of stored scores ------------------------------------------


def threshold_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default predictions of the stored scores at a cutoff of 0.5."""
    return ev.threshold_predict(pd_scores_view(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the stored scores against the default label."""
    return ev.roc_auc(pd_scores_view(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of the stored scores estimated from 1,000 score bins."""
    return ev.approx_roc_auc(pd_scores_view(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored loans counted by actual and predicted default."""
    return ev.confusion_matrix(ev.threshold_predict(pd_scores_view(spark, data_dir)))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support of the stored scores at a cutoff of 0.5."""
    return ev.classification_report(ev.threshold_predict(pd_scores_view(spark, data_dir)))


# --- model -----------------------------------------------------------------


def fit_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole modelling dataset, checkpointed so every statistic pass reads it once."""
    return materialize(model_dataset(spark, data_dir))


def feature_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role and block position of every modelling column."""
    return md.feature_roles(model_dataset(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reproducible, class-preserving 75/25 split of the modelling rows."""
    return md.stratified_split(model_dataset(spark, data_dir)).select("loan_id", "default_flag", "is_test")


def _numeric_features(fit: DataFrame) -> list[str]:
    return md.column_roles(fit.schema)[0]


def _categorical_features(fit: DataFrame) -> list[str]:
    return md.column_roles(fit.schema)[1]


def numeric_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median of every numeric feature over the modelling rows."""
    fit = fit_set(spark, data_dir)
    return st.exact_medians(fit, _numeric_features(fit))


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median estimate of every numeric feature, rank error within 0.1%."""
    fit = model_dataset(spark, data_dir)
    return st.approx_medians(fit, _numeric_features(fit))


def numeric_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population standard deviation of every median-imputed numeric feature (1 if constant)."""
    fit = fit_set(spark, data_dir)
    medians = st.medians_dict(st.exact_medians(fit, _numeric_features(fit)))
    return st.population_scales(fit, medians)


def category_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent value of every categorical feature."""
    fit = model_dataset(spark, data_dir)
    return st.category_modes(fit, _categorical_features(fit))


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted one-hot levels of every categorical feature, after mode imputation."""
    fit = fit_set(spark, data_dir)
    modes = st.modes_dict(st.category_modes(fit, _categorical_features(fit)))
    return st.category_levels(fit, modes)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights of the modelling rows."""
    return md.class_weights(model_dataset(spark, data_dir))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature vector of every modelling row."""
    fit = fit_set(spark, data_dir)
    return md.feature_matrix(fit, md.fit_preprocessing(fit))


def train_pd_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the class-balanced logistic regression fitted on all modelling rows."""
    fit = fit_set(spark, data_dir)
    return md.train_pd_model(fit).coefficients(spark)


def score_all_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of default of every modelling row from the model fitted on all rows."""
    fit = fit_set(spark, data_dir)
    return md.train_pd_model(fit).score(fit)


def scorecard_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bins of every model feature with a monotone default rate, for a scorecard."""
    return bins_of(fit_set(spark, data_dir))


def score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The features that raise each loan's score most above a typical loan's."""
    fit = fit_set(spark, data_dir)
    return reasons_of(fit, md.train_pd_model(fit))


def score_drift_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far a new scoring run moves the stored scores of each product type and region rating."""
    return pf.score_drift(_typed_apps(spark, data_dir), stored_scores(spark, data_dir), score_all_loans(spark, data_dir))


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores from the fitted model after saving it and reloading it in a separate session."""
    fit = fit_set(spark, data_dir)
    model = md.train_pd_model(fit)
    path = run_dir(spark, "pd-model")
    md.save_model(model, path)
    other = spark.newSession()
    reloaded = md.load_model(path)
    return md.score_with(reloaded, model_dataset(other, data_dir))


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of the model fitted on the training split, measured on the holdout split."""
    split = materialize(md.stratified_split(model_dataset(spark, data_dir)))
    train = split.where(~F.col("is_test")).drop("is_test")
    test = split.where(F.col("is_test")).drop("is_test")
    model = md.train_pd_model(train)
    return ev.holdout_metrics(model.score(test).join(test.select("loan_id", "default_flag"), "loan_id"))


def boosted_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the default model and of boosted trees, both fitted on the training split, for every loan."""
    return sc.compare_with_boosting(model_dataset(spark, data_dir), run_dir(spark, "boosted-model")).scores


# --- warehouse, publishing and the scoring run ------------------------------


def new_store(spark: SparkSession, name: str = "warehouse") -> Store:
    """An empty store in a fresh run folder, with namespaces private to this run."""
    path = run_dir(spark, name)
    return Store(spark, path, prefix=f"{name}_{path.rsplit('-', 1)[-1]}_")


def counts_frame(spark: SparkSession, counts: dict[str, int], added: dict[str, int] | None = None) -> DataFrame:
    if added is None:
        return spark.createDataFrame(list(counts.items()), "table_name string, n_rows bigint")
    rows = [(t, added[t], counts[t]) for t in counts]
    return spark.createDataFrame(rows, "table_name string, n_added bigint, n_rows bigint")


def build_into(store: Store, spark: SparkSession, data_dir: str) -> dict[str, int]:
    """Build the warehouse of ``store`` from the raw tables of ``data_dir``."""
    return wh.build_warehouse(store, raw_applications(spark, data_dir), raw_instalments(spark, data_dir))


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored row counts of clients, loans and payments after a build into an empty store."""
    store = new_store(spark)
    build_into(store, spark, data_dir)
    return counts_frame(spark, wh.table_counts(store))


def risk_views_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the four published risk views over a freshly built warehouse."""
    store = new_store(spark)
    build_into(store, spark, data_dir)
    sc.refresh_scores(store, stored_scores(spark, data_dir))
    wh.publish_views(store)
    rows = [(v, spark.table(v).count()) for v in wh.RISK_VIEWS]
    return spark.createDataFrame(rows, "view_name string, n_rows bigint")


def score_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored score table after replacing it with the validated stored scores."""
    store = new_store(spark)
    sc.refresh_scores(store, stored_scores(spark, data_dir))
    return store.table(wh.SCORES)


def scored_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored modelling dataset written as a headed CSV folder and read back."""
    path = run_dir(spark, "scored-export")
    rows = sc.scored_dataset(model_dataset(spark, data_dir), stored_scores(spark, data_dir))
    export_csv(rows, path)
    return read_export(spark, path, sc.SCORED_EXPORT_SCHEMA)


def pd_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored score table after a full scoring run over a freshly built warehouse."""
    store = new_store(spark)
    build_into(store, spark, data_dir)
    dataset = spark.table("model_dataset")
    run = sc.pd_training_run(
        store, dataset, run_dir(spark, "pd-model"), run_dir(spark, "scored-export")
    )
    return run.scores
