"""Probability-of-default model: feature roles, stratified split, preprocessing, fit and scoring.

The model is a class-balanced, L2-penalised logistic regression over median-
imputed, scale-divided numeric features and one-hot encoded categories. All
statistics come from the fit set only. The fitted preprocessing is expressed
with standard MLlib stages: a SQL transformer holding the learned medians,
scales and modes, then string indexers holding the learned levels, a one-hot
encoder and a vector assembler for the feature vector. The fitted classifier
is a second SQL transformer holding the coefficients, so the whole
``PipelineModel`` saves and loads with no custom Python classes and scores
identically after a reload.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from lendwise.operators import stats
from lendwise.session import materialize

ID_COLUMNS = ("loan_id", "client_id")
LABEL = "default_flag"
# Inverse regularisation strength of the logistic regression.
DEFAULT_C = 1.0
DEFAULT_MAX_ITER = 100
# Newton stops when no coefficient moves by more than this (relative); the
# quadratic convergence leaves the optimum far closer than this after the stop.
DEFAULT_TOL = 1e-10
# Below this relative length, Newton steps that no longer get shorter are rounding.
ROUNDING_STEP = 1e-6
# Boosted trees: how many, how deep, and how much each one counts.
BOOSTED_TREES, BOOSTED_DEPTH, BOOSTED_STEP = 20, 4, 0.2
DEFAULT_TEST_SHARE = 0.25
DEFAULT_SEED = 42
# Hash-prefix buckets that spread each class over many tasks when ranking.
SPLIT_BUCKET_HEX = 4


class ModelError(RuntimeError):
    """The fit set cannot produce a valid model, or the fit did not converge."""


# --- roles -----------------------------------------------------------------


def column_roles(schema: T.StructType, label: str = LABEL, ids: tuple[str, ...] = ID_COLUMNS):
    """Split dataset columns into numeric and categorical features by their Spark type."""
    numeric, categorical = [], []
    for f in schema.fields:
        if f.name in ids or f.name == label:
            continue
        if isinstance(f.dataType, T.NumericType):
            numeric.append(f.name)
        elif isinstance(f.dataType, T.StringType):
            categorical.append(f.name)
    return numeric, categorical


def all_null_features(fit: DataFrame, features: list[str]) -> set[str]:
    """Features that are NULL (or NaN) on every fit-set row (one aggregate pass)."""
    if not features:
        return set()
    row = fit.agg(
        *[F.count(stats.finite_or_null(F.col(f"`{c}`")) if _numeric(fit, c) else F.col(f"`{c}`")).alias(c) for c in features]
    ).first()
    return {c for c in features if row[c] == 0}


def _numeric(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, T.NumericType)


def feature_roles(fit: DataFrame, label: str = LABEL, ids: tuple[str, ...] = ID_COLUMNS) -> DataFrame:
    """Role of every dataset column and its position within the numeric or categorical block."""
    numeric, categorical = column_roles(fit.schema, label, ids)
    dropped = all_null_features(fit, numeric + categorical)
    rows = []
    pos = {"numeric": 0, "categorical": 0}
    for f in fit.schema.fields:
        name = f.name
        if name in ids:
            rows.append((name, "id", None))
        elif name == label:
            rows.append((name, "label", None))
        elif name in dropped:
            rows.append((name, "dropped", None))
        else:
            role = "numeric" if name in numeric else "categorical"
            rows.append((name, role, pos[role]))
            pos[role] += 1
    return fit.sparkSession.createDataFrame(rows, "column_name string, role string, block_order int")


# --- split -----------------------------------------------------------------


def class_quotas(counts: dict[int, int], test_share: float) -> dict[int, int]:
    """Training rows per class: proportional floors, leftovers by largest remainder, ties to the lower label."""
    n = sum(counts.values())
    n_test = math.ceil(test_share * n - 1e-9) if n else 0
    n_train = n - n_test
    base = {c: (n_train * k) // n for c, k in counts.items()}
    rem = {c: (n_train * k) % n for c, k in counts.items()}
    left = n_train - sum(base.values())
    for c in sorted(counts, key=lambda c: (-rem[c], c))[:left]:
        base[c] += 1
    return base


def stratified_split(
    dataset: DataFrame,
    test_share: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
    label: str = LABEL,
    key: str = "loan_id",
) -> DataFrame:
    """Add ``is_test``: an exact, class-preserving, reproducible holdout of ``ceil(share * n)`` rows.

    Rows are ranked within their class by ``md5('<seed>:<key>')``. The rank is
    computed without a per-class window: rows are bucketed by a hash prefix,
    bucket counts are prefix-summed on a small table and broadcast back, and a
    window within each (class, bucket) numbers the rows. The lowest-ranked
    rows of each class up to its training quota train; the rest are holdout.
    """
    counts = {r[label]: r["n"] for r in dataset.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    small = [c for c, k in counts.items() if k < 2]
    if small:
        raise ModelError(f"classes with fewer than two rows: {small}")
    quotas = class_quotas(counts, test_share)
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    tagged = dataset.withColumn("_h", h).withColumn("_b", F.substring("_h", 1, SPLIT_BUCKET_HEX))
    bucket_counts = tagged.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucket_counts.select(label, "_b", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    quota_df = dataset.sparkSession.createDataFrame(
        [(c, q) for c, q in quotas.items()], f"{label} int, _quota long"
    )
    w_in = Window.partitionBy(label, "_b").orderBy("_h", key)
    ranked = tagged.join(F.broadcast(offsets), [label, "_b"]).withColumn(
        "_rank", F.col("_off") + F.row_number().over(w_in) - 1
    )
    return (
        ranked.join(F.broadcast(quota_df), label)
        .withColumn("is_test", F.col("_rank") >= F.col("_quota"))
        .drop("_h", "_b", "_off", "_rank", "_quota")
    )


# --- weights ---------------------------------------------------------------


def class_weights(fit: DataFrame, label: str = LABEL) -> DataFrame:
    """Balanced weight per class: ``n / (2 * n_class)``."""
    counts = fit.groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"))
    n = fit.count()
    return counts.select(
        F.col(label).cast("int").alias(label),
        "n_rows",
        (F.lit(float(n)) / (F.lit(2.0) * F.col("n_rows").cast("double"))).alias("weight"),
    )


def with_class_weight(fit: DataFrame, label: str = LABEL, col: str = "class_weight") -> DataFrame:
    """Add each row's balanced class weight (class counts are a two-row statistic)."""
    counts = {r[label]: r["n"] for r in fit.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    expr = None
    for c, k in counts.items():
        wgt = F.lit(n / (2.0 * k))
        expr = F.when(F.col(label) == c, wgt) if expr is None else expr.when(F.col(label) == c, wgt)
    return fit.withColumn(col, expr)


# --- preprocessing ---------------------------------------------------------


def _sql_string(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_double(x: float) -> str:
    return f"CAST('{float(x)!r}' AS DOUBLE)"


@dataclass
class Preprocessing:
    """Learned preprocessing statistics and the vector layout they define."""

    numeric: list[str]
    categorical: list[str]
    medians: dict[str, float]
    scales: dict[str, float]
    modes: dict[str, str]
    levels: dict[str, list[str]]
    dropped: list[str] = field(default_factory=list)

    def terms(self) -> list[str]:
        """Names of the feature-vector entries, in vector order."""
        out = [f"num:{f}" for f in self.numeric]
        for f in self.categorical:
            out += [f"{f}={lv}" for lv in self.levels[f]]
        return out

    def stages(self) -> list:
        """Fitted MLlib stages mapping a dataset row to its ``features`` vector."""
        selects = []
        for f in self.numeric:
            raw = f"CAST(`{f}` AS DOUBLE)"
            finite = f"CASE WHEN isnan({raw}) OR abs({raw}) = CAST('Infinity' AS DOUBLE) THEN NULL ELSE {raw} END"
            selects.append(
                f"coalesce({finite}, {_sql_double(self.medians[f])}) / {_sql_double(self.scales[f])} AS `_num_{f}`"
            )
        for f in self.categorical:
            selects.append(f"coalesce(`{f}`, {_sql_string(self.modes[f])}) AS `_cat_{f}`")
        impute = SQLTransformer(statement="SELECT *, " + ", ".join(selects) + " FROM __THIS__")
        stages: list = [impute]
        vec_inputs = [f"_num_{f}" for f in self.numeric]
        if self.categorical:
            # One indexer per feature: each holds exactly that feature's levels.
            for f in self.categorical:
                stages.append(
                    StringIndexerModel.from_labels(
                        self.levels[f], inputCol=f"_cat_{f}", outputCol=f"_idx_{f}", handleInvalid="keep"
                    )
                )
            # The indexer keeps an extra last index for unseen values; dropping the
            # last one-hot slot maps unseen values to all zeros.
            ohe = OneHotEncoder(
                inputCols=[f"_idx_{f}" for f in self.categorical],
                outputCols=[f"_ohe_{f}" for f in self.categorical],
                dropLast=True,
            )
            stages.append(ohe)
            vec_inputs += [f"_ohe_{f}" for f in self.categorical]
        stages.append(VectorAssembler(inputCols=vec_inputs, outputCol="features", handleInvalid="error"))
        return stages


def fit_preprocessing(fit: DataFrame, label: str = LABEL, ids: tuple[str, ...] = ID_COLUMNS) -> Preprocessing:
    """Learn medians, scales, modes and levels on the fit set; drop all-NULL features."""
    numeric, categorical = column_roles(fit.schema, label, ids)
    medians = stats.medians_dict(stats.exact_medians(fit, numeric))
    counts = stats.category_counts(fit, categorical).collect() if categorical else []
    # A feature without any value has no median and no counts.
    present = medians.keys() | {r["feature"] for r in counts}
    dropped = [c for c in numeric + categorical if c not in present]
    numeric = [c for c in numeric if c in present]
    categorical = [c for c in categorical if c in present]
    scales = {r["feature"]: float(r["scale"]) for r in stats.population_scales(fit, medians).collect()}
    modes = {f: min((-r["n"], r["value"]) for r in counts if r["feature"] == f)[1] for f in categorical}
    levels = {f: sorted(r["value"] for r in counts if r["feature"] == f) for f in categorical}
    return Preprocessing(numeric, categorical, medians, scales, modes, levels, sorted(dropped))


def feature_pipeline(pre: Preprocessing, sample: DataFrame) -> PipelineModel:
    """The preprocessing stages as one fitted ``PipelineModel``.

    The one-hot encoder learns its sizes from the indexer's column metadata,
    so fitting it reads no data.
    """
    fitted = []
    df = sample
    for st in pre.stages():
        if isinstance(st, OneHotEncoder):
            st = st.fit(df)
        fitted.append(st)
        df = st.transform(df)
    return PipelineModel(stages=fitted)


def feature_matrix(dataset: DataFrame, pre: Preprocessing) -> DataFrame:
    """Each row's feature vector as ``array<double>``."""
    model = feature_pipeline(pre, dataset)
    return model.transform(dataset).select("loan_id", vector_to_array("features").alias("features"))


# --- training and scoring --------------------------------------------------


def _margin_sql(pre: Preprocessing, intercept: float, beta: list[float]) -> str:
    """The linear predictor as a SQL expression with the coefficients written in."""
    parts = [_sql_double(intercept)]
    for f, b in zip(pre.numeric, beta[: len(pre.numeric)]):
        parts.append(f"{_sql_double(b)} * `_num_{f}`")
    i = len(pre.numeric)
    for f in pre.categorical:
        whens = []
        for lv in pre.levels[f]:
            whens.append(f"WHEN {_sql_string(lv)} THEN {_sql_double(beta[i])}")
            i += 1
        if whens:
            parts.append(f"(CASE `_cat_{f}` {' '.join(whens)} ELSE 0.0D END)")
    return " + ".join(parts)


def scoring_stage(pre: Preprocessing, intercept: float, beta: list[float]) -> SQLTransformer:
    """A SQL stage turning imputed columns into ``pd_score`` = 1 / (1 + exp(-margin))."""
    margin = _margin_sql(pre, intercept, beta)
    return SQLTransformer(
        statement=f"SELECT *, 1.0D / (1.0D + exp(-({margin}))) AS pd_score FROM __THIS__"
    )


@dataclass
class FittedModel:
    """A fitted preprocessing and classifier pipeline with its statistics."""

    pipeline: PipelineModel
    preprocessing: Preprocessing
    intercept: float
    beta: list[float]
    iterations: int

    def coefficients(self, spark) -> DataFrame:
        """One row per term: the intercept, then each vector entry in order."""
        rows = [("intercept", float(self.intercept))]
        rows += list(zip(self.preprocessing.terms(), [float(x) for x in self.beta]))
        return spark.createDataFrame(rows, "term string, coefficient double")

    def score(self, dataset: DataFrame) -> DataFrame:
        return score_with(self.pipeline, dataset)


def _design_rows(prepared: DataFrame, pre: Preprocessing, label: str) -> DataFrame:
    """Numeric features, the vector position of each category level (NULL for an unseen one), label and weight."""
    columns = [F.col(f"`_num_{f}`") for f in pre.numeric]
    offset = len(pre.numeric)
    for f in pre.categorical:
        slots = F.create_map(*[F.lit(x) for i, lv in enumerate(pre.levels[f]) for x in (lv, float(offset + i))])
        columns.append(F.element_at(slots, F.col(f"`_cat_{f}`")).alias(f"_slot_{f}"))
        offset += len(pre.levels[f])
    return prepared.select(*columns, F.col(label).cast("double").alias("_y"), F.col("class_weight").alias("_w"))


def _newton_sums(rows: np.ndarray, n_numeric: int, theta: np.ndarray) -> np.ndarray:
    """Weighted loss, gradient and Hessian of ``rows`` at ``theta``, in one flat array."""
    x = np.zeros((len(rows), len(theta)))
    x[:, 0] = 1
    x[:, 1 : 1 + n_numeric] = rows[:, :n_numeric]
    for slot in rows[:, n_numeric:-2].T:
        known = np.flatnonzero(~np.isnan(slot))
        x[known, 1 + slot[known].astype(int)] = 1
    y, w, m = rows[:, -2], rows[:, -1], x @ theta
    p = 1 / (1 + np.exp(-m))
    loss = w @ (np.logaddexp(0, m) - y * m)
    return np.concatenate([[loss], (w * (p - y)) @ x, (x.T @ (x * (w * p * (1 - p))[:, None])).ravel()])


def _spark_sums(design: DataFrame, n_numeric: int, theta: np.ndarray) -> np.ndarray:
    """``_newton_sums`` over a whole table: one small array per partition, added up by Spark."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = [_newton_sums(batch.to_numpy(float), n_numeric, theta) for batch in batches if len(batch)]
        if sums:
            yield pd.DataFrame({"part": [np.sum(sums, axis=0)]})

    cells = design.mapInPandas(partial, "part array<double>").select(F.posexplode("part"))
    found = np.zeros(1 + len(theta) + len(theta) ** 2)
    for r in cells.groupBy("pos").agg(F.sum("col").alias("total")).collect():
        found[r["pos"]] = r["total"]
    return found


def _newton_fit(sums: Callable[[np.ndarray], np.ndarray], start: np.ndarray, c: float, max_iter: int, tol: float) -> tuple[np.ndarray, int]:
    """Newton's method on ``C * sum(w * logloss) + 0.5 * ||beta||^2`` (intercept unpenalised).

    ``sums`` gives the data's part at a point; the small (p + 1) x (p + 1) solve runs here.
    """
    theta, step, best, last = start, np.zeros(len(start)), np.inf, np.inf
    penalty = np.diag([0.0] + [1.0] * (len(theta) - 1))
    for it in range(1, max_iter + 1):
        found = c * sums(theta)
        loss = found[0] + 0.5 * float(theta[1:] @ theta[1:])
        if loss > best * (1 + 1e-12) + 1e-300:
            # Overshoot: retreat halfway along the last step and re-evaluate.
            step = step / 2
            theta = theta + step
            if np.abs(step).max() < 1e-15:
                break
            continue
        gradient = found[1 : 1 + len(theta)] + penalty @ theta
        step = np.linalg.solve(found[1 + len(theta) :].reshape(penalty.shape) + penalty, gradient)
        theta, best = theta - step, loss
        length = np.abs(step).max() / max(1.0, np.abs(theta).max())
        # Near the optimum each step is far shorter than the one before. Sums over many rows round off earlier than ``tol``.
        if length <= tol or last / 2 < length <= ROUNDING_STEP:
            return theta, it
        last = length
    raise ModelError(f"Newton solve did not converge in {max_iter} iterations")


def train_pd_model(
    fit: DataFrame,
    c: float = DEFAULT_C,
    max_iter: int = DEFAULT_MAX_ITER,
    tol: float = DEFAULT_TOL,
    balanced: bool = True,
    label: str = LABEL,
) -> FittedModel:
    """Fit preprocessing and the weighted, L2-penalised logistic regression on ``fit``.

    Minimises ``C * sum(w_i * loss_i) + 0.5 * ||beta||^2`` with an unpenalised
    intercept by Newton's method, which reaches the optimum to machine
    precision in a few data passes. The fitted model is two SQL stages
    (imputation and scaling, then the linear predictor and logistic link), so
    it scores inside whole-stage codegen and reloads bit for bit.
    """
    pre = fit_preprocessing(fit, label)
    weighted = with_class_weight(fit, label) if balanced else fit.withColumn("class_weight", F.lit(1.0))
    impute = pre.stages()[0]
    prepared = impute.transform(weighted)
    design, n_numeric = materialize(_design_rows(prepared, pre, label)), len(pre.numeric)
    # At zero every row has its full curvature. Elsewhere one extreme row can have none, and the step then overshoots by far.
    start = np.zeros(1 + len(pre.terms()))
    theta, iters = _newton_fit(lambda theta: _spark_sums(design, n_numeric, theta), start, c, max_iter, tol)
    intercept, beta = float(theta[0]), [float(b) for b in theta[1:]]
    pipeline = PipelineModel(stages=[impute, scoring_stage(pre, intercept, beta)])
    return FittedModel(pipeline, pre, intercept, beta, iters)


def score_with(pipeline: PipelineModel, dataset: DataFrame) -> DataFrame:
    """``loan_id`` and the probability of default of every dataset row."""
    return pipeline.transform(dataset).select("loan_id", "pd_score")


def train_boosted_model(fit: DataFrame, pre: Preprocessing, seed: int = DEFAULT_SEED, trees: int = BOOSTED_TREES, depth: int = BOOSTED_DEPTH) -> PipelineModel:
    """Gradient-boosted decision trees over the feature vector of ``pre``, with balanced classes."""
    features = feature_pipeline(pre, fit)
    ready = features.transform(with_class_weight(fit)).select("features", F.col(LABEL).cast("double").alias(LABEL), "class_weight")
    booster = GBTClassifier(labelCol=LABEL, weightCol="class_weight", maxIter=trees, maxDepth=depth, stepSize=BOOSTED_STEP, seed=seed)
    return PipelineModel(stages=[*features.stages, booster.fit(materialize(ready))])


def boosted_scores(model: PipelineModel, dataset: DataFrame) -> DataFrame:
    """``loan_id`` and the boosted trees' probability of default of every dataset row."""
    return model.transform(dataset).select("loan_id", vector_to_array("probability")[1].alias("pd_score"))


def save_model(model: FittedModel, path: str) -> None:
    """Persist preprocessing and classifier together as one ``PipelineModel`` folder."""
    model.pipeline.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Reload a saved pipeline; it scores with no access to the fit set."""
    return PipelineModel.load(path)
