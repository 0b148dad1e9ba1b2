"""Hand-built edge cases for parsing, features, expected loss, statistics, the model and evaluation."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendwise.functions import parsing as ps
from lendwise.operators import evaluation as ev
from lendwise.operators import features as fx
from lendwise.operators import model as md
from lendwise.operators import stats as st
from lendwise.operators import typing as ty
from lendwise.operators.integrity import with_surrogate_ids

APP_COLS = (
    "SK_ID_CURR TARGET CODE_GENDER AMT_INCOME_TOTAL NAME_EDUCATION_TYPE NAME_FAMILY_STATUS "
    "REGION_RATING_CLIENT NAME_CONTRACT_TYPE AMT_CREDIT AMT_ANNUITY AMT_GOODS_PRICE"
).split()
# Invented application rows, including a junk key, a missing target and junk income.
APPS = [
    ("1", "1", "M", "200000.0", "Secondary", "Single", "2", "Cash", "400000.0", "24000.5", "350000.0"),
    ("2", "0", "F", "90000.005", "Higher", "Married", "1", "Cash", "100000.0", "", "90000.0"),
    ("3", "", "XNA", "oops", "Higher", "NA", "3", "Revolving", "50000.0", "2500.0", ""),
    ("4", "2", "F", "60000.0", "Secondary", "Married", "2", "Cash", "", "1000.0", "20000.0"),
    ("bad", "1", "M", "1.0", "Higher", "Single", "1", "Cash", "1.0", "1.0", "1.0"),
]
INST_COLS = "SK_ID_CURR NUM_INSTALMENT_NUMBER DAYS_INSTALMENT DAYS_ENTRY_PAYMENT AMT_INSTALMENT AMT_PAYMENT".split()
# Invented repayment rows: a split payment, an unpaid instalment, an orphan and a junk key.
INST = [
    ("1", "1", "-300", "-305", "100.0", "100.0"),
    ("1", "2", "-270", "-240", "100.0", "60.0"),
    ("1", "2", "-270", "-240", "100.0", "40.0"),
    ("1", "3", "-240", "-180", "100.0", "100.0"),
    ("1", "4", "-210", "-120", "100.0", "100.0"),
    ("1", "5", "-180", "", "100.0", ""),
    ("2", "1", "-90.0", "-61.0", "50.0", "50.0"),
    ("2", "2", "-60", "-60", "0.0", "0.0"),
    ("4", "1", "-30", "-29", "", "10.0"),
    ("99", "1", "-30", "-30", "10.0", "10.0"),
    ("bad", "1", "-30", "-30", "10.0", "10.0"),
]


@pytest.fixture(scope="module")
def apps(spark):
    return spark.createDataFrame(APPS, ", ".join(f"{c} string" for c in APP_COLS))


@pytest.fixture(scope="module")
def inst(spark):
    df = spark.createDataFrame(INST, ", ".join(f"{c} string" for c in INST_COLS))
    return df.withColumn("SK_ID_PREV", F.lit("1")).withColumn("NUM_INSTALMENT_VERSION", F.lit("1.0"))


def test_int_and_money_parsing(spark):
    df = spark.createDataFrame([(" 12 ",), ("-90.0",), ("1.5",), ("1e3",), ("2147483648",), ("NA",)], "x string")
    assert [r[0] for r in df.select(ps.safe_int("x")).collect()] == [12, -90, None, None, None, None]
    assert [r[0] for r in df.select(ps.safe_int("x", strict=True)).collect()][:2] == [12, None]
    m = spark.createDataFrame([("2.345",), ("-2.345",), ("abc",), ("inf",), ("1e+16",), ("1 250 000",)], "x string")
    got = [None if r[0] is None else str(r[0]) for r in m.select(ps.safe_money("x")).collect()]
    assert got == ["2.35", "-2.35", None, None, None, None]


def test_plain_and_odd_number_texts_parse_by_the_same_rules(spark):
    ints = {"7": 7, "7.0": 7, "-7.0": -7, "+7": 7, "007": 7, "-0": 0, "7.00": 7, "7 .0": None, "7.0.0": None, ".0": None, "7.": None, " 7.0 ": 7, "7\x00": None, "-2147483648.0": -(2**31), "2147483648.0": None}
    money = {"7": "7.00", "7.5": "7.50", "7.25": "7.25", "-7.5": "-7.50", "7.255": "7.26", ".5": None, "7.": None, "1e2": None, "7.25\x00": None, " 7.5 ": "7.50", "1234567890123456.7": "1234567890123456.70", "12345678901234567": None}
    df = spark.createDataFrame([(t,) for t in ints | money], "x string")
    got = {r.x: r for r in df.select("x", ps.safe_int("x").alias("i"), ps.safe_int("x", strict=True).alias("s"), ps.safe_money("x").cast("string").alias("m")).collect()}
    assert {t: got[t].i for t in ints} == ints
    assert {t: got[t].s for t in ints} == {t: None if "." in t else v for t, v in ints.items()}
    assert {t: got[t].m for t in money} == money


def test_missing_tokens_exact(spark):
    vals = [("NA",), (" NA",), ("na",), ("none",), ("None",), ("",), ("#N/A N/A",), (None,)]
    df = spark.createDataFrame(vals, "x string")
    got = [r[0] for r in ps.normalize_nulls(df).collect()]
    assert got == [None, " NA", "na", "none", None, None, None, None]


def test_gender_and_default_flag(spark):
    df = spark.createDataFrame([("m ",), (" F",), ("Male",), ("f",), ("XNA",)], "g string")
    assert [r[0] for r in df.select(ps.gender_code("g")).collect()] == ["M", None, None, "F", None]
    t = spark.createDataFrame([("1",), ("1.0",), (" 0 ",), ("2",), ("yes",), (None,)], "t string")
    assert [r[0] for r in t.select(ps.default_flag("t")).collect()] == [1, 1, 0, 0, 0, 0]


def test_features_golden(apps, inst):
    typed_apps = ty.typed_applications(apps)
    feats = {r["loan_id"]: r.asDict() for r in fx.features_of_known_loans(ty.typed_instalments(inst), typed_apps).collect()}
    assert set(feats) == {1, 2, 4}
    assert [feats[1][c] for c in fx.FEATURE_COLUMNS] == [6, 35, 90, 4, 2, 1, 3, 1]
    assert [feats[2][c] for c in fx.FEATURE_COLUMNS] == [2, 14, 29, 0, 0, 0, 0, 1]
    assert [feats[4][c] for c in fx.FEATURE_COLUMNS] == [1, 1, 1, 0, 0, 0, 0, 0]
    ds = {r["loan_id"]: r for r in fx.model_dataset_from_applications(typed_apps, fx.loan_pay_features(ty.typed_instalments(inst))).collect()}
    assert ds[3]["n_instalments"] is None and ds[1]["default_flag"] == 1 and ds[3]["default_flag"] == 0
    assert str(ds[2]["income"]) == "90000.01" and ds[3]["gender"] is None and ds[3]["family_status"] is None


def test_expected_loss_golden(spark, apps):
    scores = spark.createDataFrame([(1, 0.5), (2, 0.25), (4, 0.1), (77, 0.9)], "loan_id bigint, pd_score double")
    el = {r["loan_id"]: r for r in fx.expected_loss(ty.typed_applications(apps), scores).collect()}
    assert set(el) == {1, 2, 3, 4}
    assert el[1]["EL"] == pytest.approx(90000.0) and el[2]["EL"] == pytest.approx(11250.0)
    assert el[3]["PD"] == 0.0 and el[3]["EL"] == 0.0
    assert el[4]["EAD"] is None and el[4]["EL"] is None


def test_exact_median_matches_numpy(spark):
    rng = random.Random(7)
    vals = [rng.choice([rng.gauss(0, 1e5), 1e15, -3.0, 2.5, 2.5]) for _ in range(2001)] + [None] * 5
    df = spark.createDataFrame([(v, float(i % 3), None) for i, v in enumerate(vals)], "a double, b double, c double")
    got = {r["feature"]: r["median"] for r in st.exact_medians(df, ["a", "b", "c"]).collect()}
    assert got["a"] == float(np.median([v for v in vals if v is not None]))
    assert got["b"] == 1.0 and "c" not in got
    even = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    assert st.medians_dict(st.exact_medians(even, ["x"])) == {"x": 2.5}


def test_scales_modes_levels(spark):
    df = spark.createDataFrame(
        [(1.0, 7.0, "b"), (2.0, 7.0, "a"), (3.0, 7.0, "b"), (10.0, 7.0, "a"), (None, 7.0, None)],
        "x double, k double, c string",
    )
    med = st.medians_dict(st.exact_medians(df, ["x", "k"]))
    scales = {r["feature"]: r["scale"] for r in st.population_scales(df, med).collect()}
    assert scales["k"] == 1.0
    assert scales["x"] == pytest.approx(np.std([1, 2, 3, 10, 2.5]))
    modes = st.modes_dict(st.category_modes(df, ["c"]))
    assert modes == {"c": "a"}
    lv = st.levels_dict(st.category_levels(df, modes), ["c"])
    assert lv == {"c": ["a", "b"]}


def _newton_reference(x, y, c=1.0):
    n = len(y)
    w = np.where(y == 1, n / (2 * y.sum()), n / (2 * (n - y.sum())))
    xa = np.hstack([np.ones((n, 1)), x])
    beta = np.zeros(xa.shape[1])
    pen = np.eye(xa.shape[1])
    pen[0, 0] = 0
    for _ in range(100):
        p = 1 / (1 + np.exp(-xa @ beta))
        g = c * xa.T @ (w * (p - y)) + pen @ beta
        h = c * (xa * (w * p * (1 - p))[:, None]).T @ xa + pen
        step = np.linalg.solve(h, g)
        beta -= step
        if np.abs(step).max() < 1e-14:
            break
    return beta


def test_model_matches_numpy_newton(spark):
    rng = np.random.default_rng(3)
    n = 400
    rows = []
    for i in range(n):
        a = float(rng.normal(50, 10))
        b = None if i % 17 == 0 else float(rng.exponential(3))
        cat = ["x", "y", "z"][i % 3] if i % 11 else None
        y = int(rng.random() < 1 / (1 + math.exp(-(0.05 * (a - 50) + (0.8 if cat == "x" else 0) - 1.5))))
        rows.append((i, i, a, b, cat, y))
    df = spark.createDataFrame(rows, "loan_id int, client_id int, a double, b double, cat string, default_flag int")
    model = md.train_pd_model(df)
    fm = {r["loan_id"]: r["features"] for r in md.feature_matrix(df, model.preprocessing).collect()}
    x = np.array([fm[i] for i in range(n)])
    y = np.array([r[-1] for r in rows], dtype=float)
    ref = _newton_reference(x, y)
    got = np.array([model.intercept, *model.beta])
    assert np.allclose(got, ref, rtol=1e-8, atol=1e-10)
    scores = {r["loan_id"]: r["pd_score"] for r in model.score(df).collect()}
    xa = np.hstack([np.ones((n, 1)), x])
    assert np.allclose([scores[i] for i in range(n)], 1 / (1 + np.exp(-xa @ ref)), rtol=1e-9)
    assert model.preprocessing.terms()[-3:] == ["cat=x", "cat=y", "cat=z"]


def test_split_quotas_and_determinism(spark):
    rows = [(i, 1 if i % 9 == 0 else 0) for i in range(1000)]
    df = spark.createDataFrame(rows, "loan_id int, default_flag int")
    s1 = md.stratified_split(df).collect()
    s2 = md.stratified_split(df.repartition(7)).collect()
    assert sorted(map(tuple, s1)) == sorted(map(tuple, s2))
    test = [r for r in s1 if r["is_test"]]
    assert len(test) == 250
    n1 = sum(1 for r in rows if r[1] == 1)
    q = md.class_quotas({0: 1000 - n1, 1: n1}, 0.25)
    assert sum(1 for r in test if r["default_flag"] == 1) == n1 - q[1]
    with pytest.raises(md.ModelError):
        md.stratified_split(spark.createDataFrame([(1, 0), (2, 0), (3, 1)], "loan_id int, default_flag int"))


def test_auc_and_report(spark):
    df = spark.createDataFrame(
        [(1, 0.9, 1), (2, 0.7, 0), (3, 0.5, 1), (4, 0.5, 0), (5, 0.2, 0), (6, 0.1, 0)],
        "loan_id int, pd_score double, default_flag int",
    )
    assert ev.roc_auc(df).first()["auc"] == pytest.approx(0.8125)
    cm = {(r["actual"], r["predicted"]): r["n"] for r in ev.confusion_matrix(ev.threshold_predict(df)).collect()}
    assert cm == {(0, 0): 2, (0, 1): 2, (1, 0): 0, (1, 1): 2}
    counts = spark.createDataFrame([(41596, 29076, 2459, 3747)], "tn long, fp long, fn long, tp long")
    rep = {r["label"]: r for r in ev.classification_report_from_counts(counts).collect()}
    assert rep["accuracy"]["f1"] == pytest.approx(0.5898, abs=1e-4)
    assert rep["1"]["precision"] == pytest.approx(0.1142, abs=1e-4)
    assert rep["1"]["recall"] == pytest.approx(0.6038, abs=1e-4)
    assert rep["1"]["f1"] == pytest.approx(0.1920, abs=1e-4)
    assert rep["macro avg"]["f1"] == pytest.approx(0.4586, abs=1e-4)
    assert rep["weighted avg"]["f1"] == pytest.approx(0.6821, abs=1e-4)


def test_exact_auc_matches_brute_force(spark):
    rng = random.Random(5)
    rows = [(i, round(rng.random(), 2), int(rng.random() < 0.3)) for i in range(600)]
    df = spark.createDataFrame(rows, "loan_id int, pd_score double, default_flag int")
    pos = [s for _, s, y in rows if y == 1]
    neg = [s for _, s, y in rows if y == 0]
    brute = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg) / (len(pos) * len(neg))
    assert ev.roc_auc(df).first()["auc"] == pytest.approx(brute, abs=1e-12)
    ev.SCORES_PER_BUCKET, saved = 5, ev.SCORES_PER_BUCKET
    try:
        assert ev.roc_auc(df, n_buckets=16).first()["auc"] == pytest.approx(brute, abs=1e-12)
    finally:
        ev.SCORES_PER_BUCKET = saved
    assert abs(ev.approx_roc_auc(df).first()["auc"] - brute) < 0.01


def test_surrogate_ids_dense_and_unique(spark):
    df = spark.range(0, 1000, numPartitions=7).withColumnRenamed("id", "x").checkpoint()
    ids = [r["payment_id"] for r in with_surrogate_ids(df, 501).collect()]
    assert sorted(ids) == list(range(501, 1501))
