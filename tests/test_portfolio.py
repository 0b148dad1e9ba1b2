"""Risk classes, score drift, score reasons and scorecard bins against plain Python or SQL."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendwise import jobs
from lendwise.operators import model as md
from lendwise.operators import portfolio as pf
from lendwise.operators.reasons import contribution_columns, score_reasons
from lendwise.operators.running import running_totals
from lendwise.operators.scorecard import scorecard_bins
from tests.compare import assert_same_rows, duck


def test_running_totals_over_many_ranges(spark):
    rng = random.Random(3)
    rows = [(rng.choice([None, "a", "b"]), i, rng.randint(-5, 5)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, i int, n int").repartition(6)
    sums, want = defaultdict(int), {}
    for g, i, n in rows:
        want[i] = sums[g]
        sums[g] += n
    assert {r.i: r.before_n for r in running_totals(df, [F.col("i")], ["n"], ("g",)).collect()} == want


def test_risk_classes(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        assert_same_rows(jobs.risk_decile_report(spark, folder), duck(folder), pf.RISK_DECILES_SQL)
    loans = spark.createDataFrame([(i, 0) for i in range(13)], "loan_id int, status_default int")
    scores = spark.createDataFrame([(i, 0.5) for i in range(12)] + [(12, float("nan")), (99, 0.1)], "loan_id bigint, pd_score double")
    found = pf.risk_deciles(loans, scores).orderBy("decile").collect()
    assert [r.n_loans for r in found] == [2, 2] + [1] * 8 and {r.defaults_captured for r in found} == {None}
    assert pf.risk_deciles(loans, scores.limit(0)).count() == 0


def test_drift_matches_plain_python(spark):
    rng = random.Random(4)
    loans = [(i, rng.choice(["Cash", "Cash", "Cash", None]), rng.choice([1, None])) for i in range(1500)] + [(5000, "Rare", 1)]
    old = {i: rng.choice([0.25, 0.5, rng.random()]) for i, _, _ in loans[:1200]} | {0: float("nan"), 1: None, 2: 1.5}
    new = {i: min(1.0, rng.random() ** 2) for i, _, _ in loans}
    table = lambda d: spark.createDataFrame(list(d.items()), "loan_id bigint, pd_score double")
    frame = spark.createDataFrame(loans, "loan_id int, product_type string, region_rating int")
    found = {(r[0], r[1]): tuple(r)[2:] for r in pf.score_drift(frame, table(old | {9999: 0.5}), table(new)).collect()}
    groups = defaultdict(list)
    for i, product, region in loans:
        groups[product, region].append(i)
    assert found.keys() == groups.keys()
    for key, ids in groups.items():
        pairs = [(old[i], new[i]) for i in ids if old.get(i) is not None and 0 <= old[i] <= 1]
        if not pairs:
            assert found[key] == (len(ids), 0, None, None, None, None, False)
            continue
        a, b = np.array(pairs).T
        gap = max(abs((a <= x).mean() - (b <= x).mean()) for x in [*a, *b])
        shift = b.mean() - a.mean()
        assert found[key] == (len(ids), len(pairs), pytest.approx(a.mean()), pytest.approx(b.mean()), pytest.approx(shift), pytest.approx(gap), abs(shift) >= 0.05)


def test_reasons_add_up_to_the_log_odds(spark, sf0001):
    fit = jobs.fit_set(spark, sf0001)
    model = md.train_pd_model(fit)
    parts = contribution_columns(model)
    pre = model.preprocessing
    assert len(parts) == 17
    typical = fit.limit(1).withColumns({f: F.lit(v).cast(fit.schema[f].dataType) for f, v in pre.modes.items()} | {f: F.lit(v) for f, v in pre.medians.items()})
    odds = lambda p: math.log(p / (1 - p))
    base = odds(model.score(typical).first().pd_score)
    scores = {r.loan_id: odds(r.pd_score) for r in model.score(fit).collect()}
    each = {r.loan_id: r.asDict() for r in fit.select("loan_id", *[c.alias(f) for f, c in parts.items()]).collect()}
    found = defaultdict(list)
    for r in score_reasons(fit, model).orderBy("loan_id", "rank").collect():
        found[r.loan_id].append((r.rank, r.feature, r.contribution))
    for i, row in each.items():
        del row["loan_id"]
        assert sum(row.values()) == pytest.approx(scores[i] - base, abs=1e-8)
        want = sorted((-c, f) for f, c in row.items() if c > 0)[:3]
        assert found[i] == [(n, f, -c) for n, (c, f) in enumerate(want, 1)]


def plain_bins(values: list, y: list[int]) -> tuple[list[tuple], float]:
    """Bins of one numeric feature: (low, high, rows, defaults), by repeated merging."""
    good, bad = len(y) - sum(y), sum(y)
    known = sorted((v, d) for v, d in zip(values, y) if v is not None)
    order = [v for v, _ in known]
    groups = defaultdict(list)
    for v, d in known:
        groups[20 * order.index(v) // len(known)].append((v, d))
    rate = lambda g: sum(d for _, d in g) / len(g)
    missing = [(0.0, d) for v, d in zip(values, y) if v is None]

    def iv(bins):
        pq = [((len(b) - sum(d for _, d in b) + 0.5) / good, (sum(d for _, d in b) + 0.5) / bad) for b in [*bins, missing] if b]
        return sum((p - q) * math.log(p / q) for p, q in pq)

    found = []
    for sign in (1, -1):
        bins = [groups[g] for g in sorted(groups)]
        while i := next((i for i in range(1, len(bins)) if sign * rate(bins[i]) <= sign * rate(bins[i - 1])), 0):
            bins[i - 1 : i + 1] = [bins[i - 1] + bins[i]]
        found.append((iv(bins), bins))
    value, bins = max(found, key=lambda f: f[0])
    return [(b[0][0], b[-1][0], len(b), sum(d for _, d in b)) for b in bins], value


def test_scorecard_bins(spark, sf0001):
    fit = jobs.fit_set(spark, sf0001)
    data, bins = fit.toPandas(), defaultdict(list)
    for r in scorecard_bins(fit).orderBy("feature", "bin").collect():
        bins[r.feature].append(r)
    assert len(bins) == 17
    for f, rows in bins.items():
        assert sum(r.n_rows for r in rows) == len(data) and sum(r.n_defaults for r in rows) == data.default_flag.sum()
        if f in ("product_type", "gender", "education", "family_status"):
            levels = [r.level for r in rows if r.bin]
            assert levels == sorted(data[f].dropna().unique())
            continue
        want, iv = plain_bins([None if v is None or v != v else float(v) for v in data[f]], list(data.default_flag))
        assert [(r.low, r.high, r.n_rows, r.n_defaults) for r in rows if r.bin] == want
        assert {round(r.iv, 9) for r in rows} == {round(iv, 9)}
    with pytest.raises(md.ModelError):
        scorecard_bins(fit.where("default_flag = 0"))
