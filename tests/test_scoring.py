"""Saved chains, supplied models and ranking quality. All rows are made up for the tests."""

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest

from tests.conftest import ts
from txnflow.operators import scoring
from txnflow.plans import models


def made_up_rows(spark, n=400, seed=2):
    rng = np.random.default_rng(seed)
    a, b, flag = rng.normal(3, 2, n), rng.exponential(5, n), rng.integers(0, 2, n)
    label = (a + 2 * flag + rng.normal(0, 2, n) > 5).astype(int)
    rows = [(i, None if i % 17 == 0 else float(a[i]), float(b[i]), float(flag[i]), int(label[i])) for i in range(n)]
    return rows, spark.createDataFrame(rows, "id int, a double, b double, flag double, label int")


def slow_ridge(rows, degree):
    x = np.array([[np.nan if v is None else v for v in r[1:4]] for r in rows])
    x = np.where(np.isnan(x), np.nanmedian(x, axis=0), x)
    q = np.quantile(x, [0.25, 0.5, 0.75], axis=0)
    x = (x - q[1]) / np.where(q[2] > q[0], q[2] - q[0], 1)
    if degree == 2:
        x = np.column_stack([x, *[x[:, i] * x[:, j] for i in range(3) for j in range(i, 3)]])
    y = np.array([r[4] for r in rows], dtype=float)
    c = x - x.mean(axis=0)
    beta = np.linalg.solve(c.T @ c / len(y) + 0.001 * np.eye(x.shape[1]), c.T @ (y - y.mean()) / len(y))
    return c @ beta + y.mean()


@pytest.mark.parametrize("degree", [1, 2])
def test_saved_chain_scores_new_rows_like_a_direct_solution(spark, scratch, degree):
    rows, df = made_up_rows(spark)
    scoring.fit_ridge(df, ["a", "b", "flag"], {"degree": degree}).save(spark, f"{scratch}/chain")
    loaded = scoring.LinearChain.load(spark, f"{scratch}/chain")
    scored = loaded.transform(df.repartition(3))
    assert scored.columns == [*df.columns, "score"]
    got = {r.id: (r.a, r.score) for r in scored.collect()}
    want = slow_ridge(rows, degree)
    assert all(got[r[0]][0] == r[1] and abs(got[r[0]][1] - w) < 1e-8 for r, w in zip(rows, want))


def test_segment_rates(spark):
    train = spark.createDataFrame([(0, 1)] * 3 + [(0, 0)] + [(1, 0)] * 4 + [(None, 1)] * 2, "flag int, label int")
    test = spark.createDataFrame([(0,), (1,), (None,), (7,)], "flag int")
    for weight, want in ((0, [0.75, 0.0, 1.0, 0.5]), (10, [8 / 14, 5 / 14, 7 / 12, 0.5])):
        got = {r.flag: r.score for r in scoring.fit_segment_rates(train, ["flag"], {"weight": weight}).transform(test).collect()}
        assert [got[k] for k in (0, 1, None, 7)] == pytest.approx(want)


def test_ranking_quality_matches_all_pairs(spark):
    rng = random.Random(5)
    rows = [(g, rng.choice([0.1, 0.2, 0.2 + 5e-10, 0.2 + 2e-9, rng.random()]), int(rng.random() < 0.3)) for g in "ab" for _ in range(150)] + [("c", 0.5, 0)]
    got = {r.g: r.auc for r in scoring.ranking_quality(spark.createDataFrame(rows, "g string, score double, label int"), "g").collect()}
    for g in "ab":
        pairs = [(f[1] - o[1]) for f in rows for o in rows if f[0] == o[0] == g and f[2] and not o[2]]
        assert got[g] == pytest.approx(sum(0.5 if abs(d) < 1e-9 else d > 0 for d in pairs) / len(pairs), abs=1e-12)
    assert got["c"] is None


def test_another_model_changes_no_rows(spark, sf001):
    rate, _ = models.CANDIDATES
    alone = {tuple(r) for r in models.supplied_model_search(spark, sf001, [rate]).collect()}
    own = scoring.Candidate("constant", (), {}, lambda train, features, params: scoring.LinearChain((), {}, {}, {}, 1, {}, 1.0))
    both = {tuple(r) for r in models.supplied_model_search(spark, sf001, [own, rate]).collect()}
    assert len(alone) == 2 and alone < both and len(both) == 3


def test_backtest_uses_only_what_was_known(spark, scratch):
    rng = random.Random(8)
    start = ts("2025-01-05 00:00:00")
    rows = [
        (i, start + dt.timedelta(days=rng.randrange(80)), rng.random() * 90, 1000.0, rng.random() * 900, None, i % 2 == 0, "1", rng.choice(["1", "2", None]), i % 9 == 0)
        for i in range(200)
    ]
    schema = (
        "txn_id long, txn_ts timestamp_ntz, amount double, credit_limit double, available_money double, current_balance double, "
        "card_present boolean, card_cvv string, entered_cvv string, is_fraud boolean"
    )
    reports = [(i, r[0], r[1] + dt.timedelta(days=20), "fraud" if i % 3 else "other") for i, r in enumerate(r for r in rows if r[9])]
    report_schema = "chargeback_id long, txn_id long, reported_ts timestamp_ntz, reason string"
    current, late = spark.createDataFrame(rows, schema), [r for r in reports if r[2] < ts("2025-03-01 00:00:00")]
    got = {str(r.month): r for r in models.backtest(current, spark.createDataFrame(reports, report_schema), f"{scratch}/one").collect()}
    assert sorted(got) == ["2025-02-01", "2025-03-01"]
    for month, r in got.items():
        t = ts(f"{month} 00:00:00")
        known = {x[1] for x in reports if x[3] == "fraud" and x[2] < t}
        train = [x for x in rows if x[1] < t]
        assert (r.train_rows, r.train_frauds) == (len(train), sum(x[0] in known for x in train))
        test = [x for x in rows if x[1] >= t and x[1].month == t.month]
        assert (r.test_rows, r.test_frauds) == (len(test), sum(x[9] for x in test))
    models.backtest(current.where("txn_ts < '2025-03-20'"), spark.createDataFrame(late, report_schema), f"{scratch}/two")
    chains = [scoring.LinearChain.load(spark, f"{scratch}/{run}/models/2025-03-01") for run in ("one", "two")]
    assert chains[0].medians == chains[1].medians
    assert list(chains[0].coefficients.values()) == pytest.approx(list(chains[1].coefficients.values()), abs=1e-9)


def test_alert_budgets_equal_a_sorted_list(spark):
    rng = random.Random(4)
    rows = [(g, rng.randrange(60) / 7, Decimal(rng.randrange(900)) if rng.random() < 0.9 else None, int(g != "c" and rng.random() < 0.1)) for g in "abc" for _ in range(700)]
    rows.append(("d", 0.5, None, 1))
    got = scoring.alert_budgets(spark.createDataFrame(rows, "g string, score double, money decimal(18,2), label int"), "g", "money", [1, 5, 50, 1000]).collect()
    assert len(got) == 16
    caught = {}
    for r in got:
        mine = sorted((x for x in rows if x[0] == r.g), key=lambda x: -x[1])
        cut = mine[-(-len(mine) * r.per_mille // 1000) - 1][1]
        hits = [x for x in mine if x[1] >= cut - 1e-9]
        found, frauds = [x for x in hits if x[3]], sum(x[3] for x in mine)
        assert (r.threshold, r.alerts, r.caught, r.caught_amount) == (cut, len(hits), len(found), sum(x[2] or 0 for x in found))
        assert r.caught_share == (pytest.approx(len(found) / frauds) if frauds else None)
        caught[r.g, r.per_mille] = r.caught
    assert all(caught[g, a] <= caught[g, b] for g in "abcd" for a, b in ((1, 5), (5, 50), (50, 1000)))


def test_budgets_skip_months_without_known_fraud(spark, sf001):
    got = models.alert_budget(spark, sf001).collect()
    known = {r.month for r in models.monthly_backtest(spark, sf001).collect() if r.train_frauds}
    assert known and {r.month for r in got} == known and len(got) == 4 * len(known)
