"""Least squares through the preprocessing chain against a direct NumPy solution."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnflow.operators import features as X
from txnflow.operators import models as M
from txnflow.plans.base import txns
from txnflow.plans.models import FoldData, score_months
from txnflow.sources.tables import read_table


def test_least_squares_matches_numpy(spark):
    # planted data made up for the test: a label that depends on a, b and their product
    rng = np.random.default_rng(11)
    n = 400
    a, b = rng.normal(50, 20, n), rng.normal(10, 3, n)
    y = (0.02 * a - 0.3 * b + 0.001 * a * b + rng.normal(0, 0.1, n) > 0).astype(int)
    rows = [(i, float(a[i]) if i % 17 else None, float(b[i]), int(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "txn_id long, a double, b double, label int")
    train, test = df.where("txn_id < 300"), df.where("txn_id >= 300")
    run = M.fit_run(train, ["a", "b"], ["a", "b"], "least_squares", {"fit_intercept": True, "reg_param": 0.0})
    got = {r.txn_id: r.score for r in M.score_rows(run, test, ["txn_id"], 0.05).collect()}

    tr = [r for r in rows if r[0] < 300]
    med_a = float(np.median([r[1] for r in tr if r[1] is not None]))

    def fill(r):
        return (r[1] if r[1] is not None else med_a, r[2])

    fa = np.array([fill(r)[0] for r in tr])
    fb = np.array([fill(r)[1] for r in tr])
    qa, qb = np.quantile(fa, [0.25, 0.5, 0.75]), np.quantile(fb, [0.25, 0.5, 0.75])

    def design(r):
        x1, x2 = fill(r)
        s1, s2 = (x1 - qa[1]) / (qa[2] - qa[0]), (x2 - qb[1]) / (qb[2] - qb[0])
        return [1.0, s1, s2, s1 * s1, s1 * s2, s2 * s2]

    A = np.array([design(r) for r in tr])
    coef, *_ = np.linalg.lstsq(A, np.array([r[3] for r in tr], dtype=float), rcond=None)
    want = {r[0]: float(np.dot(design(r), coef)) for r in rows if r[0] >= 300}
    assert [got[k] for k in sorted(got)] == pytest.approx([want[k] for k in sorted(want)], abs=1e-6)


def test_param_grid_order():
    grid = {"fit_intercept": [True, False], "reg_param": [0.0, 0.1]}
    combos = [M.params_json(p) for p in M.param_combinations(grid)]
    assert combos[0] == '{"fit_intercept": true, "reg_param": 0.0}'
    assert combos[1] == '{"fit_intercept": true, "reg_param": 0.1}'
    assert M.param_combinations({}) == [{}]


def test_all_null_column_is_dropped(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None)], "a double, b double")
    model = X.fit_median_imputer(df, ["a", "b"])
    assert model.transform(df).columns == ["a"] and model.medians["a"] == 1.5
    assert df.select(F.lit(1)).count() == 2


def test_logistic_probability_score(spark):
    # made up for the test: the label follows x
    rows = [(i, float(i % 20), int(i % 20 >= 10)) for i in range(200)]
    df = spark.createDataFrame(rows, "txn_id long, x double, label int")
    run = M.fit_run(df, ["x"], ["x"], "logistic", {"reg_param": 0.01})
    by_prob = M.score_rows(run, df, ["txn_id", "label"], 0.5, score="probability")
    assert by_prob.where("score < 0 OR score > 1").count() == 0
    assert by_prob.where("predicted = label").count() >= 180
    by_label = M.score_rows(run, df, ["txn_id"], 0.5)
    assert {r.score for r in by_label.collect()} <= {0.0, 1.0}


def test_grid_parameters_reach_preprocessing(spark):
    # made up for the test
    df = spark.createDataFrame([(float(i), float(i % 7), i % 2) for i in range(60)], "a double, b double, label int")
    lin = M.fit_run(df, ["a", "b"], ["a", "b"], "least_squares", {"degree": 1, "scale": False})
    assert lin.terms == ["t_a", "t_b"] and lin.preprocess.scaler is None
    quad = M.fit_run(df, ["a", "b"], ["a", "b"], "least_squares", {"degree": 2})
    assert len(quad.terms) == 5 and quad.preprocess.scaler is not None


def test_saved_run_scores_new_rows_as_before(spark, scratch):
    rows = [(i, float(i % 7), None if i % 5 == 0 else float(i % 11), int(i % 7 > 4)) for i in range(80)]
    df = spark.createDataFrame(rows, "id int, x double, y double, label int")
    for model in M.ESTIMATORS:
        run = M.fit_run(df, ["x", "y"], ["x", "y"], model, {})
        run.save(spark, f"{scratch}/{model}")
        again = M.load_run(spark, f"{scratch}/{model}", model)
        old, new = (sorted(map(tuple, M.score_rows(r, df, ["id"], 0.5).collect())) for r in (run, again))
        assert old == new and len(old) == 80


def test_preprocessing_learns_from_one_order(spark, monkeypatch):
    """Medians, and the quartiles after nulls are filled with them, come from the same few values of each column."""
    monkeypatch.setattr(X, "column_quantiles", lambda *args: pytest.fail("a column was put in order twice"))
    for n in (5, 6, 7, 40, 20_011):
        x = F.xxhash64("id") / 1e12
        df = spark.range(n).select(
            x.alias("x"), F.when(F.col("id") % 5 < 2, x).alias("gaps"), F.when(F.col("id") % 4 > 0, F.col("id") % 3).cast("double").alias("ties")
        )
        prep = X.fit_numeric_preprocess(df, df.columns)
        given = df.toPandas()
        assert prep.imputer.medians == pytest.approx(given.median().to_dict())
        filled = given.fillna(given.median())
        assert prep.scaler.centers == pytest.approx(filled.median().to_dict())
        assert prep.scaler.ranges == pytest.approx((filled.quantile(0.75) - filled.quantile(0.25)).to_dict())


def test_fitting_keeps_no_copy_of_the_terms(spark, monkeypatch):
    df = spark.createDataFrame([(float(i % 7), i % 2) for i in range(60)], "x double, label int")
    monkeypatch.setattr(type(df), "persist", lambda *args: pytest.fail("the terms were cached"))
    for model in M.ESTIMATORS:
        assert M.fit_run(df, ["x"], ["x"], model, {}).terms == ["t_x", "t_x_x"]


def test_folds_read_only_their_own_rows(spark, sf001):
    data = FoldData(spark, sf001)
    parts = lambda rows: {int(r[0]) for r in rows.select(F.regexp_extract(F.input_file_name(), "part=([0-9])", 1)).distinct().collect()}
    for fold in range(5):
        train, test = data.sets(fold)
        assert parts(train) == set(range(fold + 1)) and parts(test) == {fold + 1}


def test_months_are_read_apart(spark, sf001, scratch):
    rows, _ = score_months(txns(spark, sf001), read_table(spark, sf001, "chargebacks"), scratch)
    files = rows.select(F.regexp_extract(F.input_file_name(), "month=([0-9-]+)", 1).alias("folder"), F.col("month").cast("string").alias("month"))
    assert files.where("folder <> month").count() == 0 and files.distinct().count() > 1
