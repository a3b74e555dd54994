"""Hand-worked cases on eight transactions of two accounts."""

import pytest
from pyspark.sql import functions as F
from txnflow.operators import features as X
from txnflow.operators import histogram as H
from txnflow.operators import profile as P
from txnflow.operators.models import best_by, confusion


def by_id(df, cols):
    return {r["txn_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_profiles(small):
    num = {r.column_name: r for r in P.profile_numeric(small).collect()}["amount"]
    assert (num["count"], num.min, num.q25, num.q50, num.q75, num.max, num.nunique, num.null_count) == (
        7, 0, 7.5, 10, 17.5, 40, 5, 1)
    assert num.mean == pytest.approx(14.285714, rel=1e-6)
    assert num["std"] == pytest.approx(13.671312, rel=1e-6)
    cat = {r.column_name: r for r in P.profile_categorical(small).collect()}["txn_type"]
    assert (cat["count"], cat.unique, cat.top, cat.freq, cat.null_or_empty) == (7, 3, "PURCHASE", 4, 1)


def test_histogram_with_threshold(small):
    got = H.histogram(small, "amount", 2, 20).orderBy("bin").collect()
    assert [(r.bin_lo, r.bin_hi, r["count"], r.total, r.is_overflow) for r in got] == [
        (0.0, 10.0, 2, 5.0, False), (10.0, 20.0, 5, 95.0, True)]


def test_impute_then_scale(small):
    rows = small.select("txn_id", "amount")
    filled = X.fit_median_imputer(rows, ["amount"]).transform(rows)
    scaler = X.fit_robust_scaler(filled, ["amount"])
    assert scaler.centers["amount"] == 10 and scaler.ranges["amount"] == 5
    got = by_id(scaler.transform(filled), ["amount"])
    assert [got[i][0] for i in range(1, 9)] == [0, 0, 0, 6, 0, -2, 3, -1]


def test_one_hot_fit_and_apply(spark):
    fit = spark.createDataFrame([(1, "b"), (2, "a"), (3, None)], "id long, c string")
    apply = spark.createDataFrame([(1, "a"), (2, None), (3, "z")], "id long, c string")
    model = X.fit_one_hot(fit, ["c"])
    pos = {r.id: (r.level_index, r.n_levels) for r in model.positions(apply, "id", ["c"]).collect()}
    assert pos == {1: (0, 3), 2: (2, 3), 3: (None, 3)}
    ind = {r.id: (r.c_a, r.c_b, r.c_null) for r in model.indicators(apply, ["c"]).collect()}
    assert ind == {1: (1, 0, 0), 2: (0, 0, 1), 3: (0, 0, 0)}


def test_polynomial_terms(spark):
    df = spark.createDataFrame([(2.0, 3.0)], "x double, y double")
    terms = X.quadratic_terms(["x", "y"])
    assert list(df.select(*[c.alias(n) for n, c in terms.items()]).first()) == [1, 2, 3, 4, 6, 9]


def test_precision_f1_and_best(spark):
    df = spark.createDataFrame([(1, 0.5), (1, 0.4), (1, 0.1), (0, 0.9)], "label int, score double")
    for t, p, f in [(0.5, 0.5, 0.4), (1.0, 0.0, 0.0)]:
        m = confusion(df.withColumn("predicted", (F.col("score") >= t).cast("int"))).first()
        assert (m.precision, m.f1) == pytest.approx((p, f))
    runs = [{"i": 0, "p": 0.6, "f": 0.2}, {"i": 1, "p": 0.6, "f": 0.5}, {"i": 2, "p": 0.1, "f": 0.1}]
    assert best_by(runs, "p")["i"] == 0 and best_by(runs, "f")["i"] == 1


def test_one_hot_strict_mode_fails_on_unseen(spark):
    from pyspark.errors import PySparkException

    fit = spark.createDataFrame([(1, "a")], "id long, c string")
    apply = spark.createDataFrame([(1, "a"), (2, "z")], "id long, c string")
    model = X.fit_one_hot(fit, ["c"])
    assert model.positions(apply.where("id = 1"), "id", ["c"], "error").first().level_index == 0
    with pytest.raises(Exception) as err:
        model.positions(apply, "id", ["c"], "error").collect()
    assert "unseen level in c: z" in str(err.value) or isinstance(err.value, PySparkException)
