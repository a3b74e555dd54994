"""Laws that hold for any input: repartitioning, row counts, positions, folds, resampling."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnflow.operators import histogram as H
from txnflow.operators.quantiles import exact_quantiles_long
from txnflow.operators.ranking import with_global_position
from txnflow.plans.base import txns


def test_global_position_is_a_permutation(spark):
    df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("k"), F.col("id"))
    out = with_global_position(df, [F.col("k"), F.col("id")], "pos", num_partitions=7)
    rows = out.orderBy("pos").collect()
    assert [r.pos for r in rows] == list(range(1000))
    assert [r.k for r in rows] == sorted(r.k for r in rows)


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    vals = [float(v) for v in rng.integers(0, 50, 301)] + [None, None]
    df = spark.createDataFrame([("a", v) for v in vals] + [("b", 1.0)], "g string, v double")
    got = {r.g: r for r in exact_quantiles_long(df, "g", "v", [0.1, 0.25, 0.5, 0.9]).collect()}
    arr = np.array([v for v in vals if v is not None])
    assert [got["a"][f"q{i}"] for i in range(4)] == pytest.approx(list(np.quantile(arr, [0.1, 0.25, 0.5, 0.9])))
    assert got["a"].n == 301 and got["a"].nunique == len(set(arr)) and got["b"].q2 == 1.0


def test_histogram_bins_add_up(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/card_txns.parquet")
    h = H.histogram(raw, "amount", 30, 500).agg(F.sum("count"), F.sum("total")).first()
    t = raw.agg(F.count("amount"), F.sum("amount")).first()
    assert h[0] == t[0] and float(h[1]) == pytest.approx(float(t[1]))


def test_sessions_match_brute_force(spark):
    import datetime as dt

    from txnflow.operators.sessions import sessions

    rng = np.random.default_rng(8)
    base = dt.datetime(2025, 1, 1, 22, 0, 0)
    rows, i = [], 0
    for acct in range(4):
        t = base
        for _ in range(60):
            t = t + dt.timedelta(minutes=int(rng.choice([0, 5, 29, 30, 31, 200, 1500])))
            rows.append((i, acct, t, float(rng.integers(1, 9))))
            i += 1
    df = spark.createDataFrame(rows, "txn_id long, account_id long, txn_ts timestamp_ntz, amount double")
    got = sorted((r.account_id, r.session_start, r.session_end, r.txns, float(r.amount)) for r in sessions(df).collect())
    want = []
    for acct in range(4):
        evs = sorted((t, k, a) for k, ac, t, a in rows if ac == acct)
        cur = None
        for t, _, a in evs:
            if cur is None or (t - cur[2]).total_seconds() >= 1800:
                if cur:
                    want.append(tuple(cur))
                cur = [acct, t, t, 0, 0.0]
            cur[2], cur[3], cur[4] = t, cur[3] + 1, cur[4] + a
        want.append(tuple(cur))
    assert got == sorted(want)


def test_column_quantiles_equal_the_percentile_aggregate(spark):
    from txnflow.operators.quantiles import column_quantiles

    x, y = F.col("id") * 37 % 1001, F.col("id").cast("double")
    df = spark.range(2001).select(x.cast("double").alias("x"), y.alias("y"), F.when(F.col("id") % 3 == 0, x).alias("gaps"), F.lit(None).cast("double").alias("none"))
    probs = [0.25, 0.5, 0.9]
    got = column_quantiles(df, df.columns, probs)
    want = df.agg(*[F.percentile(c, probs).alias(c) for c in ("x", "y", "gaps")]).first()
    for c in ("x", "y", "gaps"):
        assert got[c] == pytest.approx(want[c])
    assert got["y"] == pytest.approx([500.0, 1000.0, 1800.0]) and got["none"] == [None] * 3


def test_column_quantiles_shuffle_few_values(spark, monkeypatch):
    """Only the values near a quantile are put in order, also of columns with gaps, ties and few rows."""
    from txnflow.operators import quantiles as Q

    monkeypatch.setattr(Q, "exact_quantiles_long", lambda *args: pytest.fail("all values were put in order"))
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    for n in (1, 2, 3, 4, 7, 30, 60_001):
        x = F.xxhash64("id") / 1e12
        df = spark.range(n).select(x.alias("x"), F.when(F.col("id") % 5 == 0, x).alias("gaps"), (F.col("id") % 3).cast("double").alias("ties"))
        want = df.agg(*[F.percentile(c, probs).alias(c) for c in df.columns]).first()
        got = Q.column_quantiles(df, df.columns, probs)
        for c in df.columns:
            assert got[c] == pytest.approx(want[c])


def test_column_quantiles_survive_wrong_estimates(spark, monkeypatch):
    from txnflow.operators import quantiles as Q

    df = spark.range(101).select(F.col("id").cast("double").alias("x"))
    monkeypatch.setattr(Q.F, "percentile_approx", lambda c, around, accuracy: F.array(*[F.lit(3.0) for _ in around]))
    assert Q.column_quantiles(df, ["x"], [0.25, 0.5])["x"] == [25.0, 50.0]
