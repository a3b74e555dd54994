"""Worked values and laws of the risk jobs. All transactions and reports are made up for the tests."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import ts
from tests.helpers import assert_same_rows, duck
from txnflow.operators.drift import drift_by_period
from txnflow.operators.known_before import known_before
from txnflow.plans import risk

TXNS = "txn_id long, txn_ts timestamp_ntz, amount decimal(18,2), account_id long, customer_id long, merchant_id long"
REPORTS = "chargeback_id long, txn_id long, reported_ts timestamp_ntz, reason string"


def day(n: float) -> dt.datetime:
    return ts("2025-01-01 00:00:00") + dt.timedelta(days=n)


@pytest.mark.parametrize("name", ["fraud_history_as_known", "compromise_points", "monthly_feature_drift"])
def test_jobs_match_sql(spark, sf01, name):
    got = getattr(risk, name)(spark, sf01).toPandas()
    assert_same_rows(got, duck(sf01).sql(getattr(risk, f"{name.upper()}_SQL")).df())


def test_fraud_counts_from_its_report_on(spark):
    txns = [(1, day(0), Decimal("5.00"), 1, 7, 9), (2, day(3), Decimal("2.00"), 1, 7, 9), (3, day(4), None, 2, 7, 9), (4, day(9), Decimal("1.00"), 1, 7, 8)]
    reports = [(1, 1, day(3), "fraud"), (2, 1, day(2.5), "fraud"), (3, 1, day(1), "other"), (4, 3, day(8), "fraud"), (5, 99, day(0), "fraud"), (6, 4, day(5), "fraud")]
    got = risk.fraud_history(spark.createDataFrame(txns, TXNS), spark.createDataFrame(reports, REPORTS))
    hours = 3600.0
    assert sorted(map(tuple, got.collect())) == [
        (1, 0, Decimal("0.00"), 0, 0, None),
        (2, 1, Decimal("5.00"), 1, 1, 12 * hours),  # the earlier of two reports
        (3, 0, Decimal("0.00"), 1, 1, 36 * hours),
        (4, 1, Decimal("5.00"), 2, 0, 24 * hours),  # its own report, dated before it, does not count
    ]


def test_slices_do_not_change_history_and_late_reports_change_nothing_earlier(spark):
    rng = random.Random(3)
    rows = [(i, day(rng.randrange(60)), 1.0 * rng.randrange(9), rng.choice([1, 1, 1, 2, None]), day(rng.randrange(80)) if rng.random() < 0.4 else None) for i in range(300)]
    df = spark.createDataFrame(rows, "txn_id long, txn_ts timestamp_ntz, amount double, k long, known timestamp_ntz").checkpoint()
    got = {r.txn_id: tuple(r)[1:] for r in known_before(df, ["k"], "known", "amount", cut_sample=1).collect()}
    for i, at, _, k, _ in rows:
        seen = [(known, money) for j, _, money, other, known in rows if j != i and other == k and k is not None and known and known < at]
        last = (at - max(seen)[0]).total_seconds() if seen else None
        assert got[i] == (len(seen), sum(m for _, m in seen), last)
    later = df.withColumn("known", F.when(F.col("known") < F.lit(day(30)), F.col("known")))
    again = {r.txn_id: tuple(r)[1:] for r in known_before(later, ["k"], "known", "amount").collect()}
    assert all(again[i] == got[i] for i, at, *_ in rows if at <= day(30))


def test_an_account_exposes_a_merchant_once(spark):
    rows = [
        (5, 1, day(0), False), (5, 1, day(20), False), (5, 1, day(31), False),  # fraud starts on day 30, at another merchant
        (6, 1, day(30), True), (6, 1, day(90), True), (8, 1, day(30), False),  # a visit at the start exposes nothing
        (5, 2, day(1), False), (7, 3, day(0), False), (7, 3, day(31), True),  # no fraud; fraud after more than 30 days
    ]
    got = risk.exposed_accounts(spark.createDataFrame(rows, "merchant_id long, account_id long, txn_ts timestamp_ntz, is_fraud boolean"))
    assert sorted(map(tuple, got.collect())) == [(5, 2, 1), (7, 1, 0), (8, 1, 0)]


def test_drift_laws(spark):
    rows = [(1, float(v), float(v), None) for v in range(10)] + [(2, float(v), v + 100.0, 1.0) for v in range(10)] + [(4, None, 0.0, float("nan")), (4, 9.0, 3.0, 2.0)]
    df = spark.createDataFrame(rows, "month int, same double, moved double, sparse double")
    got = {(r.month, r.feature): tuple(r)[2:] for r in drift_by_period(df, "month", ["same", "moved", "sparse"]).collect()}
    assert got[2, "same"] == (10, 0.0, 0.0, 0.0) and got[2, "moved"] == (10, 0.0, 0.0, 1.0)
    assert got[2, "sparse"] == (10, 0.0, 1.0, None) and got[4, "sparse"] == (2, 0.5, 0.5, 1.0)
    assert got[4, "same"] == (2, 0.5, 0.0, pytest.approx(0.9)) and got[4, "moved"][3] == pytest.approx(0.8)
    scaled = drift_by_period(df.withColumn("same", F.col("same") * 3), "month", ["same"]).collect()
    assert {r.month: r.drift for r in scaled} == {m: got[m, "same"][3] for m in (2, 4)}
