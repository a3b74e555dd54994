"""Scored and late transactions over arriving files, stopped and resumed. All rows are made up for the test."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from txnflow.operators.scoring import LinearChain
from txnflow.streaming.late import late_totals, read_late_transactions, start_late_transactions
from txnflow.streaming.scoring import read_scores, start_scoring
from txnflow.streaming.sources import transaction_stream

SCHEMA = "txn_id long, merchant_id long, txn_ts timestamp_ntz, ingest_ts timestamp_ntz, amount decimal(18,2), is_fraud boolean"


def t(day, hour=0, second=0):
    return dt.datetime(2025, 1, day, hour, 0, second)


WAVES = [
    [(1, 9, t(1), t(1, 1), Decimal("5"), False), (2, 9, t(1), t(2, 1, 1), Decimal("7"), True), (3, 9, t(1), t(2, 1), None, False), (5, 8, t(1), t(4), None, False)],
    # A re-send of 1, an older version of 2 read after the newer one, and one dated far ahead.
    [(1, 9, t(1), t(9), Decimal("50"), False), (2, 9, t(1), t(2), Decimal("70"), True), (4, 9, t(28), t(3), Decimal("1"), False)],
    [(6, 8, t(1), t(5), Decimal("2"), True), (5, 8, t(1), t(6), Decimal("3"), False)],
]


def replay(spark, scratch, start, waves=WAVES):
    schema = spark.createDataFrame([], SCHEMA).schema
    for i, wave in enumerate(waves):
        spark.createDataFrame(wave, SCHEMA).write.parquet(f"{scratch}/landing/w{i}")
        start(transaction_stream(spark, f"{scratch}/landing/*/*.parquet", schema)).awaitTermination()


def test_latest_version_decides_the_score(spark, scratch):
    model = LinearChain(("amount",), {"amount": 20.0}, {"amount": 10.0}, {"amount": 2.0}, 1, {"t_amount": 0.5}, 1.0)
    model.save(spark, f"{scratch}/model")

    def start(stream):
        loaded = LinearChain.load(spark, f"{scratch}/model")
        return start_scoring(stream, loaded, lambda rows: rows.withColumn("amount", F.col("amount").cast("double")), f"{scratch}/out", f"{scratch}/ck")

    replay(spark, scratch, start)
    got = {r.txn_id: (r.ingest_ts, r.score, r.alert) for r in read_scores(spark, f"{scratch}/out").collect()}
    score = lambda amount: 1.0 + 0.5 * (amount - 10) / 2
    assert got == {
        1: (t(9), score(50), True), 2: (t(2, 1, 1), score(7), True), 3: (t(2, 1), score(20), True),
        4: (t(3), score(1), False), 5: (t(6), score(3), False), 6: (t(5), score(2), False),
    }
    assert {r.txn_id for r in spark.read.parquet(f"{scratch}/out/alerts").collect()} == {1, 2, 3, 5}


def test_first_arrival_alone_decides_what_is_late(spark, scratch):
    replay(spark, scratch, lambda stream: start_late_transactions(stream, f"{scratch}/late", f"{scratch}/ck"))
    late = read_late_transactions(spark, f"{scratch}/late")
    # 2 first seemed late by a second; exactly one day after the hour (3) is in time.
    assert sorted(r.txn_id for r in late.collect()) == [5, 6]
    assert [tuple(r) for r in late_totals(late).collect()] == [(8, t(1), t(1, 1), 2, Decimal("2.00"), 1, t(5))]
