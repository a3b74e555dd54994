"""Hourly totals over arriving files, stopped and resumed. All transactions are made up for the test."""

from decimal import Decimal

from pyspark.sql import functions as F

from tests.test_stream_scoring import replay, t
from txnflow.streaming.hourly import read_dropped, read_hourly_totals, start_hourly_totals

WAVES = [
    # 2 is exactly a day late, 3 a second more; 4 is dated 20 days ahead.
    [(1, 9, t(1), t(1), Decimal("5"), False), (2, 9, t(1), t(2, 1), None, True), (3, 9, t(1), t(2, 1, 1), Decimal("7"), True), (4, 9, t(22), t(2, 2), Decimal("1"), False)],
    # 1 and 3 are sent again, for another hour and amount; 5 arrives twice in one batch.
    [(1, 9, t(3), t(3), Decimal("50"), False), (3, 9, t(3), t(3), Decimal("70"), False), (5, 9, t(3), t(3, 2), Decimal("2"), False), (5, 8, t(3, 1), t(3, 1), Decimal("3"), True)],
    [(6, 8, t(3, 1), t(4), Decimal("4"), False), (7, 8, t(6), t(6), Decimal("6"), False)],
]


def test_every_transaction_counts_or_is_dropped_once(spark, scratch):
    replay(spark, scratch, lambda stream: start_hourly_totals(stream, f"{scratch}/hourly", f"{scratch}/ck"), WAVES)
    got = read_hourly_totals(spark, f"{scratch}/hourly")
    assert sorted(map(tuple, got.collect())) == [
        (8, t(3, 1), t(3, 2), 2, Decimal("7.00"), 1), (8, t(6), t(6, 1), 1, Decimal("6.00"), 0),
        (9, t(1), t(1, 1), 2, Decimal("5.00"), 1), (9, t(22), t(22, 1), 1, Decimal("1.00"), 0),
    ]
    dropped = read_dropped(spark, f"{scratch}/hourly")
    assert [tuple(r) for r in dropped.collect()] == [(9, t(1), t(1, 1), 1, Decimal("7.00"), 1, t(2, 1, 1))]
    assert got.agg(F.sum("txns")).first()[0] + dropped.agg(F.sum("dropped")).first()[0] == 7


def test_hours_are_finished_once(spark, scratch):
    replay(spark, scratch, lambda stream: start_hourly_totals(stream, f"{scratch}/hourly", f"{scratch}/ck"), WAVES)
    finished = spark.read.parquet(f"{scratch}/hourly/finished").select("batch", "merchant_id", "window_start", "txns")
    assert sorted(map(tuple, finished.collect())) == [(0, 9, t(1), 2), (2, 8, t(3, 1), 2)]
