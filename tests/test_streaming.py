"""Streaming jobs over small arriving files, stopped and resumed between arrivals."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from txnflow.streaming import jobs as J
from txnflow.streaming.sources import landed_file_stream, transaction_stream

SCHEMA = "txn_id long, account_id long, merchant_id long, txn_ts timestamp_ntz, ingest_ts timestamp_ntz, amount decimal(18,2), txn_type string, is_fraud boolean"


def t(h, m=0, s=0, d=1):
    return dt.datetime(2025, 1, d, h, m, s)


# Arrivals made up for the test: a repeat, a late row that splits the pair, a re-send, a reversal.
WAVES = [
    [(1, 1, 9, t(10), t(10, 0, 1), Decimal("5"), "PURCHASE", False), (2, 1, 9, t(10, 0, 30), t(10, 0, 31), Decimal("5"), "PURCHASE", False),
     (3, 2, 9, t(11), t(11, 0, 1), Decimal("7"), "PURCHASE", False)],
    [(4, 1, 9, t(10, 0, 10), t(12), Decimal("8"), "PURCHASE", False), (3, 2, 9, t(11), t(12, 5), Decimal("7"), "PURCHASE", True),
     (5, 2, 9, t(13), t(13, 0, 1), Decimal("7"), "REVERSAL", False)],
]


def replay(spark, scratch, start):
    schema = spark.createDataFrame([], SCHEMA).schema
    landing = f"{scratch}/landing"
    for i, wave in enumerate(WAVES):
        spark.createDataFrame(wave, SCHEMA).coalesce(1).write.parquet(f"{landing}/w{i}")
        start(transaction_stream(spark, f"{landing}/*/*.parquet", schema, 1)).awaitTermination()


def test_curation_keeps_latest(spark, scratch):
    replay(spark, scratch, lambda s: J.start_curation(s, f"{scratch}/cur", f"{scratch}/ck"))
    got = {r.txn_id: r.is_fraud for r in J.read_curated(spark, f"{scratch}/cur").collect()}
    assert got == {1: False, 2: False, 3: True, 4: False, 5: False}


def test_repeat_alert_withdrawn_by_late_row(spark, scratch):
    replay(spark, scratch, lambda s: J.start_repeat_alerts(s, f"{scratch}/ev", f"{scratch}/al", f"{scratch}/ck"))
    got = [(r.txn_id, r.previous_txn_id) for r in J.read_repeat_alerts(spark, f"{scratch}/al").collect()]
    assert got == []


def test_reversal_pairs_once(spark, scratch):
    replay(spark, scratch, lambda s: J.start_reversal_matching(s, f"{scratch}/ev", f"{scratch}/p", f"{scratch}/ck"))
    got = [(r.txn_id, r.reversal_txn_id) for r in J.read_reversal_pairs(spark, f"{scratch}/p").collect()]
    assert got == [(3, 5)]


def test_sessions_and_spend(spark, scratch):
    replay(spark, scratch, lambda s: J.start_sessions(s, f"{scratch}/ev", f"{scratch}/s", f"{scratch}/ck"))
    sessions = sorted((r.account_id, r.session_start, r.txns) for r in J.read_sessions(spark, f"{scratch}/s").collect())
    assert sessions == [(1, t(10), 3), (2, t(11), 1), (2, t(13), 1)]


def test_late_event_merges_sessions(spark, scratch):
    schema = spark.createDataFrame([], SCHEMA).schema
    landing = f"{scratch}/landing"
    # made up for the test: two sessions 40 minutes apart, then a late event between them
    waves = [
        [(1, 1, 9, t(10), t(10, 0, 1), Decimal("1"), "PURCHASE", False),
         (2, 1, 9, t(10, 40), t(10, 40, 1), Decimal("2"), "PURCHASE", False),
         (3, 1, 9, t(15), t(15, 0, 1), Decimal("4"), "PURCHASE", False)],
        [(4, 1, 9, t(10, 20), t(16), Decimal("8"), "PURCHASE", False)],
    ]
    for i, wave in enumerate(waves):
        spark.createDataFrame(wave, SCHEMA).coalesce(1).write.parquet(f"{landing}/w{i}")
        J.start_sessions(transaction_stream(spark, f"{landing}/*/*.parquet", schema, 1),
                         f"{scratch}/ev", f"{scratch}/s", f"{scratch}/ck").awaitTermination()
    got = sorted((r.session_start, r.session_end, r.txns, float(r.amount)) for r in J.read_sessions(spark, f"{scratch}/s").collect())
    assert got == [(t(10), t(10, 40), 3, 11.0), (t(15), t(15), 1, 4.0)]


# Made up for the test: transaction 2 repeats 1, and 3 repeats 2; then 2 is sent again for another account, merchant and day.
MOVED = [
    [(i, 1, 9, t(10, i), t(10, i, 1), Decimal("5"), "PURCHASE", False) for i in (1, 2, 3)],
    [(2, 7, 8, t(9, 0, 0, 2), t(9, 0, 1, 2), Decimal("5"), "PURCHASE", False)],
]


def test_resends_that_move_a_transaction(spark, scratch, monkeypatch):
    monkeypatch.setattr("tests.test_streaming.WAVES", MOVED)
    replay(spark, scratch, lambda s: J.start_repeat_alerts(s, f"{scratch}/ev", f"{scratch}/al", f"{scratch}/ck", threshold_s=90))
    assert J.read_repeat_alerts(spark, f"{scratch}/al").count() == 0
    stream = transaction_stream(spark, f"{scratch}/landing/*/*.parquet", spark.createDataFrame([], SCHEMA).schema, 1)
    J.start_sessions(stream, f"{scratch}/ev2", f"{scratch}/s", f"{scratch}/ck2").awaitTermination()
    sessions = sorted((r.account_id, r.session_start, r.txns) for r in J.read_sessions(spark, f"{scratch}/s").collect())
    assert sessions == [(1, t(10, 1), 2), (7, t(9, d=2), 1)]
    J.start_rolling_spend(stream, f"{scratch}/ev3", f"{scratch}/r", f"{scratch}/ck3").awaitTermination()
    spend = {r.txn_id: (r.account_id, r.spend_1d) for r in J.read_rolling_spend(spark, f"{scratch}/r").collect()}
    assert spend == {1: (1, 5), 3: (1, 10), 2: (7, 5)}


def test_batch_repeated_after_its_merge(spark, scratch, monkeypatch):
    """The job stops between the merge of a re-send and the update of the pairs, then starts again."""
    first = [(1, 1, 9, t(10), t(10, 0, 1), Decimal("5"), "PURCHASE", False), (2, 1, 9, t(11), t(11, 0, 1), Decimal("5"), "REVERSAL", False)]
    monkeypatch.setattr("tests.test_streaming.WAVES", [first])
    start = lambda s: J.start_reversal_matching(s, f"{scratch}/ev", f"{scratch}/p", f"{scratch}/ck")
    replay(spark, scratch, start)
    assert J.read_reversal_pairs(spark, f"{scratch}/p").count() == 1
    again = [(1, 1, 9, t(10), t(12), Decimal("6"), "PURCHASE", False)]
    spark.createDataFrame(again, SCHEMA).coalesce(1).write.parquet(f"{scratch}/landing/later")
    stream = transaction_stream(spark, f"{scratch}/landing/*/*.parquet", spark.createDataFrame([], SCHEMA).schema, 1)
    with monkeypatch.context() as broken:
        broken.setattr(J.V, "reversed_pairs", lambda df: 1 / 0)
        with pytest.raises(StreamingQueryException):
            start(stream).awaitTermination()
    start(stream).awaitTermination()
    assert J.read_reversal_pairs(spark, f"{scratch}/p").count() == 0


def test_event_store_keeps_what_the_results_need(spark, scratch):
    replay(spark, scratch, lambda s: J.start_sessions(s, f"{scratch}/ev", f"{scratch}/s", f"{scratch}/ck"))
    stored = set(spark.read.parquet(f"{scratch}/ev").columns)
    assert stored == {"txn_id", "txn_ts", "ingest_ts", "account_id", "amount", "event_date"}


def test_small_files_share_a_micro_batch(spark, scratch):
    os.mkdir(f"{scratch}/landing")
    for i in range(6):
        with open(f"{scratch}/landing/{i}.jsonl", "w") as f:
            f.write(f'{{"txn_id": {i}}}\n')  # made up for the test
    lines = landed_file_stream(spark, f"{scratch}/landing", max_bytes_per_trigger=1000)
    J.start_landed_files(lines, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    assert sorted(r.txn_id for r in J.read_landed_records(spark, f"{scratch}/out").collect()) == list(range(6))
    assert os.listdir(f"{scratch}/out/files") == ["batch=0"]


def late(i, day, minute, amount):
    return (i, 1, 9, t(10, minute, 0, day), t(11, i, 0, day), Decimal(amount), "PURCHASE", False)


# Made up for the test: equal charges on days 1, 10 and 20, then one more row each of days 1 and 20 that comes late.
LATE = [
    [late(1, 1, 0, 5), late(2, 1, 1, 5), late(3, 10, 0, 5), late(4, 10, 1, 5), late(5, 20, 0, 5), late(6, 20, 1, 5)],
    [late(7, 1, 2, 5), late(8, 20, 0, 7)],
]


def test_late_rows_leave_distant_alerts_alone(spark, scratch, monkeypatch):
    monkeypatch.setattr("tests.test_streaming.WAVES", LATE)
    seen = []
    gaps = J.R.with_gap_and_same_amount
    monkeypatch.setattr(J.R, "with_gap_and_same_amount", lambda df: gaps(seen.append({r.txn_id for r in df.collect()}) or df))
    replay(spark, scratch, lambda s: J.start_repeat_alerts(s, f"{scratch}/ev", f"{scratch}/al", f"{scratch}/ck", threshold_s=90))
    alerts = {(r.txn_id, r.previous_txn_id) for r in J.read_repeat_alerts(spark, f"{scratch}/al").collect()}
    assert alerts == {(2, 1), (7, 2), (4, 3)} and seen[1] == {2, 5, 6, 7, 8}


def test_late_rows_leave_distant_spend_alone(spark, scratch, monkeypatch):
    monkeypatch.setattr("tests.test_streaming.WAVES", LATE)
    replay(spark, scratch, lambda s: J.start_rolling_spend(s, f"{scratch}/ev", f"{scratch}/r", f"{scratch}/ck"))
    spend = {r.txn_id: r.spend_1d for r in J.read_rolling_spend(spark, f"{scratch}/r").collect()}
    assert spend == {1: 5, 2: 10, 7: 15, 3: 5, 4: 10, 5: 5, 8: 12, 6: 17}
    assert {r.txn_id for r in spark.read.parquet(f"{scratch}/r/batch=1").collect()} == {7, 5, 8, 6}


def test_only_keys_with_a_reversal_are_matched(spark, scratch, monkeypatch):
    seen = []
    pairs = J.V.reversed_pairs
    monkeypatch.setattr(J.V, "reversed_pairs", lambda df: pairs(seen.append({r.txn_id for r in df.collect()}) or df))
    replay(spark, scratch, lambda s: J.start_reversal_matching(s, f"{scratch}/ev", f"{scratch}/p", f"{scratch}/ck"))
    assert seen == [set(), {3, 5}]
    assert [(r.txn_id, r.reversal_txn_id) for r in J.read_reversal_pairs(spark, f"{scratch}/p").collect()] == [(3, 5)]
