"""Worked values and laws of the ledger and of spending as known. All transactions are made up for the tests."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from tests.conftest import ts
from tests.helpers import assert_same_rows, duck
from txnflow.operators.as_known import totals_as_known
from txnflow.plans import ledger

LEDGER = "txn_id long, account_id long, merchant_id long, amount decimal(18,2), txn_ts timestamp_ntz, txn_type string"
VERSIONS = "txn_id long, account_id long, txn_ts timestamp_ntz, ingest_ts timestamp_ntz, amount decimal(18,2)"


def at(seconds: float) -> dt.datetime:
    return ts("2025-01-01 00:00:00") + dt.timedelta(seconds=seconds)


@pytest.mark.parametrize("name", ["purchase_ledger", "spend_as_known"])
def test_jobs_match_sql(spark, sf01, name):
    got = getattr(ledger, name)(spark, sf01).toPandas()
    assert_same_rows(got, duck(sf01).sql(getattr(ledger, f"{name.upper()}_SQL")).df())


def test_ledger_states(spark):
    five, none = Decimal("5.00"), None
    rows = [
        (1, 1, 9, five, at(0), "REVERSAL"), (2, 1, 9, five, at(10), "PURCHASE"), (3, 1, 9, five, at(20), ""), (4, 1, 9, five, at(30), None),
        (5, 1, 9, five, at(40), "REVERSAL"), (6, 1, 9, five, at(50), "REVERSAL"), (7, 1, 9, five, at(69), "PURCHASE"), (8, 1, 9, five, at(129), "PURCHASE"),
        (9, 2, 9, none, at(0), "PURCHASE"), (10, 2, 9, none, at(1), "PURCHASE"), (11, 2, 9, none, at(2), "REVERSAL"), (12, 2, 9, none, at(3), "PURCHASE"),
        (13, 2, 9, Decimal("0.00"), at(4), "ADDRESS_VERIFICATION"),
    ]
    got = {r.txn_id: (r.state, r.partner_txn_id) for r in ledger.ledger(spark.createDataFrame(rows, LEDGER)).collect()}
    assert got == {
        1: ("orphan", None), 2: ("kept", None), 3: ("reversed", 6), 4: ("reversed", 5), 5: ("reversal", 4), 6: ("reversal", 3),
        7: ("repeat", None), 8: ("kept", None),  # 59 and 60 seconds after the left-over charge before it
        9: ("kept", None), 10: ("reversed", 11), 11: ("reversal", 10), 12: ("kept", None), 13: ("check", None),
    }


def test_ledger_equals_a_stack(spark):
    rng = random.Random(5)
    kinds = ["PURCHASE", "REVERSAL", "REVERSAL", None, "ADDRESS_VERIFICATION"]
    rows = [(i, rng.choice([1, 1, 1, 2]), 9, rng.choice([None, Decimal("1.00"), Decimal("2.00")]), at(rng.randrange(900)), rng.choice(kinds)) for i in range(400)]
    stacks, last, partner, want = {}, {}, {}, {}
    ordered = sorted(rows, key=lambda r: (r[4], r[0]))
    for i, account, _, money, _, kind in ordered:
        free = stacks.setdefault((account, money), [])
        if kind == "REVERSAL" and free:
            partner[i] = free.pop()
            partner[partner[i]] = i
        elif kind not in ("REVERSAL", "ADDRESS_VERIFICATION"):
            free.append(i)
    for i, account, _, money, when, kind in ordered:
        if kind == "ADDRESS_VERIFICATION":
            want[i] = "check"
        elif kind == "REVERSAL":
            want[i] = "reversal" if i in partner else "orphan"
        elif i in partner:
            want[i] = "reversed"
        else:
            before, then = last.get(account, (None, when))
            want[i] = "repeat" if money is not None and money == before and when - then < dt.timedelta(seconds=60) else "kept"
            last[account] = money, when
    got = ledger.ledger(spark.createDataFrame(rows, LEDGER)).collect()
    assert {r.txn_id: (r.state, r.partner_txn_id) for r in got} == {i: (state, partner.get(i)) for i, state in want.items()}


def test_spending_known_at_the_time(spark):
    hour = 3600
    rows = [
        (1, 1, at(0), at(5 * hour), Decimal("5.00")), (1, 1, at(0), at(9 * hour), Decimal("7.00")),
        (2, 1, at(4 * hour), at(4 * hour), Decimal("1.00")), (3, 1, at(9 * hour), at(9 * hour), None), (4, 1, at(10 * hour), at(10 * hour), Decimal("2.00")),
        (5, 1, at(48 * hour), at(48 * hour), Decimal("3.00")), (6, 2, at(0), at(0), Decimal("4.00")),
    ]
    got = totals_as_known(spark.createDataFrame([*rows, rows[0]], VERSIONS), "2D").collect()
    assert {r.txn_id: tuple(map(int, tuple(r)[3:])) for r in got} == {
        1: (0, 0, 0, 0), 2: (0, 0, 1, 7),
        3: (2, 6, 2, 8),  # the new version arrives at this very moment, too late to be known
        4: (3, 8, 3, 8), 5: (3, 3, 3, 3), 6: (0, 0, 0, 0),
    }


def test_spending_equals_a_direct_count(spark):
    rng = random.Random(6)
    rows = []
    for i in range(150):
        for _ in range(rng.choice([1, 1, 2, 3])):
            when = rng.randrange(60)
            rows.append((i, rng.choice([1, 1, 2, None]), at(when), at(when + rng.choice([-3, 0, 0, 1, 7, 30])), rng.choice([None, Decimal(rng.randrange(9))])))
    rows = list({(r[0], r[3]): r for r in rows}.values())
    versions = {}
    for r in sorted(rows, key=lambda r: r[3]):
        versions.setdefault(r[0], []).append(r)

    def totals(mine, seen):
        t = mine[2]
        near = [v for v in seen if v[0] != mine[0] and v[1] == mine[1] is not None and t - dt.timedelta(seconds=20) < v[2] < t]
        return len(near), sum(v[4] or 0 for v in near)

    want = {}
    for i, own in versions.items():
        t = own[-1][2]
        known = [[v for v in vs if v[3] < t] for vs in versions.values()]
        want[i] = (*totals(own[-1], [k[-1] for k in known if k]), *totals(own[-1], [vs[-1] for vs in versions.values()]))
    got = totals_as_known(spark.createDataFrame(rows, VERSIONS), "20s").collect()
    assert {r.txn_id: tuple(r)[3:] for r in got} == want
