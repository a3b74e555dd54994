"""Entity-time order jobs: global positions, same-time ties and calendar fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.functions.calendar import calendar_columns
from txnflow.operators.ranking import with_global_position
from txnflow.operators.ties import spread_ties as spread
from txnflow.operators.ties import with_tie_columns
from txnflow.plans.base import CURRENT_TXNS_CTE, txns

SORT_ENTITY_TIME_SQL = f"""WITH {CURRENT_TXNS_CTE}
SELECT txn_id, account_id, txn_ts,
       (row_number() OVER (ORDER BY account_id NULLS LAST, txn_ts NULLS LAST, txn_id NULLS LAST) - 1)
         ::BIGINT AS position
FROM cur"""

TIE_SEQUENCE_SQL = f"""WITH {CURRENT_TXNS_CTE}
SELECT txn_id, account_id, txn_ts,
       (row_number() OVER (PARTITION BY account_id, txn_ts ORDER BY txn_id) - 1)::INT AS sequence
FROM cur"""

SIMULTANEOUS_COUNT_SQL = f"""WITH {CURRENT_TXNS_CTE}
SELECT txn_id, account_id, txn_ts,
       count(*) OVER (PARTITION BY account_id, txn_ts)::BIGINT AS simultaneous
FROM cur"""

SPREAD_TIES_SQL = f"""WITH {CURRENT_TXNS_CTE},
tied AS (
  SELECT txn_id, account_id, txn_ts,
         (row_number() OVER (PARTITION BY account_id, txn_ts ORDER BY txn_id) - 1)::INT AS sequence,
         count(*) OVER (PARTITION BY account_id, txn_ts)::BIGINT AS simultaneous
  FROM cur
),
shifted AS (SELECT *, txn_ts + sequence * INTERVAL 1 MILLISECOND AS adjusted_ts FROM tied)
SELECT txn_id, account_id, txn_ts, adjusted_ts, sequence, simultaneous,
       (row_number() OVER (ORDER BY account_id NULLS LAST, adjusted_ts NULLS LAST, txn_id NULLS LAST) - 1)
         ::BIGINT AS position
FROM shifted"""

CALENDAR_FEATURES_SQL = f"""WITH {CURRENT_TXNS_CTE}
SELECT txn_id, txn_ts, year(txn_ts)::INT AS year, month(txn_ts)::INT AS month,
       day(txn_ts)::INT AS day, ((dayofweek(txn_ts) + 6) % 7)::INT AS weekday
FROM cur"""


def sort_entity_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each transaction's 0-based position in account, then time, then id order (nulls last)."""
    order = [F.col(c).asc_nulls_last() for c in ("account_id", "txn_ts", "txn_id")]
    slim = txns(spark, folder).select("txn_id", "account_id", "txn_ts")
    return with_global_position(slim, order, "position")


def tie_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Position of a transaction among the same account's transactions at the same time."""
    return with_tie_columns(txns(spark, folder), ["account_id"]).select(
        "txn_id", "account_id", "txn_ts", "sequence"
    )


def simultaneous_count(spark: SparkSession, folder: str) -> DataFrame:
    """How many transactions of the same account share the exact event time."""
    return with_tie_columns(txns(spark, folder), ["account_id"]).select(
        "txn_id", "account_id", "txn_ts", "simultaneous"
    )


def spread_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Shift same-time transactions of an account apart by milliseconds and position the result."""
    shifted = spread(txns(spark, folder).select("txn_id", "account_id", "txn_ts"), ["account_id"])
    order = [F.col(c).asc_nulls_last() for c in ("account_id", "adjusted_ts", "txn_id")]
    return with_global_position(shifted, order, "position").select(
        "txn_id", "account_id", "txn_ts", "adjusted_ts", "sequence", "simultaneous", "position"
    )


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Year, month, day of month and weekday (Monday = 0) of each transaction's event time."""
    return txns(spark, folder).select("txn_id", "txn_ts", *[
        c.alias(n) for n, c in calendar_columns("txn_ts").items()
    ])
