"""Repeat-charge jobs: gaps, equal amounts, repeat flags, the threshold sweep, per-merchant view."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from txnflow.operators import repeats as R
from txnflow.operators.slices import cut_points
from txnflow.plans.base import CURRENT_TXNS_CTE, merchants, raw_txns, txns

SWEEP_THRESHOLDS_S = (30, 60, 120, 300)
REPEAT_THRESHOLD_S = 60

# Previous row of the same (account, merchant) in (txn_ts, txn_id) order, for the SQL checks.
_PREVIOUS_ROW_SQL = f"""WITH {CURRENT_TXNS_CTE},
seq AS (
  SELECT *,
         lag(amount) OVER w AS prev_amount,
         lag(txn_ts) OVER w AS prev_ts,
         lag(txn_id) OVER w AS prev_txn_id
  FROM cur
  WINDOW w AS (PARTITION BY account_id, merchant_id ORDER BY txn_ts, txn_id)
),
flagged AS (
  SELECT *, (epoch_us(txn_ts) - epoch_us(prev_ts)) / 1e6 AS gap_s,
         coalesce(prev_amount = amount, false) AS same_amount
  FROM seq
)"""

TIME_SINCE_PREVIOUS_SQL = f"""{_PREVIOUS_ROW_SQL}
SELECT txn_id, account_id, merchant_id, txn_ts, gap_s FROM flagged"""

SAME_AMOUNT_AS_PREVIOUS_SQL = f"""{_PREVIOUS_ROW_SQL}
SELECT txn_id, account_id, merchant_id, amount, same_amount FROM flagged"""

FLAG_REPEATS_SQL = f"""{_PREVIOUS_ROW_SQL}
SELECT txn_id, account_id, merchant_id, txn_ts, amount,
       coalesce(same_amount AND gap_s < 60, false) AS repeated
FROM flagged"""

REPEAT_SWEEP_SQL = f"""{_PREVIOUS_ROW_SQL},
thresholds(threshold_s) AS (VALUES (30), (60), (120), (300))
SELECT threshold_s,
       count(*) FILTER (WHERE same_amount AND gap_s < threshold_s)::BIGINT AS repeat_count,
       coalesce(sum(amount) FILTER (WHERE same_amount AND gap_s < threshold_s), 0)::DECIMAL(28, 2)
         AS repeat_amount
FROM thresholds CROSS JOIN flagged
GROUP BY threshold_s"""

REPEAT_CHARGES_BY_MERCHANT_SQL = f"""{_PREVIOUS_ROW_SQL}
SELECT f.merchant_id, m.merchant_name,
       count(*)::BIGINT AS txns,
       count(*) FILTER (WHERE same_amount AND gap_s < 60)::BIGINT AS repeat_count,
       coalesce(sum(amount) FILTER (WHERE same_amount AND gap_s < 60), 0)::DECIMAL(28, 2)
         AS repeat_amount,
       (count(*) FILTER (WHERE same_amount AND gap_s < 60))::DOUBLE / count(*) AS repeat_share
FROM flagged f LEFT JOIN merchants m ON f.merchant_id = m.merchant_id
GROUP BY f.merchant_id, m.merchant_name"""


def _cuts(spark: SparkSession, folder: str) -> list[Row]:
    return cut_points(raw_txns(spark, folder), R.DEFAULT_KEYS, "txn_ts", "txn_id")


def time_since_previous(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds since the previous transaction of the same account at the same merchant."""
    return R.with_gap_and_same_amount(txns(spark, folder), cuts=_cuts(spark, folder)).select(
        "txn_id", "account_id", "merchant_id", "txn_ts", "gap_s"
    )


def same_amount_as_previous(spark: SparkSession, folder: str) -> DataFrame:
    """Whether a transaction repeats the amount of the previous one at the same account and merchant."""
    return R.with_gap_and_same_amount(txns(spark, folder), cuts=_cuts(spark, folder)).select(
        "txn_id", "account_id", "merchant_id", "amount", "same_amount"
    )


def flag_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated charges: same account, merchant and amount as the previous charge, under 60 s later."""
    return R.flag_repeats(txns(spark, folder), REPEAT_THRESHOLD_S, cuts=_cuts(spark, folder)).select(
        "txn_id", "account_id", "merchant_id", "txn_ts", "amount", "repeated"
    )


def repeat_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """How many repeated charges, and how much money, under gaps of 30, 60, 120 and 300 s."""
    return R.repeat_sweep(txns(spark, folder), SWEEP_THRESHOLDS_S, cuts=_cuts(spark, folder))


def repeat_charges_by_merchant(spark: SparkSession, folder: str) -> DataFrame:
    """Per merchant: transactions, repeated charges under 60 s, their money and share."""
    flagged = R.flag_repeats(txns(spark, folder), REPEAT_THRESHOLD_S, cuts=_cuts(spark, folder))
    per_merchant = flagged.groupBy("merchant_id").agg(
        F.count("*").alias("txns"),
        F.count_if("repeated").cast("bigint").alias("repeat_count"),
        F.coalesce(F.sum(F.when(F.col("repeated"), F.col("amount"))), F.lit(0).cast("decimal(28,2)"))
        .cast("decimal(28,2)")
        .alias("repeat_amount"),
    )
    names = merchants(spark, folder).select("merchant_id", "merchant_name")
    return per_merchant.join(names, "merchant_id", "left").select(
        "merchant_id",
        "merchant_name",
        "txns",
        "repeat_count",
        "repeat_amount",
        (F.col("repeat_count") / F.col("txns")).alias("repeat_share"),
    )
