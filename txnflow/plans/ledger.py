"""What accounts really spent: the net ledger, and spending as it was known at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.functions.timecols import duration_micros, epoch_micros
from txnflow.operators.as_known import totals_as_known
from txnflow.operators.pairing import latest_open_pairs
from txnflow.operators.sequence import with_previous
from txnflow.plans.base import CURRENT_TXNS_CTE, raw_txns, txns
from txnflow.session import materialize

REPEAT_WITHIN = "60s"
SPEND_WINDOW = "2D"


def ledger(current: DataFrame, repeat_within: str = REPEAT_WITHIN) -> DataFrame:
    """``txn_id, account_id, merchant_id, amount, state, partner_txn_id``, one row for each transaction.

    Each reversal cancels the latest charge before it of the same account, merchant and amount that is not cancelled
    yet. A charge that is left over repeats the left-over charge just before it, of the same account and merchant, if
    that has the same amount and is less than ``repeat_within`` older.
    """
    kind = F.when(F.col("txn_type") == "REVERSAL", "reversal").when(F.col("txn_type") == "ADDRESS_VERIFICATION", "check").otherwise("charge")
    rows = materialize(current.select("txn_id", "account_id", "merchant_id", "amount", "txn_ts", kind.alias("kind")))
    pairs = latest_open_pairs(rows, ["account_id", "merchant_id", "amount"], F.col("kind") == "charge", F.col("kind") == "reversal")
    half = lambda one, other: F.struct(F.col(one).alias("txn_id"), F.col(other).alias("partner_txn_id"))
    halves = pairs.select(F.inline(F.array(half("opened", "closed"), half("closed", "opened"))))
    paired = rows.join(halves, "txn_id", "left")
    left_over = (F.col("kind") == "charge") & F.col("partner_txn_id").isNull()
    placed = with_previous(materialize(paired.withColumn("left_over", left_over)), ["account_id", "merchant_id", "left_over"], "txn_ts", "txn_id", ["amount"])
    soon = epoch_micros("txn_ts") - epoch_micros("prev_txn_ts") < duration_micros(repeat_within)
    state = (
        F.when(F.col("kind") == "check", "check")
        .when(F.col("kind") == "reversal", F.when(F.col("partner_txn_id").isNull(), "orphan").otherwise("reversal"))
        .when(F.col("partner_txn_id").isNotNull(), "reversed")
        .when((F.col("prev_amount") == F.col("amount")) & soon, "repeat")
        .otherwise("kept")
    )
    return placed.select("txn_id", "account_id", "merchant_id", "amount", state.alias("state"), "partner_txn_id")


def purchase_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The state of every transaction in the net ledger: what was cancelled, repeated, only checked or really spent."""
    return ledger(txns(spark, folder))


PURCHASE_LEDGER_SQL = f"""
WITH {CURRENT_TXNS_CTE},
steps AS (
  SELECT txn_id, account_id, merchant_id, amount, txn_ts,
    CASE txn_type WHEN 'REVERSAL' THEN -1 WHEN 'ADDRESS_VERIFICATION' THEN 0 ELSE 1 END AS step
  FROM cur
),
heights AS (
  SELECT *, sum(step) OVER (PARTITION BY account_id, merchant_id, amount ORDER BY txn_ts, txn_id) + (step = -1)::INT AS level
  FROM steps WHERE step <> 0
),
neighbours AS (
  SELECT txn_id, step, lag(txn_id) OVER w AS before, lead(txn_id) OVER w AS after FROM heights
  WINDOW w AS (PARTITION BY account_id, merchant_id, amount, level ORDER BY txn_ts, txn_id)
),
paired AS (
  SELECT s.*, CASE n.step WHEN -1 THEN before ELSE after END AS partner FROM steps s LEFT JOIN neighbours n USING (txn_id)
),
left_over AS (
  SELECT txn_id, coalesce(amount = lag(amount) OVER w AND txn_ts < lag(txn_ts) OVER w + INTERVAL 60 SECOND, false) AS repeated
  FROM paired WHERE step = 1 AND partner IS NULL
  WINDOW w AS (PARTITION BY account_id, merchant_id ORDER BY txn_ts, txn_id)
)
SELECT txn_id, account_id, merchant_id, amount,
  CASE WHEN step = 0 THEN 'check' WHEN step = -1 AND partner IS NULL THEN 'orphan' WHEN step = -1 THEN 'reversal'
    WHEN partner IS NOT NULL THEN 'reversed' WHEN repeated THEN 'repeat' ELSE 'kept' END AS state,
  partner AS partner_txn_id
FROM paired LEFT JOIN left_over USING (txn_id)
"""


def spend_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's spending in the two days before a transaction, as live scoring saw it and as it turned out."""
    found = totals_as_known(raw_txns(spark, folder), SPEND_WINDOW)
    return found.select(
        "txn_id", "account_id", "txn_ts",
        F.col("known_count").alias("known_txns"), F.col("known_amount").cast("decimal(28,2)").alias("known_amount"),
        F.col("final_count").alias("final_txns"), F.col("final_amount").cast("decimal(28,2)").alias("final_amount"),
    )


SPEND_AS_KNOWN_SQL = f"""
WITH {CURRENT_TXNS_CTE},
versions AS (SELECT DISTINCT txn_id, ingest_ts, account_id, txn_ts, amount FROM card_txns),
spans AS (SELECT *, lead(ingest_ts) OVER (PARTITION BY txn_id ORDER BY ingest_ts) AS replaced FROM versions),
known AS (
  SELECT r.txn_id, count(*) AS n, sum(v.amount) AS money
  FROM cur r JOIN spans v ON v.account_id = r.account_id AND v.txn_id <> r.txn_id AND v.ingest_ts < r.txn_ts
    AND (v.replaced IS NULL OR v.replaced >= r.txn_ts) AND v.txn_ts < r.txn_ts AND v.txn_ts > r.txn_ts - INTERVAL 2 DAY
  GROUP BY r.txn_id
),
final AS (
  SELECT r.txn_id, count(*) AS n, sum(v.amount) AS money
  FROM cur r JOIN cur v ON v.account_id = r.account_id AND v.txn_id <> r.txn_id AND v.txn_ts < r.txn_ts AND v.txn_ts > r.txn_ts - INTERVAL 2 DAY
  GROUP BY r.txn_id
)
SELECT txn_id, account_id, txn_ts, coalesce(known.n, 0) AS known_txns, coalesce(known.money, 0)::DECIMAL(28,2) AS known_amount,
  coalesce(final.n, 0) AS final_txns, coalesce(final.money, 0)::DECIMAL(28,2) AS final_amount
FROM cur LEFT JOIN known USING (txn_id) LEFT JOIN final USING (txn_id)
"""
