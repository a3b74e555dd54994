"""Risk jobs that respect time: fraud history as known, likely points of card theft, monthly feature drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.functions.timecols import MICROS_PER_DAY, epoch_micros
from txnflow.operators.drift import drift_by_period
from txnflow.operators.known_before import known_before
from txnflow.plans.base import CURRENT_TXNS_CTE, merchants, txns
from txnflow.session import materialize
from txnflow.sources.tables import read_table

DRIFT_FEATURES = ("amount", "credit_limit", "available_money", "current_balance")
EXPOSURE_DAYS = 30


def fraud_reports(chargebacks: DataFrame) -> DataFrame:
    """``txn_id, known_ts``: when each disputed transaction was first reported as fraud."""
    return chargebacks.where("reason = 'fraud'").groupBy("txn_id").agg(F.min("reported_ts").alias("known_ts"))


def fraud_history(current: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """For every transaction, the frauds of its account, customer and merchant reported before it."""
    keys = ["account_id", "customer_id", "merchant_id"]
    rows = materialize(current.select("txn_id", "txn_ts", "amount", *keys).join(fraud_reports(chargebacks), "txn_id", "left"))
    return known_before(rows, keys, "known_ts", "amount").select(
        "txn_id",
        F.col("account_id_count").alias("account_frauds"),
        F.col("account_id_amount").cast("decimal(28,2)").alias("account_fraud_amount"),
        F.col("customer_id_count").alias("customer_frauds"),
        F.col("merchant_id_count").alias("merchant_frauds"),
        F.col("customer_id_last_s").alias("customer_last_s"),
    )


def fraud_history_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud history at the time of each transaction: features that a live model can have as well."""
    return fraud_history(txns(spark, folder), read_table(spark, folder, "chargebacks"))


FRAUD_HISTORY_AS_KNOWN_SQL = f"""
WITH {CURRENT_TXNS_CTE},
f AS (
  SELECT c.*, k.known FROM cur c JOIN (
    SELECT txn_id, min(reported_ts) AS known FROM chargebacks WHERE reason = 'fraud' GROUP BY txn_id
  ) k USING (txn_id)
)
SELECT r.txn_id,
  (SELECT count(*) FROM f WHERE f.account_id = r.account_id AND f.known < r.txn_ts AND f.txn_id <> r.txn_id) AS account_frauds,
  (SELECT coalesce(sum(f.amount), 0)::DECIMAL(28,2) FROM f
    WHERE f.account_id = r.account_id AND f.known < r.txn_ts AND f.txn_id <> r.txn_id) AS account_fraud_amount,
  (SELECT count(*) FROM f WHERE f.customer_id = r.customer_id AND f.known < r.txn_ts AND f.txn_id <> r.txn_id) AS customer_frauds,
  (SELECT count(*) FROM f WHERE f.merchant_id = r.merchant_id AND f.known < r.txn_ts AND f.txn_id <> r.txn_id) AS merchant_frauds,
  (SELECT date_diff('microsecond', max(f.known), r.txn_ts) / 1e6 FROM f
    WHERE f.customer_id = r.customer_id AND f.known < r.txn_ts AND f.txn_id <> r.txn_id) AS customer_last_s
FROM cur r
"""


def exposed_accounts(current: DataFrame, days: int = EXPOSURE_DAYS) -> DataFrame:
    """``merchant_id, accounts, exposed``: accounts with a clean visit, and those whose first fraud anywhere
    followed one of their visits within ``days``.

    Visits are reduced to one row for each account and merchant before accounts are counted."""
    starts = current.where("is_fraud").groupBy("account_id").agg(F.min(epoch_micros("txn_ts")).alias("start"))
    visits = current.where("NOT is_fraud").select("merchant_id", "account_id", epoch_micros("txn_ts").alias("visit"))
    delay = F.col("start") - F.col("visit")
    led = F.coalesce((delay > 0) & (delay <= days * MICROS_PER_DAY), F.lit(False))
    once = visits.join(starts, "account_id", "left").groupBy("merchant_id", "account_id").agg(F.max(led).alias("led"))
    return once.groupBy("merchant_id").agg(F.count("account_id").alias("accounts"), F.count_if("led").alias("exposed"))


def compromise_points(spark: SparkSession, folder: str) -> DataFrame:
    """Merchants where cards may have been stolen, by the share of their accounts that show fraud soon after."""
    current = materialize(txns(spark, folder).select("merchant_id", "account_id", "txn_ts", "is_fraud"))
    names = merchants(spark, folder).select("merchant_id", "merchant_name")
    return exposed_accounts(current).join(names, "merchant_id", "left").select(
        "merchant_id", "merchant_name", "accounts", "exposed", (F.col("exposed") / F.col("accounts")).alias("exposed_share")
    )


COMPROMISE_POINTS_SQL = f"""
WITH {CURRENT_TXNS_CTE},
s AS (SELECT account_id, min(txn_ts) AS start FROM cur WHERE is_fraud GROUP BY account_id),
v AS (
  SELECT merchant_id, account_id,
    coalesce(bool_or(start > txn_ts AND start <= txn_ts + INTERVAL {EXPOSURE_DAYS} DAY), false) AS led
  FROM cur LEFT JOIN s USING (account_id) WHERE NOT is_fraud GROUP BY merchant_id, account_id
)
SELECT merchant_id, any_value(m.merchant_name) AS merchant_name, count(*) AS accounts,
  count(*) FILTER (led) AS exposed, count(*) FILTER (led) / count(*) AS exposed_share
FROM v LEFT JOIN merchants m USING (merchant_id) GROUP BY merchant_id
"""


def monthly_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each month's numeric features have moved from all earlier transactions."""
    months = txns(spark, folder).withColumn("month", F.trunc("txn_ts", "month"))
    return drift_by_period(months, "month", DRIFT_FEATURES)


MONTHLY_FEATURE_DRIFT_SQL = f"""
WITH {CURRENT_TXNS_CTE},
long AS (
  UNPIVOT (SELECT date_trunc('month', txn_ts)::DATE AS month, {", ".join(f"coalesce({c}::DOUBLE, 'nan') AS {c}" for c in DRIFT_FEATURES)} FROM cur)
  ON {", ".join(DRIFT_FEATURES)} INTO NAME feature VALUE v
),
months AS (SELECT DISTINCT month FROM long),
sides AS (
  SELECT m.month, feature, l.month = m.month AS own, v FROM months m JOIN long l ON l.month <= m.month
),
sizes AS (
  SELECT month, feature, count(*) FILTER (own) AS rows, count(*) FILTER (NOT own) AS earlier,
    count(*) FILTER (own AND isnan(v)) AS nulls, count(*) FILTER (NOT own AND isnan(v)) AS earlier_nulls
  FROM sides GROUP BY month, feature
),
steps AS (
  SELECT month, feature, v, sum(count(*) FILTER (own)) OVER w AS a, sum(count(*) FILTER (NOT own)) OVER w AS b
  FROM sides WHERE NOT isnan(v) GROUP BY month, feature, v WINDOW w AS (PARTITION BY month, feature ORDER BY v)
)
SELECT month, feature, any_value(rows)::BIGINT AS rows, any_value(nulls / rows) AS null_share,
  any_value(earlier_nulls / earlier) AS earlier_null_share,
  max(abs(a / nullif(rows - nulls, 0) - b / nullif(earlier - earlier_nulls, 0))) AS drift
FROM sizes LEFT JOIN steps USING (month, feature) WHERE earlier > 0 GROUP BY month, feature
"""
