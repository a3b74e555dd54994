"""Data-quality and curation jobs: rule checks, exact-duplicate removal, latest-version upserts."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.operators.curation import batches_by, merge_latest
from txnflow.plans.base import merchants, raw_txns
from txnflow.session import work_path

log = logging.getLogger(__name__)

# Rule names of the record checks, in the order they are evaluated.
RULES = ("amount_null", "type_missing", "unknown_merchant", "arrived_before_event", "negative_amount")
# Largest tolerated share of rows failing each rule before the run is failed.
DEFAULT_RULE_LIMITS = {rule: 0.5 for rule in RULES}

VALIDATE_TRANSACTIONS_SQL = """WITH t AS (
  SELECT c.*, m.merchant_id IS NULL AS unknown FROM card_txns c
  LEFT JOIN merchants m ON c.merchant_id = m.merchant_id
)
SELECT txn_id, ingest_ts, 'amount_null' AS rule FROM t WHERE amount IS NULL
UNION ALL SELECT txn_id, ingest_ts, 'type_missing' FROM t WHERE txn_type IS NULL OR txn_type = ''
UNION ALL SELECT txn_id, ingest_ts, 'unknown_merchant' FROM t WHERE unknown
UNION ALL SELECT txn_id, ingest_ts, 'arrived_before_event' FROM t WHERE ingest_ts < txn_ts
UNION ALL SELECT txn_id, ingest_ts, 'negative_amount' FROM t WHERE amount < 0"""

DROP_DUPLICATE_ROWS_SQL = "SELECT DISTINCT * FROM card_txns"

UPSERT_TRANSACTIONS_SQL = """SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingest_ts DESC) AS rn FROM card_txns
) WHERE rn = 1"""


class RuleLimitExceeded(RuntimeError):
    """A record rule failed on a larger share of rows than allowed."""


def rule_failures(txns: DataFrame, master: DataFrame) -> DataFrame:
    """One row per (record, failed rule): txn_id, ingest_ts, rule. Copies give copies."""
    known = master.select("merchant_id", F.lit(True).alias("_known")).distinct()
    t = txns.join(known, "merchant_id", "left")
    checks = {
        "amount_null": F.col("amount").isNull(),
        "type_missing": F.col("txn_type").isNull() | (F.col("txn_type") == ""),
        "unknown_merchant": F.col("_known").isNull(),
        "arrived_before_event": F.col("ingest_ts") < F.col("txn_ts"),
        "negative_amount": F.col("amount") < 0,
    }
    failed = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(rule)) for rule, cond in checks.items()])
    return t.select(
        "txn_id", "ingest_ts", F.explode(F.filter(failed, lambda r: r.isNotNull())).alias("rule")
    )


def enforce_rule_limits(failures: DataFrame, total_rows: int, limits: dict[str, float]) -> dict[str, float]:
    """Raise :class:`RuleLimitExceeded` when a rule's failing share exceeds its limit."""
    counts = {r["rule"]: r["n"] for r in failures.groupBy("rule").agg(F.count("*").alias("n")).collect()}
    shares = {rule: counts.get(rule, 0) / total_rows if total_rows else 0.0 for rule in limits}
    over = {r: s for r, s in shares.items() if s > limits[r]}
    if over:
        raise RuleLimitExceeded(f"rule shares above limit: {over}")
    return shares


def validate_transactions(
    spark: SparkSession, folder: str, limits: dict[str, float] | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Check every raw record; write failures to a quarantine table; fail on a rule share above
    its limit; return the failures as read back from the quarantine table."""
    raw = raw_txns(spark, folder)
    failures = rule_failures(raw, merchants(spark, folder))
    path = quarantine_path or work_path(spark, "quarantine_rules")
    failures.write.mode("overwrite").parquet(path)
    back = spark.read.parquet(path)
    shares = enforce_rule_limits(back, raw.count(), limits or DEFAULT_RULE_LIMITS)
    log.info("rule failure shares: %s", shares)
    return back


def drop_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One copy of every row of card_txns that arrived more than once unchanged.

    All columns are the grouping key (nulls equal), combined on the map side before the shuffle.
    """
    return raw_txns(spark, folder).dropDuplicates()


def upsert_transactions(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Merge card_txns into the curated table by txn_id in arrival-time batches (quarterly by
    ingest_ts), then return the curated table."""
    raw = raw_txns(spark, folder)
    cols = raw.columns
    target = path or work_path(spark, "curated_txns")
    bounds = [dt.datetime(2025, m, 1) for m in (4, 7, 10)] + [dt.datetime(2026, 1, 1)]
    for batch in batches_by(raw, "ingest_ts", bounds):
        merge_latest(spark, target, batch)
    return spark.read.parquet(target).select(*cols)
