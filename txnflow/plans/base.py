"""Inputs shared by the jobs, and the SQL text for the same inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnflow.sources.tables import current_transactions, read_table

# One row per txn_id, the version with the latest ingest_ts, as a SQL common table expression.
CURRENT_TXNS_CTE = """cur AS (
  SELECT * FROM card_txns
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingest_ts DESC) = 1
)"""


def txns(spark: SparkSession, folder: str) -> DataFrame:
    """Current transactions: the latest delivered version of each txn_id."""
    return current_transactions(spark, folder)


def raw_txns(spark: SparkSession, folder: str) -> DataFrame:
    """``card_txns`` exactly as stored, duplicates and re-sends included."""
    return read_table(spark, folder, "card_txns")


def merchants(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "merchants")
