"""Loading the stored tables and resolving re-delivered records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet``; Catalyst pushes later filters and projections into the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def latest_versions(df: DataFrame, key: str = "txn_id", version: str = "ingest_ts") -> DataFrame:
    """Keep, per ``key``, the row with the greatest ``version``.

    Re-sends carry the same key with a later arrival time; rows equal in key and version are
    copies, so which copy survives does not matter. ``row_number() == 1`` is planned as a
    window group limit, which trims each key to one row before the shuffle.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc_nulls_last())
    return df.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop(
        "_version_rank"
    )


def current_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """``card_txns`` with one row per ``txn_id``: its latest delivered version."""
    return latest_versions(read_table(spark, folder, "card_txns"))
