"""Approximate aggregates for very large tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_quantiles_by(
    df: DataFrame, group: str, value: str, probs: Sequence[float], accuracy: int = 10_000
) -> DataFrame:
    """Per group: exact count ``n`` and ``q{p*100}`` from ``percentile_approx`` (a mergeable
    quantile summary; rank error at most ``n / accuracy``)."""
    x = F.col(value).cast("double")
    qs = F.percentile_approx(x, list(probs), accuracy)
    res = df.where(F.col(value).isNotNull()).groupBy(group).agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
    return res.select(
        group, F.col("n").cast("bigint").alias("n"),
        *[F.col("_q")[i].alias(f"q{round(p * 100)}") for i, p in enumerate(probs)],
    )


def approx_distinct_by(df: DataFrame, group: str, value: str, rsd: float = 0.01) -> DataFrame:
    """Per group: exact row count ``txns`` and HyperLogLog++ estimate of distinct ``value``."""
    return df.groupBy(group).agg(
        F.count(F.lit(1)).cast("bigint").alias("txns"),
        F.approx_count_distinct(value, rsd).cast("bigint").alias("accounts_est"),
    )


def heavy_hitters(df: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their row count and share.

    Counting per key is a map-side-combined aggregate whose output has one row per key; the
    total is the sum of those counts, read as a single scalar. Counts are exact, so they meet
    any estimate tolerance.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("est_txns")).checkpoint(eager=True)
    total = counts.agg(F.sum("est_txns")).first()[0] or 0
    return counts.where(F.col("est_txns") >= F.lit(min_share * total)).select(
        key, F.col("est_txns").cast("bigint"), (F.col("est_txns") / F.lit(float(total) or 1.0)).alias("share")
    )
