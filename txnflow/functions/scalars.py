"""Scalar rules used by profiles and models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clip_upper(value: Column, cap: Column | float | int) -> Column:
    """``cap`` when ``value > cap``, else ``value``; null stays null (``least`` would give the cap)."""
    cap_col = cap if isinstance(cap, Column) else F.lit(cap)
    return F.when(value > cap_col, cap_col).otherwise(value)


def threshold_labels(score: Column, threshold: float) -> Column:
    """1 when ``score >= threshold``, else 0; a null score gives 0."""
    return F.when(score >= F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).cast("int")


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as double, null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as double, 0 when the denominator is 0."""
    return F.coalesce(ratio(numerator, denominator), F.lit(0.0))
