"""Equal-width histograms and a kernel density curve, as tables.

Bin edges come from the least and greatest (capped) value, read once as two scalars. Bin
membership is decided in exact arithmetic for decimal columns: values are scaled to integers
(for money, cents) and ``bin = floor((c - lo) * bins / (hi - lo))``, so a value on an edge
always lands in the upper bin, and the greatest value is folded into the last bin.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnflow.functions.scalars import clip_upper


@dataclass(frozen=True)
class BinEdges:
    lo: float
    hi: float
    bins: int
    overflow: bool  # some value exceeded the cap
    count: int

    @property
    def width(self) -> float:
        return (self.hi - self.lo) / self.bins


def _capped(df: DataFrame, value: str, threshold: float | None) -> DataFrame:
    v = F.col(value)
    c = v if threshold is None else clip_upper(v, F.lit(threshold).cast(df.schema[value].dataType))
    return df.where(v.isNotNull()).select(v.alias("_v"), c.alias("_c"))


def bin_edges(df: DataFrame, value: str, bins: int, threshold: float | None) -> BinEdges:
    """Range of the capped values (widened by 0.5 each side when constant) and overflow flag."""
    capped = _capped(df, value, threshold)
    over = F.lit(False) if threshold is None else F.max(F.col("_v") > F.lit(threshold))
    row = capped.agg(
        F.min("_c").cast("double").alias("lo"),
        F.max("_c").cast("double").alias("hi"),
        F.coalesce(over, F.lit(False)).alias("over"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    lo, hi = row["lo"], row["hi"]
    if lo is None:
        lo, hi = 0.0, 1.0
    elif lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    return BinEdges(lo, hi, bins, bool(row["over"]), int(row["n"]))


def _bin_expr(c: str, dtype: T.DataType, edges: BinEdges) -> Column:
    if isinstance(dtype, T.DecimalType):
        # Integer arithmetic on values scaled by 2*10^scale, which keeps the +-0.5 widening whole;
        # `div` is exact integral division.
        scale = 10 ** dtype.scale * 2
        lo_i = int(round(edges.lo * scale))
        hi_i = int(round(edges.hi * scale))
        raw = F.expr(
            f"((CAST({c} * {scale} AS DECIMAL(38,0)) - {lo_i}) * {edges.bins}) div {hi_i - lo_i}"
        )
    else:
        raw = F.floor((F.col(c).cast("double") - F.lit(edges.lo)) * F.lit(edges.bins) / F.lit(edges.hi - edges.lo))
    return F.least(raw.cast("int"), F.lit(edges.bins - 1))


def histogram(
    df: DataFrame,
    value: str,
    bins: int = 30,
    threshold: float | None = None,
    edges: BinEdges | None = None,
) -> DataFrame:
    """One row per bin (all bins, empty ones too): ``bin``, ``bin_lo``, ``bin_hi``, ``count``,
    ``total`` (exact sum of the *uncapped* values placed by their capped value) and
    ``is_overflow`` (last bin, only when some value exceeded ``threshold``)."""
    spark = df.sparkSession
    dtype = df.schema[value].dataType
    edges = edges or bin_edges(df, value, bins, threshold)
    capped = _capped(df, value, threshold)
    sum_type = (
        T.DecimalType(min(38, dtype.precision + 10), dtype.scale)
        if isinstance(dtype, T.DecimalType)
        else T.DoubleType()
    )
    per_bin = capped.groupBy(_bin_expr("_c", dtype, edges).alias("bin")).agg(
        F.count(F.lit(1)).alias("count"), F.sum("_v").alias("total")
    )
    # The bin table has exactly `bins` rows; it is the only broadcast side.
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    w = edges.width
    return (
        all_bins.join(F.broadcast(per_bin), "bin", "left")
        .select(
            "bin",
            (F.lit(edges.lo) + F.col("bin") * F.lit(w)).alias("bin_lo"),
            (F.lit(edges.lo) + (F.col("bin") + 1) * F.lit(w)).alias("bin_hi"),
            F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
            F.coalesce(F.col("total").cast(sum_type), F.lit(0).cast(sum_type)).alias("total"),
            ((F.col("bin") == bins - 1) & F.lit(edges.overflow)).alias("is_overflow"),
        )
    )


def density_curve(
    df: DataFrame,
    value: str,
    points: int = 200,
    bins: int = 30,
    threshold: float | None = None,
) -> DataFrame:
    """Gaussian kernel density of the capped values on ``points`` grid points over their range,
    scaled by count times bin width so it sits on the count histogram.

    Bandwidth is Scott's rule, ``s * n^(-1/5)`` with the sample standard deviation. Values are
    first reduced to (distinct value, count); each distinct value then adds its weighted kernel
    to every grid point, summed with map-side aggregation into one row per point.
    """
    capped = _capped(df, value, threshold).select(F.col("_c").cast("double").alias("c"))
    stats = capped.agg(
        F.count(F.lit(1)).alias("n"), F.min("c").alias("lo"), F.max("c").alias("hi"),
        F.stddev_samp("c").alias("s"),
    ).first()
    n, lo, hi, s = stats["n"], stats["lo"], stats["hi"], stats["s"]
    spark = df.sparkSession
    schema = "k int, x double, density double"
    if not n or s is None or s == 0 or lo is None:
        return spark.createDataFrame([], schema)
    h = s * n ** (-0.2)
    step = (hi - lo) / (points - 1)
    scale = ((hi - lo) / bins) / h / math.sqrt(2 * math.pi)
    distinct = capped.groupBy("c").agg(F.count(F.lit(1)).alias("w"))
    grid = F.sequence(F.lit(0), F.lit(points - 1))
    contrib = distinct.select(
        F.posexplode(
            F.transform(grid, lambda k: F.col("w") * F.exp(-0.5 * F.pow((F.lit(lo) + k * F.lit(step) - F.col("c")) / F.lit(h), 2)))
        ).alias("k", "kern")
    )
    return contrib.groupBy("k").agg(F.sum("kern").alias("s")).select(
        F.col("k").cast("int").alias("k"),
        (F.lit(lo) + F.col("k") * F.lit(step)).alias("x"),
        (F.col("s") * F.lit(scale)).alias("density"),
    )
