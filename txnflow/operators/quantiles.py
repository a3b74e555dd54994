"""Exact interpolated quantiles that do not hold a column's values in one task.

Spark's ``percentile`` keeps every distinct value of a group in one aggregation buffer. Here the
work is done on (group, value, weight) rows:

1. distinct values per group with their counts (partial aggregation on the map side);
2. range-partition on (group, value) and checkpoint, so every task holds a slice of the order;
3. cumulative weights: a running sum inside each slice plus the slice's offset, taken from a
   table with one row per (slice, group);
4. the values at positions floor(p(n-1)) and ceil(p(n-1)) are picked with a conditional
   aggregate against a per-group target row, and interpolated.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnflow.session import checkpoint_dir

# Estimated quantiles are off by one row in this many at most.
ACCURACY = 10_000


def _names(probs: Sequence[float]) -> list[str]:
    return [f"q{i}" for i in range(len(probs))]


def exact_quantiles_long(
    long_df: DataFrame, group: str, value: str, probs: Sequence[float], num_partitions: int | None = None
) -> DataFrame:
    """Per ``group``: ``n`` (non-null values), ``nunique`` and one column ``q{i}`` per
    probability, the linearly interpolated value at position ``p·(n-1)`` of the sorted values."""
    spark = long_df.sparkSession
    checkpoint_dir(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    vals = (
        long_df.where(F.col(value).isNotNull())
        .groupBy(group, value)
        .agg(F.count(F.lit(1)).alias("_w"))
    )
    ranged = (
        vals.repartitionByRange(parts, group, value)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    slice_tot = ranged.groupBy("_pid", group).agg(F.sum("_w").alias("_tw"))
    offsets = slice_tot.select(
        "_pid",
        group,
        F.coalesce(
            F.sum("_tw").over(
                Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_off"),
    )
    totals = slice_tot.groupBy(group).agg(F.sum("_tw").alias("n"))
    running = F.sum("_w").over(
        Window.partitionBy("_pid", group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    )
    cum = (
        ranged.withColumn("_run", running)
        .join(F.broadcast(offsets), ["_pid", group])
        .withColumn("_after", F.col("_off") + F.col("_run"))
        .withColumn("_before", F.col("_after") - F.col("_w"))
    )
    target_cols = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("n") - 1)
        target_cols += [
            F.floor(pos).alias(f"_lo{i}"),
            F.ceil(pos).alias(f"_hi{i}"),
            (pos - F.floor(pos)).alias(f"_fr{i}"),
        ]
    targets = totals.select(group, "n", *target_cols)
    # The target table has one row per group (a handful of columns), so broadcasting it is bounded
    # by the number of groups, never by the data.
    picked = cum.join(F.broadcast(targets), group)
    aggs = [F.count(F.lit(1)).alias("nunique")]
    for i in range(len(probs)):
        for side in ("lo", "hi"):
            idx = F.col(f"_{side}{i}")
            hit = (F.col("_before") <= idx) & (idx < F.col("_after"))
            aggs.append(F.max(F.when(hit, F.col(value))).alias(f"_v{side}{i}"))
        aggs.append(F.first(f"_fr{i}").alias(f"_fr{i}"))
    res = picked.groupBy(group, "n").agg(*aggs)
    return res.select(
        group,
        F.col("n").cast("bigint").alias("n"),
        F.col("nunique").cast("bigint").alias("nunique"),
        *[
            (F.col(f"_vlo{i}") + F.col(f"_fr{i}") * (F.col(f"_vhi{i}") - F.col(f"_vlo{i}"))).alias(q)
            for i, q in enumerate(_names(probs))
        ],
    )


def _quantile(at: Callable[[int], float], n: int, prob: float) -> float | None:
    """The value at position ``prob·(n-1)``, interpolated; ``at`` gives the value at a whole position."""
    place = prob * (n - 1)
    low, high = at(math.floor(place)), at(math.ceil(place))
    value = low + (place - math.floor(place)) * (high - low)
    return None if math.isnan(value) else value


def _places(n: int, probs: Sequence[float]) -> set[int]:
    return {side(p * (n - 1)) for p in probs for side in (math.floor, math.ceil)}


def column_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> dict[str, list[float | None]]:
    """Exact interpolated quantiles of ``cols`` as scalars, null for a column without values.

    ``df`` is read several times, see :class:`ColumnOrder`."""
    order = ColumnOrder(df, cols, lambda n, nulls: _places(n, probs))
    return order.quantiles(cols, probs)


def fill_order(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> ColumnOrder:
    """The order of ``cols`` for their medians and for ``probs`` after their nulls are filled with the medians."""

    def places(n: int, nulls: int) -> set[int]:
        filled = _places(n + nulls, probs)
        return _places(n, [0.5]) | {i for i in filled if i < n} | {i - nulls for i in filled if i >= nulls}

    return ColumnOrder(df, cols, places)


class ColumnOrder:
    """The values at a few places in the order of each column.

    ``places`` names them from the column's numbers of values and of nulls. After a count, a pass over ``df``
    estimates two values close around each place. The next ones count the values below and each value between them,
    so hardly any rows are shuffled and the counts still give each place exactly. If an estimate is so far off that
    a place lies elsewhere, all values of the column are put in order instead."""

    def __init__(self, df: DataFrame, cols: Sequence[str], places: Callable[[int, int], set[int]]):
        values = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
        found = values.agg(F.count(F.lit(1)), *[F.count(c) for c in cols]).first()
        self.counts = dict(zip(cols, found[1:]))
        self.nulls = {c: found[0] - n for c, n in self.counts.items()}
        wanted = {c: sorted(places(n, self.nulls[c])) for c, n in self.counts.items() if n}
        self.values = _values_at(values, wanted, self.counts) if wanted else {}
        missed = {c: [i for i in at if (c, i) not in self.values] for c, at in wanted.items()}
        for c, at in missed.items():
            if at:
                self.values |= _sorted_values(values, c, at, self.counts[c])

    def quantiles(self, cols: Sequence[str], probs: Sequence[float]) -> dict[str, list[float | None]]:
        """Of the values as they are; null for a column without values."""
        return {c: [_quantile(lambda i: self.values[c, i], n, p) if (n := self.counts[c]) else None for p in probs] for c in cols}

    def filled_quantiles(self, cols: Sequence[str], probs: Sequence[float]) -> dict[str, list[float | None]]:
        """Of the values after the nulls are filled with the column's median. Each column needs one."""
        medians = self.quantiles(cols, [0.5])

        def at(c: str, i: int) -> float:
            # As many medians as there were nulls stand between the smaller and the greater values.
            n, nulls, median = self.counts[c], self.nulls[c], medians[c][0]
            if i < n and self.values[c, i] < median:
                return self.values[c, i]
            if i >= nulls and not self.values[c, i - nulls] <= median:
                return self.values[c, i - nulls]
            return median

        return {c: [_quantile(lambda i: at(c, i), self.counts[c] + self.nulls[c], p) for p in probs] for c in cols}


def _values_at(values: DataFrame, wanted: dict[str, list[int]], counts: dict[str, int]) -> dict[tuple[str, int], float]:
    """``(column, place)`` to the value there, for those ``wanted`` places that the estimates come close to."""
    share = lambda c, i, off: min(max((i + 0.5) / counts[c] + off / ACCURACY, 0.0), 1.0)
    around = {c: [share(c, i, off) for i in at for off in (-2, 2)] for c, at in wanted.items()}
    near = values.agg(*[F.percentile_approx(c, shares, ACCURACY) for c, shares in around.items()]).first()
    ranges = {c: _joined(list(zip(found[::2], found[1::2]))) for c, found in zip(wanted, near)}

    below = [F.count_if(F.col(c) < F.lit(low)) for c, spans in ranges.items() for low, _ in spans]
    starts = iter(values.agg(*below).first())
    start = {(c, low): next(starts) for c, spans in ranges.items() for low, _ in spans}

    inside = {c: reduce(Column.__or__, [F.col(c).between(F.lit(low), F.lit(high)) for low, high in spans]) for c, spans in ranges.items()}
    kept = F.array(*[F.struct(F.lit(c).alias("of"), F.when(held, F.col(c)).alias("value")) for c, held in inside.items()])
    # Most rows have no value near a quantile and are left out before anything is made of them.
    close = values.where(reduce(Column.__or__, inside.values())).select(F.inline(kept)).where("value IS NOT NULL")
    weights = close.groupBy("of", "value").agg(F.count(F.lit(1)).alias("n"))
    span = reduce(
        lambda rest, r: F.when((F.col("of") == r[0]) & F.col("value").between(F.lit(r[1]), F.lit(r[2])), F.lit(r[1])).otherwise(rest),
        [(c, *r) for c, spans in ranges.items() for r in spans], F.lit(None).cast("double"),
    )
    # One row for each value near a quantile: a few thousandths of the rows at most.
    upto = F.sum("n").over(Window.partitionBy("of", "low").orderBy("value"))
    first = reduce(
        lambda rest, s: F.when((F.col("of") == s[0][0]) & (F.col("low") == F.lit(s[0][1])), F.lit(s[1])).otherwise(rest), start.items(), F.lit(0)
    )
    ordered = weights.withColumn("low", span).withColumn("upto", upto + first)
    holds = [(F.col("of") == c) & (F.col("upto") - F.col("n") <= i) & (F.col("upto") > i) for c, at in wanted.items() for i in at]
    rows = ordered.where(reduce(Column.__or__, holds)).collect()
    return {(r["of"], i): r["value"] for r in rows for i in wanted[r["of"]] if r["upto"] - r["n"] <= i < r["upto"]}


def _joined(ranges: list[tuple[float, float]]) -> list[tuple[float, float]]:
    """The ranges in order, with those that overlap made one."""
    joined: list[tuple[float, float]] = []
    for low, high in ranges:
        if joined and low <= joined[-1][1]:
            low, high = joined[-1][0], max(joined.pop()[1], high)
        joined.append((low, high))
    return joined


def _sorted_values(values: DataFrame, col: str, places: Sequence[int], n: int) -> dict[tuple[str, int], float]:
    pairs = values.select(F.lit(col).alias("g"), F.col(col).alias("v"))
    found = exact_quantiles_long(pairs, "g", "v", [i / max(n - 1, 1) for i in places]).first()
    return {(col, i): found[q] for i, q in zip(places, _names(places))}
