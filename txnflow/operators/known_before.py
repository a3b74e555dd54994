"""What was already known about a transaction's account, customer or merchant when it happened.

A report makes an earlier transaction known fraud from the moment it arrives, which may be months later.
Transactions and reports are laid on one timeline for each key value, and every transaction takes the
running totals of the reports before it. Long timelines are cut into slices (see
:mod:`txnflow.operators.slices`) and each slice starts from the totals of those before it, so the work is
linear and no key is too large for a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnflow.functions.timecols import epoch_micros, seconds_between
from txnflow.operators.slices import CUT_SAMPLE, add_carried, cut_points, with_slice


def known_before(
    df: DataFrame,
    keys: Sequence[str],
    known: str,
    amount: str,
    ts: str = "txn_ts",
    order_id: str = "txn_id",
    cut_sample: float = CUT_SAMPLE,
) -> DataFrame:
    """``order_id`` and, for every key column, ``{key}_count``, ``{key}_amount`` and ``{key}_last_s``.

    They cover the other rows of the same key whose time ``known`` lies strictly before the row's ``ts``:
    their number, the sum of their amounts (0 if none) and the seconds since the latest became known (null if
    none). Rows whose ``known`` is null are never counted. A row with a null key or time has no history.
    ``order_id`` must be unique.
    """
    places = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).cast("string").alias("key")) for k in keys])).alias("place")
    own = df.select(order_id, F.col(ts).alias("at"), F.lit(False).alias("report"), F.lit(None).cast(df.schema[amount].dataType).alias("money"), places)
    reports = df.where(F.col(known).isNotNull()).select(order_id, F.col(known).alias("at"), F.lit(True).alias("report"), F.col(amount).alias("money"), places)
    line = own.unionByName(reports.where("place.key IS NOT NULL")).select("*", "place.*").drop("place").withColumn("moment", F.lit(0))

    part = ["kind", "key"]
    # Cuts lie between moments, so that everything at one moment is in one slice.
    cuts = cut_points(line, part, "at", "moment", cut_sample)
    sliced = with_slice(line, part, cuts, epoch_micros("at"), F.col("moment"))
    latest = F.struct("at", order_id)
    totals = {
        "_count": lambda w: F.count(F.when(F.col("report"), 1)) if w is None else F.sum("_count").over(w),
        "_money": lambda w: F.sum("money") if w is None else F.sum("_money").over(w),
        "_latest": lambda w: F.max(F.when(F.col("report"), latest)) if w is None else F.max("_latest").over(w),
    }
    slices = sliced.where("_cut").groupBy(*part, "_slice").agg(*[f(None).alias(name) for name, f in totals.items()])
    earlier = Window.partitionBy(*part).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select(*part, "_slice", *[f(earlier).alias(f"_before{name}") for name, f in totals.items()])
    # A report at the row's own moment comes after it.
    w = Window.partitionBy(*part, "_slice").orderBy("at", "report", order_id).rowsBetween(Window.unboundedPreceding, -1)
    running = add_carried(sliced.withColumns({name: f(None).over(w) for name, f in totals.items()}), part, carried)
    seen = running.select(
        order_id, "kind", "report",
        (F.coalesce("_count", F.lit(0)) + F.coalesce("_before_count", F.lit(0))).alias("count"),
        (F.coalesce("_money", F.lit(0)) + F.coalesce("_before_money", F.lit(0))).alias("amount"),
        F.coalesce("_latest", "_before_latest").alias("latest"),
    )
    # The row's own report may precede it; the report before that one is then the latest of the others.
    found = seen.groupBy(order_id).agg(
        *[
            F.max(F.when((F.col("kind") == k) & (F.col("report") == on), F.struct("count", "amount", "latest"))).alias(f"{k}_{name}")
            for k in keys
            for on, name in ((False, "row"), (True, "report"))
        ]
    )
    rows = df.select(order_id, F.col(ts).alias("_at"), F.col(amount).alias("_own"), F.coalesce(F.col(known) < F.col(ts), F.lit(False)).alias("_early"), *keys)
    joined, out = rows.join(found, order_id), []
    for k in keys:
        early = F.col("_early") & F.col(k).isNotNull()
        row, latest = F.col(f"{k}_row"), F.col(f"{k}_row.latest")
        last = F.when(latest[order_id] == F.col(order_id), F.col(f"{k}_report.latest.at")).otherwise(latest["at"])
        out += [
            (row["count"] - F.when(early, 1).otherwise(0)).alias(f"{k}_count"),
            (row["amount"] - F.when(early, F.coalesce("_own", F.lit(0))).otherwise(0)).alias(f"{k}_amount"),
            seconds_between(last, F.col("_at")).alias(f"{k}_last_s"),
        ]
    return joined.select(order_id, *out)
