"""Activity sessions per entity: a new session at the first event and after every gap of at
least ``gap``; balanced when one entity is very large.

A row's session start is the latest session-opening row at or before it: a running maximum inside
the row's slice of the entity (see :mod:`txnflow.operators.slices`) or, before the slice's first
opening row, the last opening time of the entity's earlier slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnflow.functions.timecols import duration_micros, epoch_micros
from txnflow.operators.sequence import with_previous
from txnflow.operators.slices import CUT_SAMPLE, add_carried, cut_points, with_slice


def with_session_start(
    df: DataFrame, key: str = "account_id", ts: str = "txn_ts", order_id: str = "txn_id", gap: str = "30min",
    cut_sample: float = CUT_SAMPLE,
) -> DataFrame:
    """Add ``session_start``: the time of the first event of the row's session."""
    cuts = cut_points(df, [key], ts, order_id, cut_sample)
    previous = with_previous(df, [key], ts, order_id, [], prefix="_sp_", cuts=cuts)
    gap_us = epoch_micros(ts) - epoch_micros(f"_sp_{ts}")
    opens = F.coalesce(gap_us >= F.lit(duration_micros(gap)), F.lit(True))
    x = with_slice(previous, [key], cuts, epoch_micros(ts), F.col(order_id)).withColumn("_open_ts", F.when(opens, F.col(ts)))
    last = x.where("_cut").groupBy(key, "_slice").agg(F.max("_open_ts").alias("_last_open"))
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select(key, "_slice", F.max("_last_open").over(earlier).alias("_carry"))
    w = Window.partitionBy(key, "_slice").orderBy(F.col(ts), F.col(order_id)).rowsBetween(Window.unboundedPreceding, 0)
    out = add_carried(x.withColumn("_inside", F.max("_open_ts").over(w)), [key], carried)
    drop = [c for c in out.columns if c.startswith("_sp_")] + ["_open_ts", "_slice", "_cut", "_inside", "_carry"]
    return out.withColumn("session_start", F.coalesce("_inside", "_carry")).drop(*drop)


def sessions(df: DataFrame, key: str = "account_id", ts: str = "txn_ts", order_id: str = "txn_id",
             gap: str = "30min", amount: str = "amount", cut_sample: float = CUT_SAMPLE) -> DataFrame:
    """One row per session: key, session_start, session_end, txns and the exact amount sum."""
    started = with_session_start(df, key, ts, order_id, gap, cut_sample)
    return started.groupBy(key, "session_start").agg(
        F.max(ts).alias("session_end"), F.count(F.lit(1)).alias("txns"),
        F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(28,2)").alias("amount"),
    )
