"""Pairs of opening and closing rows, each closing row taking the latest opening one that is still free.

This is how brackets match. Along a key's rows, an opening row lifts the number of open ones by one and a closing row
lowers it. Openings and closings between the same two heights alternate, so a closing row's partner is simply the row
before it at its height, and a closing row without one is an orphan. Running totals and previous rows are both taken
in slices, so one key may hold any share of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.operators.cumulative import with_running_totals
from txnflow.operators.sequence import with_previous
from txnflow.session import materialize


def latest_open_pairs(
    df: DataFrame, keys: Sequence[str], opens: Column, closes: Column, ts: str = "txn_ts", order_id: str = "txn_id"
) -> DataFrame:
    """``opened, closed``: the ids of each pair. Rows are taken by ``ts``, then ``order_id``, within equal ``keys``.

    Null keys are equal to each other. ``order_id`` must be unique; no id is in two pairs.
    """
    step = F.when(opens, 1).when(closes, -1)
    steps = df.select(F.struct(*keys).alias("place"), F.struct(ts, order_id).alias("moment"), step.alias("step")).where("step IS NOT NULL")
    # Most keys have no closing row at all.
    closing = steps.where("step = -1").select(F.col("place").alias("closing")).distinct()
    heights = with_running_totals(steps.join(closing, F.col("place") == F.col("closing"), "left_semi"), "place", "moment", ["step"])
    level = F.col("step_upto") + F.when(F.col("step") == -1, 1).otherwise(0)
    crossings = materialize(heights.select("place.*", "moment.*", "step", level.alias("level")))
    before = with_previous(crossings, [*keys, "level"], ts, order_id, ["step"])
    return before.where("step = -1 AND prev_step = 1").select(F.col(f"prev_{order_id}").alias("opened"), F.col(order_id).alias("closed"))
