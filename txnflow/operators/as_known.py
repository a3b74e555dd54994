"""Totals over a trailing window as they were known at the time, beside the final ones.

A stored version of a transaction is the known one from its own arrival until the next version's, and lies in the
trailing window from its event until the window has passed. Both hold during one span of time, so each version adds
to its key's totals at the start of the span and is taken off at its end. One running total for each key then
answers every transaction, however many versions there are and however large the key is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnflow.functions.timecols import duration_micros, epoch_micros
from txnflow.operators.cumulative import with_running_totals

MEASURES = ("known_count", "known_amount", "final_count", "final_amount")


def totals_as_known(
    versions: DataFrame,
    window: str,
    key: str = "account_id",
    amount: str = "amount",
    ts: str = "txn_ts",
    order_id: str = "txn_id",
    arrival: str = "ingest_ts",
) -> DataFrame:
    """``order_id, key, ts, known_count, known_amount, final_count, final_amount``, one row for each ``order_id``.

    ``versions`` holds every delivered version. Each row of the result is a transaction by its latest version, at
    whose time ``t`` the other transactions of the same key are counted that lie after ``t - window`` and before
    ``t``: for the known totals by the version that arrived last before ``t``, for the final ones by the latest of
    all. Exact copies count once, null amounts as 0. A null key or time has no others. ``amount`` must be a decimal
    or whole number, since amounts are taken off again.
    """
    width = duration_micros(window)
    rows = versions.select(order_id, key, ts, epoch_micros(ts).alias("at"), epoch_micros(arrival).alias("arrived"), F.coalesce(amount, F.lit(0)).alias("money"))
    by_arrival = Window.partitionBy(order_id).orderBy("arrived")
    whole = by_arrival.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    dated = rows.dropDuplicates([order_id, "arrived"]).withColumns({
        "next": F.lead("arrived").over(by_arrival),
        "latest": F.last(F.struct(F.col(key).alias("key"), F.col("at"))).over(whole),
    }).withColumns({"since": F.greatest("at", "arrived") + 1, "until": F.least(F.col("at") + width, F.col("next") + 1)})
    # Of a transaction's own versions one at most was known at its time.
    own = (F.col("latest.key") == F.col(key)) & (F.col("latest.at") >= F.col("since")) & (F.col("latest.at") < F.col("until"))
    marked = dated.withColumns({
        "own_count": F.sum(F.when(own, 1).otherwise(0)).over(whole),
        "own_amount": F.sum(F.when(own, F.col("money")).otherwise(0)).over(whole),
    })

    none = F.lit(0)

    def point(at: Column, order: int, *measures: Column) -> Column:
        named = [m.cast(t).alias(name) for m, t, name in zip(measures, types, MEASURES)]
        return F.struct(at.alias("at"), F.lit(order).alias("order"), *named)

    money, money_type = F.col("money"), marked.schema["money"].dataType
    types = ("long", money_type, "long", money_type)
    known = F.col("since") < F.col("until")
    final = F.col("next").isNull()
    placed = F.col(key).isNotNull() & F.col("at").isNotNull()
    # At one moment, additions and removals come before the transactions that ask.
    points = F.array_compact(F.array(
        F.when(known & placed, point(F.col("since"), 0, F.lit(1), money, none, none)),
        F.when(known & placed, point(F.col("until"), 1, F.lit(-1), -money, none, none)),
        F.when(final & placed, point(F.col("at") + 1, 2, none, none, F.lit(1), money)),
        F.when(final & placed, point(F.col("at") + width, 3, none, none, F.lit(-1), -money)),
        F.when(final, point(F.col("at"), 4, none, none, none, none)),
    ))
    line = marked.select(order_id, key, ts, "arrived", "own_count", "own_amount", F.explode(points).alias("point")).select(
        F.struct(key).alias("place"), F.struct("point.at", "point.order", order_id, "arrived").alias("moment"),
        ts, "own_count", "own_amount", *[f"point.{m}" for m in MEASURES],
    )
    asked = with_running_totals(line, "place", "moment", MEASURES).where("moment.order = 4")
    alone = F.col(f"place.{key}").isNull() | F.col("moment.at").isNull()
    less = {"known_count": F.col("own_count"), "known_amount": F.col("own_amount")}
    return asked.select(
        f"moment.{order_id}", f"place.{key}", ts,
        *[F.when(alone, 0).otherwise(F.col(f"{m}_upto") - less.get(m, none)).alias(m) for m in MEASURES],
    )
