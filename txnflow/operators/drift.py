"""How far the distribution of numeric columns has moved from one period to the next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnflow.operators.cumulative import with_running_totals
from txnflow.session import materialize


def drift_by_period(df: DataFrame, period: str, cols: Sequence[str]) -> DataFrame:
    """``period, feature, rows, null_share, earlier_null_share, drift`` for every period but the earliest.

    Each period is compared with all rows of earlier periods. ``drift`` is the greatest difference between the
    shares of values up to any point (the Kolmogorov-Smirnov distance); null where a side has no value. NaN
    counts as null; rows without a period are left out.

    All periods are read from one sort of the different values, with a running count for each period.
    """
    value = lambda c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), value(c).alias("value")) for c in cols])).alias("pair")
    counts = df.where(F.col(period).isNotNull()).select(F.col(period).alias("period"), pairs).groupBy("period", "pair.feature", "pair.value").agg(
        F.count(F.lit(1)).alias("n")
    )
    counts = materialize(counts)
    before = Window.partitionBy("feature").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    sizes = counts.groupBy("feature", "period").agg(F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("filled"))
    sizes = sizes.withColumns({f"earlier_{c}": F.sum(c).over(before) for c in ("rows", "filled")})
    periods = [row[0] for row in counts.select("period").distinct().orderBy("period").collect()]

    held = {f"_n{i}": F.sum(F.when(F.col("period") == F.lit(p), F.col("n")).otherwise(0)) for i, p in enumerate(periods)}
    values = counts.where("value IS NOT NULL").groupBy("feature", "value").agg(*[c.alias(name) for name, c in held.items()])
    running = with_running_totals(values, "feature", "value", list(held))
    upto = F.array(*[F.col(f"{c}_upto") for c in held])
    # Up to each value: the count of a period beside that of all periods before it.
    at = running.select("feature", upto.alias("upto")).select("feature", F.posexplode("upto").alias("i", "now"), "upto").select(
        "feature", "i", "now", F.aggregate(F.slice("upto", 1, F.col("i")), F.lit(0).cast("long"), lambda a, n: a + n).alias("then")
    )
    numbered = sizes.withColumn("i", F.row_number().over(Window.partitionBy("feature").orderBy("period")) - 1)
    share = lambda n, total: F.try_divide(F.col(n).cast("double"), F.col(total))
    apart = F.abs(share("now", "filled") - share("then", "earlier_filled"))
    drift = at.join(F.broadcast(numbered), ["feature", "i"]).groupBy("feature", "i").agg(F.max(apart).alias("drift"))
    missing = lambda side: (F.col(f"{side}rows") - F.col(f"{side}filled")).cast("double") / F.col(f"{side}rows")
    return numbered.where("i > 0").join(drift, ["feature", "i"], "left").select(
        F.col("period").alias(period), "feature", "rows", missing("").alias("null_share"), missing("earlier_").alias("earlier_null_share"), "drift"
    )
