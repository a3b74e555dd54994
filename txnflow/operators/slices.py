"""Cutting the rows of each key, in time order, into slices that one task can hold.

All keys lie one after another in (key, time, id) order. Cut points divide that line into parts of
about equal size, so a key with few rows is hardly ever cut and one with a third of the table is cut
in many places. Operators work on each slice of a key separately and carry a few values from slice
to slice. Where the cuts lie changes the work of each task, never a result, so they are placed by a
sample of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from txnflow.functions.timecols import epoch_micros
from txnflow.session import materialize

CUT_SAMPLE = 0.01
MAX_CUTS = 1000


def cut_points(df: DataFrame, keys: Sequence[str], ts: str, order_id: str, sample: float = CUT_SAMPLE) -> list[Row]:
    """``(*keys, micros, id)`` of each cut: as many as there are shuffle partitions, :data:`MAX_CUTS` at most.

    ``sample`` is the share of rows that places the cuts; 0 makes none."""
    if sample <= 0:
        return []
    parts = min(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_CUTS)
    rows = df.select(*keys, epoch_micros(ts).alias("_cut_micros"), F.col(order_id).alias("_cut_id"))
    if sample < 1:
        rows = rows.sample(sample, seed=1)
    ranged = rows.repartitionByRange(parts, *rows.columns).withColumn("_part", F.spark_partition_id())
    return ranged.groupBy("_part").agg(F.min(F.struct(*rows.columns)).alias("cut")).select("cut.*").collect()


def with_slice(df: DataFrame, keys: Sequence[str], cuts: Sequence[Row], micros: Column, order_id: Column) -> DataFrame:
    """Add ``_slice``, the number of the key's cuts at or before ``(micros, order_id)``, and ``_cut``,
    whether the key has any. Null keys are equal to each other."""
    by_key: dict[tuple, list[tuple]] = {}
    for cut in cuts:
        by_key.setdefault(tuple(cut[: len(keys)]), []).append(tuple(cut[len(keys) :]))
    fields = [f"_cut_{i} {df.schema[k].dataType.simpleString()}" for i, k in enumerate(keys)]
    at = F.struct(micros.alias("micros"), order_id.alias("id"))
    id_type = df.select(order_id).schema[0].dataType.simpleString()
    table = df.sparkSession.createDataFrame(
        [(*key, places) for key, places in by_key.items()], ", ".join([*fields, f"_cuts array<struct<micros:bigint,id:{id_type}>>"])
    )
    return (
        df.join(F.broadcast(table), same_values(df, keys, table, [f"_cut_{i}" for i in range(len(keys))]), "left")
        .withColumn("_cut", F.col("_cuts").isNotNull())
        .withColumn("_slice", F.when(F.col("_cut"), F.size(F.filter("_cuts", lambda cut: cut <= at))).otherwise(0))
        .drop("_cuts", *table.columns)
    )


def add_carried(df: DataFrame, keys: Sequence[str], carried: DataFrame) -> DataFrame:
    """Join ``carried``, which has a row for some slices of cut keys and so at most two for each cut."""
    names = [*keys, "_slice"]
    renamed = materialize(carried).withColumnsRenamed({c: f"_of_{c}" for c in names})
    joined = df.join(F.broadcast(renamed), same_values(df, names, renamed, [f"_of_{c}" for c in names]), "left")
    return joined.drop(*[f"_of_{c}" for c in names])


def same_values(left: DataFrame, names: Sequence[str], right: DataFrame, others: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[a].eqNullSafe(right[b]) for a, b in zip(names, others)])
