"""Global positions in a total order without an unpartitioned window.

``row_number()`` over a window with no partition runs in a single task. Instead the rows are
range-partitioned on the order (so partition i holds only keys below partition i+1), sorted
within partitions and numbered locally; each partition's starting offset comes from a table of
per-partition counts whose size is the number of partitions, so broadcasting it is bounded.
The ranged rows are checkpointed once so the numbering and the counts see the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnflow.session import checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_global_position(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 0-based rank of each row in ``order`` over the whole table.

    ``order`` must be a total order (end it with a unique column) for the positions to be
    reproducible; ties otherwise get distinct positions in an arbitrary order.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), _LOCAL_BITS)
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + local).cast("bigint"))
        .drop("_pid", "_mid", "_offset")
    )
