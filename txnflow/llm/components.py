"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root``: for every node with an edge to another, the smallest node it can reach.

    ``edges`` has two long columns ``a`` and ``b`` without nulls. Each round links every node's
    larger neighbours to its smallest one, then its smaller neighbours (the alternating star
    method), so long chains shrink by about half each time and no node's neighbours are ever
    gathered in one row. Each round is written to the checkpoint folder, which bounds the work to
    redo after an executor is lost.
    """
    node, least = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    current = materialize(edges.where("a <> b").select(node, least).distinct())
    before = _state(current)
    while before[0]:
        both = current.unionByName(current.select(F.col("root").alias("node"), F.col("node").alias("root")))
        low = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low"))
        large = (
            both.where("root > node").join(low, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        ).distinct()
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        moved = large.join(low, "node").where("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        small = low.withColumnRenamed("low", "root").unionByName(moved).distinct()
        current = materialize(small)
        after = _state(current)
        if after == before:
            break
        before = after
    return current


def _state(edges: DataFrame) -> tuple:
    """Number of edges and an order-free sum over them; equal states mean nothing moved."""
    mixed = F.xxhash64("node", "root").cast("decimal(38,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(mixed)).first())
