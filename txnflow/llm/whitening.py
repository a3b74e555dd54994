"""Whitening of embeddings: their covariance from the different vectors only, weighted by how often each occurs.

Vectors are first put on a grid of whole numbers, so equal ones can be grouped and all sums are exact.
Each different vector is centred, multiplied into the covariance with its number of copies as weight (or
with one, so that copies do not tilt the axes), whitened once, and joined back to its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.session import materialize
from txnflow.sources.tables import read_table

STEPS_PER_UNIT = 1024
OFFSET = 100_000
COMPONENTS = 8
BLOCK = 4096


class Fit(NamedTuple):
    """What whitening needs: number and sums of the fitted vectors, and the axes with their variances."""

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def distinct_vectors(rows: DataFrame, vector_col: str) -> tuple[DataFrame, DataFrame]:
    """``row, key`` for every usable row, and ``key, x, copies`` for every different vector on the grid.

    Vectors with null or non-finite entries are left out, empty ones too, and so are those that differ in length
    from the majority. ``key`` is the SHA-256 of the vector's numbers.
    """
    entries = F.transform(vector_col, lambda c: c.cast("double"))
    finite = F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    valid = rows.where(F.coalesce(finite, F.lit(False)) & (F.size(vector_col) > 0))
    common = valid.groupBy(F.size(vector_col).alias("width")).count().orderBy(F.desc("count"), "width").first()
    grid = F.transform(entries, lambda c: F.floor(c * STEPS_PER_UNIT) + OFFSET)
    placed = valid.where(F.size(vector_col) == (common["width"] if common else 0)).select(F.struct("*").alias("row"), grid.alias("x"))
    keyed = placed.withColumn("key", F.unhex(F.sha2(F.array_join(F.col("x").cast("array<string>"), ",").cast("binary"), 256)))
    return keyed.select("row", "key"), keyed.groupBy("key").agg(F.any_value("x").alias("x"), F.count(F.lit(1)).alias("copies"))


def _blocks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Parts of a few thousand rows with their vectors as a matrix."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            part = batch.slice(start, BLOCK)
            yield part, part.column(column).flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)


def covariance(vectors: DataFrame, column: str, weight: Column, n: int, centre: np.ndarray) -> np.ndarray:
    """The weighted covariance of the vectors in ``column`` about ``centre``, with divisor ``n``.

    Every task adds up its own products; Spark adds those of all tasks cell by cell, so only one matrix is collected.
    """
    width = len(centre)
    rows, columns = np.triu_indices(width)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for part, x in _blocks(batches, "x"):
            centred = x - centre
            total += (centred * part.column("weight").to_numpy()[:, None]).T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(rows))), pa.array(total[rows, columns])], ["cell", "product"])

    parts = vectors.select(F.col(column).alias("x"), weight.cast("double").alias("weight")).mapInArrow(multiply, "cell long, product double")
    found = np.zeros(len(rows))
    for cell, product in parts.groupBy("cell").agg(F.sum("product")).collect():
        found[cell] = product / n
    whole = np.zeros((width, width))
    whole[rows, columns] = whole[columns, rows] = found
    return whole


def fit(vectors: DataFrame, weight: Column, components: int = COMPONENTS) -> Fit | None:
    """Fit the axes of greatest variance to different vectors (column ``x``); None where there are none.

    Axes along which the vectors do not vary are left out, so there may be fewer than ``components``.
    """
    places = vectors.select(weight.cast("decimal(38,0)").alias("w"), F.posexplode("x").alias("place", "value"))
    totals = places.groupBy("place").agg(F.sum("w").alias("n"), F.sum(F.col("w") * F.col("value").cast("decimal(19,0)")).alias("total"))
    found = totals.orderBy("place").collect()
    if not found:
        return None
    n, sums = int(found[0]["n"]), [int(row["total"]) for row in found]
    matrix = covariance(vectors, "x", weight, n, np.array([s / n for s in sums]))
    variances, axes = np.linalg.eigh(matrix)
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > np.trace(matrix) * len(sums) * np.finfo(float).eps]
    return Fit(n, sums, axes[:, order], variances[order], variances[order] / np.trace(matrix))


def deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int]:
    """The exact sum over each row of ``(n * x - sums) ** 2``, also where it exceeds 64 bits."""
    centre = np.array([s // n for s in sums])
    reach = (int(np.abs(x - centre).max(initial=0)) + 1) * n
    exact = np.int64 if reach**2 * len(sums) < 1 << 63 else object
    # n * x - s = n * (x - s // n) - s % n keeps the numbers small.
    apart = (x - centre).astype(exact) * n - np.array([s % n for s in sums], dtype=exact)
    return [int(total) for total in (apart * apart).sum(axis=1)]


def whiten(vectors: DataFrame, model: Fit) -> DataFrame:
    """``key, copies, deviation, whitened``: each different vector along the axes, scaled to unit variance."""
    n, sums, axes, variances, _ = model
    scaled, centre = axes / np.sqrt(variances), np.array([s / n for s in sums])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _blocks(batches, "x"):
            found = (x - centre) @ scaled
            exact = pa.array([str(d) for d in deviations(x, n, sums)])
            columns = [part.column("key"), part.column("copies"), exact, pa.array(list(found), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "copies", "deviation", "whitened"])

    found = vectors.select("key", "copies", "x").mapInArrow(project, "key binary, copies long, deviation string, whitened array<double>")
    return found.withColumn("deviation", F.col("deviation").cast("decimal(38,0)"))


def whiten_rows(rows: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS, count_copies: bool = True) -> DataFrame:
    """``row, n, deviation, whitened, explained, identity_error`` for every row with a usable vector.

    ``row`` is the input row, so no column names can clash; repeated rows each give a row. ``whitened`` and
    ``explained`` are arrays over the axes by falling variance: the position along each, and its share of the
    whole variance. ``deviation`` is the exact squared distance from the mean times ``n`` squared, and
    ``identity_error`` the largest entry by which the whitened covariance differs from the identity. With
    ``count_copies`` false every different vector weighs one. An empty table gives an empty result.
    """
    keyed, vectors = distinct_vectors(rows, vector_col)
    vectors = materialize(vectors)
    weight = F.col("copies") if count_copies else F.lit(1)
    model = fit(vectors, weight, components)
    if model is None:
        model = Fit(1, [0], np.zeros((1, 0)), np.zeros(0), np.zeros(0))
    found = materialize(whiten(vectors, model))
    size = len(model.variances)
    means = [F.sum(F.get("whitened", F.lit(i)) * weight) / model.n for i in range(size)]
    centre = np.array(found.agg(*means).first() if size else [], dtype=float)
    error = np.abs(covariance(found, "whitened", weight, model.n, centre) - np.eye(size)).max(initial=0.0) if size else 0.0
    return keyed.join(found, "key").select(
        "row",
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.array(*map(F.lit, model.explained.tolist())).cast("array<double>").alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's position along the eight axes of greatest variance, one row for each axis."""
    rows = whiten_rows(read_table(spark, folder, "embeddings").select("vec_id", "embedding"))
    return rows.select("*", F.posexplode("whitened").alias("place", "position")).select(
        "row.vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        F.col("deviation").cast("long").alias("deviation"),
        F.col("position").alias("whitened"),
        F.get("explained", F.col("place")).alias("explained"),
        "identity_error",
    )
