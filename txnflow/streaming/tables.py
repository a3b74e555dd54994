"""Tables written from micro-batches."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from txnflow.session import materialize

BATCH = "batch"
DELETED = "_deleted"


class KeyedTable:
    """A table upserted by key from micro-batches and read as the latest row per key.

    A micro-batch writes its new and changed rows (and tombstones for rows that no longer
    exist) into its own ``batch=<id>`` folder, overwriting that folder if the batch is replayed
    after a failure. Reading keeps, per key, the row of the greatest batch and drops
    tombstones. Every ``compact_every`` batches the current rows are written as a snapshot in a
    folder of their own and recorded as the base; reads take the base snapshot plus the later
    batch folders, skipping older folders by partition pruning. A replayed batch never touches
    a snapshot.
    (A table format with MERGE would replace the per-batch folders.)
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], compact_every: int = 20):
        self.spark, self.path, self.keys = spark, path.rstrip("/"), list(keys)
        self.compact_every = compact_every

    def _base(self) -> int | None:
        try:
            row = self.spark.read.parquet(f"{self.path}/_base").agg(F.max("base")).first()
            return row[0]
        except AnalysisException:
            return None

    def _snapshot(self, base: int) -> str:
        return f"{self.path}/_snapshots/base={base}"

    def _all(self) -> DataFrame | None:
        base = self._base()
        try:
            df = self.spark.read.parquet(self.path)
        except AnalysisException:
            df = None
        if base is None:
            return df
        snap = self.spark.read.parquet(self._snapshot(base)).withColumn(BATCH, F.lit(base))
        later = df.where(F.col(BATCH) > base) if df is not None else None
        return snap if later is None else snap.unionByName(later.select(*snap.columns))

    def _maybe_compact(self, batch_id: int) -> None:
        if self.compact_every <= 0 or batch_id == 0 or batch_id % self.compact_every:
            return
        snapshot = self.read()
        if snapshot is None:
            return
        # Materialised first: the snapshot is read from the folders it is about to join.
        snapshot = snapshot.withColumn(DELETED, F.lit(False)).checkpoint(eager=True)
        snapshot.write.mode("overwrite").parquet(self._snapshot(batch_id))
        self.spark.createDataFrame([(batch_id,)], "base long").write.mode("overwrite").parquet(f"{self.path}/_base")

    def read(self, before_batch: int | None = None, include_deleted: bool = False) -> DataFrame | None:
        df = self._all()
        if df is None:
            return None
        if before_batch is not None:
            df = df.where(F.col(BATCH) < before_batch)
        w = Window.partitionBy(*self.keys).orderBy(F.desc(BATCH))
        latest = df.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")
        if not include_deleted:
            latest = latest.where(~F.col(DELETED))
        return latest.drop(BATCH)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Write ``rows`` as the current version of their keys."""
        rows.withColumn(DELETED, F.lit(False)).write.mode("overwrite").parquet(f"{self.path}/{BATCH}={batch_id}")
        self._maybe_compact(batch_id)

    def replace_keys(self, fresh: DataFrame, scope: DataFrame, scope_cols: Sequence[str], batch_id: int) -> None:
        """Write ``fresh`` as the complete current rows for every scope value in ``scope``:
        earlier rows of those scopes missing from ``fresh`` get tombstones."""
        fresh = fresh.withColumn(DELETED, F.lit(False))
        old = self.read(before_batch=batch_id)
        parts = [fresh]
        if old is not None:
            # Written and compared with the earlier rows, so worked out once.
            parts[0] = fresh = materialize(fresh)
            old_in_scope = old.join(scope, _null_safe(old, scope, scope_cols), "left_semi")
            gone = old_in_scope.join(fresh.select(*self.keys), _null_safe(old_in_scope, fresh, self.keys), "left_anti")
            parts.append(gone.select(*fresh.columns).withColumn(DELETED, F.lit(True)))
        out = reduce(lambda a, b: a.unionByName(b), parts)
        out.write.mode("overwrite").parquet(f"{self.path}/{BATCH}={batch_id}")
        self._maybe_compact(batch_id)


def _null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str]):
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])
