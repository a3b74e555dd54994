"""Keeping a curated table of the latest version of each record.

The curated table is partitioned by event date. A merge looks up the dates of older versions of the
arriving keys, which reads the key column of the whole table, and then rewrites only the dates that
old or new versions lie in. A date whose last row moved away is left with an empty file. A row never replaces
a version with a later ``version`` value, so the result does not depend on batch boundaries or
order, and merging the same rows twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from txnflow.session import checkpoint_dir
from txnflow.sources.tables import latest_versions

PARTITION_COL = "event_date"
# The name Spark gives to the partition of null values.
NO_DATE = "__HIVE_DEFAULT_PARTITION__"


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def merge_latest(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    key: str = "txn_id",
    version: str = "ingest_ts",
    event_ts: str = "txn_ts",
    replaced: DataFrame | None = None,
) -> None:
    """Upsert ``batch`` into the curated parquet table at ``path``, keyed by ``key``.

    ``replaced`` may hold the stored versions of the arriving keys, so that they are not looked up again."""
    checkpoint_dir(spark)
    cols = batch.columns
    dated = batch.withColumn(PARTITION_COL, F.to_date(event_ts))
    writer_opts = {"partitionOverwriteMode": "dynamic"}
    if not _exists(spark, path):
        staged = latest_versions(dated, key, version)
        staged.hint("rebalance", PARTITION_COL).write.mode("overwrite").options(**writer_opts).partitionBy(PARTITION_COL).parquet(path)
        return
    current = spark.read.parquet(path)
    if replaced is None:
        replaced = current.join(batch.select(key), key, "left_semi")
    # Dates holding older versions of the arriving keys: one small list of dates.
    old_dates = {r[0] for r in replaced.select(F.to_date(event_ts)).distinct().collect()}
    dates = old_dates | {r[0] for r in dated.select(PARTITION_COL).distinct().collect()}
    chosen = F.col(PARTITION_COL).isin([d for d in dates if d is not None])
    touched = current.where(chosen | F.col(PARTITION_COL).isNull() if None in dates else chosen)
    merged = latest_versions(touched.select(*cols, PARTITION_COL).unionByName(dated), key, version)
    # Cut the lineage to the files about to be overwritten before writing over them.
    # Each date's rows lie together, or every task would write a file for every date.
    merged = merged.hint("rebalance", PARTITION_COL).checkpoint(eager=True)
    merged.write.mode("overwrite").options(**writer_opts).partitionBy(PARTITION_COL).parquet(path)
    # A partitioned write leaves alone the dates it has no rows for.
    emptied = old_dates - {r[0] for r in merged.select(PARTITION_COL).distinct().collect()}
    nothing = merged.drop(PARTITION_COL).limit(0)
    for date in emptied:
        nothing.write.mode("overwrite").parquet(f"{path}/{PARTITION_COL}={date or NO_DATE}")


def batches_by(df: DataFrame, column: str, boundaries: Sequence) -> list[DataFrame]:
    """Split rows into consecutive batches of ``column`` at the given boundaries."""
    out = []
    edges = [None, *boundaries, None]
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(column) >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col(column) < F.lit(hi))
        out.append(df.where(cond))
    return out
