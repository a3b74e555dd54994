"""Fraud scores for arriving transactions, from a saved model."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnflow.operators.scoring import Model
from txnflow.sources.tables import latest_versions

ALERT_SCORE = 0.05


def start_scoring(
    stream: DataFrame,
    model: Model,
    features: Callable[[DataFrame], DataFrame],
    table: str,
    checkpoint: str,
    alert_score: float = ALERT_SCORE,
    available_now: bool = True,
) -> StreamingQuery:
    """Score each arriving row once and write it below ``table``/scores, and those that reach ``alert_score``
    below ``table``/alerts.

    ``features`` adds the model's columns to the rows. A score depends on the model and its own row only, so the
    size of the micro-batches does not matter. Each batch has its own folder, which a repeated batch overwrites.
    """
    scored = model.transform(features(stream)).select("txn_id", "txn_ts", "ingest_ts", "score", (F.col("score") >= alert_score).alias("alert"))

    def batch(rows: DataFrame, batch_id: int) -> None:
        scores = f"{table}/scores/batch={batch_id}"
        rows.write.mode("overwrite").parquet(scores)
        rows.sparkSession.read.schema(rows.schema).parquet(scores).where("alert").write.mode("overwrite").parquet(f"{table}/alerts/batch={batch_id}")

    writer = scored.writeStream.option("checkpointLocation", checkpoint).foreachBatch(batch)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def read_scores(spark: SparkSession, table: str) -> DataFrame:
    """``txn_id, txn_ts, ingest_ts, score, alert``: each transaction's latest delivered version, whichever was read first."""
    return latest_versions(spark.read.parquet(f"{table}/scores")).select("txn_id", "txn_ts", "ingest_ts", "score", "alert")
