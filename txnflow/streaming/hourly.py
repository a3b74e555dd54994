"""Hourly totals per merchant from arriving transactions, each hour written once when nothing can change it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnflow.functions.timecols import duration_micros, epoch_micros
from txnflow.streaming.late import first_arrivals, late_totals, read_late_transactions

ARRIVALS = (
    "txn_id long, ingest_ts timestamp_ntz, merchant_id long, amount decimal(18,2), is_fraud boolean, "
    "last_arrival timestamp_ntz, window_start timestamp_ntz, window_end timestamp_ntz, late boolean, batch long"
)
TOTALS = (
    "merchant_id long, window_start timestamp_ntz, window_end timestamp_ntz, txns long, amount decimal(28,2), frauds long, batch long"
)


def _totals(arrivals: DataFrame) -> DataFrame:
    once = arrivals.groupBy("txn_id").agg(F.min_by(F.struct("merchant_id", "window_start", "window_end", "amount", "is_fraud", "late"), "ingest_ts").alias("first"))
    counted = once.select("first.*").where("NOT late AND window_start IS NOT NULL")
    return counted.groupBy("merchant_id", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("txns"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("amount"),
        F.count_if("is_fraud").alias("frauds"),
    )


def _after(arrivals: DataFrame, finished_end) -> DataFrame:
    """Arrivals of hours that end after ``finished_end``. Files hold hours in order, so those of finished hours are skipped."""
    return arrivals if finished_end is None else arrivals.where(F.col("window_end") > F.lit(finished_end))


def start_hourly_totals(stream: DataFrame, table: str, checkpoint: str, lateness: str = "1D", available_now: bool = True) -> StreamingQuery:
    """Count each transaction once, by its first arrival, in the hour of its ``txn_ts``.

    It counts if it arrives by the end of its hour plus ``lateness``; its own times alone decide, so one dated far
    ahead drops no other. Micro-batches must come in order of arrival; within one, rows may lie in any order. An hour
    is written to ``table``/finished once later arrivals can no longer count in it. First arrivals, late ones included,
    are kept in ``table``/arrivals.
    """

    def batch(rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        rows.drop("arrivals").sortWithinPartitions("window_start").write.mode("overwrite").parquet(f"{table}/arrivals/batch={batch_id}")
        arrivals = spark.read.schema(ARRIVALS).parquet(f"{table}/arrivals").where(F.col("batch") <= batch_id)
        now = arrivals.where(F.col("batch") == batch_id).agg(F.max("last_arrival")).first()[0]
        done = None
        if batch_id:
            done = spark.read.schema(TOTALS).parquet(f"{table}/finished").where(F.col("batch") < batch_id).agg(F.max("window_end")).first()[0]
        closed = epoch_micros("window_end") + duration_micros(lateness) < epoch_micros(F.lit(now).cast("timestamp_ntz"))
        _totals(_after(arrivals, done).where(closed)).write.mode("overwrite").parquet(f"{table}/finished/batch={batch_id}")

    writer = first_arrivals(stream, lateness).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(batch)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def read_hourly_totals(spark: SparkSession, table: str) -> DataFrame:
    """Finished hours as written, and the others as they stand."""
    finished = spark.read.schema(TOTALS).parquet(f"{table}/finished").drop("batch")
    done = finished.agg(F.max("window_end")).first()[0]
    return finished.unionByName(_totals(_after(spark.read.schema(ARRIVALS).parquet(f"{table}/arrivals"), done)))


def read_dropped(spark: SparkSession, table: str) -> DataFrame:
    """Number, money, frauds and last arrival of the transactions that came too late, by merchant and hour."""
    return late_totals(read_late_transactions(spark, f"{table}/arrivals"))
