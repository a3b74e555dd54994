"""Transactions that arrive too late to count in the hourly totals, kept in a table of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnflow.functions.timecols import duration_micros, epoch_micros


def first_arrivals(stream: DataFrame, lateness: str) -> DataFrame:
    """Each transaction as it first arrived, with its hour, ``arrivals``, ``last_arrival`` and whether it is ``late``.

    It is late if it arrived after the end of its hour plus ``lateness``. The state holds each transaction's earliest
    arrival, so its own times alone decide, whatever else arrives, and re-sends are never transactions of their own.
    It grows with the number of transactions, as any of them may be sent again.
    """
    arrival = F.struct("ingest_ts", "merchant_id", "txn_ts", "amount", "is_fraud")
    found = stream.groupBy("txn_id").agg(F.min(arrival).alias("first"), F.count(F.lit(1)).alias("arrivals"), F.max("ingest_ts").alias("last_arrival"))
    first = found.select("txn_id", "first.*", "arrivals", "last_arrival")
    start = F.date_trunc("hour", "txn_ts").cast("timestamp_ntz")
    placed = first.withColumn("window_start", start).withColumn("window_end", F.timestamp_add("HOUR", F.lit(1), F.col("window_start")))
    late = epoch_micros("ingest_ts") > epoch_micros("window_end") + duration_micros(lateness)
    return placed.withColumn("late", F.coalesce(late, F.lit(False))).drop("txn_ts")


def start_late_transactions(stream: DataFrame, table: str, checkpoint: str, lateness: str = "1D", available_now: bool = True) -> StreamingQuery:
    """Write the transactions whose first arrival is later than the end of their hour plus ``lateness``.

    A transaction with several arrivals is written even if it is in time: an earlier batch may have taken a later
    arrival for the first.
    """

    def batch(rows: DataFrame, batch_id: int) -> None:
        rows.where("late OR arrivals > 1").drop("arrivals", "last_arrival").write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    writer = first_arrivals(stream, lateness).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(batch)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def read_late_transactions(spark: SparkSession, table: str) -> DataFrame:
    """The late transactions, each once."""
    earliest = Window.partitionBy("txn_id").orderBy("ingest_ts")
    rows = spark.read.parquet(table).withColumn("nth", F.row_number().over(earliest))
    return rows.where("nth = 1").where("late").drop("nth", "late", "batch")


def late_totals(late: DataFrame) -> DataFrame:
    """Number, money, frauds and last arrival of the late transactions by merchant and hour."""
    return late.groupBy("merchant_id", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("dropped"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("dropped_amount"),
        F.count_if("is_fraud").alias("dropped_frauds"),
        F.max("ingest_ts").alias("last_arrival"),
    )
