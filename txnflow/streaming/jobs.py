"""The streaming jobs. Each ``start_*`` returns a running StreamingQuery; each ``read_*``
returns the job's result table.

``available_now=True`` processes what has arrived and stops (a scheduled run); otherwise the
query keeps running on a processing-time trigger. Restarting with the same checkpoint folder
resumes after the last committed micro-batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.utils import AnalysisException

from txnflow.functions.timecols import MICROS_PER_SECOND, duration_micros, epoch_micros
from txnflow.operators import repeats as R
from txnflow.operators import reversals as V
from txnflow.operators.curation import PARTITION_COL, merge_latest
from txnflow.operators.rolling import add_rolling_time
from txnflow.operators.sessions import sessions
from txnflow.session import materialize, work_path
from txnflow.sources import feeds as D
from txnflow.streaming.tables import KeyedTable

REVERSAL_KEY = ["account_id", "merchant_id", "amount"]


def _run(writer: DataStreamWriter, checkpoint: str, available_now: bool, interval: str = "30 seconds") -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


# ------------------------------------------------------------------ curation


def start_curation(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Upsert each micro-batch into the curated table (latest ingest_ts per txn_id, partitioned
    by event date). Merging is idempotent, so a replayed batch changes nothing."""

    def batch(df: DataFrame, batch_id: int) -> None:
        merge_latest(df.sparkSession, table, df)

    return _run(stream.writeStream.foreachBatch(batch), checkpoint, available_now)


def read_curated(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).drop("event_date")


# ------------------------------------------------------------------ delivery delay


def start_late_arrivals(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Per event date: rows, rows more than an hour and more than a day late, worst delay.
    The state is one row per date; each micro-batch rewrites the (small) complete result."""
    delay = epoch_micros("ingest_ts") - epoch_micros("txn_ts")
    agg = stream.groupBy(F.to_date("txn_ts").alias("event_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > F.lit(3600 * MICROS_PER_SECOND)).alias("late_rows"),
        F.count_if(delay > F.lit(86400 * MICROS_PER_SECOND)).alias("very_late_rows"),
        (F.max(delay).cast("double") / MICROS_PER_SECOND).alias("max_delay_s"),
    )

    def batch(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(table)

    return _run(agg.writeStream.outputMode("complete").foreachBatch(batch), checkpoint, available_now)


def read_late_arrivals(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(
        "event_date", F.col("rows").cast("bigint"), F.col("late_rows").cast("bigint"),
        F.col("very_late_rows").cast("bigint"), "max_delay_s",
    )


# ------------------------------------------------------------------ incremental per-key jobs


def _incremental(
    stream: DataFrame, columns: Sequence[str], events: str, checkpoint: str, available_now: bool,
    on_batch: Callable[[DataFrame, DataFrame, int], None],
) -> StreamingQuery:
    """Merge each micro-batch into the curated event table, then let ``on_batch`` recompute the
    results that the batch changes from the curated events.

    The event table is the job's own store: it keeps the transaction's id and times and those
    ``columns`` that the results are made from.

    ``on_batch`` gets the arriving rows together with the stored versions of the same transactions,
    since a new version may have left another account, merchant or time. Those versions are written
    beside the stream's progress before the merge, so that a batch repeated after it still has them.
    """

    def batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        df = df.persist()
        try:
            path = f"{checkpoint}/replaced/{batch_id}"
            replaced, stored = _read_or_none(spark, path), _read_or_none(spark, events)
            if replaced is None:
                old = df.limit(0) if stored is None else _stored_versions(stored, df).select(*df.columns)
                old.write.mode("overwrite").parquet(path)
                replaced = spark.read.parquet(path)
            merge_latest(spark, events, df, replaced=replaced)
            on_batch(df.unionByName(replaced), spark.read.parquet(events), batch_id)
        finally:
            df.unpersist()

    kept = stream.select("txn_id", "txn_ts", "ingest_ts", *columns)
    return _run(kept.writeStream.foreachBatch(batch), checkpoint, available_now)


def _stored_versions(stored: DataFrame, arriving: DataFrame) -> DataFrame:
    """The rows of ``stored`` whose transactions arrive again.

    Few do, so only ids are compared at first."""
    found = _written(stored.select("txn_id").join(arriving.select("txn_id"), "txn_id", "left_semi"), "resent")
    return stored.join(found, "txn_id", "left_semi")


def _written(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` as a table of their own. Its size tells Spark whether it must shuffle what is joined with them."""
    path = work_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _near_changes(changed: DataFrame, events: DataFrame, reach_us: int) -> tuple[DataFrame, Column]:
    """The events on the dates that decide results near ``changed``, and the condition for those to be decided anew.

    A change reaches results up to ``reach_us`` after it, and each result depends on events up to ``reach_us`` before
    it. Only these dates are read from the event table."""
    days = -(-reach_us // duration_micros("1D"))
    touched = [r[0] for r in changed.select(F.to_date("txn_ts")).distinct().collect() if r[0] is not None]
    decided = {d + dt.timedelta(i) for d in touched for i in range(days + 1)}
    needed = {d - dt.timedelta(i) for d in decided for i in range(days + 1)}
    near = events.where(F.col(PARTITION_COL).isin(sorted(needed))).drop(PARTITION_COL)
    return near, F.to_date("txn_ts").isin(sorted(decided))


def sessions_of(events: DataFrame, gap: str = "30min") -> DataFrame:
    """Activity sessions per account (see :mod:`txnflow.operators.sessions`)."""
    return sessions(events, "account_id", "txn_ts", "txn_id", gap)


def start_sessions(
    stream: DataFrame, events: str, table: str, checkpoint: str, gap: str = "30min", available_now: bool = True
) -> StreamingQuery:
    """Sessions near the events a micro-batch brings are recomputed and replace the old ones.

    Only sessions within ``gap`` of a touched account's new events can change: the batch takes
    the account's time span of new events, widens it to the stored sessions that reach within
    ``gap`` of it, re-sessionises the curated events inside, and replaces just those sessions.
    The event before the span is more than ``gap`` earlier, so the first event inside starts a
    session, as it does over the whole history.
    """
    gap_us = duration_micros(gap)

    def on_batch(changed, ev, batch_id):
        spark = changed.sparkSession
        table_ = KeyedTable(spark, table, ["account_id", "session_start"])
        span = changed.groupBy("account_id").agg(F.min("txn_ts").alias("_lo"), F.max("txn_ts").alias("_hi"))
        old = table_.read(before_batch=batch_id)
        if old is not None:
            near = old.join(span, "account_id").where(
                (epoch_micros("session_end") >= epoch_micros("_lo") - F.lit(gap_us))
                & (epoch_micros("session_start") <= epoch_micros("_hi") + F.lit(gap_us))
            )
            scope = near.select("account_id", "session_start")
            widened = near.groupBy("account_id").agg(
                F.min("session_start").alias("_slo"), F.max("session_end").alias("_shi")
            )
            span = span.join(widened, "account_id", "left").select(
                "account_id",
                F.least("_lo", F.coalesce("_slo", "_lo")).alias("_lo"),
                F.greatest("_hi", F.coalesce("_shi", "_hi")).alias("_hi"),
            )
        else:
            scope = spark.createDataFrame([], "account_id long, session_start timestamp_ntz")
        inside = ev.drop(PARTITION_COL).join(span, "account_id").where(
            (F.col("txn_ts") >= F.col("_lo")) & (F.col("txn_ts") <= F.col("_hi"))
        ).drop("_lo", "_hi")
        fresh = sessions_of(materialize(inside), gap)
        table_.replace_keys(fresh, scope, ["account_id", "session_start"], batch_id)

    return _incremental(stream, ["account_id", "amount"], events, checkpoint, available_now, on_batch)


def read_sessions(spark: SparkSession, table: str) -> DataFrame:
    t = KeyedTable(spark, table, ["account_id", "session_start"]).read()
    return t.select("account_id", "session_start", "session_end", F.col("txns").cast("bigint"), "amount")


def start_repeat_alerts(
    stream: DataFrame, events: str, table: str, checkpoint: str, threshold_s: float = 60, available_now: bool = True
) -> StreamingQuery:
    """Repeat alerts near the events a micro-batch brings are recomputed; an alert that a late
    row invalidates is withdrawn.

    An alert needs the immediately previous row of the pair to be less than ``threshold_s``
    earlier, so new rows spanning [lo, hi] can only change the alerts of rows in
    [lo, hi + threshold], and those depend only on rows from lo - threshold on. Each batch
    re-reads just that slice of each touched (account, merchant) pair, on the dates near its rows.
    """
    pair = ["account_id", "merchant_id"]
    t_us = int(round(threshold_s * MICROS_PER_SECOND))

    def on_batch(changed, ev, batch_id):
        span = changed.groupBy(*pair).agg(
            (epoch_micros(F.min("txn_ts")) - F.lit(t_us)).alias("_from"),
            (epoch_micros(F.max("txn_ts")) + F.lit(t_us)).alias("_to"),
        )
        ev, decided = _near_changes(changed, ev, t_us)
        near = ev.join(span, pair).where(
            (epoch_micros("txn_ts") >= F.col("_from")) & (epoch_micros("txn_ts") <= F.col("_to"))
        )
        lo_edge = F.col("_from") + F.lit(t_us)
        x = R.with_gap_and_same_amount(materialize(near))
        judged = materialize(x.where(decided & (epoch_micros("txn_ts") >= lo_edge)))
        alerts = judged.where(R.repeat_condition(threshold_s)).select(
            "txn_id", "previous_txn_id", "account_id", "merchant_id", "amount", "gap_s"
        )
        KeyedTable(changed.sparkSession, table, ["txn_id"]).replace_keys(
            alerts, judged.select("txn_id"), ["txn_id"], batch_id
        )

    return _incremental(stream, [*pair, "amount"], events, checkpoint, available_now, on_batch)


def read_repeat_alerts(spark: SparkSession, table: str) -> DataFrame:
    return KeyedTable(spark, table, ["txn_id"]).read().select(
        "txn_id", "previous_txn_id", "account_id", "merchant_id", "amount", "gap_s"
    )


def start_reversal_matching(stream: DataFrame, events: str, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Reversal pairs of the keys a micro-batch touches (new rows' keys and the keys of the
    versions they replace) are recomputed, whichever side arrived first. Few keys have a reversal, so
    these are found first and only their transactions are compared."""

    def on_batch(changed, ev, batch_id):
        touched = changed.select(*REVERSAL_KEY).distinct()
        same_key = lambda rows, keys: [rows[k].eqNullSafe(keys[k]) for k in REVERSAL_KEY]
        reversals = ev.where(F.col("txn_type") == V.REVERSAL).select(*REVERSAL_KEY).distinct()
        found = _written(reversals.join(touched, same_key(reversals, touched), "left_semi"), "reversed")
        scoped = ev.join(found, same_key(ev, found), "left_semi")
        pairs = V.reversed_pairs(scoped).select("txn_id", "reversal_txn_id", *REVERSAL_KEY)
        KeyedTable(changed.sparkSession, table, ["txn_id", "reversal_txn_id"]).replace_keys(
            pairs, touched, REVERSAL_KEY, batch_id
        )

    return _incremental(stream, [*REVERSAL_KEY, "txn_type"], events, checkpoint, available_now, on_batch)


def read_reversal_pairs(spark: SparkSession, table: str) -> DataFrame:
    return KeyedTable(spark, table, ["txn_id", "reversal_txn_id"]).read().select(
        "txn_id", "reversal_txn_id", *REVERSAL_KEY
    )


def start_rolling_spend(
    stream: DataFrame, events: str, table: str, checkpoint: str, window: str = "1D", available_now: bool = True
) -> StreamingQuery:
    """Per account spend over the trailing ``window``, kept current per transaction: a micro-batch
    recomputes the rows of the touched accounts up to one window after its events, reading one
    window further back for their frames."""
    width = duration_micros(window)

    def on_batch(changed, ev, batch_id):
        since = changed.groupBy("account_id").agg(F.min("txn_ts").alias("_from"))
        ev, decided = _near_changes(changed, ev, width)
        scoped = ev.join(since, "account_id").where(
            epoch_micros("txn_ts") > epoch_micros("_from") - F.lit(width)
        )
        rolled = add_rolling_time(materialize(scoped), ["account_id"], "amount", window, "_spend", outputs=("sum", "count"))
        fresh = rolled.where(decided & (F.col("txn_ts") >= F.col("_from"))).select(
            "txn_id", "account_id", "txn_ts",
            F.col("_spend_sum").cast("decimal(28,2)").alias("spend_1d"),
            F.col("_spend_count").alias("count_1d"),
        )
        KeyedTable(changed.sparkSession, table, ["txn_id"]).upsert(fresh, batch_id)

    return _incremental(stream, ["account_id", "amount"], events, checkpoint, available_now, on_batch)


def read_rolling_spend(spark: SparkSession, table: str) -> DataFrame:
    return KeyedTable(spark, table, ["txn_id"]).read().select("txn_id", "account_id", "txn_ts", "spend_1d", "count_1d")


# ------------------------------------------------------------------ landed files


def start_landed_files(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Load each newly landed file's lines: records and quarantined lines go to their tables,
    the file names to a log. The file source's checkpoint makes every file load once."""

    def batch(df: DataFrame, batch_id: int) -> None:
        feed = df.withColumn("landed_ts", F.lit(None).cast("timestamp_ntz")).persist()
        try:
            good = D.good_records(feed).select(
                "file_name", "line_no", "txn_id", "account_id", "txn_ts", "amount", "merchant_id", "txn_type"
            )
            good.write.mode("overwrite").parquet(f"{out}/records/batch={batch_id}")
            D.bad_lines(feed).write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}")
            feed.select("file_name").distinct().write.mode("overwrite").parquet(f"{out}/files/batch={batch_id}")
        finally:
            feed.unpersist()

    return _run(lines.writeStream.foreachBatch(batch), checkpoint, available_now)


def read_landed_records(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/records").drop("batch")
