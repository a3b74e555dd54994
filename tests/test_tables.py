"""The keyed micro-batch table: upserts, tombstones, replays and compaction."""

from pyspark.sql import functions as F

from txnflow.streaming.tables import KeyedTable


def rows(spark, data):
    return spark.createDataFrame(data, "k long, v string")


def current(table):
    return sorted((r.k, r.v) for r in table.read().collect())


def test_upserts_tombstones_and_compaction(spark, scratch):
    t = KeyedTable(spark, f"{scratch}/t", ["k"], compact_every=2)
    t.upsert(rows(spark, [(1, "a"), (2, "b")]), 0)
    t.replace_keys(rows(spark, [(1, "a2")]), spark.createDataFrame([(1,), (2,)], "k long"), ["k"], 1)
    assert current(t) == [(1, "a2")]
    t.upsert(rows(spark, [(3, "c")]), 2)  # compacts into a snapshot at batch 2
    t.upsert(rows(spark, [(3, "c")]), 2)  # a replayed batch changes nothing
    assert current(t) == [(1, "a2"), (3, "c")]
    t.upsert(rows(spark, [(1, "a3")]), 3)
    assert current(t) == [(1, "a3"), (3, "c")]
    assert spark.read.parquet(f"{scratch}/t/_snapshots/base=2").count() == 2
    t.upsert(rows(spark, [(2, "b2")]), 4)  # compacts again on top of the first snapshot
    assert current(t) == [(1, "a3"), (2, "b2"), (3, "c")]
    assert spark.read.parquet(f"{scratch}/t").where(F.col("batch") > 4).count() == 0
