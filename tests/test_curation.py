"""Merging later versions into the curated table."""

from txnflow.operators.curation import merge_latest


def batch(spark, rows):
    return spark.createDataFrame(rows, "txn_id long, ts string, ingest_ts long, v string").selectExpr(
        "txn_id", "cast(ts as timestamp_ntz) txn_ts", "ingest_ts", "v"
    )


def test_versions_that_change_their_date(spark, scratch):
    path = f"{scratch}/moved"

    def merged(rows):
        merge_latest(spark, path, batch(spark, rows))
        return sorted((r.txn_id, r.v) for r in spark.read.parquet(path).collect())

    first = [(1, "2025-01-01 10:00:00", 1, "a"), (2, "2025-01-02 10:00:00", 1, "b"), (3, None, 1, "c"), (4, None, 1, "d")]
    assert merged(first) == [(1, "a"), (2, "b"), (3, "c"), (4, "d")]
    # The only row of a date moves to another one.
    moved = [(1, "2025-01-02 10:00:00", 2, "a2")]
    assert merged(moved) == [(1, "a2"), (2, "b"), (3, "c"), (4, "d")]
    assert merged(moved) == merged(first) == [(1, "a2"), (2, "b"), (3, "c"), (4, "d")]
    # Rows without a time stay together, and their partition can become empty too.
    assert merged([(5, None, 1, "e")]) == [(1, "a2"), (2, "b"), (3, "c"), (4, "d"), (5, "e")]
    dated = [(i, "2025-01-03 10:00:00", 3, "x") for i in (3, 4, 5)]
    assert merged(dated) == [(1, "a2"), (2, "b"), (3, "x"), (4, "x"), (5, "x")]


def test_each_date_is_written_by_one_task(spark, scratch):
    path, setting = f"{scratch}/cur", "spark.sql.adaptive.coalescePartitions.enabled"
    times = "timestamp_ntz'2025-01-01 00:00:00' + make_dt_interval(cast(id % 5 as int))"
    rows = spark.range(400).selectExpr("id AS txn_id", f"{times} AS txn_ts", f"{times} AS ingest_ts")
    spark.conf.set(setting, "false")
    try:
        for _ in range(2):
            merge_latest(spark, path, rows)
            assert len(spark.read.parquet(path).inputFiles()) == 5
    finally:
        spark.conf.unset(setting)
    assert spark.read.parquet(path).count() == 400
