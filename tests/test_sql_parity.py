"""Jobs against the SQL that states their result, over the sf0.01 tables."""

import pytest

from tests.helpers import assert_same_rows, duck
from txnflow.plans import features, quality


def test_upsert_is_idempotent_and_order_free(spark, sf001, scratch):
    from txnflow.operators.curation import merge_latest
    from txnflow.plans.base import raw_txns

    raw = raw_txns(spark, sf001)
    later, earlier = raw.where("ingest_ts >= '2025-07-01'"), raw.where("ingest_ts < '2025-07-01'")
    path = f"{scratch}/curated"
    merge_latest(spark, path, later)
    merge_latest(spark, path, earlier)
    merge_latest(spark, path, later)
    got = spark.read.parquet(path).drop("event_date").toPandas()
    want = duck(sf001).sql(quality.UPSERT_TRANSACTIONS_SQL).df()
    assert_same_rows(got, want)
