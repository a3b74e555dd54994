"""Plan checks: built-in expressions only, pruned scans, and a bounded number of exchanges."""

import re

import pytest

from txnflow.plans import features, repeats


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")  # print scan schemas in full
    plan = plan_of(repeats.repeat_sweep(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("merchant_name" not in s and "card_cvv" not in s for s in schemas)
    assert all("amount" in s and "ingest_ts" in s for s in schemas)
