"""Inputs that once ended a job: every damaged line, member and extreme id here is made up for the tests."""

import io
import statistics
import zipfile

import pytest
from pyspark.sql import functions as F

from txnflow.operators.profile import preview, profile_numeric


def test_profile_of_extreme_ids(spark):
    ids = [2**53, 2**53 + 1, 9 * 10**18, 9 * 10**18 + 3, -(2**63), 2**63 - 1, -5, None]
    df = spark.createDataFrame([(i,) for i in ids * 3], "id long")
    row = profile_numeric(df).first()
    own = [i for i in ids * 3 if i is not None]
    assert (row["count"], row.nunique, row.null_count) == (21, 7, 3)
    assert row["std"] == pytest.approx(statistics.stdev(own), rel=1e-12)
    assert profile_numeric(df, quantiles="approx").first()["std"] == row["std"]


def test_copies_of_a_row_are_drawn_on_their_own(spark):
    df = spark.range(40).selectExpr("id div 20 as id")
    drawn = [r.id for r in preview(df, seed=3).where("part = 'sample'").collect()]
    assert len(drawn) == 10 and set(drawn) == {0, 1}


def test_preview_does_not_depend_on_the_splits(spark):
    df = spark.range(2000).selectExpr("id % 700 AS id", "IF(id % 3 = 0, NULL, 'x') AS text")
    drawn = {tuple(sorted(map(str, preview(df.repartition(parts), seed=5).collect()))) for parts in (1, 3, 16)}
    assert len(drawn) == 1
    other = preview(df, seed=6).collect()
    assert tuple(sorted(map(str, other))) not in drawn and len(other) == 20


def test_preview_draws_copies_in_proportion(spark):
    df = spark.range(1000).selectExpr("IF(id < 500, -1, id) AS id")
    drawn = [r.id for seed in range(12) for r in preview(df, seed=seed, n=20).where("part = 'sample'").collect()]
    assert len(drawn) == 240 and 85 <= drawn.count(-1) <= 155
