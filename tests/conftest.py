import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="txnflow-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("txnflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="txnflow-case-")


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


# Transactions made up for the tests: ties, a reversal, a null amount, an address check, a null type.
SMALL_ROWS = [
    (1, 1, ts("2024-01-01 00:00:00"), 10.0, "PURCHASE"),
    (2, 1, ts("2024-01-01 00:00:00"), 10.0, "PURCHASE"),
    (3, 1, ts("2024-01-01 00:01:00"), 10.0, "REVERSAL"),
    (4, 1, ts("2024-01-03 00:00:00"), 40.0, "PURCHASE"),
    (5, 1, ts("2024-01-03 12:00:00"), None, "PURCHASE"),
    (6, 2, ts("2024-01-01 00:00:00"), 0.0, "ADDRESS_VERIFICATION"),
    (7, 2, ts("2024-01-02 00:00:00"), 25.0, "REVERSAL"),
    (8, 2, ts("2024-01-07 00:00:00"), 5.0, None),
]
SMALL_SCHEMA = "txn_id long, account_id long, txn_ts timestamp_ntz, amount double, txn_type string"


@pytest.fixture()
def small(spark):
    return spark.createDataFrame(SMALL_ROWS, SMALL_SCHEMA)
