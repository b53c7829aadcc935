import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (
        SparkSession.builder.master("local[4]")
        .appName("postlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="postlake-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_dir(test_data_dir):
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(test_data_dir, "odd")


@pytest.fixture(scope="session")
def sf_small(test_data_dir):
    return os.path.join(test_data_dir, "sf0.001")


@pytest.fixture(scope="session")
def deliveries(spark, odd_dir):
    """Valid deliveries of the odd feed, one per (partition, offset), as Python rows."""
    from postlake.operators import posts as post_ops
    from postlake.sources.tables import read_messages

    unique = {}
    for r in post_ops.valid_deliveries(read_messages(spark, odd_dir)).collect():
        unique[(r["partition"], r["offset"])] = r
    return list(unique.values())


@pytest.fixture(scope="session")
def current_rows(deliveries):
    """Current posts recomputed in Python: per id, the greatest (timestamp, partition, offset)."""
    latest = {}
    for r in deliveries:
        key = (r["timestamp"], r["partition"], r["offset"])
        if r["id"] not in latest or key > latest[r["id"]][0]:
            latest[r["id"]] = (key, r)
    return [r for _, r in latest.values()]
