"""Shared fixtures: the Spark session, sample data directories and a small test graph."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from tests.brute_force import SmallGraph
from tests.helpers import make_graph, session_settings, make_mixed_edges
from trigraph.plans import limits
from trigraph.session import build_session

# Lower the thresholds so that a few hundred edges exercise every code path meant for billions.
LOW_LIMITS_CONF = {
    limits.BROADCAST_ROWS.key: "0",
    limits.HOT_KEY_ROWS.key: "40",
    limits.TASK_ROWS.key: "600",
    limits.BUCKET_ROWS.key: "150",
    limits.FINISH_LINKS.key: "25",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("trigraph-tests", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def tight_limits(spark):
    with session_settings(spark, LOW_LIMITS_CONF):
        yield


@pytest.fixture(scope="session")
def samples_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(samples_root):
    return os.path.join(samples_root, "sf0.001")


@pytest.fixture(scope="session")
def larger_dir(samples_root):
    return os.path.join(samples_root, "sf0.01")


@pytest.fixture(scope="session")
def largest_dir(samples_root):
    return os.path.join(samples_root, "sf0.1")


@pytest.fixture(scope="session")
def larger_truth(larger_dir):
    edges = pq.read_table(f"{larger_dir}/raw_edges.parquet").to_pydict()
    return SmallGraph(zip(edges["src"], edges["dst"]))


@pytest.fixture
def tangled(spark):
    return make_graph(spark, make_mixed_edges())


@pytest.fixture(scope="session")
def tangled_truth():
    return SmallGraph(make_mixed_edges())
