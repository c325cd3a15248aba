import os

import pytest

from linkatlas.session import build_session, configured
from tests.odd_tables import generate_edge_case_tables, generate_sparse_tables
from tests.support import write_snapshot

# Exercise the large-data code paths on small inputs: disable auto-broadcast joins, lower the hot key threshold, and
# disable shuffle partition coalescing.
LARGE_DATA_SETTINGS = {
    "spark.linkatlas.hotKeyRows": "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "3g",
        # On data this small, the overhead of the JVM's optimizing JIT compiler outweighs the speedup.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.buffer.pageSize": "1m",
        # Results must not depend on the session time zone, so run the tests in one far from UTC.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_snapshot():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_snapshot(spark, tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def sparse_snapshot(spark, tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("sparse"), **generate_sparse_tables())


@pytest.fixture(scope="session")
def empty_snapshot(spark, tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_snapshot", "odd_snapshot"])
def snapshot(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(spark):
    with configured(spark, LARGE_DATA_SETTINGS):
        yield
