import os
from pathlib import Path

import pytest

from loanloom.session import start_local_session
from loanloom.sources.files import Location
from tests.rough_tables import write_dirty_tables
from tests.support import settings

# Tests run many short jobs, which are fastest with the JVM's C1 compiler and shared codegen classes.
SHORT_JOB_SPARK_CONF = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms3g -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
    "spark.buffer.pageSize": "2m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark():
    session = start_local_session("loanloom-tests", settings=SHORT_JOB_SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def rough_dir(data_root, tmp_path_factory) -> str:
    """Return a directory with the smallest dataset plus a variety of dirty and edge-case rows."""
    output_dir = tmp_path_factory.mktemp("rough")
    write_dirty_tables(data_root / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path))


@pytest.fixture
def as_on_a_cluster(spark):
    """Disable auto-broadcast joins and shuffle partition coalescing so small tables behave like large ones."""
    cluster_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, cluster_conf):
        yield
