import os
from pathlib import Path

import pytest

from millrace import build_session
from tests import odd_tables
from tests.builders import Inbox


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Queries on small inputs finish before the JVM's optimizing JIT compiler would pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a fractional-hour UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("millrace-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("odd")
    odd_tables.write(spark, edge_case_dir)
    return str(edge_case_dir)


@pytest.fixture(params=["data_dir", "odd_dir"])
def tables(request):
    """Parametrize a test over both table directories: the sample data and the handwritten edge cases."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def inbox(spark, tmp_path):
    """Return a factory that creates an empty landing directory for the given table."""
    return lambda table="access_lines": Inbox(spark, tmp_path, table)
