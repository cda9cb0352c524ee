from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from jobloom.session import build_session
from tests.odd_tables import write_edge_case_tables
from tests.support import LARGE_SCALE_CONF, sample_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "jobloom-tests",
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # On inputs this small, the optimizing JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "4",
            # Use a large UTC offset to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def large_scale(spark) -> Iterator[None]:
    for key, value in LARGE_SCALE_CONF.items():
        spark.conf.set(key, value)
    yield
    for key in LARGE_SCALE_CONF:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd"])
def data_dir(request) -> str:
    """Provide the smallest sample dataset with default config, then the edge-case dataset with large-scale config."""
    if request.param == "sample":
        return sample_dir("sf0.001")
    request.getfixturevalue("large_scale")
    return request.getfixturevalue("odd_dir")
