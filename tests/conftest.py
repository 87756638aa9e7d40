import os
from pathlib import Path

import pytest

from tests import building
from txnrisk.session import build_session


@pytest.fixture(scope="session")
def spark():
    # Use four cores and two attempts per task. A fractional-hour UTC offset exposes any dependence
    # on the session time zone. The jobs are too short to benefit from the JVM's optimising JIT.
    session = build_session(
        "txnrisk-tests",
        {
            "spark.master": "local[4,2]",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory) -> str:
    return building.write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("empty")
    return building.write_tables(output_dir, forest_nodes=building.SMALL_FOREST)
