import os
from pathlib import Path

import pytest

from tests.awkward_data import write_edge_case_data
from tillhouse.operators import facts, joins, keys
from tillhouse.session import build_session
from tillhouse.sources import months
from tillhouse.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session with a large UTC offset to expose time-zone-dependent results."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample warehouse (about 10,000 fact rows)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_data(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture(scope="class")
def as_if_large():
    """Lower the size thresholds so that small inputs use the query plans for large inputs."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(keys, "ONE_TASK_ROWS", -1)
        patch.setattr(facts, "MAX_BROADCAST_FINGERPRINTS", -1)
        patch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
        patch.setattr(months, "MIN_SALES_TO_SPLIT", 0)
        yield


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    previous_settings = []

    def set_conf(key: str, value) -> None:
        previous_settings.append((key, spark.conf.get(key)))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(previous_settings):
        spark.conf.set(key, value)
