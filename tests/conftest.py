import logging
import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from doorstep.scaling.nearest import INLINE_SITES_CONF
from doorstep.scaling.skew import MIN_SLICE_ROWS_CONF
from doorstep.scaling.staging import BROADCAST_LIMIT_CONF
from doorstep.session import build_session, session_settings
from tests.support.harsh import write_adversarial_copy

# Force small test tables through the large-data code paths: broadcasting and inlining are disabled,
# and any key with a few dozen rows can count as a hot key.
LARGE_DATA_SETTINGS = {
    BROADCAST_LIMIT_CONF: "-1",
    MIN_SLICE_ROWS_CONF: "1",
    INLINE_SITES_CONF: "0",
}


def pytest_addoption(parser) -> None:
    parser.addoption(
        "--thorough",
        action="store_true",
        help="also run every job on skewed and on empty tables",
    )


def pytest_collection_modifyitems(config, items) -> None:
    if not config.getoption("--thorough"):
        config.hook.pytest_deselected(
            items=[item for item in items if item.get_closest_marker("thorough")]
        )
        items[:] = [item for item in items if not item.get_closest_marker("thorough")]


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Use a large, fractional-hour UTC offset to verify that no result depends on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    yield build_session("local[*]", settings)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def harsh_dir(data_dir, tmp_path_factory) -> str:
    return write_adversarial_copy(data_dir, str(tmp_path_factory.mktemp("harsh")))


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(spark, request) -> Iterator[None]:
    with session_settings(
        spark, LARGE_DATA_SETTINGS if request.param == "large" else {}
    ):
        yield


@pytest.fixture
def reported(caplog):
    """Return a function that gets the metrics most recently logged by a job."""
    caplog.set_level(logging.INFO, logger="doorstep")
    return lambda job: [
        record.figures
        for record in caplog.records
        if getattr(record, "job", None) == job
    ][-1]
