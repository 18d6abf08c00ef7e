import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from hypothesis import Phase, settings
from pyspark import cloudpickle
from pyspark.sql import SparkSession

import tests
from heatwire.session import MIN_SLICE_ROWS, Setting, build_session
from tests.awkward_tables import write_edge_case_tables
from tests.support import StreamHarness

# Pickle by value so that workers can load test-defined classes regardless of pytest's working directory.
cloudpickle.register_pickle_by_value(tests)

# Every example runs a Spark job, so generate a few large examples and skip shrinking.
settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session with a time zone far from UTC to catch results that depend on the time zone."""
    options = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
        "spark.driver.memory": "4g",
    }
    return build_session("local[4]", options)


@pytest.fixture(scope="session")
def tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward tables"))


@pytest.fixture
def configure(spark) -> Iterator[Callable[[Setting, int], None]]:
    """Override library settings for the duration of a test."""
    overridden_keys = []

    def override_setting(setting: Setting, value: int) -> None:
        overridden_keys.append(setting.key)
        spark.conf.set(setting.key, value)

    yield override_setting
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def tiny_slices(configure) -> None:
    """Split keys into slices of a few rows so that small inputs exercise the large-input code paths."""
    configure(MIN_SLICE_ROWS, 3)


@pytest.fixture
def tiny_arrow_batches(configure) -> None:
    """Make every group span several Arrow batches."""
    configure(Setting("spark.sql.execution.arrow.maxRecordsPerBatch", 10_000), 2)


@pytest.fixture
def feed(spark, tmp_path) -> Iterator[StreamHarness]:
    yield StreamHarness(spark, tmp_path)
    for query in spark.streams.active:
        query.stop()
