import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from touchline import build_session
from touchline.storage.sizes import SKEW_THRESHOLD_SETTING, TASK_ROWS_SETTING

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a local Spark session that retries a failed task once, to mimic a cluster."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return get_test_data_dir("sf0.1")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def limit_groups(configure) -> Callable[[int], None]:
    """Lower the skew threshold and rows per task so that small inputs exercise the skew-handling plans."""

    def set_row_limits(max_rows: int) -> None:
        configure(SKEW_THRESHOLD_SETTING, max_rows)
        configure(TASK_ROWS_SETTING, max_rows)

    return set_row_limits


@pytest.fixture(params=["whole groups", "split groups"])
def either_plan(request: pytest.FixtureRequest, limit_groups) -> None:
    """Run a test once with the default config and once with groups of more than two rows treated as skewed."""
    if request.param == "split groups":
        limit_groups(2)
