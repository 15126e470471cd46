import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from reeltally.session import SHUFFLE_PARTITIONS, build_session, overridden
from tests import builders


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    """Run slow tests last so that most failures are reported early."""
    items.sort(key=lambda item: item.get_closest_marker("slow") is not None)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a SparkSession in a non-UTC time zone, so every test also checks time zone independence."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def two_partitions(spark: SparkSession) -> Iterator[None]:
    """Use two shuffle partitions to reduce the number of tasks and state stores in small tests."""
    with overridden(spark, {SHUFFLE_PARTITIONS: "2"}):
        yield


@pytest.fixture(scope="session")
def samples_dir() -> str:
    return os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "set TEST_DATA_DIR to the folder with sf0.001 and sf0.01"
    )


@pytest.fixture(scope="session")
def small_dir(samples_dir: str) -> str:
    return os.path.join(samples_dir, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(samples_dir: str) -> str:
    return os.path.join(samples_dir, "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return builders.write_tables(
        tmp_path_factory.mktemp("awkward"), **builders.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return builders.write_tables(tmp_path_factory.mktemp("empty"))
