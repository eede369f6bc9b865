import os
from collections.abc import Callable, Iterator
from functools import cache

import pytest
from pyspark.sql import SparkSession

from farpoint.session import create_session_builder
from tests import made_up

pytest.register_assert_rewrite("tests.brute_force", "tests.comparing")

SAMPLE_FOLDER = "sf0.01"

LOCAL_SPARK_CONFIG = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.ui.showConsoleProgress": "false",
    # The tests run thousands of small, similar query plans.
    "spark.sql.codegen.cache.maxEntries": "3000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = (
        create_session_builder()
        .master("local[*]")
        .config(map=LOCAL_SPARK_CONFIG)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the realistic sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {SAMPLE_FOLDER}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], SAMPLE_FOLDER)


@pytest.fixture(scope="session")
def made_up_dir(tmp_path_factory: pytest.TempPathFactory) -> Callable[[str], str]:
    """Return a path lookup for `made_up.DATASET_WRITERS` that writes each dataset on first use."""

    @cache
    def write_dataset(name: str) -> str:
        dataset_dir = tmp_path_factory.mktemp(name)
        made_up.DATASET_WRITERS[name](dataset_dir)
        return str(dataset_dir)

    return write_dataset


@pytest.fixture(scope="session")
def skewed_dir(made_up_dir: Callable[[str], str]) -> str:
    return made_up_dir("skewed")


@pytest.fixture(scope="module", params=["sample", *made_up.DATASET_WRITERS])
def data_dir(request: pytest.FixtureRequest, made_up_dir: Callable[[str], str]) -> str:
    """Return a dataset directory, parametrized over the sample and each synthetic dataset."""
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    return made_up_dir(request.param)
