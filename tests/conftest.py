import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from sheetlake.plans.lake import Lake
from sheetlake.queries import discover_queries
from sheetlake.sources.scratch import materialize
from tests.awkward import make_edge_case_tables
from tests.samples import write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # Use a time zone with daylight saving time to expose any step that depends on the session time zone.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def ordinary_folder(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_folder(data_root: Path) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), make_edge_case_tables(seed=1)
    )


@pytest.fixture(params=["ordinary", "awkward"])
def folder(request: pytest.FixtureRequest) -> str:
    """Return a folder of input tables, parametrized over the standard and edge-case datasets."""
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture(scope="module")
def result_of(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Iterator[Callable[[str, str], DataFrame]]:
    """Yield a function that returns the materialized result of a named query on a folder.

    Query planning dominates the runtime on small tables, so the first request for a folder submits all
    queries used by the module's selected tests and runs them concurrently.
    """
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    pool = ThreadPoolExecutor(5)

    def run_query(name: str, folder: str) -> DataFrame:
        return materialize(discover_queries()[name](spark, folder), name)

    @cache
    def submit_queries(folder: str) -> dict[str, Future]:
        return {name: pool.submit(run_query, name, folder) for name in query_names}

    yield lambda name, folder: submit_queries(folder)[name].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides Spark session settings for one test."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))
