"""Shared fixtures: a Spark session, three test datasets and cached query results."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from itertools import count

import hypothesis
import pytest
from pyspark.sql import Row, SparkSession

from coldledger.queries import QUERIES
from coldledger.runtime import build_session
from tests.helpers import write_tables
from tests.odd_tables import RULES, make_edge_case_tables

# Property tests check values, not speed. Timings are unreliable while Spark keeps all cores busy.
hypothesis.settings.register_profile(
    "untimed", deadline=None, suppress_health_check=[hypothesis.HealthCheck.too_slow]
)
hypothesis.settings.load_profile("untimed")


def pytest_collection_modifyitems(items) -> None:
    """Move tests that wait for background queries to the end of the run."""
    items.sort(key=lambda item: "query" in _parameters(item))


def _parameters(item) -> dict:
    return item.callspec.params if hasattr(item, "callspec") else {}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("coldledger-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Return the directories of the shared sample, edge-case and empty (rules only) datasets."""
    return {
        "sample": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"),
        "odd": write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables()),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), **RULES),
    }


@pytest.fixture
def data(tmp_path) -> Callable[..., str]:
    """Return a factory that writes the test rule tables and any given tables to a new directory."""
    counter = count()
    return lambda **tables: write_tables(
        tmp_path / f"data{next(counter)}", **RULES | tables
    )


@pytest.fixture
def session_with(spark) -> Callable[[dict[str, str]], SparkSession]:
    """Return a factory for isolated sessions whose settings do not affect background queries."""

    def make_session(settings: dict[str, str]) -> SparkSession:
        session = spark.newSession()
        for name, value in settings.items():
            session.conf.set(name, value)
        return session

    return make_session


@dataclass(frozen=True)
class QueryResult:
    dtypes: list[tuple[str, str]]
    rows: list[Row]


class QueryResultCache:
    """Runs each query once per dataset. Small queries mostly wait, so they run concurrently."""

    def __init__(
        self, spark: SparkSession, folders: dict[str, str], pool: ThreadPoolExecutor
    ):
        self._spark = spark
        self._folders = folders
        self._pool = pool
        self._started: dict[tuple[str, str], Future] = {}

    def start(self, query: str, folder: str) -> Future:
        if (query, folder) not in self._started:
            self._started[query, folder] = self._pool.submit(self._run, query, folder)
        return self._started[query, folder]

    def __call__(self, query: str, folder: str) -> QueryResult:
        return self.start(query, folder).result()

    def _run(self, query: str, folder: str) -> QueryResult:
        result_df = QUERIES[query](self._spark, self._folders[folder])
        return QueryResult(result_df.dtypes, result_df.collect())


@pytest.fixture(scope="session", autouse=True)
def results(spark, folders, request) -> Iterator[QueryResultCache]:
    """Prefetch results for all selected tests parametrised by ``query`` and ``folder``."""
    pool = ThreadPoolExecutor(4)
    cache = QueryResultCache(spark, folders, pool)
    for item in request.session.items:
        params = _parameters(item)
        if params.keys() >= {"query", "folder"}:
            cache.start(params["query"], params["folder"])
    yield cache
    pool.shutdown(cancel_futures=True)
