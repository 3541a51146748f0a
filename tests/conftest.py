"""Shared fixtures: the Spark session, landing directories and fault injection."""

import os
import threading
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from quarterwatt import Workspace
from quarterwatt.sinks.files import CommitLog, Location
from tests import landing

# With small inputs, compilation takes more time than processing rows.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.python.unix.domain.socket.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # DST starts here on 2023-03-12, which exposes conversions through the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(spark, small_tables, tmp_path_factory) -> str:
    return landing.write_dirty_inputs(
        tmp_path_factory.mktemp("awkward"), Path(small_tables)
    )


@pytest.fixture(scope="session")
def empty_tables(spark, small_tables, tmp_path_factory) -> str:
    return landing.write_empty_inputs(
        tmp_path_factory.mktemp("empty"), Path(small_tables)
    )


@pytest.fixture
def workspace(spark, small_tables, tmp_path) -> Workspace:
    """Create a workspace whose inputs are empty except for the catalogs and site history."""
    landing.write_empty_inputs(tmp_path / "landing", Path(small_tables))
    return Workspace(spark, str(tmp_path))


@pytest.fixture
def stopped_before(monkeypatch):
    """Return a context manager that fails a job just before it commits to a matching path."""

    @contextmanager
    def inject_failure(path_part: str, after: int = 0):
        original_add = CommitLog.add
        allowed_commits = []
        lock = threading.Lock()

        def add_or_fail(commit_log, *entry):
            with lock:
                if path_part in commit_log.folder.path:
                    if len(allowed_commits) >= after:
                        raise InterruptedError("stopped for the test")
                    allowed_commits.append(commit_log)
            return original_add(commit_log, *entry)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(CommitLog, "add", add_or_fail)
            yield

    return inject_failure


@pytest.fixture
def stopped_at_file(monkeypatch):
    """Return a context manager that fails a job just before it creates a matching JSON file."""

    @contextmanager
    def inject_failure(path_part: str, after: int = 0):
        original_create = Location.create_json
        match_counter = count()

        def create_or_fail(location, content):
            if path_part in location.path and next(match_counter) >= after:
                raise InterruptedError("stopped for the test")
            original_create(location, content)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(Location, "create_json", create_or_fail)
            yield

    return inject_failure
