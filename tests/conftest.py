from __future__ import annotations

import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from closebook import Warehouse
from closebook.operators.joins import BROADCAST_LIMIT_SETTING
from closebook.session import build_session, configured
from closebook.settings import SETTINGS_ENV_VAR
from closebook.sources.folders import Location
from closebook.sources.store import Store
from tests.building import CLEAN_DIMENSIONS, write_tables
from tests.dirty import generate_dirty_tables


@pytest.fixture(scope="session", autouse=True)
def sample_settings():
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(
            SETTINGS_ENV_VAR, str(Path(__file__).with_name("sample_settings.toml"))
        )
        yield


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with task retries and a time zone that observes DST. No result may depend on the time zone."""
    session = build_session(
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
            "spark.sql.codegen.cache.maxEntries": "3000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample warehouse at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(sample_data) -> Path:
    return sample_data / "sf0.001"


@pytest.fixture(scope="session")
def dirty(tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("dirty"), generate_dirty_tables(seed=1))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Path:
    """Write a warehouse with populated dimensions and empty fact tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), CLEAN_DIMENSIONS)


@pytest.fixture
def warehouse_of(spark, tmp_path_factory):
    """Return a factory that builds a warehouse from the given tables, defaulting to clean dimensions and empty facts."""

    def make_warehouse(**tables: list[dict]) -> Warehouse:
        return Warehouse(
            spark,
            str(
                write_tables(
                    tmp_path_factory.mktemp("tables"), CLEAN_DIMENSIONS | tables
                )
            ),
        )

    return make_warehouse


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def without_broadcasts(spark):
    """Treat every table as too large to broadcast."""
    with configured(
        spark,
        {BROADCAST_LIMIT_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request):
    if request.param == "shuffle":
        request.getfixturevalue("without_broadcasts")


@pytest.fixture
def logged(spark, output):
    """Return a function that reads a log from the output directory."""
    return lambda log: log.read(Location(spark, output))


@pytest.fixture
def stopped_at_commit():
    """Return a context manager that fails a job at its n-th commit, after the files are written. If `made`, the commit is applied first."""

    @contextmanager
    def inject_commit_failure(number: int = 1, made: bool = False):
        original_commit, attempts = Store.commit, count(1)

        def failing_commit(store: Store) -> None:
            should_fail = next(attempts) == number
            if made or not should_fail:
                original_commit(store)
            if should_fail:
                raise OSError("stopped for the test")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(Store, "commit", failing_commit)
            yield

    return inject_commit_failure
