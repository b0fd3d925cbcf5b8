import os
from pathlib import Path

import pytest

from reelmill.session import settings
from tests import odd_tables
from tests.support import JobPool, start_spark


def pytest_collection_modifyitems(items):
    """Order tests marked `runs` last, so their background jobs overlap with the other tests."""
    items.sort(key=lambda item: item.get_closest_marker("runs") is not None)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_spark(tmp_path_factory.mktemp("warehouse"))
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def job_pool(request, spark):
    """Start the jobs named by the selected tests' `runs` markers when the session begins."""
    pool = JobPool(spark)
    for item in request.session.items:
        for mark in item.iter_markers("runs"):
            job, data_fixture, *job_settings = mark.args
            pool.start(job, request.getfixturevalue(data_fixture), *job_settings)
    yield pool
    pool.close()


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins to exercise the code paths for large dimension tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {})
