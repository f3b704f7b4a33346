from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.java_gateway import ensure_callback_server_started

from changetide.sinks.results import create_session_store
from tests import awkward
from tests.support import start_session, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def test_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="module")
def side_by_side(request, spark):
    """Run `func(**params)` concurrently for all selected cases of a test, since small jobs leave most cores idle."""
    ensure_callback_server_started(spark.sparkContext._gateway)

    def run_concurrently(test, func):
        cases = [
            item.callspec.params
            for item in request.session.items
            if item.function is test
        ]
        with ThreadPoolExecutor(max_workers=4) as pool:
            futures = {
                frozenset(params.items()): pool.submit(func, **params)
                for params in cases
            }
        return lambda **params: futures[frozenset(params.items())].result()

    return run_concurrently


@pytest.fixture
def database(spark):
    """Create a new in-process database."""
    return create_session_store(spark)


@pytest.fixture(params=["database", "folder"])
def store(request, tmp_path):
    return (
        request.getfixturevalue("database")
        if request.param == "database"
        else str(tmp_path / "store")
    )
