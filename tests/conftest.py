"""Fixtures shared by all tests."""

from collections.abc import Callable, Iterator
from functools import partial

import pytest
from pyspark.sql import SparkSession

from clicksieve.session import create_local_session
from clicksieve.sources.database import Database, DatabaseTable
from clicksieve.sources.tables import FolderTable, Table
from tests.build import (
    SHOP_SESSION_CONTEXTS,
    FakeTopic,
    awkward_session,
    require_data_folder,
)
from tests.odd_shop import write_edge_case_shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = create_local_session(4, memory="4g")
    session.sparkContext.setLogLevel("OFF")
    derby_log = tmp_path_factory.mktemp("derby") / "derby.log"
    session._jvm.System.setProperty("derby.stream.error.file", str(derby_log))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_shop() -> str:
    return require_data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_shop() -> str:
    return require_data_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory) -> str:
    return write_edge_case_shop(tmp_path_factory.mktemp("odd-shop"))


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    with awkward_session(spark):
        yield


@pytest.fixture(params=SHOP_SESSION_CONTEXTS)
def shop(request, spark) -> Iterator[str]:
    """Yield a data directory: typical data with default settings, or edge cases in `awkward_session`."""
    with SHOP_SESSION_CONTEXTS[request.param](spark):
        yield request.getfixturevalue(request.param)


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path)


@pytest.fixture
def database(spark) -> Database:
    return Database.embedded(spark)


@pytest.fixture(params=["folder", "database"])
def new_table(request, spark, folder) -> Callable[[str], Table]:
    """Return a factory that opens a file-backed or database-backed table by name."""
    if request.param == "folder":
        return lambda name: FolderTable(spark, f"{folder}/tables/{name}")
    return partial(DatabaseTable, request.getfixturevalue("database"))


@pytest.fixture
def clicks(spark, tmp_path) -> FakeTopic:
    return FakeTopic(spark, tmp_path / "click-messages")


@pytest.fixture
def items(spark, tmp_path) -> FakeTopic:
    return FakeTopic(spark, tmp_path / "item-messages")
