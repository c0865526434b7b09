"""Shared fixtures for the Spark session and source datasets."""

import os

import pytest
from pyspark.sql import SparkSession

from tests.support.awkward import generate_edge_case_tables
from tests.support.frames import write_sources
from tests.support.query_plans import get_physical_plan
from tests.support.sessions import create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return create_local_session(tmp_path_factory.mktemp("session"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data directory for the scale factor in ``TEST_SCALE``."""
    return f"{os.environ['TEST_DATA_DIR']}/{os.environ.get('TEST_SCALE', 'sf0.001')}"


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    """Return a sample data directory with enough meters to evaluate a model."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write synthetic edge-case tables, seeded by ``TEST_SEED``, and return their directory."""
    tables = generate_edge_case_tables(int(os.environ.get("TEST_SEED", "1")))
    return write_sources(tmp_path_factory.mktemp("awkward"), **tables)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def written_plans(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plan of each DataFrame whose ``write`` is accessed during the test."""
    dataframe_cls, plans = type(spark.range(0)), []
    original_write = dataframe_cls.write.fget

    def write_spy(df):
        plans.append(get_physical_plan(df))
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(write_spy))
    return plans
