"""Fixtures for the shared Spark session and input table directories."""

import pytest

from tests import awkward_tables, support


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Return the shared Spark session.

    Each test directory that imports this fixture reruns its setup but gets the same session.
    """
    return support.create_spark_session(tmp_path_factory.getbasetemp() / "spark")


@pytest.fixture
def as_if_large(spark):
    """Force small inputs through the code paths for large datasets."""
    with support.settings(spark, support.LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return support.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward_tables.build()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return support.write_tables(tmp_path_factory.mktemp("empty"), {})
