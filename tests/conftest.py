"""Shared fixtures: the Spark session and the three datasets that every job is tested against."""

import os

import pytest
from talkshelf.session import create_local_session
from tests import awkward
from tests.support import Tables

TABLE_SETS = ("sample", "awkward", "empty")
SETTING_TABLES = ("label_rules", "speaker_aliases", "section_lookup", "wordpieces")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_local_session(
        cores=4,
        settings={
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a large UTC offset to catch jobs that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_provided_tables(scale: str) -> Tables:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Tables(os.path.join(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def sample_tables():
    return get_provided_tables("sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    return get_provided_tables("sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory):
    return Tables.write(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def make_tables(spark, tmp_path_factory):
    """Return a factory that writes the given tables plus synthetic settings; the rest are empty."""
    settings = {
        name: rows for name, rows in awkward.tables().items() if name in SETTING_TABLES
    }
    return lambda **overrides: Tables.write(
        tmp_path_factory.mktemp("tables"), **{**settings, **overrides}
    )


@pytest.fixture(scope="session")
def empty_tables(make_tables):
    return make_tables()
