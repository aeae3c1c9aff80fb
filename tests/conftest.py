import os

import pytest

from editstream.session import build_session
from tests import awkward
from tests.support import write_datasets


@pytest.fixture(scope="session")
def spark():
    # Deliberately use a non-UTC session time zone: results must not depend on it.
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds the sample data at its three sizes."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample data")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_datasets(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_datasets()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_datasets(tmp_path_factory.mktemp("empty"))
