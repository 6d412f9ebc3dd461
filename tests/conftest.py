import os

import pytest

from tests import awkward
from tests.support import local_session


def data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return local_session(str(tmp_path_factory.mktemp("spark")))


@pytest.fixture(scope="session")
def small_dir():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_data_folder(
        tmp_path_factory.mktemp("awkward"), awkward.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward.write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def configure(spark):
    """Yield a setter for Spark session config and restore the original values after the test."""
    original_conf = {}

    def set_option(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_option
    for key, value in original_conf.items():
        spark.conf.set(key, value)
