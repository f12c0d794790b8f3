import os

import pytest

from tessera.session import build_session


def data_root(name: str) -> str:
    """Folder of one data set under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, name)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[8]", app_name="tessera-tests", shuffle_partitions=8,
                      driver_memory="8g")
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf001():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_root("odd")
