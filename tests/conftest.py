import os

import pytest

from fleetlog.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "fleetlog-tests", shuffle_partitions=4)
    yield s


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01 and sf0.1 export sets."""
    return os.environ["TEST_DATA_DIR"]
