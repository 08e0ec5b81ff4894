import os
import tempfile

import pytest

from sheaf.session import local_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=8, shuffle_partitions=8, app="sheaf-tests")
    yield s


@pytest.fixture(scope="session")
def sf_small():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="sheaf-test-")
