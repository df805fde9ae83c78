import os
import tempfile

import pytest

from walletlake.session import build_session


def data_dir(scale: str = "sf0.01") -> str:
    """The sample folder of one scale, below the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=8, app_name="walletlake-tests")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="walletlake-test-ckpt-")
        session.conf.set("spark.checkpoint.dir", folder)
    yield session


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="walletlake-test-")
