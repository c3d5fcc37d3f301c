import os
import tempfile

import pytest

from wrenchbay.session import build_session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        shuffle_partitions=4,
        app="wrenchbay-tests",
        checkpoint_dir=tempfile.mkdtemp(prefix="wrenchbay-test-ckpt-"),
    )
    yield session
    session.stop()
