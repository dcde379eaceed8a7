import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def spark():
    from churnwise.session import local_session

    session = local_session(cores=4, shuffle_partitions=8,
                            checkpoint_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()
