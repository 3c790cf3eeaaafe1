import os
import tempfile

import pytest

from warmspell.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", 8, extra={"spark.sql.shuffle.partitions": "8"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    """A new folder for one test's tables; never reused."""
    return tempfile.mkdtemp(prefix="warmspell-test-")
