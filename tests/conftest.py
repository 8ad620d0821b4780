import os
import tempfile

import pytest

from hirelens.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd test tables."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("hirelens-tests", master="local[4]",
                            conf={"spark.sql.shuffle.partitions": "4"})
    # Jobs that write need the shared checkpoint folder; give tests one only where none is set.
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="hirelens-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
