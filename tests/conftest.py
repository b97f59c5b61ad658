import os
import tempfile

import pytest

from clipstream.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "clipstream-tests",
        master="local[*]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="clipstream-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root
