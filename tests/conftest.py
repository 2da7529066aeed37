import os
import tempfile

import pytest

from tablewarden import build_session


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="tablewarden-tests-")
    session = build_session(
        "tablewarden-tests",
        master="local[*]",
        shuffle_partitions=8,
        extra_conf={"spark.checkpoint.dir": checkpoints},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return f"{data_root}/sf0.001"
