import os
import tempfile

import pytest

from matchcast.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str = "sf0.01") -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "matchcast-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
    })
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="matchcast-ckpt-"))
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="matchcast-test-")
