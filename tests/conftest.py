import os
import tempfile

import pytest

from churnlab.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    # tests run on one machine, so they name their own scratch folder as the shared folder
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(master="local[*]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": scratch,
                                   "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    """Folder of the smallest generated tables."""
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd():
    """Small tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")
