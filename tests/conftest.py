import os
import tempfile

import pytest

from vantage.session import build_session


@pytest.fixture(scope="session")
def spark():
    # Tests run without a cluster setting, so they name their own checkpoint folder.
    path = tempfile.mkdtemp(prefix="vantage-tests-")
    session = build_session("local[4]", "vantage-tests", shuffle_partitions=8,
                            extra_conf={"spark.checkpoint.dir": path})
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir):
    return os.path.join(data_dir, "..", "odd") if not os.path.isdir(os.path.join(data_dir, "odd")) \
        else os.path.join(data_dir, "odd")
