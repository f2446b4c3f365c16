import os
import tempfile

import pytest

from tracklink.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tracklink-tests-")
    session = build_session("local[4]", 4, app_name="tracklink-tests", checkpoint_dir=f"{scratch}/checkpoints",
                            extra={"spark.tracklink.output.dir": f"{scratch}/output"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root):
    return f"{data_root}/odd"
