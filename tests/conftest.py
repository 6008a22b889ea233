import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

# The folder holding the sf0.001, sf0.01, sf0.1 and odd dumps.
DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from stackpulse.session import build_session

    session = build_session(
        "local[4]",
        spark__sql__shuffle__partitions="8",
        spark__driver__memory="4g",
        spark__ui__showConsoleProgress="false",
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stackpulse-tests-"))
    yield session


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(DATA_DIR, "sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(DATA_DIR, "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(DATA_DIR, "odd")
