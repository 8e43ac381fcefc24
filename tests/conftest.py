import os
import tempfile

import pytest

from marketlake.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="marketlake-test-")
    session = build_session("local[8]", app_name="marketlake-tests", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": f"{scratch}/shared",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    """The small dirty copy of the tables, beside the scale folders."""
    inside = os.path.join(data_dir(), "odd")
    return inside if os.path.isdir(inside) else os.path.join(os.path.dirname(os.path.normpath(data_dir())), "odd")
