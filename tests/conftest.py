import os

import pytest

from bookdiff.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session(
        "bookdiff-tests",
        master="local[8]",
        **{"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"},
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
