import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    from tagweave.session import NOW_CONF, TABLE_ROOT_CONF, build_session

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        "tagweave-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8",
              "spark.sql.warehouse.dir": f"{scratch}/warehouse",
              TABLE_ROOT_CONF: f"{scratch}/tables",
              NOW_CONF: "2027-01-01T00:00:00+00:00",
              "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        # Only where the environment names no shared checkpoint folder.
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    from tests.helpers import data_dir
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    from tests.helpers import data_dir
    return data_dir("odd")
