import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_root(sf: str = "sf0.01") -> str:
    """Folder of one scale of the sample tables, from ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    from tallyspark.session import build_session, checkpoint_dir_if_unset

    work = tempfile.mkdtemp(prefix="tallyspark-tests-")
    session = build_session(
        master="local[4]",
        app="tallyspark-tests",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": os.path.join(work, "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    checkpoint_dir_if_unset(session, os.path.join(work, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")
