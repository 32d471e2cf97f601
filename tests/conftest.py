import os
import tempfile
import time

import pytest
from pyspark.sql import SparkSession

os.environ["TZ"] = "UTC"
time.tzset()

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    """A test-data folder: ``sf0.001``, ``sf0.01``, ``sf0.1``, or ``odd`` (nulls, repeats, repeated keys).

    ``odd`` sits beside the scale folders.
    """
    inside = os.path.join(DATA_ROOT, name)
    if os.path.isdir(inside):
        return inside
    return os.path.join(os.path.dirname(DATA_ROOT.rstrip("/")), name)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="reelhouse-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("reelhouse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
