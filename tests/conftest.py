import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from fleetlens.session import DEFAULT_CONF


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    builder = SparkSession.builder.master("local[4]").appName("fleetlens-tests")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", "8")
    session = builder.getOrCreate()
    session.sparkContext.setCheckpointDir(session.conf.get("spark.checkpoint.dir", None) or f"{scratch}/checkpoints")
    session.sparkContext.setLogLevel("ERROR")
    yield session
