import os
import tempfile

import pytest
from pyspark import SparkConf
from pyspark.sql import SparkSession

from studylens.config import RECOMMENDED_CONF


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    b = (SparkSession.builder.master("local[*]").appName("studylens-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false"))
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    # Tests set their own shared folder only when the session names none.
    if "spark.checkpoint.dir" not in dict(SparkConf().getAll()):
        b = b.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="studylens-tests-"))
    s = b.getOrCreate()
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
