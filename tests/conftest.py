import tempfile

import pytest
from pyspark.sql import SparkSession
from table_checks import duck_for, sf_dir


@pytest.fixture(scope="session")
def spark():
    s = (
        SparkSession.builder.master("local[4]")
        .appName("demandscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ds-tests-"))
    yield s


@pytest.fixture(scope="session")
def sf001():
    return sf_dir("0.01")


@pytest.fixture(scope="session")
def duck001(sf001):
    return duck_for(sf001)
