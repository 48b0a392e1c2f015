import tempfile

import pytest
from pyspark.sql import SparkSession

from table_rows import data_dir

@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.stop()
        folder = tempfile.mkdtemp(prefix="tardyjet-test-")
        session = builder.config("spark.checkpoint.dir", folder).getOrCreate()
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")
