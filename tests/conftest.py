import os
import pathlib
import sys

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(pathlib.Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("quarry-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        import tempfile

        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-test-checkpoints-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> pathlib.Path:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return pathlib.Path(os.environ["TEST_DATA_DIR"])
