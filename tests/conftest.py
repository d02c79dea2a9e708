import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_dir(scale: str) -> str:
    """Folder of the line tables at a scale ('sf0.001', 'sf0.01', 'sf0.1') or 'odd'."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="precis-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("precis-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", scratch)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def lines_frame(spark, lines, path="f.txt"):
    """A line table with one row per given line, offsets 0, 1, 2, ..."""
    return spark.createDataFrame(
        [(path, i, line) for i, line in enumerate(lines)], "path string, offset bigint, line string"
    )
