import os
import sys
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))
sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("graphwright-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    """Small tables with nulls, repeated rows and repeated keys."""
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables under TEST_DATA_DIR")
    return path


def lines_df(spark, text: str, file_name: str = "f.txt"):
    """A raw line table from a block of text (split on LF only)."""
    rows = [(file_name, line) for line in text.split("\n")]
    return spark.createDataFrame(rows, "file_name string, value string")


def edges_df(spark, spec: str):
    """Edges from ``'1 2 / 2 3'`` notation."""
    rows = [tuple(part.split()) for part in spec.split(" / ")]
    return spark.createDataFrame(rows, "src string, dst string")


def links_df(spark, spec: str):
    """Link rows from ``'1: 2 3 / 2: 3'`` notation."""
    rows = []
    for part in spec.split(" / "):
        src, targets = part.split(": ")
        rows.append((src, targets.split()))
    return spark.createDataFrame(rows, "src string, targets array<string>")
