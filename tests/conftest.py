"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from assayline.operators import cooccurrence, dedup, skew
from assayline.reports import loads
from assayline.sources.lake import Lake
from assayline.streaming import dedup as stream_dedup
from tests.awkward import write_edge_case_snapshot


@pytest.fixture(scope="session")
def spark():
    """Create a local, non-UTC session to expose any dependence on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.streaming.checkpoint.fileChecksum.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory containing the sample snapshots sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Create a small snapshot dense with nulls, ties, extreme values and hot keys."""
    return write_edge_case_snapshot(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(awkward_dir, tmp_path_factory) -> str:
    """Create a snapshot whose tables have no rows."""
    output_dir = tmp_path_factory.mktemp("empty")
    for table_path in Path(awkward_dir).iterdir():
        pq.write_table(
            pq.read_table(table_path).slice(0, 0), output_dir / table_path.name
        )
    return str(output_dir)


@pytest.fixture
def as_if_huge(monkeypatch) -> None:
    """Lower the size thresholds so that small inputs exercise the code paths for large, skewed data."""
    monkeypatch.setattr(skew, "HOT_KEY_SAMPLE", 1.0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 20)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(dedup, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(cooccurrence, "CHUNK_ITEMS", 3)
    monkeypatch.setattr(loads, "OFFSETS_PER_BLOCK", 16)
    monkeypatch.setattr(stream_dedup, "LANE_OFFSETS", 4)


@pytest.fixture(params=["small", "huge"])
def at_any_size(request) -> None:
    """Run a test once with the default thresholds and once with ``as_if_huge``."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture(params=["sample", "awkward"])
def snapshot_dir(request) -> str:
    """Return the sample snapshot with default thresholds, or the edge-case one with ``as_if_huge``."""
    if request.param == "sample":
        return f"{request.getfixturevalue('data_dir')}/sf0.01"
    request.getfixturevalue("as_if_huge")
    return request.getfixturevalue("awkward_dir")


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    """Return an empty lake."""
    return Lake.under(spark, str(tmp_path / "lake"))
