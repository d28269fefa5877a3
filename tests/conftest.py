"""Shared fixtures for the Spark session and sample data directories."""

import os

import pytest

from searoom.operators import joins, sequencing
from searoom.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # The tests run many short queries, so the optimising JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Without its native library, Hadoop spawns a process per local file, so skip writing checksum files.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_tables():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def tables():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    return sample_folder("sf0.1")


@pytest.fixture
def cramped(monkeypatch):
    """Lower thresholds so small inputs exercise the large-scale code paths: shuffle joins and skew handling."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "PAIRING_SLICE_ROWS", 7)
    monkeypatch.setattr(joins, "LOOKUP_SLICE_ROWS", 20)
    monkeypatch.setattr(sequencing, "MAX_BLOCK_ROWS", 60)
