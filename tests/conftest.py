from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from scoredesk.plans import joins, running
from scoredesk.session import build_session
from tests import made_up
from tests.inbox import IncrementalDataDir


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    # A half-hour UTC offset exposes any result that depends on the session time zone.
    options = {
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Planning dominates the runtime of hundreds of tiny queries; these settings reduce it.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "4000",
        # Let all streams share compiled code and Python workers, and write fewer checkpoint files.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing"
            ".FileSystemBasedCheckpointFileManager"
        ),
    }
    session = build_session("scoredesk-tests", "local[4]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Sample data directory with one week of logs from a small fleet."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_tables() -> dict[str, list[dict]]:
    return made_up.generate_edge_case_tables()


@pytest.fixture(scope="session")
def odd_dir(odd_tables, tmp_path_factory) -> str:
    """Directory of synthetic logs with many ties, boundary values and malformed rows."""
    return made_up.write_tables(tmp_path_factory.mktemp("odd"), odd_tables)


@pytest.fixture(scope="session")
def empty_dir(odd_tables, tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(odd_tables, [])
    )


@pytest.fixture
def inbox(tmp_path) -> IncrementalDataDir:
    return IncrementalDataDir(tmp_path)


@pytest.fixture
def large_scale_plans(monkeypatch) -> None:
    """Lower the thresholds so that small tables use the query plans for large, skewed tables."""
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 0)
    monkeypatch.setattr(joins, "HOT_MIN_ROWS", 2)
    monkeypatch.setattr(joins, "SALTS", 5)
    monkeypatch.setattr(running, "BUCKET_BITS", 3)


@pytest.fixture
def many_ranges(spark, large_scale_plans) -> Iterator[None]:
    """Use the large-scale plans with many uncoalesced partitions to simulate large shuffles."""
    options = {
        "spark.sql.shuffle.partitions": "23",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    original_options = {key: spark.conf.get(key) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_options.items():
        spark.conf.set(key, value)
