"""Helpers for supplying input to streaming tests."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql.streaming import StreamingQuery

from scoredesk.sources.tables import stream_table, table_path
from scoredesk.streaming.runner import StreamConfig
from tests.made_up import write_rows

LOG_TABLES = ("requests", "replies", "feedback")
LIVE_CONFIG = StreamConfig("live", parallelism=2, trigger_interval="20 milliseconds")


class IncrementalDataDir:
    """A data directory that receives input files one batch at a time."""

    def __init__(self, base_dir: Path):
        self.path = str(base_dir / "data")
        self.output = str(base_dir / "output")
        self._portions = 0
        self.deliver(**dict.fromkeys(LOG_TABLES, []))

    def deliver(self, **tables: list[dict]) -> None:
        self._portions += 1
        for name, rows in tables.items():
            staging_path = Path(table_path(self.path, name), ".draft")
            write_rows(staging_path, name, rows)
            staging_path.rename(staging_path.with_name(f"{self._portions}.parquet"))

    def streams(self, spark, **options) -> list:
        return [
            stream_table(spark, self.path, name, **options)
            for name in ("requests", "replies")
        ]

    def forget_last_commit(self) -> None:
        """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
        commits_dir = Path(self.output, "checkpoint", "commits")
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for path in [
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ]:
            path.unlink(missing_ok=True)


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    try:
        yield query
    finally:
        query.stop()
