"""Tests that changing a scoring stream's parallelism or retention produces no duplicate replies."""

from __future__ import annotations

import json

import pytest

from scoredesk.functions.clock import DAY
from scoredesk.streaming.runner import StreamConfig
from scoredesk.streaming.scoring import ScoringStream
from tests.compare import assert_same_rows, run_reference_sql
from tests.made_up import request


def read_state_store(spark, job: ScoringStream):
    return spark.read.format("statestore").load(f"{job.folder}/{job.era().checkpoint}")


def test_repartitions_state_without_reprocessing_input(
    spark, odd_tables, odd_dir, inbox
):
    job = ScoringStream(spark, inbox.output)
    requests = odd_tables["requests"]

    def run_stream(parallelism: int | None) -> int:
        query = job.start(
            inbox.streams(spark)[0], config=StreamConfig("moving", parallelism)
        )
        query.awaitTermination()
        return sum(
            progress.observedMetrics["traffic"].rows
            for progress in query.recentProgress
        )

    inbox.deliver(requests=requests[:2000])
    run_stream(2)
    assert run_stream(3) == 0
    inbox.deliver(requests=requests[1000:])
    assert run_stream(None) == len(requests) - 1000
    assert read_state_store(spark, job).select("partition_id").distinct().count() == 3
    assert_same_rows(
        job.replies(), run_reference_sql(odd_dir, "length_scoring_stream_job")
    )


def test_evicted_ids_are_not_rescored_after_disabling_retention(spark, inbox):
    def run_stream(retention: str | None, *requests: dict) -> ScoringStream:
        job = ScoringStream(spark, inbox.output, retention=retention)
        config = StreamConfig("moving", parallelism=1)
        job.run(inbox.streams(spark)[0], config=config)
        inbox.deliver(requests=requests)
        return job.run(inbox.streams(spark)[0], config=config)

    old = request("old")
    recent = request("recent", 5 * DAY)
    run_stream(None, old, recent)
    job = run_stream("1 day", recent, request("new", 5 * DAY + 1))
    assert read_state_store(spark, job).count() == 2
    job = run_stream(None, old, recent, request("last", 30 * DAY))
    assert_same_rows(
        job.replies().select("request_id"), zip(["old", "recent", "new", "last"])
    )
    assert [
        json.loads(record.row)["request_id"] for record in job.overdue().collect()
    ] == ["old"]


def test_interrupted_state_migration_is_retried(spark, inbox, monkeypatch):
    job = ScoringStream(spark, inbox.output)

    def run_stream(parallelism: int, *ids: str) -> None:
        inbox.deliver(requests=[request(key) for key in ids])
        job.run(inbox.streams(spark)[0], config=StreamConfig("moving", parallelism))

    run_stream(1, "a")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ScoringStream, "_record", lambda *_: 1 / 0)
        run_stream(2, "a", "b")
    assert job.era().partitions == 1
    run_stream(2, "b", "c")
    run_stream(2, "a", "c", "d")
    assert_same_rows(job.replies().select("request_id"), zip("abcd"))
