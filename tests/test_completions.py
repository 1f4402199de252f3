"""Tests for exactly-once completion events and atomic, exactly-once reply delivery."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from scoredesk.functions.clock import (
    DAY,
    HOUR,
    MILLISECOND,
    MINUTE,
    SECOND,
    from_epoch_us,
)
from scoredesk.jobs import outcomes
from scoredesk.plans import joins
from scoredesk.streaming.clock import catch_up
from scoredesk.streaming.completions import (
    COMPLETION_SCHEMA,
    CompletionStream,
    start_completions,
)
from scoredesk.streaming.correlation import FinalMatchStream
from scoredesk.streaming.delivery import read_epochs, start_epoch_delivery
from scoredesk.streaming.receivers import EpochFolder
from scoredesk.streaming.runner import StreamConfig
from tests.compare import assert_same_rows, run_reference_sql, to_tuples
from tests.inbox import LIVE_CONFIG, running
from tests.made_up import START, reply, request


def make_flaky_receiver(tmp_path) -> EpochFolder:
    """Return a receiver that records aborts and fails on ID "b" while ``outage`` exists on disk."""

    class FlakyReceiver(EpochFolder):
        def stage(self, rows):
            batches = list(rows)
            receipt = super().stage(iter(batches))
            ids = [key for batch in batches for key in batch["request_id"].to_pylist()]
            if "b" in ids and (tmp_path / "outage").exists():
                raise OSError("receiver is down")
            return receipt

        def abort(self, epoch, receipts):
            (tmp_path / f"aborted-{epoch}").touch()

    (tmp_path / "outage").touch()
    return FlakyReceiver((tmp_path / "received").as_uri())


def test_emits_completions_as_clock_advances(spark, inbox, tmp_path):
    def get_completions() -> list[tuple]:
        catch_up(query)
        received = read_epochs(spark, str(tmp_path / "received"), COMPLETION_SCHEMA)
        return sorted(
            to_tuples(received.select("request_id", "status", "result", "completed_at"))
        )

    timeouts = {"lost": 40, "in_time": 100, "patient": 0}
    requests = [request(key, timeout_ms=ms) for key, ms in timeouts.items()]
    inbox.deliver(
        requests=[
            *requests,
            request("refused", admitted=False),
            request("next", SECOND),
        ]
    )
    inbox.deliver(replies=[reply("in_time", 50 * MILLISECOND)])
    receiver = EpochFolder((tmp_path / "received").as_uri())
    cutoff = MINUTE + 40 * MILLISECOND
    settings = dict(allowance_us=MINUTE, trigger_interval="20 milliseconds", hold_us=0)
    query = start_completions(*inbox.streams(spark), inbox.output, receiver, **settings)
    with running(query):
        expected = [
            ("in_time", "ok", 10.0, START + 50_000),
            ("refused", "rejected", None, START),
        ]
        assert get_completions() == expected

        CompletionStream(spark, inbox.output).clock.advance(
            from_epoch_us(START + 2 * MINUTE)
        )
        expected.insert(1, ("lost", "timeout", None, START + cutoff))
        assert get_completions() == expected

        late_replies = [reply("lost", 5), reply("in_time", 5, result=1.0)]
        inbox.deliver(
            replies=[*late_replies, reply("patient", DAY), reply("other", DAY + SECOND)]
        )
        expected.insert(2, ("patient", "ok", 10.0, START + DAY))
        assert get_completions() == expected


def test_redelivered_reply_completes_request_regardless_of_log_order(spark, inbox):
    def make_reply(key: str, offset_us: int, minute: int) -> dict:
        return reply(
            key, offset_us, result=float(minute), logged_at=START + minute * MINUTE
        )

    # Each request's first reply predates its submission; the last is also within the deadline.
    request_log_times = {"known": START, "logged_late": START + 5 * MINUTE}
    inbox.deliver(
        requests=[
            request(key, timeout_ms=1, logged_at=ts)
            for key, ts in request_log_times.items()
        ],
        replies=[
            make_reply(key, offset_us, minute)
            for key in request_log_times
            for offset_us, minute in [(-1, 1), (1000, 1), (999, 2), (0, 3), (7, 7)]
        ],
    )
    job = CompletionStream(spark, inbox.output)
    with running(job.start(*inbox.streams(spark), config=LIVE_CONFIG)) as query:
        for minute in (3, 6, 60):
            job.clock.advance(from_epoch_us(START + minute * MINUTE))
            catch_up(query)
    expected = [
        ("known", 2.0, START + 2 * MINUTE),
        ("logged_late", 2.0, START + 5 * MINUTE),
    ]
    assert_same_rows(
        job.completions().select("request_id", "result", "completed_at"), expected
    )


def test_redeliveries_use_one_lookup_and_edge_cases_complete_normally(
    spark, inbox, monkeypatch, large_scale_plans
):
    broadcast_checks = []
    can_broadcast = joins.can_broadcast

    def spy_can_broadcast(df):
        broadcast_checks.append(df.columns)
        return can_broadcast(df)

    monkeypatch.setattr(joins, "can_broadcast", spy_can_broadcast)
    # Synthetic data: every ID except "plain" and "silent" gets an early reply, then redeliveries.
    requests = [
        request(key, timeout_ms=1)
        for key in ("plain", "silent", "hot", "never_fits", None)
    ]
    requests += [
        request("no_timeout", timeout_ms=None),
        request("undecided", admitted=None),
    ]
    reply_offsets = {
        "plain": [5],
        "hot": [-1, None, *range(7, 40)],
        "never_fits": [-1, 1000],
    }
    reply_offsets |= dict.fromkeys(
        [None, "no_timeout", "undecided", "no_call"], [-1, 5]
    )
    replies = [
        reply(key, offset_us or 0, result=float(offset_us or 0), logged_at=START + i)
        | ({"replied_at": None} if offset_us is None else {})
        for key, offsets in reply_offsets.items()
        for i, offset_us in enumerate(offsets)
    ]
    inbox.deliver(requests=requests * 2, replies=replies * 2)
    completions = outcomes.caller_completion_job(spark, inbox.path, inbox.output)
    answered = [("plain", "ok", 5.0), ("hot", "ok", 7.0)]
    timed_out = [("silent", "timeout", None), ("never_fits", "timeout", None)]
    assert_same_rows(
        completions.select("request_id", "status", "result"), answered + timed_out
    )
    assert broadcast_checks == [["request_id", "generation", "call"]]


def test_pending_requests_survive_crash_and_parallelism_change(
    spark, odd_tables, odd_dir, inbox
):
    cutoff = START + HOUR + 10 * MINUTE
    for log in ("requests", "replies"):
        inbox.deliver(
            **{log: [row for row in odd_tables[log] if row["logged_at"] < cutoff]}
        )
    settings = dict(hold_seconds=5, parallelism=2)
    initial_count = outcomes.caller_completion_job(
        spark, inbox.path, inbox.output, **settings
    ).count()
    inbox.forget_last_commit()
    for log in ("requests", "replies"):
        inbox.deliver(
            **{log: [row for row in odd_tables[log] if row["logged_at"] >= cutoff]}
        )
    inbox.deliver(
        requests=[row for row in odd_tables["requests"] if row["logged_at"] < cutoff][
            :500
        ]
    )
    completions = outcomes.caller_completion_job(
        spark, inbox.path, inbox.output, parallelism=3
    )
    assert_same_rows(completions, run_reference_sql(odd_dir, "caller_completion_job"))
    assert (
        0 < initial_count < completions.count()
        and CompletionStream(spark, inbox.output).era().partitions == 3
    )


def test_failed_delivery_commits_nothing_and_is_retried(spark, inbox, tmp_path):
    inbox.deliver(requests=[request(key, timeout_ms=5) for key in "abcdef"])
    job = CompletionStream(spark, inbox.output, make_flaky_receiver(tmp_path))
    with pytest.raises(StreamingQueryException, match="receiver is down"):
        job.run(*inbox.streams(spark))
    assert not list(tmp_path.glob("received/epoch=*")) and list(
        tmp_path.glob("aborted-*")
    )
    (tmp_path / "outage").unlink()
    job.run(*inbox.streams(spark))
    received = spark.read.parquet(str(tmp_path / "received")).select(
        "request_id", "status"
    )
    assert_same_rows(received, [(key, "timeout") for key in "abcdef"])


def test_retention_expires_pending_requests_and_clears_state(spark, inbox):
    inbox.deliver(
        requests=[request("waits"), request("slow"), request("new", 9 * DAY)],
        replies=[reply("slow", DAY - 1), reply("waits", DAY)],
    )
    job = CompletionStream(spark, inbox.output, hold_us=0, retention="1 day")
    completions = (
        job.run(*inbox.streams(spark)).completions().select("request_id", "status")
    )
    assert_same_rows(completions, [("waits", "timeout"), ("slow", "ok")])
    assert spark.read.format("statestore").load(f"{inbox.output}/checkpoint").isEmpty()


def test_epoch_delivery_is_atomic_and_exactly_once(spark, inbox, tmp_path):
    receiver = make_flaky_receiver(tmp_path)
    received_path = str(tmp_path / "received")

    def run_delivery() -> None:
        requests = inbox.streams(spark)[0]
        config = StreamConfig("epochs")
        query = start_epoch_delivery(
            requests, receiver, f"{inbox.output}/checkpoint", config
        )
        query.awaitTermination()

    inbox.deliver(requests=[request("a"), request("refused", admitted=False)])
    inbox.deliver(requests=[request("b")])
    with pytest.raises(StreamingQueryException, match="receiver is down"):
        run_delivery()
    assert (
        read_epochs(spark, received_path).isEmpty()
        and (tmp_path / "aborted-0").exists()
    )
    (tmp_path / "outage").unlink()
    run_delivery()
    inbox.forget_last_commit()
    run_delivery()
    assert_same_rows(
        read_epochs(spark, received_path), [("a", 10.0, START), ("b", 10.0, START)]
    )


def test_appends_final_matches_and_evicts_their_state(spark, inbox):
    def count_state_rows() -> int:
        catch_up(query)
        return sum(
            operator.numRowsTotal for operator in query.lastProgress.stateOperators
        )

    delays_by_id = {
        "limit": [HOUR],
        "too_slow": [HOUR + 1],
        "spoilt": [-1, 5],
        "hot": range(9, 999),
    }
    inbox.deliver(
        requests=[request(key) for key in delays_by_id] * 2,
        replies=[
            reply(key, delay)
            for key, delays in delays_by_id.items()
            for delay in delays
        ],
    )
    job = FinalMatchStream(spark, inbox.output, max_wait_us=HOUR, hold_us=DAY)
    row_count_conf = {
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"
    }
    config = StreamConfig("final", 1, "20 milliseconds", row_count_conf)
    with running(job.start(*inbox.streams(spark), config=config)) as query:
        assert count_state_rows() == 4 + 5 and job.matches().isEmpty()
        inbox.deliver(requests=[request("next", 2 * DAY)])
        assert count_state_rows() == 1
    matches = job.matches().select("request_id", "latency_us")
    assert_same_rows(matches, [("limit", HOUR), ("hot", 9)])
