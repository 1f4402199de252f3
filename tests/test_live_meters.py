"""Tests that metrics persisted by running streams match those computed by the batch jobs."""

from __future__ import annotations

from scoredesk.functions.clock import DAY, MINUTE
from scoredesk.jobs import scoring
from scoredesk.streaming.clock import catch_up
from scoredesk.streaming.meters import MetricsStream
from scoredesk.streaming.serving import InstrumentedStream
from tests.compare import assert_same_rows, run_reference_sql, to_tuples
from tests.inbox import LIVE_CONFIG, running
from tests.made_up import START, reply, request

COUNTERS = ["requests", "rejected", "timeouts", "unmatched"]


def test_persisted_counters_survive_restart_and_match_batch_counts(
    spark, odd_tables, inbox
):
    job = MetricsStream(spark, inbox.output)
    inbox.deliver(
        requests=odd_tables["requests"][::2], replies=odd_tables["replies"][::2]
    )
    with running(job.start(*inbox.streams(spark), config=LIVE_CONFIG)) as query:
        catch_up(query)
        seen_ids = {row["request_id"] for row in odd_tables["requests"][::2]}
        assert job.current().first().requests == len(seen_ids)
    inbox.forget_last_commit()
    request_after_deadlines = request("last", 60 * DAY)
    inbox.deliver(requests=[*odd_tables["requests"][1::2], request_after_deadlines])
    inbox.deliver(replies=odd_tables["replies"][1::2])
    hourly_counts = run_reference_sql(inbox.path, "request_counters").to_pandas()
    stream_counts = job.run(*inbox.streams(spark)).current().select(COUNTERS)
    assert_same_rows(stream_counts, [tuple(hourly_counts[COUNTERS].sum())])
    assert job.by_batch().count() == 2


def test_metrics_snapshot_includes_only_previously_logged_replies(spark, inbox):
    """Replies are logged in reverse delivery order, and the third predates the request."""
    replies = [
        reply("a", offset_us, logged_at=START + i * MINUTE)
        for i, offset_us in enumerate([9, 5, -1], 1)
    ]
    inbox.deliver(requests=[request("a", timeout_ms=1)])
    for index in (1, 2, 0):
        inbox.deliver(replies=[replies[index]])
    job = MetricsStream(spark, inbox.output).run(*inbox.streams(spark, batch_bytes=1))
    snapshots = (
        job.readings()
        .orderBy("read_at")
        .select("timeouts", "matched_us", "unmatched_us")
    )
    assert to_tuples(snapshots) == [(1, 0, 0), (0, 9, 0), (0, 5, 9), (1, 0, 13)]


def test_listener_persists_observed_metrics_per_batch(spark, inbox):
    for batch in (
        [request("a"), request("b", admitted=False)],
        [request("a")] * 3,
        None,
    ):
        if batch:
            inbox.deliver(requests=batch)
        history = scoring.serving_progress_job(spark, inbox.path, inbox.output)
    assert_same_rows(
        history.select("batch_id", "rows", "rejected"), [(0, 2, 1), (1, 3, 0)]
    )


def test_instrumented_stream_aggregates_metrics_across_batches(spark, inbox):
    inbox.deliver(requests=[request("expired", timeout_ms=-5), request("forever")])
    inbox.deliver(requests=[request("refused", admitted=False), request("forever")])
    job = InstrumentedStream(spark, inbox.output).run(
        inbox.streams(spark, batch_bytes=1)[0]
    )
    live_metrics = job.live_meters()
    assert to_tuples(live_metrics.select(COUNTERS)) == [(3, 1, 1, 1)]
    assert_same_rows(
        live_metrics, job.settle()[1].select(live_metrics.columns).toArrow()
    )
