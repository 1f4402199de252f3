"""Test that streaming results do not depend on batching, input order or restarts."""

from __future__ import annotations

import json
import os
import time
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from scoredesk.__main__ import get_available_jobs
from scoredesk.functions.clock import DAY, HOUR, MILLISECOND, MINUTE, SECOND
from scoredesk.jobs import calls, meters, outcomes, scoring, traffic
from scoredesk.operators.envelope import with_request_metadata
from scoredesk.operators.matching import request_outcomes
from scoredesk.operators.scoring import score_admitted
from scoredesk.reports.meters import latency_timers
from scoredesk.sources import outputs
from scoredesk.sources.tables import (
    read_table,
    stream_requests,
    stream_table,
    table_path,
)
from scoredesk.streaming.delivery import read_received, start_delivery
from scoredesk.streaming.matching import OutcomeStream
from scoredesk.streaming.monitors import CounterStream
from scoredesk.streaming.receivers import FolderReceiver
from scoredesk.streaming.runner import (
    StreamConfig,
    get_batch_partition_count,
    start_stream,
)
from scoredesk.streaming.scoring import RolloverStream, ScoringStream
from scoredesk.streaming.serving import InstrumentedStream, start_serving
from scoredesk.streaming.totals import AccuracyStream, AlertRule, AlertStream
from tests.compare import (
    assert_same_rows,
    run_reference_sql,
    to_tuples,
    query_shared_views,
)
from tests.inbox import LOG_TABLES, IncrementalDataDir
from tests.made_up import START, reply, request

JOBS = get_available_jobs()

ORDER_INDEPENDENT_JOBS = [
    "length_scoring_stream_job",
    "live_meter_job",
    "reply_epoch_delivery",
    "reply_sink",
    "stream_backlog_gauges",
    "stream_caller_bursts",
    "stream_latency_timers",
    "stream_live_accuracy",
    "stream_model_rollover",
    "stream_reply_correlation",
    "stream_request_counters",
    "stream_request_outcomes",
    "stream_timed_out_requests",
    "stream_timeout_alerts",
]


@pytest.fixture(scope="module")
def fed_in_portions(request, spark, odd_tables, tmp_path_factory) -> dict[str, Future]:
    """Run the selected jobs on incremental input, concurrently because they mostly wait."""

    def run_incrementally(job_name: str, inbox: IncrementalDataDir):
        inbox.deliver(model_versions=odd_tables["model_versions"])
        # Each log arrives in three chunks. In some steps, only some of the logs get new data.
        steps = [
            dict.fromkeys(LOG_TABLES, 0),
            {"replies": 1},
            {"requests": 1, "feedback": 1},
        ]
        for step in [*steps, dict.fromkeys(LOG_TABLES, 2)]:
            inbox.deliver(
                **{name: odd_tables[name][chunk::3] for name, chunk in step.items()}
            )
            result = JOBS[job_name](spark, inbox.path, inbox.output)
            if step is steps[-1]:
                inbox.forget_last_commit()
        return result.toArrow()

    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    job_names = [test.callspec.params["job"] for test in tests]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            j: pool.submit(
                run_incrementally, j, IncrementalDataDir(tmp_path_factory.mktemp(j))
            )
            for j in job_names
        }


def test_restart_recovery_scores_each_request_exactly_once(spark, odd_dir):
    replies = scoring.scoring_restart_recovery(spark, odd_dir)
    assert_same_rows(
        replies.drop("start_no"),
        run_reference_sql(odd_dir, "length_scoring_stream_job"),
    )
    assert_same_rows(replies.select("start_no").distinct(), [(1,), (2,)])


def test_restart_recovery_splits_requests_with_same_log_timestamp(spark, inbox):
    inbox.deliver(
        requests=[request("a"), request("b"), request("refused", -HOUR, admitted=False)]
    )
    replies = scoring.scoring_restart_recovery(spark, inbox.path)
    assert_same_rows(replies.select("request_id", "start_no"), [("a", 1), ("b", 2)])


def test_late_file_is_processed_regardless_of_modification_time(spark, inbox):
    for request_id in ("fresh", "restored"):
        inbox.deliver(requests=[request(request_id)])
        if request_id == "restored":
            os.utime(max(Path(table_path(inbox.path, "requests")).iterdir()), (0, 0))
        replies = scoring.length_scoring_stream_job(spark, inbox.path, inbox.output)
    assert_same_rows(replies.select("request_id"), [("fresh",), ("restored",)])


def test_restart_without_new_input_writes_nothing(spark, inbox):
    inbox.deliver(requests=[request("a")])
    job = ScoringStream(spark, inbox.output)
    for _ in range(2):
        job.run(stream_requests(spark, table_path(inbox.path, "requests")))
    assert len(list(Path(job.table.path).glob("*/*"))) == 1
    assert to_tuples(job.replies()) == [("a", 10.0, START)]


def test_background_scoring_query_applies_stream_config(spark, inbox):
    option = "spark.sql.parquet.compression.codec"
    config = StreamConfig(
        "named",
        parallelism=3,
        trigger_interval="50 milliseconds",
        options={option: "gzip"},
    )
    job = ScoringStream(spark, inbox.output)
    query = job.start(
        stream_requests(spark, table_path(inbox.path, "requests")), config=config
    )
    try:
        assert [active.name for active in spark.streams.active] == ["named"]
        assert spark.conf.get(option) == "snappy"
        inbox.deliver(requests=[request("a"), request("refused", admitted=False)])
        query.processAllAvailable()
        [progress] = [report for report in query.recentProgress if report.numInputRows]
        assert progress.stateOperators[0].numShufflePartitions == 3
        assert progress.observedMetrics["traffic"].asDict() == {
            "rows": 2,
            "rejected": 1,
        }
    finally:
        query.stop()
    assert job.replies().count() == 1
    assert list(Path(job.table.path).glob("*/*/*.gz.parquet"))


def test_stateless_scoring_supports_continuous_trigger(spark, tmp_path):
    rate_df = (
        spark.readStream.format("rate")
        .options(rowsPerSecond=20, numPartitions=1)
        .load()
    )
    requests = rate_df.withColumns(
        {"foo": F.lit("SomeString"), "admitted": F.lit(True)}
    )
    replies = score_admitted(
        with_request_metadata(requests, F.col("value"), F.col("timestamp"))
    )
    config = StreamConfig(
        "live_replies", trigger_interval="200 milliseconds", continuous=True
    )
    query = start_stream(
        spark, replies.writeStream.format("memory"), str(tmp_path), config
    )
    try:
        deadline = time.monotonic() + 60
        while spark.table(config.name).isEmpty() and time.monotonic() < deadline:
            assert not query.awaitTermination(0.1)
    finally:
        query.stop()
    assert to_tuples(spark.table(config.name).select("result").distinct()) == [(10.0,)]


@pytest.mark.parametrize("parallelism", [0, -1])
def test_parallelism_must_be_positive(spark, inbox, parallelism):
    with pytest.raises(ValueError, match="above 0"):
        scoring.length_scoring_stream_job(spark, inbox.path, parallelism=parallelism)


def test_stream_failure_propagates_to_caller(spark, inbox):
    def failing_scorer(requests):
        return requests.withColumn(
            "score", F.raise_error("scorer broke").cast("double")
        )

    inbox.deliver(requests=[request("a")])
    with pytest.raises(StreamingQueryException, match="scorer broke"):
        ScoringStream(spark, inbox.output, failing_scorer).run(inbox.streams(spark)[0])


def test_retention_evicts_old_requests_from_state(spark, inbox):
    job = ScoringStream(spark, inbox.output, retention="1 day")
    new_request = request("new", 3 * DAY)
    for batch in ([request("old"), new_request], [new_request, request("stale")]):
        inbox.deliver(requests=batch)
        job.run(inbox.streams(spark)[0])
    assert_same_rows(job.replies().select("request_id"), [("old",), ("new",)])
    assert (
        spark.read.format("statestore").load(f"{inbox.output}/checkpoint").count() == 1
    )
    assert get_overdue_ids(job) == ["stale"]


def get_overdue_ids(job) -> list[str]:
    return sorted(
        json.loads(record.row)["request_id"] for record in job.overdue().collect()
    )


def test_rows_past_retention_are_quarantined_from_both_logs(spark, inbox):
    job = OutcomeStream(spark, inbox.output, retention="1 day")
    inbox.deliver(
        requests=[request("new", 9 * DAY)], replies=[reply("new", 9 * DAY + 5)]
    )
    assert job.run(*inbox.streams(spark)).overdue().isEmpty()
    inbox.deliver(
        requests=[request("recent", 8 * DAY + 6), request("stale")],
        replies=[reply("stray", 7)] * 2,
    )
    job.run(*inbox.streams(spark))
    assert_same_rows(job.outcomes().select("request_id"), [("new",), ("recent",)])
    assert get_overdue_ids(job) == ["stale", "stray", "stray"]
    parsed_replied_at = F.from_json("row", "replied_at timestamp")["replied_at"]
    assert job.overdue().filter(parsed_replied_at == F.col("event_time")).count() == 2


def test_new_model_version_is_loaded_without_restart(spark, inbox):
    def make_version(version_id: int, offset_us: int) -> dict:
        weights = dict.fromkeys(("intercept", "w_length", "w_amount", "w_tenure"), 0.0)
        return {
            "version_id": version_id,
            "model_name": "a",
            "deployed_at": START + offset_us,
        } | weights

    inbox.deliver(
        model_versions=[make_version(1, 0)], requests=[request("first", MINUTE)]
    )
    load_versions = partial(read_table, spark, inbox.path, "model_versions")
    job = RolloverStream(spark, inbox.output, load_versions)
    config = StreamConfig("rollover", trigger_interval="0 seconds")
    query = job.start(inbox.streams(spark)[0], config=config)
    try:
        query.processAllAvailable()
        inbox.deliver(model_versions=[make_version(2, HOUR)])
        offsets = {"second": HOUR, "late": SECOND, "before": -1}
        inbox.deliver(
            requests=[request(key, offset_us) for key, offset_us in offsets.items()]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    expected = [
        ("first", 1, 0.5),
        ("second", 2, 0.5),
        ("late", 1, 0.5),
        ("before", None, None),
    ]
    assert_same_rows(job.replies(), expected)


@pytest.mark.parametrize("retention", [None, "7 days"])
def test_outcomes_update_on_timeout_and_late_rows(spark, inbox, retention):
    job = OutcomeStream(spark, inbox.output, keep_unmatched=True, retention=retention)

    def get_statuses(now=None):
        return dict(job.outcomes(now).select("request_id", "status").collect())

    def get_unmatched():
        return to_tuples(job.unmatched().select("request_id", "reason"))

    inbox.deliver(
        requests=[request("waits", timeout_ms=100)], replies=[reply("ahead", 5)]
    )
    job.run(*inbox.streams(spark))
    assert get_statuses("2025-03-04T00:00:00.099") == {"waits": "pending"}
    assert get_statuses("2025-03-04T00:00:00.100") == {"waits": "timeout"}
    assert get_unmatched() == [("ahead", "unknown")]
    assert to_tuples(job.live_outcomes().select("status")) == [("pending",)]

    inbox.deliver(
        requests=[request("ahead")], replies=[reply("waits", 50 * MILLISECOND)] * 3
    )
    job.run(*inbox.streams(spark))
    assert get_statuses() == {"waits": "ok", "ahead": "ok"}
    assert get_unmatched() == [("waits", "duplicate")] * 2


def test_streaming_unmatched_replies_equal_batch_result(
    spark, odd_tables, odd_dir, inbox
):
    job = OutcomeStream(spark, inbox.output, keep_unmatched=True)
    # Deliver the latest replies first so that existing matches are repeatedly superseded.
    replies = sorted(odd_tables["replies"], key=lambda row: -row["replied_at"])
    size = len(replies) // 4 + 1
    for batch in range(4):
        strided = [row for row in replies[batch::4] if len(row["request_id"]) % 2]
        chunked = [
            row
            for row in replies[batch * size :][:size]
            if not len(row["request_id"]) % 2
        ]
        inbox.deliver(
            requests=odd_tables["requests"][batch::4], replies=strided + chunked
        )
        job.run(*inbox.streams(spark))
    job.compact()
    assert_same_rows(
        job.unmatched().drop("result"), run_reference_sql(odd_dir, "unmatched_replies")
    )
    outcomes_df = job.outcomes().select("request_id", "status", "result", "latency_us")
    assert_same_rows(outcomes_df, run_reference_sql(odd_dir, "stream_request_outcomes"))


def test_wrong_reply_submitted_at_does_not_duplicate_request_id_with_retention(
    spark, inbox
):
    inbox.deliver(
        requests=[request("a", -1, timeout_ms=100)],
        replies=[
            reply("a", 5, submitted_at=START - 9 * DAY, logged_at=START - 1),
            reply("a", 6, logged_at=START + 1),
        ],
    )
    job = OutcomeStream(spark, inbox.output, retention="1 day").run(
        *inbox.streams(spark)
    )
    assert to_tuples(job.outcomes().select("status", "latency_us")) == [("ok", 6)]
    first_replies = outcomes.stream_first_reply(spark, inbox.path, retention="1 day")
    assert to_tuples(first_replies.select("replied_at")) == [(START + 5,)]


def test_each_label_correction_retracts_previous_label(spark, inbox):
    job = AccuracyStream(spark, inbox.output)
    inbox.deliver(replies=[reply("a", 5, result=0.9)])
    for index, label in enumerate([1, 0, 1, 0]):
        feedback = {
            "feedback_id": index,
            "request_id": "a",
            "label": label,
            "labeled_at": START,
        }
        inbox.deliver(feedback=[feedback])
        job.run(
            *(stream_table(spark, inbox.path, name) for name in ("replies", "feedback"))
        )
    assert to_tuples(job.confusion()) == [(START, 0, 1, 0, 0)]


def test_late_requests_are_quarantined(spark, inbox):
    lags = {"on_time": 10 * MINUTE, "late": 10 * MINUTE + 1}
    inbox.deliver(
        requests=[request(key, logged_at=START + lag) for key, lag in lags.items()] * 2
    )
    job = CounterStream(spark, inbox.output).run(inbox.streams(spark)[0])
    assert to_tuples(job.late_requests().select("request_id")) == [("late",)]


def test_alert_fires_after_deadlines_and_can_be_retracted(spark, inbox):
    job = AlertStream(spark, inbox.output)
    alert = ("a", START, 10, 10, 0, 1.0)
    inbox.deliver(requests=[request(f"r{i}", timeout_ms=100) for i in range(10)])
    assert job.run(*inbox.streams(spark)).alerts().isEmpty()
    assert to_tuples(job.final_alerts()) == [alert]
    inbox.deliver(replies=[reply("other", SECOND)])
    assert to_tuples(job.run(*inbox.streams(spark)).alerts()) == [alert]
    inbox.deliver(replies=[reply(f"r{i}", 5) for i in range(8)])
    assert job.run(*inbox.streams(spark)).alerts().isEmpty()
    assert_same_rows(
        job.notices().select("timeouts", "firing"), [(10, True), (2, False)]
    )


def test_per_batch_reads_stay_bounded_as_history_grows(spark, inbox, monkeypatch):
    read_stats = []
    original_affected = AlertStream._affected

    def spy_affected(job, *args):
        df = original_affected(job, *args)
        read_stats.append(
            (df.count(), len({Path(file).parent for file in df.inputFiles()}))
        )
        return df

    monkeypatch.setattr(AlertStream, "_affected", spy_affected)
    monkeypatch.setattr(outputs, "LOOSE_BATCHES", 3)
    for batch in range(11):
        inbox.deliver(requests=[request(f"r{batch}", batch * HOUR, timeout_ms=100)])
    requests, replies = (
        stream_table(spark, inbox.path, name, batch_bytes=1)
        for name in ("requests", "replies")
    )
    job = AlertStream(spark, inbox.output, AlertRule(min_requests=1))
    job.run(requests, replies, config=StreamConfig("long", parallelism=1))
    assert len(read_stats) >= 11 and job.alerts().count() == 10
    assert all(
        row_count <= 2 and dir_count <= 3 + 2 for row_count, dir_count in read_stats
    )


def test_cluster_state_partition_count_ignores_initial_core_count():
    context = SimpleNamespace(master="yarn", defaultParallelism=2)
    cluster = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.shuffle.partitions": "200"}
    )
    assert (
        get_batch_partition_count(cluster),
        get_batch_partition_count(cluster, 5),
    ) == (200, 5)


def test_served_replies_produce_outcomes_and_latency_timers(spark, inbox):
    now = time.time_ns() // 1000 - START
    timeouts = {"patient": 600_000, "hasty": 1}
    inbox.deliver(
        requests=[request(key, now, timeout_ms=ms) for key, ms in timeouts.items()]
    )
    query = start_serving(
        inbox.streams(spark)[0], inbox.output, config=StreamConfig("served")
    )
    assert query.name == "served"
    query.awaitTermination()
    deliveries = ScoringStream(spark, inbox.output).deliveries()
    logs = read_table(spark, inbox.path, "requests"), deliveries
    outcomes_df = request_outcomes(*logs).select("request_id", "status")
    assert_same_rows(outcomes_df, [("patient", "ok"), ("hasty", "timeout")])
    assert_same_rows(
        latency_timers(*logs).select("matched", "n"), [(True, 1), (False, 1)]
    )


def test_metered_job_computes_outcomes_and_metrics_from_its_own_logs(spark, inbox):
    timeouts = {"patient": 600_000, "forever": 0, "hasty": 1, "expired": -5}
    requests = [request(key, timeout_ms=ms) for key, ms in timeouts.items()]
    requests += [
        request("refused", admitted=False),
        request("blank", foo=None, timeout_ms=0),
    ]
    inbox.deliver(requests=requests * 2)
    outcomes_df = scoring.metered_serving_job(spark, inbox.path, inbox.output)
    expected = [("patient", "ok", 10.0), ("forever", "ok", 10.0), ("blank", "ok", 0.0)]
    expected += [("hasty", "timeout", 10.0), ("expired", "timeout", 10.0)]
    expected += [("refused", "rejected", None)]
    assert_same_rows(outcomes_df.select("request_id", "status", "result"), expected)
    assert outcomes_df.filter("latency_us > 0").count() == 5
    _, metrics = InstrumentedStream(spark, inbox.output).settle()
    assert to_tuples(
        metrics.select("requests", "rejected", "timeouts", "unmatched")
    ) == [(6, 1, 2, 2)]


def test_folder_receiver_stores_every_admitted_request(spark, odd_dir):
    expected_sql = """
        SELECT request_id, coalesce(length(foo), 0)::DOUBLE AS result, submitted_at,
            count(*) AS deliveries
        FROM requests WHERE admitted GROUP BY ALL"""
    assert_same_rows(
        scoring.reply_callback_delivery(spark, odd_dir),
        query_shared_views(odd_dir, expected_sql),
    )


def test_delivery_calls_open_receive_and_close_on_custom_receiver(
    spark, inbox, tmp_path
):
    class RecordingReceiver:
        def open(self, partition_id, epoch_id):
            self.path = tmp_path / f"diary-{epoch_id}-{partition_id}.json"
            self.entries = []

        def receive(self, result, request_id, submitted_at):
            self.entries.append([repr(result), request_id, submitted_at.isoformat()])

        def close(self, error):
            self.path.write_text(json.dumps(self.entries))

    inbox.deliver(requests=[request("a", 1), request("refused", admitted=False)])
    requests = inbox.streams(spark)[0]
    start_delivery(
        requests, RecordingReceiver(), inbox.output, StreamConfig("diary")
    ).awaitTermination()
    partition_logs = [
        json.loads(path.read_text()) for path in tmp_path.glob("diary-0-*")
    ]
    entries = [entry for log in partition_logs for entry in log]
    assert len(partition_logs) == spark.sparkContext.defaultParallelism
    assert entries == [["10.0", "a", "2025-03-04T00:00:00.000001+00:00"]]


def test_partially_failed_delivery_is_safe_to_retry(spark, inbox, tmp_path):
    outage_marker = tmp_path / "outage"
    received_dir = tmp_path / "received"

    class FlakyReceiver(FolderReceiver):
        ROWS_PER_FILE = 1

        def receive(self, result, request_id, submitted_at):
            if request_id == "b" and outage_marker.exists():
                raise OSError("receiver is down")
            super().receive(result, request_id, submitted_at)

    def run_delivery():
        requests = inbox.streams(spark)[0]
        receiver = FlakyReceiver(received_dir.as_uri())
        config = StreamConfig("flaky", parallelism=1)
        start_delivery(requests, receiver, inbox.output, config).awaitTermination()

    inbox.deliver(requests=[request("a"), request("b")])
    outage_marker.touch()
    with pytest.raises(StreamingQueryException, match="receiver is down"):
        run_delivery()
    outage_marker.unlink()
    run_delivery()
    expected = [("a", 10.0, START, 2), ("b", 10.0, START, 1)]
    assert_same_rows(read_received(spark, str(received_dir)), expected)
