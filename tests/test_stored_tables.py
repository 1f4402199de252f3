"""Tests for tables that are built incrementally across multiple runs."""

from __future__ import annotations

from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from scoredesk.functions.clock import to_epoch_us
from scoredesk.jobs import latency, meters, models, outcomes, scoring, traffic
from scoredesk.operators.ledger import OutcomeLedger
from scoredesk.operators.profiles import CallerProfiles, get_submission_days
from scoredesk.operators.replay import ReplyStore
from scoredesk.sources import outputs
from scoredesk.sources.buckets import BucketedTable
from scoredesk.sources.outputs import BatchTable, DailyTable, last_versions
from scoredesk.sources.tables import read_logs, read_table, read_tables
from scoredesk.streaming.clock import catch_up
from scoredesk.streaming.matching import OutcomeStream
from scoredesk.streaming.profiles import ProfileLookupStream
from tests.compare import assert_same_rows, run_reference_sql, to_tuples
from tests.inbox import LIVE_CONFIG, running
from tests.made_up import reply, request, write_tables


def list_parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def test_batch_table_ignores_superseded_and_uncommitted_writes(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint, value string")
    assert table.read().isEmpty()
    table.write(spark.range(2).withColumn("value", F.lit("first try")), 0)
    table.write(spark.range(2).withColumn("value", F.lit("old")), 0)
    table.write(spark.range(1).withColumn("value", F.lit("new")), 10)
    spark.range(9).withColumn("value", F.lit("cut off")).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(str(tmp_path / "batch_id=11" / "attempt=1"))

    assert table.batch_ids() == [0, 10]
    assert_same_rows(table.read(), [(0, "old", 0), (1, "old", 0), (0, "new", 10)])
    assert_same_rows(table.read(since=1), [(0, "new", 10)])
    assert_same_rows(table.latest(["id"]), [(0, "new"), (1, "old")])


def test_compaction_preserves_read_results(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(outputs, "LOOSE_BATCHES", 3)
    table = BatchTable(spark, str(tmp_path), "id bigint", self_compacting=True)
    for batch_id in range(14):
        table.write(spark.range(batch_id, batch_id + 1), batch_id)
        if batch_id == 7:
            table.compact()
    assert table.batch_ids() == [12, 13]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 4
    assert_same_rows(table.read(), [(batch_id, batch_id) for batch_id in range(14)])
    assert_same_rows(
        table.read(5, 13), [(batch_id, batch_id) for batch_id in range(5, 13)]
    )


def test_bucketed_table_compacts_automatically(spark, tmp_path):
    schema = "request_id string, batch_id bigint"
    deduplicate = partial(last_versions, key=["request_id"])
    table = BucketedTable(spark, str(tmp_path), schema, deduplicate, buckets=2)
    assert table.read().isEmpty()
    for batch_id in [*range(9), 8]:
        table.upsert(
            spark.range(batch_id, 20)
            .toDF("request_id")
            .withColumn("batch_id", F.lit(batch_id))
        )
    assert (
        len(list(tmp_path.glob("edition-*"))) > 1
        and len(table.read().inputFiles()) <= 2 * 8
    )

    for catalog_table in spark.catalog.listTables(pattern="scoredesk_*"):
        spark.sql(f"DROP TABLE {catalog_table.name}")
    rebucketed = BucketedTable(spark, str(tmp_path), schema, deduplicate, buckets=3)
    rebucketed.compact()
    assert len(rebucketed.read().inputFiles()) == 3
    assert_same_rows(rebucketed.read(), [(str(key), min(key, 8)) for key in range(20)])


def test_stored_outcomes_are_read_and_joined_without_shuffle(
    spark, inbox, tmp_path, capsys
):
    job = OutcomeStream(spark, inbox.output)
    for batch in (
        {"requests": [request("a"), request("b")]},
        {"replies": [reply("a", 5)]},
    ):
        inbox.deliver(**batch)
        job.run(*inbox.streams(spark))
        merged = outcomes.outcome_incremental_merge(
            spark, inbox.path, str(tmp_path / "ledger")
        )
    latencies = job.outcomes().select("request_id", "latency_us")
    joined = latencies.join(merged.hint("merge"), "request_id")
    joined.explain()
    merged.where("request_id = 'a'").explain()
    plans = capsys.readouterr().out
    assert "Exchange" not in plans and "SelectedBucketsCount: 1 out of 4" in plans
    assert_same_rows(
        joined.select("latency_us", "status"), [(5, "ok"), (None, "pending")]
    )


def test_running_lookup_stream_picks_up_new_profiles(
    spark, odd_tables, odd_dir, inbox, tmp_path
):
    requests, feedback = read_tables(spark, odd_dir, "requests", "feedback")
    days = sorted(get_submission_days(requests))
    profiles = CallerProfiles(spark, str(tmp_path / "profiles"))
    with pytest.raises(LookupError, match=str(days[0])):
        profiles.attach(requests)
    job = ProfileLookupStream(spark, inbox.output, profiles)
    with running(job.start(inbox.streams(spark)[0], config=LIVE_CONFIG)) as query:
        for num_days in (3, 5, len(days)):
            files_before = list_parquet_files(tmp_path / "profiles")
            profiles.add_days(requests, feedback, days[:num_days])
            assert files_before < list_parquet_files(tmp_path / "profiles")
            end_us = to_epoch_us(f"{days[num_days - 1]}T23:59:59.999999")
            inbox.deliver(
                requests=[
                    r for r in odd_tables["requests"] if r["submitted_at"] <= end_us
                ]
            )
            catch_up(query)
    expected = run_reference_sql(odd_dir, "caller_profile_lookup_job")
    assert_same_rows(job.requests(), expected)
    batch_result = profiles.attach(requests.where("admitted")).select(
        expected.column_names
    )
    assert_same_rows(batch_result.distinct(), expected)


def test_chosen_thresholds_are_stored(spark, odd_dir, tmp_path, many_ranges):
    curve = models.decision_threshold_curve(spark, odd_dir, str(tmp_path))
    assert_same_rows(curve, run_reference_sql(odd_dir, "decision_threshold_curve"))
    stored = spark.read.parquet(str(tmp_path / "thresholds"))
    assert_same_rows(stored, curve.where("chosen").select(stored.columns).toArrow())


def test_ledger_merges_partial_days_and_late_arriving_rows(
    spark, odd_tables, odd_dir, tmp_path
):
    def write_filtered_logs(name: str, predicate) -> str:
        logs = {
            log: list(filter(predicate, odd_tables[log]))
            for log in ("requests", "replies")
        }
        return write_tables(tmp_path / name, logs)

    snapshot_dirs = [
        write_filtered_logs(
            "mid-day", lambda row: row["logged_at"] < to_epoch_us("2025-03-05T00:00:05")
        ),
        write_filtered_logs(
            "gaps",
            lambda row: "foo" in row or row["logged_at"] > to_epoch_us("2025-03-05"),
        ),
        odd_dir,
    ]
    for data_dir in snapshot_dirs:
        merged = outcomes.outcome_incremental_merge(
            spark, data_dir, str(tmp_path / "output")
        )
    assert_same_rows(merged, run_reference_sql(odd_dir, "outcome_incremental_merge"))


def test_ledger_merge_is_resumable_and_idempotent(spark, odd_tables, odd_dir, tmp_path):
    output = tmp_path / "output"
    cutoff_day = date(2025, 3, 5)
    early_logs = {
        log: [
            row
            for row in odd_tables[log]
            if row["logged_at"] < to_epoch_us("2025-03-06")
        ]
        for log in ("requests", "replies")
    }
    partial_result = outcomes.outcome_incremental_merge(
        spark, odd_dir, str(output), until=cutoff_day
    )
    early_dir = write_tables(tmp_path / "early", early_logs)
    assert_same_rows(
        partial_result, run_reference_sql(early_dir, "outcome_incremental_merge")
    )
    assert (
        OutcomeLedger(spark, str(output / "outcomes")).finished_days()[-1] == cutoff_day
    )

    full_result = outcomes.outcome_incremental_merge(spark, odd_dir, str(output))
    assert_same_rows(
        full_result, run_reference_sql(odd_dir, "outcome_incremental_merge")
    )
    files_before = list_parquet_files(output)
    outcomes.outcome_incremental_merge(spark, odd_dir, str(output))
    assert list_parquet_files(output) == files_before

    ledger = OutcomeLedger(spark, str(output / "outcomes"))
    ledger.merge_day(cutoff_day, *read_logs(spark, odd_dir))
    assert_same_rows(
        ledger.outcomes(), run_reference_sql(odd_dir, "outcome_incremental_merge")
    )


def test_replay_is_idempotent(spark, odd_dir, tmp_path):
    for _ in range(2):
        replies = scoring.lost_request_replay(spark, odd_dir, str(tmp_path))
    assert_same_rows(replies, run_reference_sql(odd_dir, "lost_request_replay"))


def test_replay_scores_only_unanswered_requests(spark, odd_dir, tmp_path):
    requests, replies = read_logs(spark, odd_dir)
    scored_counts = []

    def scorer(unanswered_df):
        scored_counts.append(unanswered_df.count())
        return unanswered_df.withColumn("score", F.lit(1))

    store = ReplyStore(spark, str(tmp_path))
    store.seed(replies)
    store.replay(requests, scorer)
    assert scored_counts == [store.replies().where("origin = 'replayed'").count()]


def test_backfill_overwrites_only_requested_partition(spark, odd_dir, tmp_path):
    def backfill(**kwargs):
        return scoring.daily_score_backfill(spark, odd_dir, str(tmp_path), **kwargs)

    backfill()
    files_before = list_parquet_files(tmp_path / "scores")
    baseline = backfill(days=["2025-03-05"])
    assert_same_rows(baseline, run_reference_sql(odd_dir, "daily_score_backfill"))
    assert {
        path.parent.name
        for path in files_before ^ list_parquet_files(tmp_path / "scores")
    } == {"day=2025-03-05"}
    stored = spark.read.parquet(str(tmp_path / "scores")).select(baseline.columns)
    assert_same_rows(stored, baseline.toArrow())
    baseline = spark.createDataFrame(baseline.toArrow())

    rescored = backfill(days=["2025-03-05"], as_of="2025-03-04")
    assert rescored.count() == baseline.count()
    assert to_tuples(rescored.exceptAll(baseline).select("day").distinct()) == [
        (date(2025, 3, 5),)
    ]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (scoring.daily_score_backfill, "scores"),
        (latency.approx_latency_percentiles, "latency_sketches"),
        (traffic.approx_distinct_traffic, "traffic_sketches"),
    ],
)
def test_rerun_with_empty_input_clears_partition(
    spark, odd_dir, empty_dir, tmp_path, job, table
):
    job(spark, odd_dir, str(tmp_path), ["2025-03-04", "2025-03-05"])
    job(spark, empty_dir, str(tmp_path), ["2025-03-05"])
    days = spark.read.parquet(str(tmp_path / table)).select("day").distinct()
    assert to_tuples(days) == [(date(2025, 3, 4),)]
    assert list_parquet_files(tmp_path / f"{table}.replaced")


def test_archive_compacts_all_replies_into_one_file_per_day(spark, odd_dir, tmp_path):
    archived = scoring.reply_archive_compaction_job(spark, odd_dir, str(tmp_path))
    replies = read_table(spark, odd_dir, "replies").toArrow()
    assert_same_rows(archived.drop("day", "file_name"), replies)
    day_files = archived.select("day", "file_name").distinct().toPandas()
    assert day_files.day.is_unique and len(
        list_parquet_files(tmp_path / "archive" / "replies")
    ) == len(day_files)
    assert len(list(tmp_path.glob("archive/checkpoint/commits/[0-9]*"))) >= 10


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    path = tmp_path / "table"
    table = DailyTable(spark, str(path), "id bigint, day date")

    def append_batch(batch_id: int, day: int) -> None:
        df = spark.range(batch_id, batch_id + 1).withColumn(
            "day", F.lit(date(2025, 3, day))
        )
        table.append(df, batch_id)

    def fail_incoming_move(spark, source, destination, original_move=outputs.move):
        if ".incoming" in source:
            raise OSError("made-up outage")
        original_move(spark, source, destination)

    for batch_id, day in enumerate([4, 4, 5]):
        append_batch(batch_id, day)
    untouched_files = list_parquet_files(path / "day=2025-03-05")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(outputs, "move", fail_incoming_move)
        table.compact()
    for batch_id in (3, 3):
        append_batch(batch_id, 4)
    table.compact()
    assert_same_rows(
        spark.read.parquet(str(path)).select("id"), [(0,), (1,), (2,), (3,)]
    )
    assert len(list_parquet_files(path)) == 2 and untouched_files < list_parquet_files(
        path
    )


@pytest.mark.parametrize(
    "job", [latency.approx_latency_percentiles, traffic.approx_distinct_traffic]
)
def test_incremental_daily_sketches_match_single_run(spark, odd_dir, tmp_path, job):
    for days in (["2025-03-04"], ["2025-03-05", "2025-03-04"], ["2025-03-06"]):
        estimates = job(spark, odd_dir, str(tmp_path), days)
    days = {row.day for row in estimates.collect()}
    assert days == {None, date(2025, 3, 4), date(2025, 3, 5), date(2025, 3, 6)}
    single_run = job(spark, odd_dir, days=sorted(days - {None}))
    assert_same_rows(
        estimates.drop("estimate_us"), single_run.drop("estimate_us").toArrow()
    )


def test_audit_stores_violating_ids(spark, odd_dir, tmp_path):
    summary = traffic.log_integrity_audit(spark, odd_dir, str(tmp_path))
    violations = spark.read.parquet(str(tmp_path / "breaches"))
    totals = violations.groupBy("check_name").sum("violations")
    assert_same_rows(totals, to_tuples(summary.drop("checked")))
    assert ("chain-0", "unknown_retry_parent", 1) in to_tuples(violations)


def test_meter_report_does_not_overwrite_existing_report(spark, odd_dir, tmp_path):
    meters.run_meter_report(spark, odd_dir, str(tmp_path))
    with pytest.raises(AnalysisException, match="already exists"):
        meters.run_meter_report(spark, odd_dir, str(tmp_path))
