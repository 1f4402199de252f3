"""Tests for the request lifecycle, using datasets small enough to verify by hand."""

from __future__ import annotations

import uuid
from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from scoredesk.functions.clock import MILLISECOND, MINUTE
from scoredesk.functions.text import uuid5
from scoredesk.jobs import outcomes, scoring
from scoredesk.operators import matching
from scoredesk.operators.admission import admit_up_to_capacity, admit_per_window
from scoredesk.operators.envelope import project_replies, with_request_metadata
from scoredesk.operators.features import project_features
from scoredesk.operators.retries import retry_chains
from scoredesk.operators.scoring import score_by_length, distribute_to_readers
from scoredesk.reports.meters import run_metrics
from tests.compare import assert_same_rows, create_df, to_tuples, query_shared_views
from tests.made_up import reply, request, write_tables

# request_id -> (timeout_ms, admitted, reply delays in ms, expected status, unmatched reply reason)
CASES = {
    "no_timeout": (0, True, [5], "ok", None),
    "lost": (40, True, [], "timeout", None),
    "in_time": (100, True, [50], "ok", None),
    "slow": (40, True, [50], "timeout", "late"),
    "tie": (40, True, [40], "timeout", "late"),
    "twice": (100, True, [10, 20], "ok", "duplicate"),
    "negative": (-5, True, [1], "timeout", "late"),
    "waiting": (0, True, [], "pending", None),
    "full": (40, False, [], "rejected", None),
    "skew": (40, True, [-1], "timeout", "early"),
}


@pytest.fixture(scope="module")
def logs(spark):
    requests = [
        request(key, timeout_ms=case[0], admitted=case[1])
        for key, case in CASES.items()
    ]
    replies = [
        reply(key, ms * MILLISECOND) for key, case in CASES.items() for ms in case[2]
    ]
    replies.append(reply("ghost", 10))
    return create_df(spark, "requests", requests), create_df(spark, "replies", replies)


def test_each_request_has_exactly_one_status(logs):
    actual = matching.request_outcomes(*logs).select("request_id", "status", "result")
    expected = [
        (key, case[3], 10.0 if case[3] == "ok" else None) for key, case in CASES.items()
    ]
    assert_same_rows(actual, expected)


def test_unmatched_replies_include_reason(logs):
    expected = [(key, case[4]) for key, case in CASES.items() if case[4]] + [
        ("ghost", "unknown")
    ]
    assert_same_rows(
        matching.unmatched_replies(*logs).select("request_id", "reason"), expected
    )


def test_run_metrics_match_expected_totals(logs):
    metrics = run_metrics(*logs).first()
    assert (
        metrics.requests,
        metrics.rejected,
        metrics.timeouts,
        metrics.in_flight,
    ) == (10, 1, 5, 1)
    assert (metrics.matched, metrics.matched_us, metrics.unmatched) == (3, 65_000, 6)


def test_request_is_pending_until_deadline(logs):
    def get_slow_request_status(as_of: str) -> str:
        return (
            matching.request_outcomes(*logs, as_of)
            .filter("request_id = 'slow'")
            .first()
            .status
        )

    assert get_slow_request_status("2025-03-04T00:00:00.039999") == "pending"
    assert get_slow_request_status("2025-03-04T01:00:00.040+01:00") == "timeout"


def test_length_counts_code_points(spark):
    lengths = {
        "SomeString": 10.0,
        "": 0.0,
        None: 0.0,
        "a  ": 3.0,
        "\xe9": 1.0,
        "e\N{COMBINING ACUTE ACCENT}": 2.0,
        "\N{GRINNING FACE}": 1.0,
    }
    scored = score_by_length(
        create_df(spark, "requests", [request("r", foo=text) for text in lengths])
    )
    assert_same_rows(
        project_replies(scored, keep=["foo"]).select("foo", "result"), lengths.items()
    )
    assert project_replies(scored, null_as=None).filter("result IS NULL").count() == 1


def test_projects_features_to_declared_schema(spark):
    feature_schema = """{"type": "struct", "fields": [
        {"name": "b", "type": "double", "nullable": true, "metadata": {}},
        {"name": "a", "type": "string", "nullable": true, "metadata": {}}]}"""
    df = spark.sql("SELECT 1 AS a, 2 AS b, 3 AS c, 4 AS d")
    assert to_tuples(project_features(df, feature_schema, keep=["d"])) == [
        (2.0, "1", 4)
    ]
    with pytest.raises(ValueError, match="missing from the input: b"):
        project_features(df.drop("b"), feature_schema)


def test_default_request_ids_are_distinct_uuids(spark):
    requests = with_request_metadata(spark.range(50)).collect()
    assert len({uuid.UUID(row.request_id) for row in requests}) == 50
    assert {row.timeout_ms for row in requests} == {0}


def test_uuid5_matches_standard_library(spark):
    ids = spark.range(-20, 60).select("id", uuid5(uuid.NAMESPACE_DNS, F.col("id")))
    expected = [
        (i, str(uuid.uuid5(uuid.NAMESPACE_DNS, str(i)))) for i in range(-20, 60)
    ]
    assert_same_rows(ids, expected)


def test_rejects_only_requests_over_capacity(spark):
    burst = [request(f"{i:04}") for i in range(3001)]
    other_requests = [request("next_minute", MINUTE), request("other_run", run_id=2)]
    decisions = admit_per_window(
        create_df(spark, "requests", burst + burst[:9] + other_requests)
    )
    assert decisions.count() == 3003
    assert to_tuples(decisions.filter("NOT accepted").select("request_id")) == [
        ("3000",)
    ]


def test_used_slots_count_against_capacity(spark):
    arrivals = spark.sql("SELECT nullif(id % 4, 3) AS queue, id FROM range(12)")
    used_slots = spark.sql("VALUES (0L, 1L), (1L, 5L), (NULL, 1L)").toDF(
        "queue", "taken"
    )
    decisions = admit_up_to_capacity(
        arrivals, ["queue"], ["id"], capacity=2, taken=used_slots
    )
    assert_same_rows(
        decisions.filter("accepted").select("id"), [(0,), (2,), (6,), (3,)]
    )


def test_deep_retry_chain_resolves_to_root(spark):
    chain = [request(f"r{i}", i, retry_of=f"r{i - 1}") for i in range(300)]
    cycle = [request("x", 0, retry_of="y"), request("y", 0, retry_of="x")]
    requests = create_df(spark, "requests", chain + cycle)
    resolved = retry_chains(requests, create_df(spark, "replies", [reply("r0", 9)]))
    expected = [(f"r{i}", "r0", i + 1, 300, True) for i in range(300)]
    assert_same_rows(
        resolved, [*expected, ("x", "x", 1, 1, False), ("y", "y", 1, 1, False)]
    )


@pytest.mark.parametrize("readers", [4, 8])
def test_partitions_requests_evenly_across_readers(spark, odd_dir, readers):
    partitioned = scoring.source_partitioning(spark, odd_dir, readers)
    admitted = query_shared_views(
        odd_dir, "SELECT request_id, submitted_at FROM outcomes WHERE admitted"
    )
    assert_same_rows(partitioned.drop("reader_no"), admitted)
    rows_per_reader = Counter(row.reader_no for row in partitioned.collect())
    assert rows_per_reader == dict(partitioned.groupBy("reader_no").count().collect())
    assert set(rows_per_reader) == set(range(readers))
    assert all(
        0.5 < count * readers / admitted.num_rows < 1.5
        for count in rows_per_reader.values()
    )


def test_reader_count_uses_default_parallelism_and_must_be_positive(spark, logs):
    default_parallelism = spark.sparkContext.defaultParallelism
    assert distribute_to_readers(logs[0]).rdd.getNumPartitions() == default_parallelism
    with pytest.raises(ValueError, match="above 0"):
        distribute_to_readers(logs[0], 0)


def test_ledger_writes_outcomes_and_unmatched_replies(spark, odd_dir, tmp_path):
    answered = outcomes.outcome_ledger_job(spark, odd_dir, str(tmp_path)).filter(
        "status = 'ok'"
    )
    unmatched = spark.read.parquet(str(tmp_path / "unmatched"))
    [(reply_count,)] = to_tuples(
        query_shared_views(odd_dir, "SELECT count(*) FROM replies")
    )
    assert reply_count == answered.count() + unmatched.count()


@pytest.mark.parametrize(
    ("requests", "replies"),
    [([request(None)], []), ([request("r")], [reply("r", 5, submitted_at=None)])],
)
def test_ledger_raises_on_null_id_or_timestamp(spark, tmp_path, requests, replies):
    data_dir = write_tables(
        tmp_path, {"requests": requests, "replies": replies}, files=1
    )
    with pytest.raises(SparkRuntimeException, match="has a row without"):
        outcomes.outcome_ledger_job(spark, data_dir)


def test_reconciliation_raises_on_reply_count_mismatch(logs):
    requests, replies = logs
    with pytest.raises(
        RuntimeError, match="9 replies, but 3 answered requests and 0 unmatched"
    ):
        matching.check_reply_counts(
            replies, matching.request_outcomes(*logs), replies.limit(0)
        )
