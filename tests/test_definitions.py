"""Tests that every job with a reference SQL query returns exactly the same rows as that query."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from scoredesk.__main__ import get_available_jobs
from scoredesk.jobs.sql import list_sql_jobs
from tests.compare import assert_same_rows, run_reference_sql

JOBS = get_available_jobs()

# Jobs whose plan changes when a key is skewed or a lookup table is too large to broadcast.
SIZE_AWARE_JOBS = [
    "admission_cap",
    "caller_profile_lookup_job",
    "caller_service_levels",
    "commit_pause_effect",
    "daily_score_backfill",
    "feature_drift",
    "latency_percentiles",
    "latency_timers",
    "log_integrity_audit",
    "overload_episodes",
    "queue_depth_at_arrival",
    "restart_losses",
    "retry_chains",
    "run_setting_comparison",
    "score_explanation_job",
    "stream_admission_cap",
    "stream_model_rollover",
    "unmatched_replies",
]


@pytest.fixture(scope="class")
def results(request, spark) -> Iterator[dict[str, Future]]:
    """Yield a future per selected job in the class. Jobs mostly wait, so they run concurrently."""
    data_dir = request.getfixturevalue(request.cls.logs)
    tests = [item for item in request.session.items if item.cls is request.cls]
    selected_jobs = [test.callspec.params["job"] for test in tests]

    def run_job(job: str):
        return JOBS[job](spark, data_dir).toArrow()

    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {job: pool.submit(run_job, job) for job in selected_jobs}


class TestSampleLogs:
    logs = "sample_dir"

    @pytest.mark.parametrize("job", list_sql_jobs())
    def test_matches_reference_sql(self, results, sample_dir, job):
        assert_same_rows(results[job].result(), run_reference_sql(sample_dir, job))


class TestOddLogs:
    logs = "odd_dir"

    @pytest.mark.parametrize("job", list_sql_jobs())
    def test_matches_reference_sql(self, results, odd_dir, job):
        expected = run_reference_sql(odd_dir, job)
        assert expected.num_rows > 0
        assert_same_rows(results[job].result(), expected)


class TestEmptyLogs:
    logs = "empty_dir"

    @pytest.mark.parametrize("job", JOBS)
    def test_handles_empty_input(self, results, empty_dir, job):
        if job in list_sql_jobs():
            assert_same_rows(results[job].result(), run_reference_sql(empty_dir, job))
        else:
            expected_row_counts = {
                "approx_distinct_traffic": 1,
                "penalty_cross_validation": 4,
                "serving_progress_job": 1,
            }
            assert results[job].result().num_rows == expected_row_counts.get(job, 0)
