"""Tests that sketches and samples stay within their error bounds."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from scoredesk.jobs import latency, traffic
from scoredesk.reports.service import outcome_trace_sample
from scoredesk.sources.tables import read_logs
from tests.compare import assert_same_rows, to_tuples, query_shared_views
from tests.made_up import request


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_latency_rank_error_is_within_half_a_percent(spark, data_dir):
    exact_sql = """
        SELECT make_timestamp(epoch_us(replied_at))::DATE AS day, list_sort(list(elapsed_us))
        FROM deliveries WHERE elapsed_us >= 0 GROUP BY ROLLUP (day)"""
    latencies = dict(to_tuples(query_shared_views(data_dir, exact_sql)))
    estimates = latency.approx_latency_percentiles(spark, data_dir).collect()
    assert len(estimates) == 4 * len(latencies)
    for day, percentile, n, estimate in estimates:
        assert n == len(latencies[day])
        min_rank = max(math.floor(n * (percentile - 0.5) / 100), 1)
        max_rank = min(math.ceil(n * (percentile + 0.5) / 100) + 1, n)
        assert latencies[day][min_rank - 1] <= estimate <= latencies[day][max_rank - 1]


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_sql = """
        SELECT model_name, day, count(DISTINCT caller_id), count(DISTINCT foo)
        FROM unique_requests GROUP BY ROLLUP (model_name, day)"""
    exact_counts = {
        row[:2]: row[2:] for row in to_tuples(query_shared_views(data_dir, exact_sql))
    }
    estimates = to_tuples(traffic.approx_distinct_traffic(spark, data_dir))
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        assert row[2:] == pytest.approx(exact_counts[row[:2]], rel=0.05, abs=2)


def test_sample_is_stratified_weighted_and_uniform_over_time(spark, data_dir):
    strata_sql = """
        SELECT model_name, status, list(request_id ORDER BY submitted_at, request_id)
        FROM outcomes GROUP BY ALL"""
    strata = {
        row[:2]: row[2] for row in to_tuples(query_shared_views(data_dir, strata_sql))
    }
    sampled_ids = defaultdict(set)
    for row in latency.outcome_trace_sample(spark, data_dir).collect():
        stratum_size = len(strata[row.model_name, row.status])
        assert row.weight == pytest.approx(stratum_size / min(stratum_size, 100))
        sampled_ids[row.model_name, row.status].add(row.request_id)
    for stratum, ids in strata.items():
        assert sampled_ids[stratum] <= set(ids) and len(sampled_ids[stratum]) == min(
            len(ids), 100
        )
        if len(ids) >= 200:
            assert 25 <= len(sampled_ids[stratum] & set(ids[: len(ids) // 2])) <= 75


def test_sample_depends_on_seed_but_not_row_order(spark, odd_dir):
    requests, replies = read_logs(spark, odd_dir)
    sample = outcome_trace_sample(requests, replies).toArrow()
    assert_same_rows(
        outcome_trace_sample(requests.repartition(7, "foo"), replies), sample
    )
    assert set(to_tuples(outcome_trace_sample(requests, replies, seed=1))) != set(
        to_tuples(sample)
    )
