"""Test that every job matches its reference SQL, if any, and handles edge-case and empty tables."""

from __future__ import annotations

import pytest

from scoredesk.__main__ import discover_jobs
from scoredesk.llm import jobs
from scoredesk.llm.sql import list_sql_jobs
from tests.compare import assert_same_rows
from tests.llm.corpus import run_reference_sql, read

JOBS = discover_jobs(jobs)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus"])
@pytest.mark.parametrize("job", list_sql_jobs())
def test_matches_reference_sql(request, spark, folder, job):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(JOBS[job](spark, data_dir), run_reference_sql(data_dir, job))


@pytest.mark.parametrize(
    "job", ["benchmark_overlap", "exact_duplicate_groups", "page_archive_round_trip"]
)
def test_large_scale_plans_match_reference_sql(
    spark, odd_corpus, large_scale_plans, job
):
    assert_same_rows(JOBS[job](spark, odd_corpus), run_reference_sql(odd_corpus, job))


@pytest.mark.parametrize("job", sorted(set(JOBS) - {*list_sql_jobs(), "source_mix"}))
def test_returns_one_row_per_edge_case_document(spark, odd_corpus, job):
    doc_ids = JOBS[job](spark, odd_corpus).toArrow()["doc_id"]
    assert (
        sorted(doc_ids.to_pylist())
        == read(odd_corpus, "documents")["doc_id"].to_pylist()
    )


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_no_rows(spark, empty_corpus, job):
    assert JOBS[job](spark, empty_corpus).toArrow().num_rows == 0


@pytest.mark.parametrize("job", ["exact_duplicate_groups", "pseudonymized_documents"])
def test_native_jobs_use_no_python_udfs(spark, odd_corpus, job, capsys):
    JOBS[job](spark, odd_corpus).explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
