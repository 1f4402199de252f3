from __future__ import annotations

import pytest

from scoredesk.llm import exact_dedup
from scoredesk.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, create_df, with_clashing_columns


@pytest.mark.parametrize("plans", ["spark", "large_scale_plans"])
def test_each_dedup_stage_separates_distinct_texts(request, spark, plans):
    request.getfixturevalue(plans)
    prefix = "s" * 100
    texts = [
        "alone",
        f"a{prefix}",
        f"{prefix}a",
        f"{prefix}b",
        f" {prefix} b",
        f"\t{prefix}b\n",
    ]
    result = find_exact_duplicates(documents(spark, texts)).select(
        "doc_id", "keep_id", "group_size"
    )
    assert_same_rows(
        result, [(0, 0, 1), (1, 1, 1), (2, 2, 1), (3, 4, 3), (4, 4, 3), (5, 4, 3)]
    )


@pytest.mark.parametrize("plans", ["spark", "large_scale_plans"])
def test_only_duplicate_candidates_are_fully_hashed(
    request, spark, monkeypatch, capsys, plans
):
    request.getfixturevalue(plans)
    monkeypatch.setattr("scoredesk.llm.rows.FILTER_WORDS", 1)
    materialized, query_plans = {}, {}

    def spy_materialize(df, label, materialize=exact_dedup.materialize):
        df.explain()
        materialized[label], query_plans[label] = (
            materialize(df, label),
            capsys.readouterr().out,
        )
        return materialized[label]

    monkeypatch.setattr(exact_dedup, "materialize", spy_materialize)
    find_exact_duplicates(documents(spark, ["other length", "abc", "xyz", "x y z"]))
    assert_same_rows(materialized["digests"].select("row_key.doc_id"), [(2,), (3,)])
    above_join, _, below_join = query_plans["digests"].partition("LeftSemi")
    assert "regexp_replace" in above_join and "regexp_replace" not in below_join
    assert not any(
        keyword in "".join(query_plans.values())
        for keyword in ("Python", "Pandas", "Arrow")
    )


@pytest.mark.parametrize("plans", ["spark", "large_scale_plans"])
def test_handles_null_ids_duplicate_rows_and_extra_columns(request, spark, plans):
    request.getfixturevalue(plans)
    rows = [
        (None, "ab"),
        (5, "ab"),
        (5, "ab"),
        (5, "other"),
        (None, "x"),
        (1, None),
        (2, ""),
    ]
    docs = with_clashing_columns(create_df(spark, "documents", rows))
    result = find_exact_duplicates(docs, carry=["digest"]).drop("row_key")
    expected = [(None, 5, 3, False), (5, 5, 3, True), (5, 5, 3, True), (5, 5, 1, True)]
    expected += [(None, None, 1, True), (1, 1, 2, True), (2, 1, 2, False)]
    assert_same_rows(result, [(*row, "extra") for row in expected])
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(deduplicated.select("doc_id", "text"), rows[2:6])
