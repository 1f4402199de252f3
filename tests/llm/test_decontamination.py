from __future__ import annotations

from scoredesk.llm import decontamination, jobs
from scoredesk.llm.decontamination import drop_contaminated, find_contamination
from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpus import (
    run_reference_sql,
    documents,
    create_df,
    with_clashing_columns,
)

# A synthetic 14-word benchmark question.
BENCHMARK_ITEM = " ".join(f"q{n}" for n in range(14))


def make_filler_text(n_words: int) -> str:
    return " ".join(["filler"] * n_words)


def test_contamination_threshold_spans_and_near_misses(spark):
    ngram = BENCHMARK_ITEM.rpartition(" ")[0]
    texts = [
        f"{make_filler_text(247)} {ngram}",
        f"{make_filler_text(248)} {ngram}",
        f"x, {BENCHMARK_ITEM.upper()}!",
        ngram.rpartition(" ")[0],
        " ".join(reversed(BENCHMARK_ITEM.split())),
        BENCHMARK_ITEM.replace("q7", "q7 inserted"),
    ]
    result = find_contamination(
        documents(spark, texts), create_df(spark, "benchmark", [(4, BENCHMARK_ITEM)])
    )
    rows = sorted(
        to_tuples(result.select("doc_id", "n_hit", "item_ids", "contaminated", "spans"))
    )
    assert [row[1:4] for row in rows[:3]] == [
        (13, [4], True),
        (13, [4], False),
        (14, [4], True),
    ]
    assert [row[1:4] for row in rows[3:]] == [(0, [], False)] * 3
    assert rows[2][4] == [{"start": 1, "length": 13}, {"start": 2, "length": 13}]


def test_saturated_filter_does_not_change_results(spark, odd_corpus, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 64)
    expected = run_reference_sql(odd_corpus, "benchmark_overlap")
    assert_same_rows(jobs.benchmark_overlap(spark, odd_corpus), expected)


def test_handles_null_ids_duplicate_rows_and_extra_columns(spark):
    rows = [
        (None, BENCHMARK_ITEM),
        (None, "clean"),
        (1, BENCHMARK_ITEM),
        (1, "clean"),
        (1, "clean"),
        (2, "short item"),
    ]
    docs = with_clashing_columns(create_df(spark, "documents", rows))
    benchmark = create_df(
        spark,
        "benchmark",
        [(4, BENCHMARK_ITEM), (4, BENCHMARK_ITEM), (None, "short item"), (5, None)],
    )
    contaminated = find_contamination(docs, with_clashing_columns(benchmark)).filter(
        "contaminated"
    )
    assert_same_rows(
        contaminated.select("doc_id", "item_ids"), [(None, [4]), (1, [4]), (2, [])]
    )
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert_same_rows(
        clean_docs.select("doc_id", "text"),
        [(None, "clean"), (1, "clean"), (1, "clean")],
    )
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)
