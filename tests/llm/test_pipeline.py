from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from scoredesk.llm import rows as row_helpers
from scoredesk.llm.tables import read_corpus_table
from scoredesk.plans.workspace import materialize
from tests.llm.corpus import generate_text, with_clashing_columns, write_corpus_tables


def test_each_stage_removes_expected_documents(spark, tmp_path):
    """The low-quality texts, toxic texts and benchmark are synthetic."""
    rng = random.Random(8)
    clean_texts = [generate_text(rng, 120) for _ in range(150)]
    low_quality_texts = [
        " $$$ ".join(generate_text(rng, 120).upper().split()) for _ in range(60)
    ]
    toxic_texts = [
        f"{generate_text(rng, 60)} numbskull {generate_text(rng, 60)}"
        for _ in range(60)
    ]
    long_text = generate_text(rng, 6_000)
    benchmark_text = generate_text(rng, 30)
    labelled_groups = [
        (clean_texts, 1, 0),
        (low_quality_texts, 0, 0),
        (toxic_texts, 1, 1),
    ]
    labels = [
        (quality, toxic) for texts, quality, toxic in labelled_groups for _ in texts
    ]
    texts_by_outcome = {
        "quality": [*low_quality_texts, *toxic_texts, None, ""],
        "stays": [long_text],
        "exact_dedup": [clean_texts[0], clean_texts[1].replace(" ", "", 1)],
        "near_dedup": [f"{long_text} kalo"],
        "decontamination": [f"{generate_text(rng, 90)} {benchmark_text}"],
    }
    cases = [(text, "stays") for text in clean_texts]
    cases += [
        (text, outcome) for outcome, texts in texts_by_outcome.items() for text in texts
    ]
    rows = [
        (doc_id, text, "aa", f"s{doc_id % 3}", None)
        for doc_id, (text, _) in enumerate(cases)
    ]
    tables = {
        "documents": [*rows, rows[2]],
        "labels": [
            (doc_id, *label) for doc_id, label in enumerate(labels) if doc_id % 5
        ],
        "benchmark": [(0, benchmark_text)],
    }
    data_dir = write_corpus_tables(tmp_path, tables)

    docs = with_clashing_columns(read_corpus_table(spark, data_dir, "documents"))
    columns = docs.columns
    expected_ids = set(range(len(rows)))
    for stage_name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), stage_name)
        expected_ids -= {
            doc_id for doc_id, (_, outcome) in enumerate(cases) if outcome == stage_name
        }
        assert docs.columns == columns
        assert {row.doc_id for row in docs.select("doc_id").collect()} == expected_ids
    assert docs.count() == len(expected_ids)
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).toPandas()
    assert set(mixed.doc_id) < expected_ids and mixed["copy"].max() > 0


def test_large_filter_stage_shuffles_only_removal_candidates(
    spark, large_scale_plans, monkeypatch
):
    shuffled_row_counts = []
    original_join = row_helpers.splittable_join

    def spy_on_join(df, *args):
        shuffled_row_counts.append(df.count())
        return original_join(df, *args)

    monkeypatch.setattr(row_helpers, "splittable_join", spy_on_join)
    docs = spark.range(20_000).selectExpr("id AS doc_id", "string(id) AS text")
    decisions = docs.select(
        row_helpers.row_key(), (F.col("doc_id") % 10 > 0).alias("kept")
    )
    kept_ids = row_helpers.filter_by_decisions(docs, decisions).toPandas().doc_id
    assert sorted(kept_ids) == [doc_id for doc_id in range(20_000) if doc_id % 10]
    assert 2_000 <= sum(shuffled_row_counts) < 2_200


def test_handles_edge_case_corpus(spark, odd_corpus):
    mixed = corpus_pipeline.run(spark, odd_corpus)
    assert mixed.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "copy",
        "shuffle_key",
    ]
    assert mixed.where("text IS NULL").isEmpty()


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
