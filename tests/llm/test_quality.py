from __future__ import annotations

import random
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scoredesk.llm import jobs
from scoredesk.llm.linear import SparseLogistic, fit_logistic, sigmoid
from scoredesk.llm.quality import (
    TARGETS,
    CoTrainingConfig,
    classify,
    co_train,
    drop_rejected,
)
from scoredesk.llm.quality_views import VIEWS, extract_feature_views
from scoredesk.llm.rows import draw
from scoredesk.llm.tables import read_corpus_table
from scoredesk.plans.workspace import materialize
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    read,
    with_clashing_columns,
)


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    large_sample_dir = str(Path(sample_dir).with_name("sf0.1"))
    docs, labels = (
        read_corpus_table(spark, large_sample_dir, name)
        for name in ("documents", "labels")
    )
    held_out = F.col("doc_id") % 3 == 0
    scores = classify(docs, labels.where(~held_out)).drop("row_key").toPandas()
    rows = scores.merge(
        labels.where(held_out).toPandas(), on="doc_id", suffixes=("", "_label")
    )
    is_low_quality = rows.quality_label == 0
    is_toxic = rows.toxic == 1
    assert rows.kept[~is_low_quality & ~is_toxic].mean() >= 0.99
    assert rows.kept[is_low_quality].mean() <= 0.03
    assert rows.kept[is_toxic].mean() <= 0.10
    for column in ("quality", "quality_content", "quality_metadata"):
        assert ((rows[column] - rows.quality_label) ** 2).mean() <= 0.02


def test_learns_hundreds_of_toxic_words(spark):
    """Every fourth document contains one of 300 synthetic toxic words."""
    rng = random.Random(7)
    toxic_words = [
        f"insult{rng.randrange(300)}" if doc_id % 4 == 0 else ""
        for doc_id in range(10_000)
    ]
    rows = [
        (doc_id, f"{generate_text(rng, 40)} {word}", "aa", "web")
        for doc_id, word in enumerate(toxic_words)
    ]
    labels = [
        (doc_id, 1, int(bool(word))) for doc_id, word in enumerate(toxic_words[:8_000])
    ]
    scores = classify(
        create_df(spark, "documents", rows), create_df(spark, "labels", labels)
    )
    unlabelled = scores.where("doc_id >= 8000").select("doc_id", "kept").toPandas()
    keep_rate_by_toxicity = unlabelled.groupby(unlabelled.doc_id % 4 == 0).kept.mean()
    assert keep_rate_by_toxicity[True] <= 0.05 and keep_rate_by_toxicity[False] >= 0.99


def test_co_training_learns_features_absent_from_labelled_data(spark):
    """The second synthetic spam keyword and second spam source occur only in unlabelled rows."""
    rng = random.Random(6)
    doc_specs = [("", "press")] * 120 + [("casino", "farm")] * 120
    labels = [(doc_id, int(not word), 0) for doc_id, (word, _) in enumerate(doc_specs)]
    doc_specs += [("", "press"), ("lottery", "farm"), ("casino", "mill")] * 100
    doc_specs += [("lottery", "mill")] * 20
    texts = (
        f"{generate_text(rng, 60)} {word or generate_text(rng, 1)}"
        for word, _ in doc_specs
    )
    rows = [
        (doc_id, text, "aa", doc_specs[doc_id][1]) for doc_id, text in enumerate(texts)
    ]
    docs, labels = create_df(spark, "documents", rows), create_df(
        spark, "labels", labels
    )

    def score_unseen_spam(rounds: int) -> float:
        scores = classify(
            docs, labels, CoTrainingConfig(rounds=rounds, per_round=200, confidence=0.9)
        )
        return (
            scores.where(F.col("doc_id") >= len(doc_specs) - 20)
            .agg(F.avg("quality"))
            .first()[0]
        )

    assert score_unseen_spam(rounds=2) < 0.1 < 0.5 < score_unseen_spam(rounds=0)


def test_co_training_is_bounded_and_deterministic(spark, sample_dir):
    docs, labels = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    config = CoTrainingConfig(max_labelled=200, rounds=1, per_round=5)
    first_fit, second_fit = (
        co_train(
            materialize(extract_feature_views(docs.repartition(n_partitions)), "views"),
            labels,
            config,
        )
        for n_partitions in (1, 5)
    )
    assert all(
        0 < n_pseudo_labels <= 2 * 5
        for n_pseudo_labels in first_fit["quality"].taught.values()
    )
    assert first_fit["quality"].blend == pytest.approx(second_fit["quality"].blend)


def test_draw_samples_lowest_hashes_per_group(spark):
    group = F.when(F.col("id") % 100 > 0, "large").alias("group")
    df = spark.range(3_000).select(F.struct("id").alias("row_key"), group)
    sorted_by_hash = (
        df.withColumn("lot", F.xxhash64("row_key")).toPandas().sort_values("lot")
    )
    expected = sorted_by_hash.groupby("group", dropna=False).head(40)
    sampled = draw(df.union(df), ["group"], 40).select("row_key.id")
    assert_same_rows(sampled, [(key["id"],) for key in expected.row_key])


@pytest.mark.parametrize(
    "labels", [[], [(3, None, None), (None, 0, 1)], [(3, 1, 0), (3, 1, 0)]]
)
def test_drops_only_wordless_texts_without_negative_examples(spark, labels):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "one")]
    docs = with_clashing_columns(create_df(spark, "documents", rows))
    filtered_docs = drop_rejected(docs, create_df(spark, "labels", labels))
    assert filtered_docs.columns == docs.columns
    assert_same_rows(filtered_docs.select("doc_id", "text"), rows[3:])


def brute_force_scores(
    rows: list[dict], target: str, final: bool
) -> dict[str, np.ndarray]:
    """Return per-view and overall probabilities for a target, trained on the labels stored in ``rows``."""

    def predict_logits(view: str, include_held_out: bool) -> np.ndarray:
        training_rows = [
            r
            for r in rows
            if (target, view) in r and (include_held_out or not r["aside"])
        ]
        # Solver rounding depends on example order: true labels first, then pseudo-labels by round.
        training_rows.sort(key=lambda row: row.get("round", 0))
        features = pa.array([row[view] for row in training_rows], pa.list_(pa.int32()))
        model = SparseLogistic.fit(
            features, np.array([row[target, view] for row in training_rows], float)
        )
        weights = dict(zip(model.features.tolist(), model.weights))
        return np.array(
            [model.intercept + sum(weights.get(f, 0) for f in r[view]) for r in rows]
        )

    held_out_indices = [i for i, row in enumerate(rows) if row["aside"]]
    y_true = np.array([rows[i][target, VIEWS[0]] for i in held_out_indices], float)
    logits = {}
    calibrated = []
    for view in VIEWS:
        raw_logits = predict_logits(view, include_held_out=False)[held_out_indices]
        shift, scale = fit_logistic(raw_logits, y_true, np.array([0, 1]), ridge=1)
        calibrated.append(shift + scale * raw_logits)
        logits[view] = shift + scale * predict_logits(view, include_held_out=final)
    prior = np.log((sum(y_true) + 1) / (sum(1 - y_true) + 1))
    blend = fit_logistic(
        np.column_stack(calibrated), y_true, np.array([-prior, 1, 1]), ridge=1
    )
    logits["overall"] = blend[0] + sum(
        w * logits[view] for w, view in zip(blend[1:], VIEWS)
    )
    return {name: sigmoid(values) for name, values in logits.items()}


def brute_force_round(
    rows: list[dict], round_number: int, config: CoTrainingConfig
) -> None:
    """Store each view's most confident predictions as pseudo-labels for the other; earlier rows win ties."""
    scores = {
        target: brute_force_scores(rows, target, final=False) for target in TARGETS
    }
    unlabelled = [
        i
        for i, row in enumerate(rows)
        if row.keys().isdisjoint(product(TARGETS, VIEWS))
    ]
    for target, (teacher_view, student_view), label in product(
        TARGETS, (VIEWS, VIEWS[::-1]), (False, True)
    ):
        confidence = (
            scores[target][teacher_view] if label else 1 - scores[target][teacher_view]
        )
        ranked = sorted(
            (-round(confidence[i], 9), i)
            for i in unlabelled
            if confidence[i] >= config.confidence
        )
        for _, i in ranked[: config.per_round]:
            rows[i][target, student_view], rows[i]["round"] = label, round_number


def test_job_matches_brute_force_co_training(spark, sample_dir):
    """The reference reuses the library's features and solver but reimplements rounds, selection and scoring."""
    views = extract_feature_views(
        read_corpus_table(spark, sample_dir, "documents")
    ).where("has_words")
    rows = views.orderBy(F.xxhash64("row_key")).toArrow().to_pylist()
    labels = {
        label["doc_id"]: label for label in read(sample_dir, "labels").to_pylist()
    }
    for row in rows:
        label = labels.get(row["row_key"]["doc_id"])
        row["aside"] = bool(label) and row["row_key"]["text_hash"] % 4 == 0
        for view in VIEWS if label else ():
            row["quality", view], row["civility", view] = (
                label["quality"],
                not label["toxic"],
            )
    for round_number in range(1, CoTrainingConfig().rounds + 1):
        brute_force_round(rows, round_number, CoTrainingConfig())
    actual = jobs.document_quality(spark, sample_dir).toPandas().set_index("doc_id")
    actual = actual.loc[[row["row_key"]["doc_id"] for row in rows]]
    expected = [
        brute_force_scores(rows, target, final=True)["overall"] for target in TARGETS
    ]
    assert actual[list(TARGETS)].to_numpy().T == pytest.approx(
        np.array(expected), abs=1e-6
    )
    assert actual.kept.tolist() == (np.minimum(*expected) >= 0.5).tolist()
