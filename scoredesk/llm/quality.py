"""Document quality classification with co-training (Blum and Mitchell, 1998).

Each target has one classifier for text content and one for page metadata. In every round, both
score all documents outside the training set, and each one's most confident predictions become
pseudo-labels for the other. Finally, the two calibrated views are combined into one probability.

Feature extraction, scoring and pseudo-label selection run in Spark over the whole corpus. Only
model fitting runs on the driver, on a number of rows bounded by the config.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from scoredesk.llm.linear import SparseLogistic, fit_logistic, sigmoid
from scoredesk.llm.quality_views import VIEWS, extract_feature_views
from scoredesk.llm.rows import draw, filter_by_decisions
from scoredesk.plans.joins import splittable_join
from scoredesk.plans.workspace import materialize

# Prediction targets: good writing and absence of abuse. For both, 1 means keep the document.
TARGETS = ("quality", "civility")
_COMBINED = "combined"
_TOP_K_BUCKETS = 256


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training parameters, which also bound the number of rows collected to the driver."""

    max_labelled: int = 8_000
    """Maximum labelled documents, sampled by hash. A quarter are held out until the final fit."""
    rounds: int = 3
    per_round: int = 100
    """Maximum pseudo-labels a view can produce in one round, per target and class."""
    confidence: float = 0.98


@dataclass(frozen=True)
class MultiViewClassifier:
    """An ensemble of per-view classifiers for one target."""

    views: dict[str, SparseLogistic]
    calibrations: dict[str, np.ndarray]
    blend: np.ndarray
    taught: dict[str, int]
    """Number of pseudo-labelled examples each view received from the other."""

    def probabilities(self, batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        logits = [self.views[view].logits(batch[view]) for view in VIEWS]
        combined = self.blend[0] + self.blend[1:] @ np.stack(logits)
        return dict(zip((*VIEWS, _COMBINED), map(sigmoid, (*logits, combined))))


def co_train(
    features: DataFrame, labels: DataFrame, config: CoTrainingConfig
) -> dict[str, MultiViewClassifier]:
    """Train one classifier per target on materialized ``features``.

    ``labels`` has columns ``doc_id``, ``quality`` and ``toxic``. Null labels are ignored. If an id
    has conflicting labels, the worse one (low quality or toxic) is used.
    """
    seeds = _sample_labelled(features, labels, config.max_labelled)
    examples = _collect_examples(features, seeds)
    used_keys = seeds.select("row_key")
    classifiers = _fit_classifiers(examples)
    for _ in range(config.rounds):
        remaining = features.filter("has_words").join(
            F.broadcast(used_keys), "row_key", "left_anti"
        )
        pseudo_labels = _select_pseudo_labels(
            _score_views(remaining, classifiers), config
        )
        new_examples = _collect_examples(features, pseudo_labels)
        if not len(new_examples):
            break
        examples = pa.concat_tables(
            [examples, new_examples], promote_options="permissive"
        )
        used_keys = used_keys.union(pseudo_labels.select("row_key"))
        classifiers = _fit_classifiers(examples)
    return {
        target: _refit(classifier, examples, target)
        for target, classifier in classifiers.items()
    }


def classify(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Score every row of ``docs`` and decide whether to keep it.

    Returns ``doc_id``, each target's combined and per-view probabilities, ``kept`` and ``row_key``.
    ``docs`` must also have the nullable columns ``source``, ``lang`` and ``n_chars``.

    A document is kept if it contains a word and every target has a probability of at least 0.5.
    Null, empty and wordless texts are therefore rejected. With no usable labels, all other texts
    score exactly 0.5 and are kept. Labels are only used for training, so labelled documents are
    scored like any other. Duplicate rows get the same result.
    """
    features = materialize(extract_feature_views(docs), "views")
    scores = _score_views(features, co_train(features, labels, config))
    combined_scores = [F.col(f"{target}_{_COMBINED}") for target in TARGETS]
    return scores.select(
        "row_key.doc_id",
        *(score.alias(target) for target, score in zip(TARGETS, combined_scores)),
        *(f"{target}_{view}" for target in TARGETS for view in VIEWS),
        (F.col("has_words") & (F.least(*combined_scores) >= 0.5)).alias("kept"),
        "row_key",
    )


def drop_rejected(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Return ``docs`` without the rows that :func:`classify` rejects."""
    return filter_by_decisions(docs, classify(docs, labels, config))


def _sample_labelled(features: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample the seed set, returning ``row_key``, ``role`` and a label per target and view."""
    doc_labels = labels.groupBy("doc_id").agg(
        F.min(F.col("quality") > 0).alias("quality"),
        F.min(F.col("toxic") == 0).alias("civility"),
    )
    keys = features.filter("has_words").select("row_key.doc_id", "row_key").distinct()
    typed_labels = doc_labels.withColumn(
        "doc_id", F.col("doc_id").cast(keys.schema["doc_id"].dataType)
    )
    labelled = splittable_join(
        keys, typed_labels.filter(F.coalesce(*TARGETS).isNotNull()), ["doc_id"]
    )
    # Split by text hash so duplicates cannot leak between the training and calibration sets.
    is_holdout = F.pmod("row_key.text_hash", F.lit(4)) == 0
    label_cols = (
        F.col(target).alias(f"{target}_{view}") for target in TARGETS for view in VIEWS
    )
    sampled = draw(materialize(labelled, "labelled"), [], limit)
    role = F.when(is_holdout, "calibration").otherwise("label").alias("role")
    return materialize(sampled.select("row_key", role, *label_cols), "seeds")


def _select_pseudo_labels(scores: DataFrame, config: CoTrainingConfig) -> DataFrame:
    """Select each view's most confident predictions per class as pseudo-labels for the other view.

    Ties are broken by the lowest ``row_key`` hash.
    """
    teacher_scores = {
        f"{target}_{student}": F.col(f"{target}_{teacher}")
        for target in TARGETS
        for teacher, student in zip(VIEWS, reversed(VIEWS))
    }
    predictions = (
        F.struct(
            F.lit(name).alias("lesson"),
            (probability >= 0.5).alias("label"),
            F.greatest(probability, 1 - probability).alias("confidence"),
        )
        for name, probability in teacher_scores.items()
    )
    candidates = (
        scores.select("row_key", F.inline(F.array(*predictions)))
        .filter(F.col("confidence") >= config.confidence)
        .withColumn("heat", F.spark_partition_id() % _TOP_K_BUCKETS)
    )
    # Each task shuffles only its local top-k, which is ranked per bucket ("heat"), then globally.
    sort_order = (F.round("confidence", 9).desc(), F.xxhash64("row_key"))
    for partition_cols in (["lesson", "label", "heat"], ["lesson", "label"]):
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*sort_order)
        )
        candidates = candidates.withColumn("place", rank).filter(
            F.col("place") <= config.per_round
        )
    label_name = F.col("lesson")
    label = F.col("label")
    label_cols = (
        F.min(F.when(label_name == name, label)).alias(name) for name in teacher_scores
    )
    pseudo_labels = candidates.groupBy("row_key").agg(
        F.lit("pseudo-label").alias("role"), *label_cols
    )
    return materialize(pseudo_labels, "pseudo-labels")


def _collect_examples(features: DataFrame, selected: DataFrame) -> pa.Table:
    """Collect the bounded ``selected`` set with its features, deduplicated and in a fixed order."""
    examples = features.join(F.broadcast(selected), "row_key").dropDuplicates(
        ["row_key"]
    )
    return (
        examples.withColumn("lot", F.xxhash64("row_key"))
        .drop("row_key")
        .toArrow()
        .sort_by("lot")
    )


def _fit_classifiers(examples: pa.Table) -> dict[str, MultiViewClassifier]:
    return {target: _fit_classifier(examples, target) for target in TARGETS}


def _get_training_data(
    examples: pa.Table, target: str, view: str, *roles: str
) -> tuple[pa.Array, np.ndarray]:
    label_col = f"{target}_{view}"
    predicate = pc.field("role").isin(roles) & pc.field(label_col).is_valid()
    rows = examples.select(["role", view, label_col]).filter(predicate)
    return rows[view].combine_chunks(), rows[label_col].to_numpy().astype(float)


def _fit_classifier(examples: pa.Table, target: str) -> MultiViewClassifier:
    models = {}
    calibrations = {}
    logits = []
    pseudo_label_counts = {}
    for view in VIEWS:
        x_holdout, y_holdout = _get_training_data(examples, target, view, "calibration")
        model = SparseLogistic.fit(
            *_get_training_data(examples, target, view, "label", "pseudo-label")
        )
        calibrations[view] = model.calibration(x_holdout, y_holdout)
        models[view] = model.rescaled(*calibrations[view])
        logits.append(models[view].logits(x_holdout))
        pseudo_label_counts[view] = len(
            _get_training_data(examples, target, view, "pseudo-label")[1]
        )
    # For independent views, the combined logit is the sum of logits minus the double-counted prior.
    prior = np.log((y_holdout.sum() + 1) / (len(y_holdout) - y_holdout.sum() + 1))
    blend = fit_logistic(
        np.stack(logits, axis=1), y_holdout, np.array([-prior, 1, 1]), ridge=1
    )
    return MultiViewClassifier(models, calibrations, blend, pseudo_label_counts)


def _refit(
    classifier: MultiViewClassifier, examples: pa.Table, target: str
) -> MultiViewClassifier:
    """Refit on all examples, keeping the calibration. A rare word may occur only in the holdout."""
    models = {}
    for view in VIEWS:
        training_data = _get_training_data(
            examples, target, view, "label", "pseudo-label", "calibration"
        )
        models[view] = SparseLogistic.fit(*training_data).rescaled(
            *classifier.calibrations[view]
        )
    return replace(classifier, views=models)


def _score_views(
    features: DataFrame, classifiers: dict[str, MultiViewClassifier]
) -> DataFrame:
    """Return ``row_key``, ``has_words`` and each target's per-view and combined probabilities."""
    score_cols = [
        f"{target}_{view}" for target in TARGETS for view in (*VIEWS, _COMBINED)
    ]
    passthrough_schema = features.select("row_key", "has_words").schema
    schema = StructType(
        [*passthrough_schema, *(StructField(name, DoubleType()) for name in score_cols)]
    )
    output_cols = schema.names

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = (
                p
                for target in TARGETS
                for p in classifiers[target].probabilities(batch).values()
            )
            yield pa.record_batch(
                [batch["row_key"], batch["has_words"], *scores], output_cols
            )

    return features.mapInArrow(score_batches, schema)
