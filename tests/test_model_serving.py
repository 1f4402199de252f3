"""Tests for serving fitted or saved models, selecting their output and explaining their scores."""

from __future__ import annotations

from itertools import permutations

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    IndexToString,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Observation
from pyspark.sql import functions as F

from scoredesk.jobs import models
from scoredesk.models.explanation import explain_scores
from scoredesk.models.serving import build_model_scorer
from scoredesk.streaming.serving import ServingStream, start_serving
from tests.compare import assert_same_rows, create_df, to_tuples, query_shared_views
from tests.made_up import request

AMOUNT_SCHEMA_JSON = '{"type": "struct", "fields": [{"name": "amount", "type": "double", "nullable": true}]}'
# Maps one example amount per class to its label. Labels are neither sorted nor zero-based.
CLASSES = {2.0: 70.0, 15.0: 5.0, 28.0: 30.0}
CALLS = [request(str(amount), amount=amount) for amount in CLASSES]


@pytest.fixture(scope="module")
def three_classes(spark, tmp_path_factory) -> str:
    rows = [
        (float(amount), list(CLASSES.values())[amount // 10]) for amount in range(30)
    ]
    train_df = spark.createDataFrame(rows, "amount double, kind double").coalesce(1)
    indexer = StringIndexer(inputCol="kind", outputCol="label").fit(train_df)
    stages = [
        VectorAssembler(inputCols=["amount"], outputCol="features"),
        Pipeline(stages=[LogisticRegression(maxIter=20, predictionCol="index")]),
        IndexToString(inputCol="index", outputCol="kind_name", labels=indexer.labels),
    ]
    path = str(tmp_path_factory.mktemp("classes") / "model")
    Pipeline(stages=stages).fit(indexer.transform(train_df)).save(path)
    return path


def make_session_unserializable(spark) -> None:
    """Run an Observation, which makes the session and anything referencing it unserializable."""
    observation = Observation()
    spark.range(1).observe(observation, F.count("*")).collect()
    assert observation.get


@pytest.mark.parametrize("job", [models.text_model_scoring, models.timeout_risk_model])
def test_newly_fitted_model_scores_after_observation(spark, odd_dir, job):
    make_session_unserializable(spark)
    assert job(spark, odd_dir).toArrow().num_rows > 0


def test_serving_preserves_original_model_summary(spark):
    make_session_unserializable(spark)
    df = spark.range(9, numPartitions=1).selectExpr(
        "double(id) AS x", "2D * id AS label"
    )
    stages = [
        VectorAssembler(inputCols=["x"], outputCol="features"),
        LinearRegression(),
    ]
    model = Pipeline(stages=stages).fit(df)
    assert_same_rows(
        build_model_scorer(model)(df).select("score"), to_tuples(df.select("label"))
    )
    assert model.stages[-1].hasSummary


def test_multiclass_model_returns_label_in_batch_and_streaming(
    spark, inbox, three_classes
):
    inbox.deliver(requests=CALLS)
    expected = [(str(amount), label) for amount, label in CLASSES.items()]
    batch_replies = models.saved_model_scoring(
        spark, inbox.path, model_path=three_classes
    )
    start_serving(
        inbox.streams(spark)[0], inbox.output, AMOUNT_SCHEMA_JSON, three_classes
    ).awaitTermination()
    for replies in (batch_replies, ServingStream(spark, inbox.output).replies()):
        assert_same_rows(replies.select("request_id", "result"), expected)


def test_model_output_is_configurable(spark, three_classes):
    conflicting_columns = {
        "features": F.lit("mine"),
        "probability": F.lit(7),
        "score": F.lit("old"),
    }
    df = create_df(spark, "requests", CALLS).withColumns(conflicting_columns)

    def get_scores(output: str | int) -> list[float]:
        scored = build_model_scorer(three_classes, output)(df)
        assert scored.columns == df.columns
        assert to_tuples(scored.select("features", "probability").distinct()) == [
            ("mine", 7)
        ]
        return [row.score for row in scored.collect()]

    class_probabilities = list(zip(*map(get_scores, range(3))))
    assert list(map(sum, class_probabilities)) == pytest.approx([1, 1, 1])
    assert get_scores("confidence") == list(map(max, class_probabilities))
    assert get_scores("index") == [
        probs.index(max(probs)) for probs in class_probabilities
    ]


@pytest.mark.parametrize("output", [3, -1, "no_such_column", "probability"])
def test_rejects_unsupported_model_output(spark, three_classes, output):
    with pytest.raises(ValueError, match="the model has"):
        build_model_scorer(three_classes, output)(create_df(spark, "requests", CALLS))


def test_serves_saved_transformer_without_pipeline(spark, tmp_path):
    path = str(tmp_path / "model")
    SQLTransformer(statement="SELECT *, -amount AS prediction FROM __THIS__").save(path)
    scored = build_model_scorer(path)(create_df(spark, "requests", CALLS))
    assert_same_rows(scored.select("score"), [(-amount,) for amount in CLASSES])


def test_cost_tier_holdout_accuracy_exceeds_threshold(spark, sample_dir):
    ground_truth_sql = """
        SELECT request_id, ntile(3) OVER (ORDER BY handling_cost) - 1 AS third
        FROM unique_requests JOIN verdicts USING (request_id)
        WHERE isfinite(handling_cost)
        QUALIFY day >= DATE '2025-03-08'"""
    predictions = models.cost_tier_serving_job(spark, sample_dir).toPandas()
    labeled = predictions.merge(
        query_shared_views(sample_dir, ground_truth_sql).to_pandas(), on="request_id"
    )
    assert (
        set(predictions.tier) == {0, 1, 2}
        and (labeled.tier == labeled.third).mean() > 0.6
    )


def test_explanations_match_exact_shapley_values(spark):
    def score(features: dict) -> float:
        a, b, c = (features.get(name, 0.0) for name in "abc")
        return a * b + max(b, c) + 1

    def scorer(df):
        return df.fillna(0.0).withColumn("score", F.expr("a * b + greatest(b, c) + 1"))

    def compute_shapley_value(features: dict, name: str) -> float:
        predecessors = [order[: order.index(name)] for order in permutations(features)]
        subsets = [{key: features[key] for key in keys} for keys in predecessors]
        return sum(score(s | {name: features[name]}) - score(s) for s in subsets) / len(
            subsets
        )

    features = {"a": 2.0, "b": 3.0, "c": 5.0, "unused": 7.0}
    df = spark.createDataFrame([{"request_id": "r"} | features] * 2)
    [explanation] = to_tuples(explain_scores(df, scorer, list(features)))
    assert explanation == pytest.approx(
        ("r", 12.0, 1.0, *(compute_shapley_value(features, name) for name in features))
    )
    assert explanation[-1] == 0
    grouped_explanations = explain_scores(df, scorer, {"all": ["a", "b", "c"]})
    assert to_tuples(grouped_explanations.select("from_all")) == [(11.0,)]


def test_explains_saved_model_scores(spark, odd_dir, tmp_path):
    models.handling_cost_regression(spark, odd_dir, str(tmp_path))
    explanations = models.score_explanation_job(
        spark, odd_dir, scorer=str(tmp_path / "model")
    )
    pdf = explanations.toPandas()
    contributions = pdf.filter(like="from_")
    assert list(contributions.sum(axis=1)) == pytest.approx(
        list(pdf.score - pdf.base_score), abs=1e-9
    )
    assert (contributions.from_foo == 0).all() and (
        contributions.from_amount != 0
    ).any()
