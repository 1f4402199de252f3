"""Tests that invalid stage inputs get a null score and a reason, without affecting valid rows."""

from __future__ import annotations

import pytest
from pyspark.ml import Pipeline, PipelineModel, feature
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoredesk.jobs import models
from scoredesk.models.serving import build_model_scorer
from scoredesk.sources.tables import read_table
from scoredesk.streaming.runner import StreamConfig
from scoredesk.streaming.serving import ServingStream, start_serving
from tests.compare import assert_same_rows, to_tuples, query_shared_views
from tests.made_up import request

NAN = float("nan")
VALID_VECTORS = [Vectors.dense(1, 2), Vectors.sparse(2, {1: 5}), Vectors.dense(4, 0)]
INVALID_VECTOR_CASES = [
    (None, "x is null"),
    (Vectors.dense(1, 2, 3), "x is no vector of 2 values"),
    (Vectors.sparse(9, {1: 5, 2: 1}), "x is no vector of 2 values"),
]


def make_regression_stages(input_col: str, invalid: str = "error") -> list:
    assembler = feature.VectorAssembler(inputCols=[input_col], outputCol="features")
    return [assembler.setHandleInvalid(invalid), LinearRegression(regParam=0.1)]


def numbers(invalid: str) -> tuple:
    invalid_cases = [(None, "x is null"), (NAN, "x is not a number")]
    return (
        make_regression_stages("x", invalid),
        "double",
        [1.0, 2.5, -4.0],
        invalid_cases,
    )


def labels(invalid: str) -> tuple:
    indexer = feature.StringIndexer(
        inputCols=["x"], outputCols=["index"], handleInvalid=invalid
    )
    stages = [indexer, make_regression_stages("index")[0], DecisionTreeClassifier()]
    return (
        stages,
        "integer",
        [7, 30, -1],
        [(None, "x is null"), (0, "x is unknown to the model")],
    )


def buckets(invalid: str) -> tuple:
    bucketizer = feature.Bucketizer(splits=[1, 5, 9], inputCol="x", outputCol="bin")
    invalid_cases = [(value, "x is out of range") for value in (0.5, 9.5, float("inf"))]
    # Bucketizer passes nulls through to the assembler unless handleInvalid is "skip".
    null_error = "x is null" if invalid == "skip" else "bin is null"
    invalid_cases += [(NAN, "x is not a number"), (None, null_error)]
    return (
        [bucketizer.setHandleInvalid(invalid), *make_regression_stages("bin")],
        "double",
        [1.0, 5.0, 9.0],
        invalid_cases,
    )


def categories(invalid: str) -> tuple:
    encoder = feature.OneHotEncoder(
        inputCol="x", outputCol="flags", handleInvalid=invalid
    )
    invalid_cases = [
        (None, "x is null"),
        *((index, "x is unknown to the model") for index in (-1, 3)),
    ]
    return (
        [encoder, *make_regression_stages("flags")],
        "integer",
        [0, 1, 2],
        invalid_cases,
    )


def texts(invalid: str) -> tuple:
    tokenizer = feature.Tokenizer(inputCol="x", outputCol="words")
    vectorizer = feature.CountVectorizer(inputCol="words", outputCol="counts")
    stages = [tokenizer, vectorizer, *make_regression_stages("counts", invalid)]
    return stages, "string", ["", "a b", "b"], [(None, "x is null")]


def hinted_vectors(invalid: str) -> tuple:
    size_hint = feature.VectorSizeHint(inputCol="x", size=2, handleInvalid=invalid)
    return (
        [size_hint, *make_regression_stages("x", invalid)],
        VectorUDT(),
        VALID_VECTORS,
        INVALID_VECTOR_CASES,
    )


def scaled_vectors(invalid: str) -> tuple:
    scaler = feature.StandardScaler(inputCol="x", outputCol="scaled", withMean=True)
    return (
        [scaler, *make_regression_stages("scaled", invalid)],
        VectorUDT(),
        VALID_VECTORS,
        INVALID_VECTOR_CASES,
    )


def check(
    spark, stages: list, data_type, valid_values: list, invalid_cases: list
) -> None:
    schema = StructType().add("label", "double").add("x", data_type)
    values = [*valid_values, *(value for value, _ in invalid_cases)]
    df = spark.createDataFrame(
        [(float(i), x) for i, x in enumerate(values)], schema
    ).coalesce(1)
    train_df = df.filter(F.col("label") < len(valid_values))
    model = Pipeline(stages=stages).fit(train_df)
    baseline_predictions = to_tuples(
        model.transform(train_df).select("label", "prediction")
    )
    expected = [(*row, None) for row in baseline_predictions]
    expected += [
        (float(i), None, error)
        for i, (_, error) in enumerate(invalid_cases, len(valid_values))
    ]
    scored = build_model_scorer(model, "prediction", fault="why")(df)
    assert_same_rows(scored.select("label", "score", "why"), expected)
    assert scored.filter("x IS NULL").count() == 1, "the input must keep its own values"


@pytest.mark.parametrize("invalid", ["error", "skip"])
@pytest.mark.parametrize("case", [numbers, labels, buckets, hinted_vectors])
def test_guarded_stage_neither_raises_nor_drops_invalid_rows(spark, case, invalid):
    check(spark, *case(invalid))


@pytest.mark.parametrize("case", [categories, texts, scaled_vectors])
def test_stages_without_skip_mode_are_guarded(spark, case):
    check(spark, *case("error"))


@pytest.mark.parametrize("learner", [LinearRegression, KMeans])
def test_validates_vector_size_for_model_without_preprocessing(spark, learner):
    check(
        spark,
        [learner(featuresCol="x", maxIter=2)],
        VectorUDT(),
        VALID_VECTORS,
        INVALID_VECTOR_CASES,
    )


def test_handle_invalid_keep_scores_null_and_unseen_values(spark):
    df = spark.createDataFrame(
        [(0.0, "a"), (1.0, "b"), (2.0, None)], "label double, x string"
    )
    indexer = feature.StringIndexer(
        inputCol="x", outputCol="index", handleInvalid="keep"
    )
    model = Pipeline(stages=[indexer, *make_regression_stages("index", "keep")]).fit(
        df.coalesce(1)
    )
    scored = build_model_scorer(model, fault="why")(df.replace("a", "unseen"))
    assert (
        scored.columns == ["label", "x", "score"]
        and scored.dropna(subset="score").count() == 3
    )


def test_stream_replies_once_to_unscorable_requests_and_continues(
    spark, inbox, tmp_path
):
    train_df = spark.range(5, numPartitions=1).selectExpr(
        "double(id) AS amount", "2D * id AS label"
    )
    stages = [make_regression_stages("amount")[0], LinearRegression()]
    Pipeline(stages=stages).fit(train_df).save(path := str(tmp_path / "model"))
    feature_schema = (
        StructType().add("amount", "double").add("channel", "string", nullable=False)
    )

    def run_stream(parallelism: int, *request_rows: dict) -> None:
        inbox.deliver(requests=list(request_rows))
        requests = inbox.streams(spark)[0]
        config = StreamConfig("guarded", parallelism)
        start_serving(
            requests, inbox.output, feature_schema, path, config
        ).awaitTermination()

    unscorable_request = request("bad", amount=None, channel="web")
    run_stream(2, unscorable_request, request("misfit", amount=1.0, channel=None))
    run_stream(3, unscorable_request, request("good", amount=3.0, channel="web"))
    job = ServingStream(spark, inbox.output)
    assert_same_rows(
        job.replies().select("request_id", "result"), [("bad", None), ("good", 6.0)]
    )
    expected_errors = [("bad", "amount is null"), ("misfit", "channel is null")]
    assert_same_rows(job.faulty().select("request_id", "fault"), expected_errors)


@pytest.mark.parametrize("logs", ["sample_dir", "odd_dir"])
def test_strict_model_returns_score_or_error_for_every_request(
    spark, request, tmp_path, logs
):
    data_dir = request.getfixturevalue(logs)
    scored = models.strict_model_serving_job(spark, data_dir, str(tmp_path))
    model = PipelineModel.load(str(tmp_path / "model"))
    errors_sql = f"""
        SELECT request_id, CASE
            WHEN channel IS NULL THEN 'channel is null'
            WHEN channel NOT IN {model.stages[0].labels} THEN 'channel is unknown to the model'
            WHEN amount IS NULL THEN 'amount is null'
            WHEN isnan(amount) THEN 'amount is not a number'
            WHEN tenure_days IS NULL THEN 'tenure_days is null'
        END AS fault
        FROM unique_requests WHERE admitted"""
    assert_same_rows(
        scored.select("request_id", "fault"), query_shared_views(data_dir, errors_sql)
    )
    assert to_tuples(scored.filter("fault IS NOT NULL").select("score").distinct()) == [
        (None,)
    ]
    valid_scores = scored.filter("fault IS NULL").select("request_id", "score")
    valid_requests = read_table(spark, data_dir, "requests").join(
        valid_scores, "request_id", "left_semi"
    )
    baseline_predictions = model.transform(valid_requests.distinct())
    expected = baseline_predictions.select(
        "request_id", vector_to_array("probability")[1].alias("score")
    )
    assert_same_rows(valid_scores, to_tuples(expected))
