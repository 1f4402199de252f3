"""Tests for ML jobs: accuracy on holdout days, and exact optima against brute-force solutions."""

from __future__ import annotations

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from scoredesk.functions.clock import DAY, timestamp_literal, utc_day
from scoredesk.jobs import models
from scoredesk.models import calibration, logistic
from scoredesk.models.calibration import fit_isotonic_rates
from scoredesk.models.promotion import PromotionTable
from scoredesk.models.serving import build_model_scorer
from scoredesk.models.store import get_or_fit_model
from scoredesk.models.training import TEXT_TOKENS, fit_classifier
from scoredesk.plans import running
from scoredesk.sources.schemas import TABLE_SCHEMAS, TEXT_FEATURES_JSON
from scoredesk.sources.tables import (
    read_table,
    read_tables,
    stream_requests,
    table_path,
)
from tests.compare import (
    assert_same_rows,
    run_reference_sql,
    create_df,
    to_tuples,
    query_shared_views,
)
from tests.made_up import EDGE_CASE_TEXTS, request, write_tables

HOLDOUT_FILTER = "day >= DATE '2025-03-08'"
LABELLED_REQUESTS_SQL = (
    "unique_requests JOIN verdicts USING (request_id) WHERE label IN (0, 1)"
)
EXAMPLES_SQL = f"""
    SELECT model_name, (day - DATE '1970-01-01') % 3 AS fold, label,
        coalesce(length(foo), 0)::DOUBLE AS x1,
        CASE WHEN isfinite(amount) THEN amount ELSE 0 END AS x2,
        coalesce(tenure_days, 0)::DOUBLE AS x3
    FROM {LABELLED_REQUESTS_SQL}"""


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def join_ground_truth(scores, data_dir: str, truth_sql: str) -> pd.DataFrame:
    return scores.toPandas().merge(
        query_shared_views(data_dir, truth_sql).to_pandas(), on="request_id"
    )


def write_labelled_requests(directory, requests: list[dict], labels: list[int]) -> str:
    feedback = [
        {
            "feedback_id": i,
            "request_id": row["request_id"],
            "label": label,
            "labeled_at": 0,
        }
        for i, (row, label) in enumerate(zip(requests, labels))
    ]
    return write_tables(directory, {"requests": requests, "feedback": feedback})


def auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels == 1].mean() - (positives + 1) / 2) / (
        len(labels) - positives
    )


def log_loss(p: np.ndarray, y: np.ndarray) -> np.ndarray:
    return -np.log(np.where(y == 1, p, 1 - p))


def predict(x: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-coefficients[0] - x @ coefficients[1:]))


def solve(x: np.ndarray, y: np.ndarray, penalty: float) -> np.ndarray:
    """Fit L2-penalized logistic regression using a fixed Hessian upper bound (slow but stable)."""
    design = np.c_[np.ones(len(x)), x]
    ridge = np.array([0, penalty, penalty, penalty])
    inv_hessian_bound = np.linalg.inv(design.T @ design / 4 / len(x) + np.diag(ridge))
    coefficients = np.zeros(4)
    for _ in range(3000):
        gradient = (
            design.T @ (predict(x, coefficients) - y) / len(x) + ridge * coefficients
        )
        coefficients -= inv_hessian_bound @ gradient
    return coefficients


def test_served_model_meets_holdout_auc_and_matches_batch(spark, sample_dir, tmp_path):
    scores = models.model_serving_stream_job(spark, sample_dir, str(tmp_path))
    eval_df = join_ground_truth(
        scores,
        sample_dir,
        f"SELECT request_id, label FROM {LABELLED_REQUESTS_SQL} AND {HOLDOUT_FILTER}",
    )
    assert auc(eval_df.score, eval_df.label) >= 0.80
    assert eval_df.score.mean() == pytest.approx(eval_df.label.mean(), abs=0.08)
    batch_scores = models.saved_model_scoring(
        spark, sample_dir, model_path=str(tmp_path / "model")
    )
    assert_same_rows(scores, to_tuples(batch_scores.select("request_id", "result")))
    resumed = models.model_serving_stream_job(spark, sample_dir, str(tmp_path))
    assert_same_rows(resumed, scores.toArrow())


def test_text_model_meets_holdout_auc(spark, sample_dir, tmp_path):
    scores = models.text_model_scoring(spark, sample_dir, str(tmp_path))
    eval_df = join_ground_truth(
        scores, sample_dir, f"SELECT request_id, label FROM {LABELLED_REQUESTS_SQL}"
    )
    assert auc(eval_df.score, eval_df.label) >= 0.68

    sample_text = (
        read_table(spark, sample_dir, "requests").where("length(foo) > 40").first().foo
    )
    texts = [
        sample_text.lower(),
        f"  {sample_text.upper()} ",
        None,
        "",
        "never seen " * 50_000,
    ]
    requests = create_df(spark, "requests", [request("r", foo=text) for text in texts])
    scored = build_model_scorer(str(tmp_path / "model"))(requests)
    lowercase, uppercase, null, empty, unseen = [row.score for row in scored.collect()]
    assert lowercase == uppercase and null == empty == unseen


def test_cost_model_explains_holdout_variance(spark, sample_dir):
    truth_sql = "SELECT request_id, handling_cost AS cost FROM verdicts WHERE isfinite(handling_cost)"
    eval_df = join_ground_truth(
        models.handling_cost_regression(spark, sample_dir), sample_dir, truth_sql
    )
    assert (
        (eval_df.prediction - eval_df.cost) ** 2
    ).mean() <= 0.35 * eval_df.cost.var()


def test_timeout_risk_model_meets_holdout_auc(spark, sample_dir):
    truth_sql = (
        "SELECT request_id, (status = 'timeout')::INTEGER AS missed FROM outcomes"
    )
    eval_df = join_ground_truth(
        models.timeout_risk_model(spark, sample_dir), sample_dir, truth_sql
    )
    assert auc(eval_df.risk, eval_df.missed) >= 0.70


@pytest.mark.parametrize(
    ("job", "scope", "top"),
    [
        (models.model_serving_stream_job, "admitted", 1),
        (models.text_model_scoring, HOLDOUT_FILTER, 1),
        (models.handling_cost_regression, HOLDOUT_FILTER, 100),
        (
            models.timeout_risk_model,
            f"{HOLDOUT_FILTER} AND admitted AND timeout_ms <> 0",
            1,
        ),
    ],
)
def test_edge_case_requests_are_all_scored_within_range(
    spark, odd_dir, job, scope, top
):
    scores = to_tuples(job(spark, odd_dir))
    expected = to_tuples(
        query_shared_views(
            odd_dir, f"SELECT request_id FROM unique_requests WHERE {scope}"
        )
    )
    assert sorted(row[:1] for row in scores) == sorted(expected)
    assert all(0 <= score <= top for _, score in scores)


def test_holdout_labels_do_not_leak_into_training(spark, odd_tables, odd_dir, tmp_path):
    cutoff = request("cut", 4 * DAY)["submitted_at"]
    holdout_ids = {
        row["request_id"]
        for row in odd_tables["requests"]
        if row["submitted_at"] >= cutoff
    }
    masked_tables = odd_tables | {
        log: [row for row in odd_tables[log] if row["request_id"] not in holdout_ids]
        for log in ("feedback", "replies")
    }
    masked_dir = write_tables(tmp_path, masked_tables)
    jobs = (
        models.text_model_scoring,
        models.handling_cost_regression,
        models.timeout_risk_model,
    )
    for job in jobs:
        assert_same_rows(job(spark, masked_dir), job(spark, odd_dir).toArrow())


@pytest.mark.parametrize("label", [0, 1])
def test_classifier_handles_single_class_training_data(spark, label):
    examples = create_df(
        spark, "requests", [request("r", foo=text) for text in EDGE_CASE_TEXTS]
    )
    model = fit_classifier(examples.selectExpr("foo", f"{label} AS label"), TEXT_TOKENS)
    assert {row.score for row in build_model_scorer(model)(examples).collect()} == {
        label
    }


def test_rare_token_affects_score_with_large_vocabulary(spark):
    text_expr = (
        "concat_ws(' ', transform(sequence(1, 100), n -> concat('w', id, 'x', n)))"
    )
    examples = spark.range(3_000).selectExpr(
        f"IF(id < 9, 'rare', {text_expr}) AS foo", "int(id < 9 OR id % 4 = 0) AS label"
    )
    scorer = build_model_scorer(fit_classifier(examples, TEXT_TOKENS))
    requests = create_df(
        spark, "requests", [request("r", foo=text) for text in ("rare", "")]
    )
    rare_score, empty_score = [row.score for row in scorer(requests).collect()]
    assert rare_score > empty_score + 0.1


def test_reuses_only_complete_model_with_matching_settings(spark, tmp_path):
    def get_model_dir_name(settings: str) -> str:
        model = PipelineModel([SQLTransformer(statement="SELECT * FROM __THIS__")])
        return get_or_fit_model(
            spark, str(tmp_path), settings, lambda: model
        ).rpartition("/")[2]

    (tmp_path / "model" / "metadata").mkdir(parents=True)
    assert [get_model_dir_name(settings) for settings in "aba"] == [
        "model-2",
        "model-3",
        "model-2",
    ]


def test_declared_feature_serving_predicts_nearest_class_or_null(spark, odd_dir):
    classes = [7.0, 7.0, 3.0, 3.0, 7.0] + [None] * 7
    expected = [(str(vec_id), label) for vec_id, label in enumerate(classes)]
    assert_same_rows(models.declared_feature_serving_job(spark, odd_dir), expected)


def test_serves_any_saved_model_if_stream_has_input_columns(spark, odd_dir, tmp_path):
    path = str(tmp_path / "model")
    tenure_stage = SQLTransformer(
        statement="SELECT *, tenure_days AS prediction FROM __THIS__"
    )
    PipelineModel([tenure_stage]).save(path)
    expected_sql = (
        "SELECT request_id, tenure_days::DOUBLE AS score FROM outcomes WHERE admitted"
    )
    scores = models.model_serving_stream_job(spark, odd_dir, model_path=path)
    assert_same_rows(scores, query_shared_views(odd_dir, expected_sql))
    assert not scores.where("score IS NULL").isEmpty()
    with pytest.raises(ValueError, match="can't score rows"):
        models.model_serving_stream_job(
            spark, odd_dir, None, path, features=TEXT_FEATURES_JSON
        )
    with pytest.raises(ValueError, match="can't score rows"):
        build_model_scorer(path)(
            stream_requests(spark, table_path(odd_dir, "requests"))
        )


@pytest.mark.parametrize(
    ("texts", "qualities"),
    [
        (["ab", "cd", "ef"], [0, 1, 1]),
        (["a", "bb", "ccc"], [1, 1, 1]),
        (["a"], [0]),
        ([None, "a"], [1, None]),
    ],
)
def test_length_regression_on_degenerate_training_rows(
    spark, tmp_path, texts, qualities
):
    texts = [*texts, "unlabelled", None]
    tables = {
        "documents": [{"doc_id": i, "text": text} for i, text in enumerate(texts)],
        "labels": [
            {"doc_id": i, "quality": quality} for i, quality in enumerate(qualities)
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    expected = run_reference_sql(data_dir, "length_regression_scoring")
    assert_same_rows(models.length_regression_scoring(spark, data_dir), expected)


def test_refit_reaches_optimum_and_stores_versions(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(logistic, "FITS_PER_SCAN", 3)
    result = models.linear_model_refit(spark, data_dir, str(tmp_path))
    fitted = {row.model_name: row for row in result.collect()}
    groups = (
        query_shared_views(data_dir, EXAMPLES_SQL).to_pandas().groupby("model_name")
    )
    assert set(fitted) == set(groups.groups)
    for name, rows in groups:
        x = rows[["x1", "x2", "x3"]].to_numpy()
        y = rows.label.to_numpy()
        assert fitted[name].n == len(rows)
        for coefficients in (solve(x, y, 0.01), np.array(fitted[name][2:6])):
            penalty = 0.005 * (coefficients[1:] ** 2).sum()
            objective = log_loss(predict(x, coefficients), y).mean() + penalty
            assert fitted[name].objective == pytest.approx(objective, abs=1e-9)
    stored = spark.read.parquet(table_path(str(tmp_path), "model_versions"))
    assert (
        stored.dtypes
        == spark.createDataFrame([], TABLE_SCHEMAS["model_versions"]).dtypes
    )
    assert stored.select("version_id").distinct().count() == len(fitted)


def test_refit_handles_separable_and_single_class_data(spark, tmp_path):
    requests = [request(f"a{i}", amount=1e4 * i) for i in range(8)] + [
        request("b", model_name="b")
    ]
    data_dir = write_labelled_requests(tmp_path, requests, [0] * 4 + [1] * 5)
    [row] = models.linear_model_refit(spark, data_dir).collect()
    assert row.model_name == "a" and 0 < row.objective < 1e-6


def test_cross_validation_matches_independent_fold_fits(spark, data_dir):
    rows = query_shared_views(data_dir, EXAMPLES_SQL).to_pandas()
    x = rows[["x1", "x2", "x3"]].to_numpy()
    y = rows.label.to_numpy()
    fold = rows.fold.to_numpy()
    x = x / x.std(axis=0)
    losses = {}
    for exponent in range(-3, 1):
        p = np.empty(len(y))
        for holdout_fold in range(3):
            train = fold != holdout_fold
            p[~train] = predict(x[~train], solve(x[train], y[train], 10.0**exponent))
        losses[exponent] = float(log_loss(p.clip(1e-6, 1 - 1e-6), y).mean())
    min_loss = min(losses.values())
    expected = [
        (exponent, len(y), loss, loss == min_loss) for exponent, loss in losses.items()
    ]
    assert_same_rows(models.penalty_cross_validation(spark, data_dir), expected)


def test_cross_validation_requires_both_labels_in_every_training_set(spark, tmp_path):
    requests = [request(f"r{day}", day * DAY) for day in range(3)]
    result = models.penalty_cross_validation(
        spark, write_labelled_requests(tmp_path, requests, [1, 0, 0])
    )
    assert_same_rows(result, [(exponent, 3, None, False) for exponent in range(-3, 1)])


def test_nightly_promotion_matches_sequential_reference(spark, sample_dir, tmp_path):
    nightly_examples_sql = """
        SELECT model_name, day, night, label, coalesce(length(foo), 0)::DOUBLE AS x1,
            CASE WHEN isfinite(amount) THEN amount ELSE 0 END AS x2,
            coalesce(tenure_days, 0)::DOUBLE AS x3
        FROM unique_requests JOIN feedback USING (request_id)
        JOIN (SELECT DISTINCT day AS night FROM unique_requests)
            ON day <= night AND make_timestamp(epoch_us(labeled_at))::DATE <= night
        QUALIFY row_number() OVER (
            PARTITION BY request_id, night ORDER BY labeled_at DESC, feedback_id DESC) = 1"""
    examples = (
        query_shared_views(sample_dir, nightly_examples_sql)
        .to_pandas()
        .query("label in (0, 1)")
    )
    expected, champions = [], {}
    for (name, night), rows in examples.groupby(["model_name", "night"]):
        x, y, test = (
            rows[["x1", "x2", "x3"]].to_numpy(),
            rows.label.to_numpy(),
            rows.day == night,
        )
        if test.any() and (~test).sum() >= 30 and 0 < y[~test].mean() < 1:
            champion_since, champion = champions.get(name, (None, None))
            candidate = solve(x[~test], y[~test], 0.01)
            candidate_loss, champion_loss = (
                (
                    None
                    if w is None
                    else log_loss(predict(x, w).clip(1e-6, 1 - 1e-6), y)[test].mean()
                )
                for w in (candidate, champion)
            )
            if promoted := champion_loss is None or candidate_loss < champion_loss:
                champions[name] = (night, candidate)
            expected.append(
                (
                    name,
                    night,
                    (~test).sum(),
                    test.sum(),
                    candidate_loss,
                    champion_since,
                    champion_loss,
                    promoted,
                )
            )

    requests, feedback = read_tables(spark, sample_dir, "requests", "feedback")
    cutoff = timestamp_literal("2025-03-07T12:00")
    early_requests = requests.where(F.col("submitted_at") < cutoff)
    promotions = PromotionTable(spark, str(tmp_path / "decisions"))
    promotions.catch_up(early_requests, feedback, complete_until="2025-03-06T12:00")
    assert max(row.day for row in promotions.decisions().collect()) == date(2025, 3, 5)
    promotions.catch_up(early_requests, feedback.where(F.col("labeled_at") < cutoff))
    for _ in range(2):
        decisions = models.nightly_model_promotion_job(spark, sample_dir, str(tmp_path))
    for row, expected_row in zip(sorted(to_tuples(decisions)), expected, strict=True):
        assert row == pytest.approx(expected_row, abs=1e-5)
    deployed = promotions.versions().select("model_name", utc_day("deployed_at"))
    assert_same_rows(
        deployed, [(row[0], row[1] + timedelta(1)) for row in expected if row[-1]]
    )
    assert {row[-1] for row in expected} == {True, False}


def brute_force_isotonic(points: pd.DataFrame) -> list[tuple]:
    """Fit isotonic regression per model using the max-min formula over interval means."""
    fitted = []
    for name, rows in points.sort_values("score").groupby("model_name"):
        n, positives = (
            np.r_[0, rows[column].cumsum()] for column in ("n", "positives")
        )
        rates = np.full(len(rows), -math.inf)
        for start in range(len(rows)):
            means = (positives[start + 1 :] - positives[start]) / (
                n[start + 1 :] - n[start]
            )
            rates[start:] = np.maximum(
                rates[start:], np.minimum.accumulate(means[::-1])[::-1]
            )
        columns = (rows[column].tolist() for column in ("score", "n", "positives"))
        fitted += [(name, *row) for row in zip(*columns, rates.tolist())]
    return fitted


def test_recalibration_matches_brute_force_isotonic_fit(spark, data_dir):
    points_sql = """
        SELECT model_name, result AS score, count(*) AS n, sum(label)::BIGINT AS positives
        FROM outcomes JOIN verdicts USING (request_id)
        WHERE label IN (0, 1) AND result BETWEEN 0 AND 1 GROUP BY ALL"""
    expected = brute_force_isotonic(
        query_shared_views(data_dir, points_sql).to_pandas()
    )
    assert_same_rows(models.score_recalibration(spark, data_dir), expected)


def test_isotonic_fit_pools_across_range_boundaries(spark, many_ranges):
    rng = np.random.default_rng(5)
    score = rng.random(900)
    n = rng.integers(1, 5, 900)
    positive_rate = np.where(np.arange(900) % 3 == 0, 1 - score, score)
    names = ["falling", "rising", "rising"] * 300
    positives = rng.binomial(n, positive_rate)
    points = pd.DataFrame(
        {"model_name": names, "score": score, "n": n, "positives": positives}
    )
    fitted = fit_isotonic_rates(spark.createDataFrame(pa.table(points)))
    assert_same_rows(fitted, brute_force_isotonic(points))


def test_isotonic_fit_bounds_group_size_for_increasing_rates(
    spark, large_scale_plans, monkeypatch
):
    group_sizes, original_pool = [], calibration._pool

    def spy_pool(blocks):
        group_sizes.append(
            blocks.groupBy("group").count().agg({"count": "max"}).first()[0]
        )
        return original_pool(blocks)

    monkeypatch.setattr(calibration, "_pool", spy_pool)
    # Rates increase until the heavily weighted last point, which lowers the preceding fitted rates.
    positives = np.r_[np.arange(299), 280_000]
    n = np.r_[np.full(299, 300), 300_000]
    points = pd.DataFrame({"model_name": "a", "score": n.cumsum() / 1e6, "n": n})
    points["positives"] = positives
    fitted = fit_isotonic_rates(spark.createDataFrame(pa.table(points)))
    assert_same_rows(fitted, brute_force_isotonic(points))
    assert len(group_sizes) > 1 and max(group_sizes) <= 3 * 2**running.BUCKET_BITS


@pytest.mark.parametrize("job", [models.live_score_quality, models.feature_drift])
def test_ranks_are_correct_across_range_boundaries(spark, odd_dir, many_ranges, job):
    assert_same_rows(job(spark, odd_dir), run_reference_sql(odd_dir, job.__name__))
