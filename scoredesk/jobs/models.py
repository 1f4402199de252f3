"""Jobs that train, serve and evaluate models.

Jobs that take ``train_until`` (UTC) train only on requests submitted before it, so later requests
are scored out of sample.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timezone
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoredesk.functions.clock import to_epoch_us, timestamp_literal
from scoredesk.models import calibration, drift, quality, refit, risk, thresholds
from scoredesk.models.centroids import fit_nearest_mean
from scoredesk.models.explanation import explain_scores
from scoredesk.models.labels import get_requests_with_cost, get_labelled_requests
from scoredesk.models.promotion import PromotionTable
from scoredesk.models.serving import PREDICTION, build_model_scorer
from scoredesk.models.store import get_or_fit_model
from scoredesk.models.training import (
    PROFILE_TOKENS,
    TEXT_TOKENS,
    fit_classifier,
    fit_length_regression,
    fit_multiclass,
    fit_regressor,
    fit_strict_classifier,
)
from scoredesk.operators.envelope import with_request_metadata
from scoredesk.operators.matching import deduplicate_requests
from scoredesk.operators.profiles import CallerProfiles, get_submission_days
from scoredesk.operators.scoring import Scorer, score_admitted
from scoredesk.operators.versions import score_with_versions
from scoredesk.plans.joins import lookup_join
from scoredesk.plans.workspace import materialize, new_folder_path, write_and_read
from scoredesk.sources.files import total_bytes
from scoredesk.sources.schemas import ALL_FEATURES_JSON, VECTOR_FEATURES_JSON
from scoredesk.sources.tables import (
    read_table,
    read_tables,
    stream_requests,
    stream_table,
    table_path,
)
from scoredesk.streaming.profiles import ProfileLookupStream
from scoredesk.streaming.runner import get_batch_partition_count
from scoredesk.streaming.scoring import ScoringStream
from scoredesk.streaming.serving import ServingStream, start_serving
from scoredesk.streaming.totals import AccuracyStream

TRAIN_UNTIL = "2025-03-08"
_FEATURES = {
    "foo": ["foo"],
    "amount": ["amount"],
    "tenure": ["tenure_days"],
    "channel": ["channel"],
}
# Spark's default file split size.
_SPLIT_BYTES = 128 * 2**20
# Bins and channels yield only a few hundred tokens, so they need far fewer hash buckets than text.
_PROFILE_BUCKETS = 2**14


def model_serving_stream_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
    train_until: datetime | str = TRAIN_UNTIL,
    features: str = ALL_FEATURES_JSON,
    output: str | int | None = None,
) -> DataFrame:
    """Serve a saved model on the request stream, producing one score per admitted request.

    Accepts any saved model over the declared ``features``; null scores are preserved. Without a
    ``model_path``, a bad-case classifier is first trained on the four default features and saved.
    ``output`` is "prediction", "confidence", a class index or a column name; see
    ``build_model_scorer``.
    """
    folder = output_dir or new_folder_path(spark, "model-serving")
    model_path = model_path or _get_or_train_classifier(
        spark, data_dir, folder, train_until
    )
    requests_path = table_path(data_dir, "requests")
    requests = stream_requests(spark, requests_path, features).filter("admitted")
    # Inference costs far more per row than a shuffle, so repartition inputs with too few splits.
    if (
        total_bytes(spark, requests_path)
        < get_batch_partition_count(spark) * _SPLIT_BYTES
    ):
        requests = requests.repartition(get_batch_partition_count(spark))
    query = start_serving(
        requests, f"{folder}/scorer", features, model_path, output=output
    )
    query.awaitTermination()
    replies = ScoringStream(spark, f"{folder}/scorer").replies()
    return replies.select("request_id", F.col("result").alias("score"))


def cost_tier_serving_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tiers: int = 3,
    train_until: datetime | str = TRAIN_UNTIL,
) -> DataFrame:
    """Serve a multiclass model that predicts the handling cost tier to route each request to.

    Tiers are approximate quantile buckets of the training costs, numbered from 0 (cheapest).
    """
    folder = output_dir or new_folder_path(spark, "tier-serving")

    def fit() -> PipelineModel:
        requests, feedback = read_tables(spark, data_dir, "requests", "feedback")
        train_df = get_requests_with_cost(
            _split_by_time(requests, train_until)[0], feedback
        )
        train_df = train_df.select("amount", "tenure_days", "channel", "handling_cost")
        train_df = materialize(train_df, "costed-cases")
        bounds = train_df.approxQuantile(
            "handling_cost", [n / tiers for n in range(1, tiers)], 1e-4
        )
        tier = sum(
            ((F.col("handling_cost") > bound).cast("int") for bound in bounds), F.lit(0)
        )
        return fit_multiclass(
            train_df.withColumn("label", tier), PROFILE_TOKENS, _PROFILE_BUCKETS
        )

    model_path = get_or_fit_model(
        spark, folder, repr((data_dir, to_epoch_us(train_until), tiers)), fit
    )
    scores = model_serving_stream_job(
        spark, data_dir, folder, model_path, output=PREDICTION
    )
    return scores.select("request_id", F.col("score").cast("int").alias("tier"))


def strict_model_serving_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
    train_until: datetime | str = TRAIN_UNTIL,
) -> DataFrame:
    """Serve a model that rejects invalid input, and report which requests failed and why.

    Each admitted request has either a ``score`` or a ``fault``, such as a missing amount or an
    unseen channel. Without a ``model_path``, a pipeline of built-in Spark ML stages is first
    trained and saved.
    """
    folder = output_dir or new_folder_path(spark, "strict-serving")

    def fit() -> PipelineModel:
        requests, feedback = read_tables(spark, data_dir, "requests", "feedback")
        train_df = get_labelled_requests(
            _split_by_time(requests, train_until)[0], feedback
        )
        return fit_strict_classifier(train_df, ["amount", "tenure_days"], "channel")

    cache_key = repr(("strict", data_dir, to_epoch_us(train_until)))
    model_path = model_path or get_or_fit_model(spark, folder, cache_key, fit)
    scores = model_serving_stream_job(spark, data_dir, folder, model_path)
    faults = ServingStream(spark, f"{folder}/scorer").faulty().drop("submitted_at")
    return scores.join(faults, "request_id", "left")


def declared_feature_serving_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serve a nearest-centroid classifier on a declared vector feature.

    The centroids are fitted on the ``embeddings`` table, which is then scored as a stream. The
    result is null if the vector is missing, non-finite or has an unexpected dimension.
    """
    folder = output_dir or new_folder_path(spark, "vector-serving")
    fit = partial(
        fit_nearest_mean,
        read_table(spark, data_dir, "embeddings"),
        "embedding",
        "label",
    )
    model_path = get_or_fit_model(spark, folder, f"nearest mean of {data_dir}", fit)
    embeddings = stream_table(spark, data_dir, "embeddings", ["vec_id", "embedding"])
    requests = with_request_metadata(embeddings, F.col("vec_id")).withColumn(
        "admitted", F.lit(True)
    )
    start_serving(
        requests, f"{folder}/scorer", VECTOR_FEATURES_JSON, model_path
    ).awaitTermination()
    return (
        ScoringStream(spark, f"{folder}/scorer")
        .replies()
        .select("request_id", "result")
    )


def saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
    train_until: datetime | str = TRAIN_UNTIL,
    output: str | int | None = None,
) -> DataFrame:
    """Batch-score stored requests with a saved model, producing the same replies as the stream."""
    folder = output_dir or new_folder_path(spark, "model-scoring")
    model_path = model_path or _get_or_train_classifier(
        spark, data_dir, folder, train_until
    )
    admitted = read_table(spark, data_dir, "requests").filter("admitted")
    return score_admitted(
        deduplicate_requests(admitted), build_model_scorer(model_path, output)
    )


def caller_profile_lookup_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retention: str | None = None,
) -> DataFrame:
    """Store daily caller profiles and enrich live requests with a point-in-time lookup.

    A profile counts the calls and labels known at the start of its day. If the stream reaches a
    day that isn't stored yet, it is built on demand from the current logs.
    """
    folder = output_dir or new_folder_path(spark, "profiles")
    profiles = CallerProfiles(spark, f"{folder}/profiles")

    def build_profiles(days: set[date]) -> None:
        profiles.add_days(*read_tables(spark, data_dir, "requests", "feedback"), days)

    if not profiles.days():
        build_profiles(
            get_submission_days(
                read_table(spark, data_dir, "requests").filter("admitted")
            )
        )
    job = ProfileLookupStream(spark, folder, profiles, build_profiles, retention)
    return job.run(stream_table(spark, data_dir, "requests", job.COLUMNS)).requests()


def score_explanation_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scorer: Scorer | str | None = None,
    features: Sequence[str] | Mapping[str, Sequence[str]] = _FEATURES,
) -> DataFrame:
    """Compute per-feature contributions to each admitted request's score.

    Contributions are exact Shapley values against a baseline request with no features, and are
    written to the ``explanations`` table. ``scorer`` is a scorer or the path of a saved model. It
    defaults to the model version active at submission, in which case ``version_id`` is included.
    """
    passthrough_cols = ["version_id"] if scorer is None else []
    if scorer is None:
        scorer = partial(
            _score_by_version, read_table(spark, data_dir, "model_versions")
        )
    elif isinstance(scorer, str):
        scorer = build_model_scorer(scorer)
    admitted = read_table(spark, data_dir, "requests").filter("admitted")
    explanations = explain_scores(admitted, scorer, features, passthrough_cols)
    return write_and_read(
        explanations,
        f"{output_dir or new_folder_path(spark, 'explained')}/explanations",
    )


def text_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_until: datetime | str = TRAIN_UNTIL,
) -> DataFrame:
    """Train and save a text-only bad-case classifier, then score the holdout requests.

    ``score`` is the probability of a bad case. It is insensitive to letter case and spacing.
    """
    requests, feedback = read_tables(spark, data_dir, "requests", "feedback")
    train_df, holdout_df = _split_by_time(requests, train_until)
    model = fit_classifier(get_labelled_requests(train_df, feedback), TEXT_TOKENS)
    _save_model(model, output_dir or new_folder_path(spark, "text-model"))
    return _score(model, holdout_df, "score")


def handling_cost_regression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_until: datetime | str = TRAIN_UNTIL,
) -> DataFrame:
    """Train and save a handling cost regressor, then predict costs for the holdout requests.

    The features are amount, tenure and channel. Missing and unseen values still get a finite
    prediction.
    """
    requests, feedback = read_tables(spark, data_dir, "requests", "feedback")
    train_df, holdout_df = _split_by_time(requests, train_until)
    model = fit_regressor(
        get_requests_with_cost(train_df, feedback), PROFILE_TOKENS, "handling_cost"
    )
    _save_model(model, output_dir or new_folder_path(spark, "cost-model"))
    return _score(model, holdout_df, "prediction")


def timeout_risk_model(
    spark: SparkSession, data_dir: str, train_until: datetime | str = TRAIN_UNTIL
) -> DataFrame:
    """Predict at submission time whether each holdout request with a deadline will time out.

    A gateway can use ``risk`` to reject likely timeouts early. The features are the timeout, text
    length, model, the process's traffic in the preceding minute and its commit schedule.
    """
    requests, replies, runs = read_tables(
        spark, data_dir, "requests", "replies", "runs"
    )
    train_df, holdout_df = _split_by_time(
        risk.build_submission_features(requests, runs), train_until
    )
    return _score(risk.fit_timeout_risk(train_df, replies), holdout_df, "risk")


def length_regression_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Regress document quality on text length, save and reload the model, and score all documents.

    This is a minimal end-to-end example of a saved pipeline. The prediction is null for null text,
    and for every row if no document is labelled.
    """
    documents, labels = read_tables(spark, data_dir, "documents", "labels")
    model = fit_length_regression(
        documents, labels, key="doc_id", text="text", label="quality"
    )
    scorer = build_model_scorer(
        _save_model(model, output_dir or new_folder_path(spark, "length-model"))
    )
    prediction = F.when(F.col("text").isNotNull(), F.col("score"))
    return scorer(documents).select("doc_id", prediction.alias("prediction"))


def linear_model_refit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deployed_at: datetime | str | None = None,
) -> DataFrame:
    """Refit each model's logistic weights on all feedback, and store them as new versions.

    The versions take effect at ``deployed_at`` (default: now). Returns the ``fits`` table written
    alongside them, which adds each model's training example count and final objective value.
    """
    folder = output_dir or new_folder_path(spark, "refit")
    fitted = refit.refit_models(*read_tables(spark, data_dir, "requests", "feedback"))
    versions = refit.to_model_versions(
        fitted, timestamp_literal(deployed_at or datetime.now(timezone.utc))
    )
    write_and_read(versions, table_path(folder, "model_versions"))
    return write_and_read(fitted, f"{folder}/fits")


def nightly_model_promotion_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    complete_until: datetime | str | None = None,
) -> DataFrame:
    """Retrain each model nightly, and promote the candidate only if it beats the champion.

    Both are evaluated on the day's requests, using the feedback available by the end of that day.
    If the logs are known to be complete up to ``complete_until``, only days that have ended by
    then are evaluated. Otherwise all days are, and the next run reprocesses the latest three to
    pick up late-arriving rows. ``PromotionTable.versions`` returns the winning models in the
    schema that scorers read.
    """
    promotions = PromotionTable(
        spark, f"{output_dir or new_folder_path(spark, 'promotion')}/decisions"
    )
    promotions.catch_up(
        *read_tables(spark, data_dir, "requests", "feedback"), complete_until
    )
    return promotions.decisions()


def penalty_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the logistic model's regularization penalty by cross-validated loss.

    Whole days are held out, so a burst of near-duplicate requests can't leak across folds.
    """
    return refit.cross_validate_penalty(
        *read_tables(spark, data_dir, "requests", "feedback")
    )


def score_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each model's served scores into probabilities using observed label rates.

    ``calibrated`` is non-decreasing in the score, so it preserves the model's ranking.
    """
    tables = read_tables(spark, data_dir, "requests", "replies", "feedback")
    return calibration.score_recalibration(*tables)


def decision_threshold_curve(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each model's precision and recall at every served score, and select its threshold.

    Labelled requests scoring at or above a threshold are predicted positive. The threshold with
    the best F1 is marked ``chosen`` and written to the ``thresholds`` table for callers to read.
    """
    tables = read_tables(spark, data_dir, "requests", "replies", "feedback")
    counts = materialize(calibration.labelled_scores(*tables), "labelled-scores")
    curve = materialize(thresholds.compute_threshold_curve(counts), "curve")
    folder = output_dir or new_folder_path(spark, "thresholds")
    best_thresholds = write_and_read(
        thresholds.select_best_thresholds(curve), f"{folder}/thresholds"
    )
    threshold_lookup = best_thresholds.select(
        "model_name", F.col("threshold").alias("chosen")
    )
    joined = lookup_join(curve, threshold_lookup, ["model_name"])
    return joined.withColumn("chosen", F.col("chosen") == F.col("threshold"))


def shadow_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored version's shadow scores with the served scores before rollout.

    Each request is scored by the version active at submission. ``disagreements`` counts requests
    whose two scores fall on opposite sides of 0.5.
    """
    tables = read_tables(spark, data_dir, "requests", "replies", "model_versions")
    return quality.shadow_model_comparison(*tables)


def live_score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the scores delivered to callers against later feedback, per model and day.

    ``auc`` measures ranking quality and ``brier`` measures probability error. Failed scores,
    outside [0, 1], are excluded.
    """
    tables = read_tables(spark, data_dir, "requests", "replies", "feedback")
    return quality.evaluate_live_scores(*tables)


def stream_live_accuracy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain an hourly confusion matrix as feedback and label corrections arrive.

    A score of 0.5 or more predicts a bad case. A correction moves its request from one cell to
    another.
    """
    job = AccuracyStream(spark, output_dir or new_folder_path(spark, "accuracy"))
    replies = stream_table(spark, data_dir, "replies", job.REPLY_COLUMNS)
    feedback = stream_table(spark, data_dir, "feedback", job.FEEDBACK_COLUMNS)
    return job.run(replies, feedback).confusion()


def feature_drift(
    spark: SparkSession, data_dir: str, baseline_end: datetime | str = "2025-03-06"
) -> DataFrame:
    """Compute each model's daily feature drift against the requests before ``baseline_end``.

    ``psi`` is the population stability index; values above about 0.25 indicate a significant shift
    in the model's input distribution.
    """
    return drift.feature_drift(read_table(spark, data_dir, "requests"), baseline_end)


def _split_by_time(
    requests: DataFrame, at: datetime | str
) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = F.col("submitted_at") < timestamp_literal(at)
    return requests.filter(is_before_cutoff), requests.filter(~is_before_cutoff)


def _save_model(model: PipelineModel, folder: str) -> str:
    path = f"{folder}/model"
    model.save(path)
    return path


def _get_or_train_classifier(
    spark: SparkSession, data_dir: str, folder: str, train_until: datetime | str
) -> str:
    """Return the classifier's path, training it unless ``folder`` already has a matching model."""
    tokens = TEXT_TOKENS + PROFILE_TOKENS

    def fit() -> PipelineModel:
        requests, feedback = read_tables(spark, data_dir, "requests", "feedback")
        return fit_classifier(
            get_labelled_requests(_split_by_time(requests, train_until)[0], feedback),
            tokens,
        )

    return get_or_fit_model(
        spark, folder, repr((data_dir, to_epoch_us(train_until), tokens)), fit
    )


def _score_by_version(versions: DataFrame, requests: DataFrame) -> DataFrame:
    with_length = requests.withColumn("foo_length", F.length("foo")).drop("foo")
    return score_with_versions(with_length, versions)


def _score(model: PipelineModel, requests: DataFrame, name: str) -> DataFrame:
    scored = build_model_scorer(model)(deduplicate_requests(requests))
    return scored.select("request_id", F.col("score").alias(name))
