"""Tests for the correctness of plan helpers and the scalability of job query plans."""

from __future__ import annotations

import math
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoredesk.__main__ import get_available_jobs
from scoredesk.operators.matching import classify_replies, request_outcomes
from scoredesk.plans import joins, workspace
from scoredesk.plans.percentiles import exact_percentiles
from scoredesk.plans.ranking import flag_first_salted, top_n_per_group
from scoredesk.plans.running import running_totals
from scoredesk.sources.tables import read_logs
from tests.compare import assert_same_rows

JOBS = get_available_jobs()


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame in which half the rows share one key and a tenth have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN -1 WHEN id % 10 != 1 THEN id END AS key"
    return spark.range(60_000, numPartitions=4).selectExpr("id", key_expr)


def test_only_frequent_keys_are_detected_as_hot(skewed):
    hot_keys = joins.find_hot_keys(skewed, ["key"])
    assert_same_rows(
        skewed.where(joins.is_hot_key(["key"], hot_keys)).select("key").distinct(),
        [(-1,)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, large_scale_plans, how):
    right_df = spark.range(-1, 500).selectExpr(
        "id AS key", "explode(array('a', 'b')) AS tag"
    )
    expected = skewed.join(right_df, "key", how).toArrow()
    assert_same_rows(joins.skew_join(skewed, right_df, ["key"], how), expected)


def test_skew_join_distributes_hot_key_across_partitions(
    spark, skewed, many_ranges, monkeypatch
):
    monkeypatch.setattr(joins, "SALTS", 256)
    right_df = spark.range(-1, 60_000).toDF("key").hint("merge")
    joined = joins.skew_join(skewed, right_df, ["key"], "left")
    max_partition_rows = (
        joined.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < 60_000 / 10


def test_lookup_join_broadcasts_only_within_row_limit(
    spark, skewed, capsys, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 10)
    for row_count, expect_salted in [(10, False), (11, True)]:
        plan = get_query_plan(
            joins.lookup_join(skewed, spark.range(row_count).toDF("key"), ["key"]),
            capsys,
        )
        assert ("_salt" in plan) == expect_salted


def test_running_totals_match_window_sums(spark):
    df = spark.range(-200, 200).selectExpr(
        "nullif(pmod(id, 3), 0) AS g", "id", "id % 7 AS v"
    )
    window = Window.partitionBy("g")
    expected = df.withColumns(
        {
            "running_v": F.sum("v").over(window.orderBy("id")),
            "total_v": F.sum("v").over(window),
        }
    )
    actual = running_totals(df, ["g"], "id", F.floor(F.col("id") / 16), ["v"])
    assert_same_rows(actual, expected.toArrow())


@pytest.mark.parametrize("kind", ["bigint", "double"])
def test_exact_percentiles_use_nearest_rank(spark, many_ranges, kind):
    values = sorted((i * 7919) % 331 - 100 for i in range(1000))
    df = spark.range(1000).selectExpr(
        "0 AS g", f"CAST(id * 7919 % 331 - 100 AS {kind}) AS v"
    )
    df = df.unionByName(spark.range(300).selectExpr("0 AS g"), allowMissingColumns=True)
    percentiles = {"low": 0.1, "odd": 7, "median": 50, "high": 99.9, "top": 100}
    stats = exact_percentiles(df, ["g"], "v", percentiles).first()
    for name, percentile in percentiles.items():
        assert stats[name] == values[math.ceil(round(percentile * 10, 6)) - 1]
    assert (stats.n, stats.n_values) == (1300, 1000)
    assert (stats.max, stats.mean) == (values[-1], sum(values) / 1000)


def test_flags_one_first_row_per_group_among_duplicates(spark):
    df = spark.range(5000, numPartitions=5).selectExpr("id % 2 AS g", "id % 10 AS v")
    first_rows = flag_first_salted(df, ["g"], ["v"]).where("is_first")
    assert_same_rows(first_rows, [(0, 0, True), (1, 1, True)])


def test_top_n_applies_partial_limit_before_shuffle(skewed, capsys):
    assert "Partial" in get_query_plan(
        top_n_per_group(skewed, ["key"], ["id"], 3), capsys
    )


def test_skewed_id_below_hot_key_threshold_is_split_across_tasks(spark):
    session = spark.newSession()
    for key, value in {
        "spark.sql.shuffle.partitions": "23",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }.items():
        session.conf.set(key, value)
    replies = session.range(0, 24_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 'busy', string(id)) AS request_id",
        "timestamp_micros(0) AS submitted_at",
        "timestamp_micros(id) AS replied_at",
    )
    requests = replies.limit(0).selectExpr("*", "0 AS timeout_ms", "true AS admitted")
    classified = (
        classify_replies(requests, replies)
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    rows_per_task = classified[classified.request_id == "busy"].task.value_counts()
    assert (
        rows_per_task.sum() == 8_000 < joins.HOT_MIN_ROWS
        and rows_per_task.max() <= 2_000
    )


def test_lookup_table_over_byte_limit_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_MAX_BYTES", 1_000)
    texts = spark.range(5).select(F.repeat(F.lit("x"), 300).alias("text"))
    assert joins.can_broadcast(texts.limit(2)) and not joins.can_broadcast(texts)


def test_outcomes_shuffle_each_log_once_and_prune_feature_columns(
    spark, sample_dir, capsys
):
    plan = get_query_plan(JOBS["request_outcomes"](spark, sample_dir), capsys)
    assert len(re.findall(r"Arguments: hashpartitioning\(request_id", plan)) == 2
    assert len(re.findall(r"Arguments: hashpartitioning", plan)) == 2
    assert not re.search(r"ReadSchema: .*(foo|amount|channel)", plan)


def test_logs_bucketed_by_id_are_joined_without_shuffle(
    spark, sample_dir, tmp_path, capsys
):
    table_names = ["bucketed_requests", "bucketed_replies"]
    for name, log in zip(table_names, read_logs(spark, sample_dir)):
        log.write.bucketBy(4, "request_id").saveAsTable(name, path=str(tmp_path / name))
    plan = get_query_plan(request_outcomes(*map(spark.table, table_names)), capsys)
    assert "Bucketed: true" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        ("latency_histogram", "EqualTo(admitted,true)"),
        ("timed_out_requests", "Not(EqualTo(timeout_ms,0))"),
        ("request_status_as_of", "LessThanOrEqual(submitted_at"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, sample_dir, capsys, job, pushed):
    assert pushed in get_query_plan(JOBS[job](spark, sample_dir), capsys)


@pytest.mark.parametrize(
    "job", ["latency_breakdown", "shadow_model_comparison", "repeated_feature_savings"]
)
def test_raw_text_column_is_not_shuffled(spark, sample_dir, capsys, job):
    plan = get_query_plan(JOBS[job](spark, sample_dir), capsys)
    assert not re.search(r"\) Exchange\nInput \[\d+\]: \[.*\bfoo#", plan)
    assert not re.search(r"first\(foo#", plan)


def test_materialize_writes_under_shared_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(workspace.CHECKPOINT_DIR, str(tmp_path))
    materialized = workspace.materialize(session.range(3), "numbers")
    assert all(str(tmp_path) in path for path in materialized.inputFiles())


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="every executor can reach"):
        workspace.get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
