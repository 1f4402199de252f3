"""Scoring process (run) reports: warm-up, settings, reader load and restarts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoredesk.functions.clock import (
    MILLISECOND,
    SECOND,
    elapsed_us,
    parse_interval_seconds,
)
from scoredesk.operators.envelope import with_deadline
from scoredesk.operators.matching import (
    deduplicate_requests,
    get_first_replies,
    request_outcomes,
    with_first_reply,
)
from scoredesk.plans.joins import lookup_join
from scoredesk.plans.percentiles import exact_percentiles
from scoredesk.plans.ranking import top_n_per_group

# Expected number of requests before a new process reaches steady-state performance.
WARMUP_REQUESTS = 50


def run_reader_count() -> Column:
    """Return a run's reader count: its parallelism, or its core count if that is unset."""
    return F.coalesce("parallelism", "cores")


def commit_schedules(runs: DataFrame) -> DataFrame:
    """Parse each run's trigger interval into ``interval_s`` seconds, dropping runs where it fails."""
    interval = parse_interval_seconds("trigger_interval").alias("interval_s")
    return runs.select("run_id", "started_at", interval).filter(
        F.col("interval_s").isNotNull()
    )


def is_near_commit(within_ms: int = 100) -> Column:
    """Check whether a request was submitted at or just after a scheduled commit of its run."""
    uptime = elapsed_us("started_at", "submitted_at")
    interval = F.col("interval_s") * SECOND
    return (uptime >= interval) & (uptime % interval < within_ms * MILLISECOND)


def warmup_effect(
    requests: DataFrame, replies: DataFrame, warmup: int = WARMUP_REQUESTS
) -> DataFrame:
    """Compare median scoring time of the runs' 1st, 2nd ... requests with all after ``warmup``."""
    dequeued = deduplicate_requests(
        requests.filter(F.col("admitted") & F.col("dequeued_at").isNotNull())
    ).select("request_id", "run_id", "dequeued_at")
    warmup_requests = top_n_per_group(
        dequeued, ["run_id"], ["dequeued_at", "request_id"], warmup
    )
    scoring_times = (
        dequeued.join(get_first_replies(replies), "request_id")
        .join(warmup_requests.select("request_id", "place"), "request_id", "left")
        .select(
            F.coalesce("place", F.lit(warmup + 1)).alias("serve_no"),
            elapsed_us("dequeued_at", "replied_at").alias("scoring_us"),
        )
        .filter(F.col("scoring_us") >= 0)
    )
    # There are at most warmup + 1 medians, so collect them into one row to compare with the last.
    warm_median = F.max(F.when(F.col("serve_no") > warmup, F.col("median_us")))
    return (
        exact_percentiles(scoring_times, ["serve_no"], "scoring_us", {"median_us": 50})
        .agg(
            F.collect_list(F.struct("serve_no", "n", "median_us")).alias("medians"),
            warm_median.alias("warm_us"),
        )
        .select(F.inline("medians"), "warm_us")
        .withColumn("slowdown", F.try_divide("median_us", "warm_us"))
        .drop("warm_us")
    )


def commit_pause_effect(
    requests: DataFrame, runs: DataFrame, within_ms: int = 100
) -> DataFrame:
    """Summarize queue wait by trigger interval and whether submission was just after a commit."""
    dequeued = requests.filter(
        F.col("admitted") & (F.col("dequeued_at") >= F.col("submitted_at"))
    ).select("request_id", "run_id", "submitted_at", "dequeued_at")
    wait_times = lookup_join(dequeued, commit_schedules(runs), ["run_id"]).select(
        "request_id",
        "interval_s",
        is_near_commit(within_ms).alias("near_commit"),
        elapsed_us("submitted_at", "dequeued_at").alias("wait_us"),
    )
    group_cols = ["interval_s", "near_commit"]
    return exact_percentiles(
        deduplicate_requests(wait_times), group_cols, "wait_us", {"median": 50}
    ).select(
        *group_cols,
        "n",
        F.col("mean").alias("mean_wait_us"),
        F.col("median").alias("median_wait_us"),
    )


def run_settings(runs: DataFrame) -> DataFrame:
    """Return one row per run and distinct ``setting``/``value`` pair, including session options."""

    def build_setting(setting: Column, value: Column) -> Column:
        return F.struct(setting.alias("setting"), value.alias("value"))

    interval = F.regexp_replace(F.trim(F.lower("trigger_interval")), " +", " ")
    base_settings = F.array(
        build_setting(F.lit("parallelism"), run_reader_count().cast("string")),
        build_setting(F.lit("trigger_interval"), interval),
    )
    options = F.transform(
        "options",
        lambda entry: build_setting(
            F.concat(F.lit("option:"), entry["name"]), entry["value"]
        ),
    )
    settings = F.array_union(base_settings, F.coalesce(options, F.array()))
    return runs.select("run_id", F.inline(settings)).dropna(subset=["setting", "value"])


def run_setting_comparison(
    requests: DataFrame, replies: DataFrame, runs: DataFrame
) -> DataFrame:
    """Compare answered request counts and latency across run settings."""
    group_cols = ["setting", "value"]
    settings = run_settings(runs)
    outcomes = request_outcomes(requests, replies).select("run_id", "latency_us")
    with_settings = lookup_join(outcomes, settings, ["run_id"], source=requests)
    percentiles = {"p50_us": 50, "p99_us": 99}
    service_levels = exact_percentiles(
        with_settings, group_cols, "latency_us", percentiles
    ).select(
        *group_cols,
        F.col("n").alias("requests"),
        F.col("n_values").alias("ok"),
        *percentiles,
    )
    run_counts = (
        settings.join(requests.select("run_id").distinct(), "run_id")
        .groupBy(*group_cols)
        .agg(F.count("*").alias("runs"))
    )
    return run_counts.join(service_levels, group_cols)


def reader_load_balance(replies: DataFrame, runs: DataFrame) -> DataFrame:
    """Measure delivery skew across each run's readers; an ``imbalance`` of 1 means even load."""
    reader_loads = (
        replies.groupBy("run_id", "reader_no")
        .agg(F.count("*").alias("load"))
        .join(runs.select("run_id", run_reader_count().alias("readers")), "run_id")
        .filter((F.col("reader_no") >= 0) & (F.col("reader_no") < F.col("readers")))
    )
    busiest_reader = F.min_by("reader_no", F.struct(-F.col("load"), "reader_no"))
    return reader_loads.groupBy("run_id", "readers").agg(
        F.sum("load").alias("replies"),
        (F.col("readers") - F.count("*")).cast("int").alias("idle_readers"),
        busiest_reader.alias("busiest_reader"),
        (F.max("load").cast("double") * F.col("readers") / F.sum("load")).alias(
            "imbalance"
        ),
    )


def restart_losses(
    requests: DataFrame, replies: DataFrame, runs: DataFrame
) -> DataFrame:
    """Count requests in flight when each run ended, and compute the downtime until the next run.

    A run with no recorded stop time is treated as ending when the next one starts on its host.
    """
    # Runs on a host are sequential, so partition size is bounded by time range, not traffic volume.
    host_window = Window.partitionBy("host").orderBy("started_at", "run_id")
    next_start = F.lead("started_at").over(host_window)
    ended_at = F.col("ended_at")
    ended_runs = runs.select(
        "run_id",
        F.coalesce("stopped_at", next_start).alias("ended_at"),
        elapsed_us("stopped_at", next_start).alias("downtime_us"),
    ).filter(ended_at.isNotNull())
    admitted = with_deadline(requests.filter("admitted")).select(
        "request_id", "run_id", "submitted_at", "dequeued_at", "deadline"
    )

    def is_null_or_after_end(time_col: str) -> Column:
        return F.col(time_col).isNull() | (F.col(time_col) > ended_at)

    unexpired = lookup_join(
        admitted, ended_runs.drop("downtime_us"), ["run_id"]
    ).filter((F.col("submitted_at") <= ended_at) & is_null_or_after_end("deadline"))
    conditions = {
        "lost_queued": is_null_or_after_end("dequeued_at"),
        "lost_scoring": ~is_null_or_after_end("dequeued_at"),
        "without_deadline": F.col("deadline").isNull(),
    }
    losses = (
        with_first_reply(unexpired, replies)
        .filter(is_null_or_after_end("replied_at"))
        .groupBy("run_id")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ]
        )
    )
    return (
        ended_runs.join(losses, "run_id", "left")
        .fillna(0, list(conditions))
        .select("run_id", "ended_at", *conditions, "downtime_us")
    )
