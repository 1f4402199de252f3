"""Daily caller profiles: historical features that are not available on the request itself.

Profiles are point-in-time correct: each contains only data known at the start of its day. This
prevents training/serving skew and leakage of future data.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoredesk.functions.clock import timestamp_literal, utc_day
from scoredesk.functions.numeric import is_finite
from scoredesk.models.labels import latest_feedback
from scoredesk.operators.matching import deduplicate_requests
from scoredesk.plans.joins import lookup_join
from scoredesk.plans.workspace import materialize
from scoredesk.sources.outputs import DailyTable

PROFILE_SCHEMA = """calls bigint, mean_amount double, last_call_at timestamp, labelled bigint,
    positives bigint"""

_STORAGE_SCHEMA = """caller_id bigint, calls bigint, amounts bigint, amount_sum double, labelled bigint,
    positives bigint, last_call_at timestamp, day date"""
_SUM_COLUMNS = ("calls", "amounts", "amount_sum", "labelled", "positives")
_MERGE_AGGREGATES = dict.fromkeys(_SUM_COLUMNS, F.sum) | {"last_call_at": F.max}


class CallerProfiles:
    """A Parquet table partitioned by UTC day, with one row per caller with history as of that day.

    Each partition also has a placeholder row for the anonymous caller, so it is never empty.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = DailyTable(spark, path, _STORAGE_SCHEMA)

    def days(self) -> set[date]:
        """Return the dates of the existing partitions."""
        return set(map(date.fromisoformat, self.table.days()))

    def add_days(
        self, requests: DataFrame, feedback: DataFrame, days: Collection[date]
    ) -> None:
        """Write any missing partitions for ``days``. Logs must be complete up to each day's start.

        They are built incrementally from the latest partition before the first missing day.
        Existing partitions are not modified.
        """
        stored_days = self.days()
        if not (missing_days := sorted(set(days) - stored_days)):
            return
        base_day = max(
            (day for day in stored_days if day < missing_days[0]), default=None
        )
        deltas = _changes(requests, feedback, base_day, missing_days[-1])
        if base_day is not None:
            snapshot = (
                self.table.read()
                .filter(F.col("day") == base_day)
                .filter("caller_id IS NOT NULL")
            )
            deltas = deltas.unionByName(snapshot)
        placeholders = self.table.spark.range(1).select(
            F.explode(F.lit(missing_days)).alias("day")
        )
        profiles = _compute_cumulative_totals(deltas, missing_days).unionByName(
            placeholders, allowMissingColumns=True
        )
        self.table.write(profiles.hint("rebalance", "day"))

    def attach(
        self, requests: DataFrame, days: Collection[date] | None = None
    ) -> DataFrame:
        """Add the submission ``day`` and its ``PROFILE_SCHEMA`` features to a table or batch.

        Anonymous and new callers get 0 for counts and null for other features. Only the partitions
        for the requests' ``days`` are read. A missing partition raises ``LookupError``, since it
        would make every caller look new.
        """
        days = get_submission_days(requests) if days is None else days
        if missing_days := sorted(set(days) - self.days()):
            raise LookupError(
                f"no profiles are stored for {', '.join(map(str, missing_days))}"
            )
        profiles = self.table.read().filter(F.col("day").isin(*days))
        requests_with_day = requests.withColumn("day", utc_day("submitted_at"))
        return lookup_join(
            requests_with_day, profiles, ["caller_id", "day"], "left"
        ).select(
            *requests_with_day.columns,
            _count_or_zero("calls"),
            F.try_divide("amount_sum", "amounts").alias("mean_amount"),
            "last_call_at",
            _count_or_zero("labelled"),
            _count_or_zero("positives"),
        )


def get_submission_days(requests: DataFrame) -> set[date]:
    """Return the distinct UTC dates on which the requests were submitted."""
    return {
        day for (day,) in requests.select(utc_day("submitted_at")).distinct().collect()
    }


def _changes(
    requests: DataFrame, feedback: DataFrame, base_day: date | None, last_day: date
) -> DataFrame:
    """Compute caller profile deltas from requests and feedback, dated by effective ``day``."""
    end = timestamp_literal(str(last_day))
    calls = requests.filter(F.col("caller_id").isNotNull())
    calls = calls.filter((F.col("submitted_at") < end) & (F.col("logged_at") < end))
    labels = feedback.filter(F.col("labeled_at") < end)
    if base_day is not None:
        start = timestamp_literal(str(base_day))
        new_calls = calls.filter(
            (F.col("submitted_at") >= start) | (F.col("logged_at") >= start)
        )
        new_labels = labels.filter(F.col("labeled_at") >= start).select("request_id")
        changed_ids = materialize(
            new_labels.union(new_calls.select("request_id")).distinct(), "changed"
        )
        calls, labels = (
            lookup_join(log, changed_ids, ["request_id"], "left_semi")
            for log in (calls, labels)
        )
    effective_day = _day_after(F.greatest("submitted_at", "logged_at"))
    calls = deduplicate_requests(calls).withColumn("day", effective_day)
    amount = F.when(is_finite(F.col("amount")), F.col("amount"))
    call_deltas = calls.select(
        "caller_id",
        "day",
        F.lit(1).alias("calls"),
        amount.isNotNull().cast("int").alias("amounts"),
        amount.alias("amount_sum"),
        F.col("submitted_at").alias("last_call_at"),
    )
    label_deltas = calls.join(_compute_label_deltas(labels), "request_id").select(
        "caller_id", F.greatest("day", "known_on").alias("day"), "labelled", "positives"
    )
    deltas = call_deltas.unionByName(label_deltas, allowMissingColumns=True)
    return deltas if base_day is None else deltas.filter(F.col("day") > base_day)


def _compute_label_deltas(feedback: DataFrame) -> DataFrame:
    """Compute count deltas from each request's latest label per day, effective the next day."""
    label = latest_feedback("label")["label"]
    daily = feedback.groupBy(
        "request_id", _day_after(F.col("labeled_at")).alias("known_on")
    ).agg(
        F.when(label.isin(0, 1), 1).otherwise(0).alias("labelled"),
        F.when(label == 1, 1).otherwise(0).alias("positives"),
    )
    window = Window.partitionBy("request_id").orderBy("known_on")
    count_cols = ("labelled", "positives")
    return daily.withColumns(
        {c: F.col(c) - F.lag(c, default=0).over(window) for c in count_cols}
    )


def _compute_cumulative_totals(deltas: DataFrame, days: list[date]) -> DataFrame:
    """Compute caller totals as of ``days``, pre-aggregating by day to keep the window small."""
    daily = deltas.groupBy("caller_id", "day").agg(
        *(f(c).alias(c) for c, f in _MERGE_AGGREGATES.items())
    )
    window = Window.partitionBy("caller_id").orderBy("day")
    totals = {
        name: agg_func(name).over(window)
        for name, agg_func in _MERGE_AGGREGATES.items()
    }
    intervals = daily.withColumns(totals | {"until": F.lead("day").over(window)})
    valid_to = F.col("until")
    covered_days = F.filter(
        F.lit(days),
        lambda d: (d >= F.col("day")) & (valid_to.isNull() | (d < valid_to)),
    )
    return intervals.withColumn("day", F.explode(covered_days)).drop("until")


def _day_after(timestamp: Column) -> Column:
    return F.date_add(utc_day(timestamp), 1)


def _count_or_zero(name: str) -> Column:
    return F.coalesce(name, F.lit(0)).alias(name)
