"""Admission control: accept the earliest arrivals in each queue and reject the rest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoredesk.functions.clock import MINUTE, time_bucket_start
from scoredesk.operators.matching import deduplicate_requests
from scoredesk.plans.joins import lookup_join
from scoredesk.plans.workspace import materialize

# Maximum number of queued requests per scoring process.
QUEUE_CAPACITY = 3000


def admit_up_to_capacity(
    arrivals: DataFrame,
    queue_cols: Sequence[str],
    order_cols: Sequence[str],
    capacity: int = QUEUE_CAPACITY,
    taken: DataFrame | None = None,
) -> DataFrame:
    """Add ``accepted``: true for the first ``capacity`` arrivals per queue by ``order_cols``.

    ``order_cols`` must end with a unique id; duplicate rows share one slot and one decision.
    ``taken`` holds the number of occupied slots, as the queue columns plus a ``taken`` column.

    Only queues over capacity are sorted, and only to find the first rejected arrival in each.
    All other rows are decided by comparing them with that cutoff.
    """
    if capacity < 0:
        raise ValueError(f"capacity must not be negative, got {capacity}")
    # Wrap the queue columns in a struct to make the join key null-safe.
    queue_key = F.struct(*queue_cols).alias("_queue")
    keyed = arrivals.select("*", queue_key, F.struct(*order_cols).alias("_key"))
    occupancy = None if taken is None else taken.select(queue_key, "taken")
    over_capacity = materialize(
        _find_queues_over_capacity(keyed, capacity, occupancy), "overfull-queues"
    )
    if over_capacity.isEmpty():
        return arrivals.withColumn("accepted", F.lit(True))
    candidates = lookup_join(keyed.select("_queue", "_key"), over_capacity, ["_queue"])
    cutoffs = materialize(_find_admission_cutoffs(candidates), "first-refused")
    is_accepted = F.col("_cutoff").isNull() | (F.col("_key") < F.col("_cutoff"))
    return lookup_join(keyed, cutoffs, ["_queue"], "left").select(
        *arrivals.columns, is_accepted.alias("accepted")
    )


def admit_per_window(
    requests: DataFrame,
    capacity: int = QUEUE_CAPACITY,
    window_us: int = MINUTE,
    by: Sequence[str] = ("run_id",),
) -> DataFrame:
    """Accept or reject each distinct request by submission order within its process and window."""
    arrivals = requests.select(
        "request_id",
        *by,
        "submitted_at",
        time_bucket_start("submitted_at", window_us).alias("window_start"),
    )
    decisions = admit_up_to_capacity(
        arrivals, [*by, "window_start"], ["submitted_at", "request_id"], capacity
    )
    return deduplicate_requests(decisions).select(
        "request_id", *by, "window_start", "accepted"
    )


def _find_queues_over_capacity(
    keyed: DataFrame, capacity: int, occupancy: DataFrame | None
) -> DataFrame:
    """Return queues with more rows than ``_free`` slots, and the number of ``_shards`` for sorting.

    Using sqrt(rows / capacity) shards balances the two sort phases: each shard is about as large
    as the top rows of all shards combined.
    """
    queue_sizes = keyed.groupBy("_queue").agg(F.count("*").alias("_rows"))
    free_slots = F.lit(capacity)
    if occupancy is not None:
        queue_sizes = queue_sizes.join(occupancy, "_queue", "left")
        free_slots = F.greatest(capacity - F.coalesce("taken", F.lit(0)), F.lit(0))
    n_shards = F.ceil(F.sqrt(F.col("_rows") / (capacity + 1)))
    return queue_sizes.filter(F.col("_rows") > free_slots).select(
        "_queue", free_slots.alias("_free"), n_shards.alias("_shards")
    )


def _find_admission_cutoffs(candidates: DataFrame) -> DataFrame:
    """Return each queue's ``_cutoff``: the sort key of the first arrival beyond its free slots."""

    def rank_within(*partition_cols: str) -> Column:
        return F.row_number().over(Window.partitionBy(*partition_cols).orderBy("_key"))

    return (
        candidates.distinct()
        .withColumn("_shard", F.pmod(F.xxhash64("_key"), F.col("_shards")))
        .withColumn("_place", rank_within("_queue", "_shard"))
        .filter(F.col("_place") <= F.col("_free") + 1)
        .withColumn("_place", rank_within("_queue"))
        .filter(F.col("_place") == F.col("_free") + 1)
        .select("_queue", F.col("_key").alias("_cutoff"))
    )
