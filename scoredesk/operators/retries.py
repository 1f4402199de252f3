"""Resolve retry chains by tracing each retry back to its first attempt."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoredesk.functions import lifecycle
from scoredesk.operators.matching import with_first_reply
from scoredesk.plans.joins import can_broadcast, splittable_join
from scoredesk.plans.workspace import materialize

# Broadcast joins need no shuffle, so one iteration can follow several links.
_JUMPS_PER_BROADCAST = 5


def retry_chains(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Return each request with its chain's ``root_id``, its ``attempt`` number, the chain size
    and whether any attempt in the chain was answered.

    A request is linked to its ``retry_of`` parent only if the parent is logged and was submitted
    strictly earlier, which rules out cycles. Chains may branch and have any depth.
    """
    attempts = materialize(
        with_first_reply(requests, replies).select(
            "request_id",
            "submitted_at",
            "retry_of",
            lifecycle.is_answered().alias("ok"),
        ),
        "attempts",
    )
    retries = _find_roots(_build_parent_links(attempts))
    chains = retries.groupBy("root_id").agg(
        (F.count("*") + 1).alias("chain_size"), F.bool_or("ok").alias("chain_ok")
    )
    first_attempts = (
        attempts.join(retries, "request_id", "left_anti")
        .withColumn("root_id", F.col("request_id"))
        .join(chains, "root_id", "left")
        .select(
            "request_id",
            "root_id",
            F.lit(1).alias("attempt"),
            F.coalesce("chain_size", F.lit(1)).alias("chain_size"),
            (F.col("ok") | F.coalesce("chain_ok", F.lit(False))).alias("chain_ok"),
        )
    )
    retry_attempts = splittable_join(retries, chains, ["root_id"]).select(
        "request_id",
        "root_id",
        (F.col("hops") + 1).alias("attempt"),
        "chain_size",
        "chain_ok",
    )
    return first_attempts.unionByName(retry_attempts)


def _build_parent_links(attempts: DataFrame) -> DataFrame:
    """Link each retry to its parent. ``ok`` is true if either of them was answered."""
    retries = attempts.filter(F.col("retry_of").isNotNull()).withColumnRenamed(
        "retry_of", "root_id"
    )
    parents = attempts.select(
        F.col("request_id").alias("root_id"),
        F.col("submitted_at").alias("parent_submitted_at"),
        F.col("ok").alias("parent_ok"),
        F.col("retry_of").isNull().alias("done"),
    )
    return (
        splittable_join(retries, parents, ["root_id"])
        .filter(F.col("parent_submitted_at") < F.col("submitted_at"))
        .select(
            "request_id",
            "root_id",
            F.lit(1).alias("hops"),
            (F.col("ok") | F.col("parent_ok")).alias("ok"),
            "done",
        )
    )


def _find_roots(links: DataFrame) -> DataFrame:
    """Resolve each ``root_id`` to its chain's root by pointer jumping. Processes only retries.

    Each iteration at least doubles the distance covered, so a chain of depth d takes log2(d)
    iterations. Each iteration materializes only the links it updated.
    """
    pending = links = materialize(links, "retry-links")
    use_broadcast = can_broadcast(links)
    resolved = links.filter("done")
    while not (pending := pending.filter(~F.col("done"))).isEmpty():
        ancestors = resolved.unionByName(pending).select(
            F.col("request_id").alias("root_id"),
            F.struct("root_id", "hops", "done").alias("up"),
        )
        if use_broadcast:
            for _ in range(_JUMPS_PER_BROADCAST):
                pending = _jump_to_ancestor(
                    pending.join(F.broadcast(ancestors), "root_id", "left")
                )
        else:
            pending = _jump_to_ancestor(
                splittable_join(pending, ancestors, ["root_id"], "left")
            )
        pending = materialize(pending, "retry-links")
        resolved = resolved.unionByName(pending.filter("done"))
    return resolved


def _jump_to_ancestor(links: DataFrame) -> DataFrame:
    """Follow the current ancestor's ``up`` link. An ancestor without a link is the root."""
    return links.select(
        "request_id",
        F.coalesce("up.root_id", "root_id").alias("root_id"),
        (F.col("hops") + F.coalesce("up.hops", F.lit(0))).alias("hops"),
        "ok",
        F.coalesce("up.done", F.lit(True)).alias("done"),
    )
