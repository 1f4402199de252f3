"""Gap-based sessionization of events pre-aggregated by time slot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoredesk.functions.clock import elapsed_us


def with_session_start(
    slots: DataFrame, group_cols: Sequence[str], max_gap_us: int
) -> DataFrame:
    """Add ``started_at``: the start of the session that each slot's events belong to.

    ``slots`` has the ``first_at`` and ``last_at`` event times per group and slot. Slots must be
    short enough that no gap within one can end a session. Slots are aggregated on the map side,
    so even a hot group sends only one row per slot to its task, regardless of event count.
    """
    window = Window.partitionBy(*group_cols).orderBy("first_at")
    gap = elapsed_us(F.lag("last_at").over(window), "first_at")
    session_start = F.when(gap.isNull() | (gap > max_gap_us), F.col("first_at"))
    return slots.withColumn("started_at", session_start).withColumn(
        "started_at", F.max("started_at").over(window)
    )
