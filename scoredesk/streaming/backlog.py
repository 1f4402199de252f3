"""Derive a watermark delay from a stored log's files, to finalize results while reading it.

A backlog can be in any order, but waiting for all of it would buffer all of it in streaming state.
Spark reads files from oldest to newest, so each file's ``logged_at`` range bounds how far a row
can lag behind the latest one read before it. With that bound as the delay, the watermark never
passes an unread row, and the state holds only that time span plus one batch.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoredesk.functions.clock import MILLISECOND, from_epoch_us, seconds_to_us


class WatermarkPolicy(NamedTuple):
    """How a job's watermark advances over its log."""

    hold_us: int | None
    """The watermark delay. None if no row can be finalized before the last file is read."""
    end: datetime | None
    """The first whole millisecond after the latest row. None for an unbounded log."""


def resolve_watermark_policy(
    log: DataFrame, delay_seconds: float | None = None
) -> WatermarkPolicy:
    """Use the given delay for an unbounded log, or derive the policy from a complete one.

    ``log`` is a batch scan of the log's files. Only ``logged_at`` is read, and one small row per
    file is collected to the driver, which is less than the file listing a file stream keeps.
    """
    if delay_seconds is not None:
        return WatermarkPolicy(seconds_to_us(delay_seconds), None)
    logged_us = F.unix_micros("logged_at")
    mtime_us = F.unix_micros("_metadata.file_modification_time").alias("written")
    by_file = log.groupBy(F.col("_metadata.file_path").alias("file"), mtime_us)
    file_stats = (
        by_file.agg(F.min(logged_us), F.max(logged_us))
        .drop("file")
        .toArrow()
        .drop_null()
    )
    if not file_stats.num_rows:
        return WatermarkPolicy(None, _next_millisecond(0))
    mtimes, min_us, max_us = (column.to_numpy() for column in file_stats.columns)
    delay_us = compute_watermark_delay(mtimes, min_us, max_us)
    emits_early = (max_us[mtimes < mtimes.max()] - delay_us > min_us.min()).any()
    return WatermarkPolicy(
        delay_us if emits_early else None, _next_millisecond(int(max_us.max()))
    )


def compute_watermark_delay(
    mtimes: np.ndarray, min_us: np.ndarray, max_us: np.ndarray
) -> int:
    """Return the largest lag of a file's ``min_us`` behind an earlier file's ``max_us``.

    Files are read in ``mtimes`` order; those with the same modification time in any order.
    """
    delays = []
    # Breaking ties in both directions covers both read orders for every pair of tied files.
    for tie_breaker in (np.arange(len(mtimes)), -np.arange(len(mtimes))):
        order = np.lexsort((tie_breaker, mtimes))
        lags = np.maximum.accumulate(max_us[order])[:-1] - min_us[order][1:]
        delays.append(int(lags.max(initial=0)))
    return max(delays)


def _next_millisecond(time_us: int) -> datetime:
    return from_epoch_us((time_us // MILLISECOND + 1) * MILLISECOND)
