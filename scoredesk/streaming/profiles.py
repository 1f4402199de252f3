"""Enrichment of streaming requests with stored caller profiles."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from scoredesk.operators.profiles import (
    PROFILE_SCHEMA,
    CallerProfiles,
    get_submission_days,
)
from scoredesk.plans.workspace import cached
from scoredesk.streaming.runner import StreamJob
from scoredesk.streaming.state import deduplicate_request_stream


class ProfileLookupStream(StreamJob):
    """Deduplicates admitted requests and joins each to its caller's profile for the submission day.

    Profiles are reloaded for every batch, so new days are picked up without a restart.

    Args:
        backfill: Called with the days a batch needs, to store any missing profiles. Without it, a
            missing day fails the query, which can be restarted without data loss.
    """

    COLUMNS = ("request_id", "caller_id", "submitted_at", "admitted")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        profiles: CallerProfiles,
        backfill: Callable[[set[date]], None] | None = None,
        retention: str | None = None,
    ):
        super().__init__(spark, folder, retention)
        self._profiles = profiles
        self._supply = backfill
        schema = f"request_id string, caller_id bigint, day date, {PROFILE_SCHEMA}"
        self._requests = self._table("requests", schema)

    def requests(self) -> DataFrame:
        """Return the enriched requests written so far."""
        return self._requests.rows()

    def _changes(self, requests: DataFrame) -> DataFrame:
        return deduplicate_request_stream(
            requests.filter("admitted").select(*self.COLUMNS), self.retention
        )

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        with cached(changes):
            days = get_submission_days(changes)
            if self._supply is not None:
                self._supply(days)
            self._requests.write(self._profiles.attach(changes, days), batch_id)
