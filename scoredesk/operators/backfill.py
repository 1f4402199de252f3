"""A score table partitioned by day, where each day can be backfilled independently."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from scoredesk.functions.clock import is_on_days, utc_day
from scoredesk.operators.matching import deduplicate_requests
from scoredesk.operators.versions import select_model_inputs, score_with_versions
from scoredesk.sources.outputs import DailyTable

_SCORE_SCHEMA = "request_id string, day date, version_id bigint, score double"


class ScoreTable(DailyTable):
    """One score per admitted request, partitioned by UTC submission date."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _SCORE_SCHEMA)

    def backfill(
        self,
        requests: DataFrame,
        versions: DataFrame,
        as_of: datetime | str,
        days: Sequence[date | str] | None = None,
    ) -> None:
        """Overwrite ``days`` (all if None) with scores from the model versions active at ``as_of``.

        A day that no longer has any admitted requests is cleared.
        """
        admitted = requests.filter("admitted").filter(is_on_days("submitted_at", days))
        scored = score_with_versions(select_model_inputs(admitted), versions, as_of)
        deduplicated = deduplicate_requests(
            scored.withColumn("day", utc_day("submitted_at"))
        )
        self.write(deduplicated, self.days() if days is None else days)
