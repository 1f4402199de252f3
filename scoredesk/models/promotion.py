"""Nightly retraining that promotes a candidate model only if it outperforms the champion."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from scoredesk.functions.clock import DAY, to_epoch_us, time_bucket_index
from scoredesk.functions.numeric import finite_or_zero
from scoredesk.models.labels import latest_feedback
from scoredesk.models.logistic import (
    COEFFICIENTS,
    FEATURES,
    build_coefficient_table,
    fit_all,
)
from scoredesk.models.refit import to_model_versions, clipped_log_loss, init_fit
from scoredesk.operators.matching import deduplicate_requests
from scoredesk.operators.versions import select_model_inputs
from scoredesk.plans.joins import lookup_join
from scoredesk.plans.workspace import materialize
from scoredesk.sources.outputs import BatchTable

PENALTY = 0.01
MIN_TRAINING_ROWS = 30
# Number of nights batched into the same scans. Limits how often an example is replicated and scored.
NIGHTS_PER_PASS = 7
# Requests arrive up to two days late, so the latest day and the two before it may be incomplete.
OPEN_NIGHTS = 3

_DECISION_SCHEMA = f"""
    model_name string, night int, n_train bigint, n_test bigint, candidate_loss double,
    champion_night int, champion_loss double, promoted boolean, final boolean,
    {", ".join(f"{name} double" for name in COEFFICIENTS)}"""


class PromotionTable:
    """Stores nightly promotion decisions and candidate models. Promoted candidates are served.

    A night is a UTC day, expressed as days since the epoch. Its candidate is trained on earlier
    requests and tested on that day's requests, using labels as of the end of the day. Nights are
    processed in batches, and only the champions carry over between batches.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = BatchTable(spark, path, _DECISION_SCHEMA)

    def decisions(self) -> DataFrame:
        """Return each decision with both test losses. Champion columns are null if none existed."""
        return self._table.rows().select(
            "model_name",
            F.date_from_unix_date("night").alias("day"),
            *("n_train", "n_test", "candidate_loss"),
            F.date_from_unix_date("champion_night").alias("champion_day"),
            *("champion_loss", "promoted"),
        )

    def versions(self) -> DataFrame:
        """Return promoted candidates as ``model_versions``, effective from the end of their day."""
        day_end = F.timestamp_micros((F.col("night").cast("long") + 1) * DAY)
        return to_model_versions(self._table.rows().where("promoted"), day_end)

    def catch_up(
        self,
        requests: DataFrame,
        feedback: DataFrame,
        complete_until: datetime | str | None = None,
    ) -> None:
        """Compute and write decisions for the nights that are not yet final.

        ``complete_until`` is the time up to which the logs are complete. If set, only days that
        have ended by then are processed, and their decisions are final. Otherwise all days are
        processed, but the latest ``OPEN_NIGHTS`` are provisional and are recomputed on the next run
        to include late-arriving data.
        """
        checkpoint = (
            self._table.read()
            .where("final")
            .agg(F.max("night"), F.max("batch_id"))
            .first()
        )
        last_final_night, last_batch_id = (
            -1 if value is None else value for value in checkpoint
        )
        intervals = materialize(
            _build_label_intervals(requests, feedback), "label-spans"
        )
        pending_days = (
            intervals.where(F.col("day") > last_final_night).select("day").distinct()
        )
        nights = sorted(day for (day,) in pending_days.collect())
        if complete_until is None:
            first_open_night = max(nights, default=0) - OPEN_NIGHTS + 1
        else:
            first_open_night = to_epoch_us(complete_until) // DAY
        batches = list(
            batched(
                (night for night in nights if night < first_open_night), NIGHTS_PER_PASS
            )
        )
        if complete_until is None and nights:
            batches.append([night for night in nights if night >= first_open_night])
        # The first batch overwrites the previous run's provisional decisions.
        for batch_id, batch in enumerate(batches, start=last_batch_id + 1):
            rows = [
                row | {"final": batch[0] < first_open_night}
                for row in self._decide(intervals, batch, batch_id)
            ]
            table = pa.Table.from_pylist(rows, to_arrow_schema(self._table.schema))
            self._table.write(requests.sparkSession.createDataFrame(table), batch_id)

    def _decide(
        self, intervals: DataFrame, nights: Sequence[int], batch_id: int
    ) -> list[dict]:
        """Compute decisions for ``nights``, starting from the champions of earlier batches."""
        examples = _build_nightly_examples(intervals, nights)
        is_test = F.col("day") == F.col("night")
        label = F.col("label")
        candidates = (
            examples.groupBy("model_name", "night", "contest")
            .agg(
                F.count_if(~is_test).alias("n_train"),
                F.count_if(is_test).alias("n_test"),
                F.avg(F.when(~is_test, label)).alias("rate"),
            )
            .where(
                f"n_test > 0 AND n_train >= {MIN_TRAINING_ROWS} AND rate > 0 AND rate < 1"
            )
            .orderBy("night")
            .collect()
        )
        if not candidates:
            return []
        fits = [
            init_fit([candidate.contest], PENALTY, candidate.rate)
            for candidate in candidates
        ]
        fit_all(examples.where(~is_test), "contest", fits)
        latest_version = F.max(
            F.struct("night", F.array(*COEFFICIENTS).alias("weights"))
        )
        promoted = self._table.read(before=batch_id).where("promoted")
        champions = promoted.groupBy("model_name").agg(latest_version).collect()
        model_weights = {
            (name, version.night): np.array(version.weights)
            for name, version in champions
        }
        model_weights |= {
            (c.model_name, c.night): fit.coefficients
            for c, fit in zip(candidates, fits)
        }
        losses = _compute_test_losses(examples.where(is_test), model_weights)
        champion_nights = {name: version.night for name, version in champions}
        return [
            _decide_promotion(candidate, champion_nights, losses)
            | dict(zip(COEFFICIENTS, fit.coefficients))
            for candidate, fit in zip(candidates, fits)
        ]


def _build_label_intervals(requests: DataFrame, feedback: DataFrame) -> DataFrame:
    """Return one row per request and label version, valid for the nights in ``[since, until)``."""
    daily_labels = feedback.groupBy(
        "request_id", time_bucket_index("labeled_at", DAY).alias("since")
    ).agg(latest_feedback("label")["label"].alias("label"))
    valid_until = F.lead("since").over(
        Window.partitionBy("request_id").orderBy("since")
    )
    labels = daily_labels.withColumn("until", valid_until).where(
        F.col("label").isin(0, 1)
    )
    intervals = deduplicate_requests(select_model_inputs(requests)).join(
        labels, "request_id"
    )
    return intervals.select(
        *("model_name", "label", "since", "until"),
        time_bucket_index("submitted_at", DAY).alias("day"),
        *(finite_or_zero(F.col(name)).alias(name) for name in FEATURES),
    )


def _build_nightly_examples(intervals: DataFrame, nights: Sequence[int]) -> DataFrame:
    """Return, for each of ``nights``, the requests submitted and labelled as of its end."""
    valid_from = F.greatest("day", "since")
    valid_until = F.col("until")
    valid_nights = F.filter(
        F.lit(list(nights)),
        lambda n: (n >= valid_from) & (valid_until.isNull() | (n < valid_until)),
    )
    examples = intervals.withColumn("night", F.explode(valid_nights))
    return examples.withColumn("contest", F.concat_ws(" ", "night", "model_name"))


def _compute_test_losses(
    test_df: DataFrame, model_weights: dict[tuple[str, int], np.ndarray]
) -> dict:
    """Return the mean log loss keyed by (model name, test night, training night)."""
    rows = [(name, weights) for (name, _), weights in model_weights.items()]
    nights = [night for _, night in model_weights]
    coefficients_df = build_coefficient_table(
        test_df.sparkSession, "model_name", rows, fitted=nights
    )
    joined = lookup_join(test_df, coefficients_df, ["model_name"]).where(
        F.col("fitted") <= F.col("night")
    )
    mean_losses = joined.groupBy("model_name", "night", "fitted").agg(
        F.avg(clipped_log_loss())
    )
    return {row[:3]: row[3] for row in mean_losses.collect()}


def _decide_promotion(
    candidate: Row, champion_nights: dict[str, int], losses: dict
) -> dict:
    """Return the decision for a candidate, updating ``champion_nights`` in place if promoted."""
    name = candidate.model_name
    night = candidate.night
    champion_night = champion_nights.get(name)
    candidate_loss = losses[name, night, night]
    champion_loss = losses.get((name, night, champion_night))
    promoted = champion_loss is None or candidate_loss < champion_loss
    if promoted:
        champion_nights[name] = night
    outcome = {
        "candidate_loss": candidate_loss,
        "champion_night": champion_night,
        "champion_loss": champion_loss,
    }
    return candidate.asDict() | outcome | {"promoted": promoted}
