"""Streaming state keyed by request ID.

All state uses plain streaming aggregation rather than ``dropDuplicates`` or a stream-stream join.
Partial aggregation combines rows before the shuffle, so even a hot key that makes up a third of a
batch reaches the state store as one row per input task, and the state per ID has a fixed size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoredesk.functions.clock import (
    parse_duration_us,
    add_microseconds,
    time_bucket_start,
)
from scoredesk.sources.outputs import BatchTable, last_versions

LIFECYCLE_COLUMNS = ("submitted_at", "timeout_ms", "admitted")
REPLY_COLUMNS = ("request_id", "submitted_at", "replied_at", "result")
# The columns that identify a state row.
STATE_KEY = ["request_id", "generation"]


def batch_time() -> Column:
    """Return the batch start time in microseconds. It is checkpointed, so replays reuse it."""
    return F.unix_micros(F.current_timestamp())


def aggregate_by_id(
    df: DataFrame,
    aggregates: Sequence[Column],
    key: Sequence[str] = (),
    inherited: DataFrame | None = None,
) -> DataFrame:
    """Aggregate by request ID and ``key``, emitting each group in every batch that updates it.

    Adds ``first_seen_us``, the time of the first batch containing the ID, and ``is_new``, true in
    that batch only. IDs in ``inherited`` are treated as seen before the first batch.
    """
    df = df.withColumn("_batch_us", batch_time())
    if inherited is not None:
        df = df.unionByName(inherited.withColumn("_batch_us", F.lit(0)), True)
    first_us = F.min("_batch_us")
    last_us = F.max("_batch_us")
    return df.groupBy("request_id", *key).agg(
        *aggregates,
        first_us.alias("first_seen_us"),
        ((first_us == last_us) & (first_us > 0)).alias("is_new"),
    )


def deduplicate_request_stream(
    requests: DataFrame,
    retention: str | None = None,
    event_time: str = "submitted_at",
    inherited: DataFrame | None = None,
) -> DataFrame:
    """Emit each request once, in the first batch containing it, however late duplicates arrive.

    ``inherited`` is a stream of the IDs and event times migrated from a previous query.
    """
    # Group by string columns: with only fixed-width values, Spark uses hash, not sort, aggregation.
    other_dtypes = [
        (name, dtype) for name, dtype in requests.dtypes if name != "request_id"
    ]
    key = [name for name, dtype in other_dtypes if dtype == "string"]
    aggregates = [
        F.first(name).alias(name) for name, dtype in other_dtypes if dtype != "string"
    ]
    df = requests
    if retention is not None:
        expiry = add_microseconds(event_time, parse_duration_us(retention))
        df = df.withColumn("_expiry", expiry).withWatermark("_expiry", retention)
        inherited = (
            None if inherited is None else inherited.withColumn("_expiry", expiry)
        )
        key.append("_expiry")
    return (
        aggregate_by_id(df, aggregates, key, inherited)
        .filter("is_new")
        .select(requests.columns)
    )


def with_static_generation(df: DataFrame) -> DataFrame:
    """Add a constant ``generation`` that never expires."""
    return df.withColumn("generation", F.timestamp_micros(F.lit(0)))


def with_generations(
    df: DataFrame, event_time: Column, offsets: Column, retention: str | None
) -> DataFrame:
    """Add ``generation``, a key column that enables state eviction when a retention is set.

    Spark evicts state only by a timestamp in its key, and rows with the same ID share no reliable
    timestamp. Time is therefore split into retention-sized buckets, and each row is replicated to
    the buckets at ``offsets`` (-1 to 1) from the one containing its ``event_time``.
    """
    if retention is None:
        return with_static_generation(df)
    bucket_us = parse_duration_us(retention)
    base_generation = generation_at(event_time, retention)
    generations = F.transform(
        offsets,
        lambda offset: add_microseconds(
            base_generation, offset.cast("long") * bucket_us
        ),
    )
    exploded_df = df.withColumn("generation", F.explode(generations))
    return exploded_df.withWatermark(
        "generation", f"{3 * bucket_us // 1000} milliseconds"
    )


def generation_at(event_time: Column, retention: str) -> Column:
    """Return the generation of ``event_time``: its bucket's end plus one retention period."""
    bucket_us = parse_duration_us(retention)
    return add_microseconds(time_bucket_start(event_time, bucket_us), 2 * bucket_us)


def with_request_generations(
    df: DataFrame, retention: str | None, event_time: Column | None = None
) -> DataFrame:
    """Add generations so that a reply is grouped with a request within the retention period.

    Rows with a non-null ``admitted`` are requests. ``event_time`` defaults to ``logged_at``.
    """
    offsets = F.when(F.col("admitted").isNotNull(), F.lit([0])).otherwise(
        F.lit([-1, 0, 1])
    )
    return with_generations(
        df, F.col("logged_at") if event_time is None else event_time, offsets, retention
    )


def union_logs(
    requests: DataFrame, replies: DataFrame, retention: str | None
) -> DataFrame:
    """Union both streams. A reply within the retention period shares its request's generation."""
    events = requests.unionByName(
        replies.select(*REPLY_COLUMNS), allowMissingColumns=True
    )
    is_request = F.col("admitted").isNotNull()
    event_time = F.when(is_request, F.col("submitted_at")).otherwise(
        F.col("replied_at")
    )
    return with_request_generations(events, retention, event_time)


@dataclass(frozen=True)
class StateField:
    """A struct of ``columns``, aggregated per ID over rows where the first column is not null.

    Keeps the minimum value, or the maximum if ``highest`` is set. A ``constant`` field has the
    same value on all of those rows.
    """

    name: str
    columns: Sequence[str]
    highest: bool = False
    constant: bool = False

    def aggregates(self, revisions: bool) -> list[Column]:
        """Build the aggregate expressions for the field's current value.

        With ``revisions``, also include a changed flag and the value from the field's first batch.
        """
        agg_func, sign = (F.max, -1) if self.highest else (F.min, 1)
        value = F.struct(*self.columns).alias("value")
        batch_order = (F.col("_batch_us") * sign).alias("age")
        is_present = F.col(self.columns[0]).isNotNull()
        latest_batch_order = F.max("_batch_us") * sign
        current = agg_func(F.when(is_present, F.struct(value, batch_order)))
        aggregates = [current["value"].alias(self.name)]
        if revisions:
            initial = (
                current
                if self.constant
                else agg_func(F.when(is_present, F.struct(batch_order, value)))
            )
            aggregates += [
                current["age"]
                .eqNullSafe(latest_batch_order)
                .alias(f"{self.name}_changed"),
                F.when(initial["age"] != latest_batch_order, initial["value"]).alias(
                    f"{self.name}_opening"
                ),
            ]
        return aggregates


def request_state_field(*extra_cols: str) -> StateField:
    """Build the state field for a request's lifecycle columns and ``extra_cols``."""
    return StateField(
        "request",
        ("admitted", "submitted_at", "timeout_ms", *extra_cols),
        constant=True,
    )


EARLIEST_REPLY = StateField("reply", ("replied_at", "result"))


class StateTracker:
    """Tracks state fields per ID and reconstructs their values before the current batch.

    A field that is unchanged or set for the first time needs no history. When a field is
    overwritten, its previous value is the one from its first batch, unless it was overwritten
    before. So only these rare overwrites are persisted, and only batches with one read them.
    """

    def __init__(self, *fields: StateField, revisions: bool = True):
        self._facts = fields
        self._revisions = revisions

    def follow(self, df: DataFrame) -> DataFrame:
        """Aggregate by ID and ``generation``. Either log may lag; missing fields are null."""
        aggregates = [
            expr for field in self._facts for expr in field.aggregates(self._revisions)
        ]
        return aggregate_by_id(df, aggregates, ["generation"])

    def before(self, changes: DataFrame, folder: str, batch_id: int) -> DataFrame:
        """Return the previous field values of existing IDs in a batch from :meth:`follow`."""
        field_names = [field.name for field in self._facts]
        existing_df = changes.filter(~F.col("is_new"))
        revisions_df = (
            self._last_overruled(existing_df, folder, batch_id) if batch_id else None
        )
        if revisions_df is not None:
            existing_df = existing_df.join(
                revisions_df.select(*STATE_KEY, F.struct(*field_names).alias("last")),
                STATE_KEY,
                "left",
            )

        def get_previous_value(name: str) -> Column:
            initial = F.col(f"{name}_opening")
            previous = (
                initial if revisions_df is None else F.coalesce(f"last.{name}", initial)
            )
            return (
                F.when(F.col(f"{name}_changed"), previous)
                .otherwise(F.col(name))
                .alias(name)
            )

        return existing_df.select("request_id", *map(get_previous_value, field_names))

    def _last_overruled(
        self, existing_df: DataFrame, folder: str, batch_id: int
    ) -> DataFrame | None:
        """Persist rows with a field overwritten in this batch and return their prior revisions."""
        field_names = [field.name for field in self._facts]
        overwrite_flags = (
            F.col(f"{n}_changed") & F.col(f"{n}_opening").isNotNull()
            for n in field_names
        )
        revised_df = existing_df.filter(reduce(or_, overwrite_flags)).select(
            *STATE_KEY, "first_seen_us", *field_names
        )
        table = BatchTable(
            revised_df.sparkSession,
            f"{folder}/overruled",
            revised_df.schema,
            self_compacting=True,
        )
        revised_df = table.write(revised_df, batch_id)
        oldest_us = revised_df.agg(F.min("first_seen_us")).first()[0]
        if oldest_us is None:
            return None
        history_df = table.read(before=batch_id).filter(
            F.col("first_seen_us") >= oldest_us
        )
        return last_versions(
            history_df.join(revised_df, STATE_KEY, "left_semi"), STATE_KEY
        )
