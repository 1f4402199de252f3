"""Test that finalized streaming results depend on log timestamps, not file arrival order."""

from __future__ import annotations

import os
import random
from itertools import permutations, product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException

from scoredesk.functions.clock import (
    DAY,
    HOUR,
    MILLISECOND,
    MINUTE,
    SECOND,
    from_epoch_us,
)
from scoredesk.jobs import meters, outcomes
from scoredesk.sources.tables import read_table, table_path
from scoredesk.streaming.backlog import (
    compute_watermark_delay,
    resolve_watermark_policy,
)
from scoredesk.streaming.clock import catch_up
from scoredesk.streaming.matching import FirstReplyStream
from scoredesk.streaming.notices import NoticeStream
from tests.compare import assert_same_rows, run_reference_sql, to_tuples
from tests.inbox import LIVE_CONFIG, running
from tests.made_up import START, reply


def split_out_of_order(
    rows: list[dict], max_lag_us: int, files: int
) -> list[list[dict]]:
    """Split a log into ``files`` batches, with rows out of order by at most ``max_lag_us``."""
    rng = random.Random(1)
    rows = sorted(rows, key=lambda row: row["logged_at"] + rng.choice([0, max_lag_us]))
    size = len(rows) // files + 1
    return [rows[part * size :][:size] for part in range(files)]


def set_file_mtimes(inbox, table: str, seconds: list[int]) -> None:
    """Set the modification times of the most recently delivered files."""
    files = sorted(
        Path(table_path(inbox.path, table)).iterdir(), key=lambda file: int(file.stem)
    )
    for file, second in zip(files[-len(seconds) :], seconds):
        os.utime(file, (START // SECOND + second,) * 2)


def test_waits_for_all_files_without_watermark_delay(spark, odd_tables, odd_dir, inbox):
    for batch in reversed(split_out_of_order(odd_tables["replies"], 0, files=3)):
        inbox.deliver(replies=batch)
    job = FirstReplyStream(spark, inbox.output).run(
        inbox.streams(spark, batch_bytes=1)[1]
    )
    assert_same_rows(job.replies(), run_reference_sql(odd_dir, "stream_first_reply"))
    assert len(list(Path(inbox.output, "checkpoint", "commits").glob("[0-9]*"))) > 3


@given(
    st.lists(
        st.tuples(st.integers(0, 5), st.sets(st.integers(-9, 9), min_size=1)),
        min_size=1,
    )
)
def test_watermark_delay_equals_max_row_lag(files):
    lags = [
        seen_ts - new_ts
        for (earlier, seen_times), (later, new_times) in permutations(files, 2)
        if earlier <= later
        for seen_ts, new_ts in product(seen_times, new_times)
    ]
    spans = np.array([(mtime, min(times), max(times)) for mtime, times in files])
    assert compute_watermark_delay(*spans.T) == max([0, *lags])


def test_watermark_policy_depends_on_file_read_order(spark, inbox):
    for seconds in ([0, 3], [2, 6], [1, 4], [7, 8], [8, 9]):
        inbox.deliver(
            replies=[reply("r", 0, logged_at=START + s * SECOND) for s in seconds]
        )

    def resolve_policy(mtimes: list[int]):
        set_file_mtimes(inbox, "replies", mtimes)
        return resolve_watermark_policy(read_table(spark, inbox.path, "replies"))

    end = from_epoch_us(START + 9 * SECOND + MILLISECOND)
    assert resolve_policy([1, 2, 3, 4, 5]) == (5 * SECOND, end)
    assert resolve_policy([1, 3, 2, 4, 5]).hold_us == 2 * SECOND
    assert resolve_policy([1, 1, 3, 4, 5]).hold_us == 6 * SECOND
    assert resolve_policy([5, 4, 3, 2, 1]).hold_us is None


def test_buffers_recent_rows_and_keeps_late_rows(spark, inbox):
    def deliver(request_id: str, result: float, offset_us: int) -> None:
        inbox.deliver(
            replies=[reply(request_id, 5, result=result, logged_at=START + offset_us)]
        )

    def run_stream(**settings):
        emitted_df = outcomes.stream_first_reply(
            spark, inbox.path, inbox.output, **settings
        )
        return to_tuples(emitted_df.select("request_id", "result"))

    deliver("a", 2.0, 10 * SECOND)
    assert run_stream(hold_seconds=60) == []
    deliver("a", 1.0, 9 * SECOND)
    deliver("b", 3.0, HOUR)
    assert run_stream(hold_seconds=60) == [("a", 1.0)]
    deliver("straggler", 4.0, 0)
    assert sorted(run_stream()) == [("a", 1.0), ("b", 3.0), ("straggler", 4.0)]


def test_retention_bounds_deduplication_state(spark, inbox):
    job = FirstReplyStream(spark, inbox.output, retention="1 day", hold_us=MINUTE)
    batches = [
        {"a": DAY - 1, "b": DAY + HOUR},
        {"a": 2 * DAY - 1, "c": 9 * DAY},
        {"stale": 0},
    ]
    with running(job.start(inbox.streams(spark)[1], config=LIVE_CONFIG)) as query:
        for batch in batches:
            inbox.deliver(
                replies=[reply(key, offset_us) for key, offset_us in batch.items()]
            )
            catch_up(query)
        job.clock.advance(from_epoch_us(START + 9 * DAY + SECOND))
        catch_up(query)
    assert sorted(row.request_id for row in job.replies().collect()) == ["a", "b", "c"]
    state_df = spark.read.format("statestore").load(f"{inbox.output}/checkpoint")
    assert to_tuples(state_df.select("key.request_id").distinct()) == [("c",)]
    assert ["stale" in record.row for record in job.overdue().collect()] == [True]


def test_notices_are_incremental_and_append_only(spark, odd_tables, odd_dir, inbox):
    job = NoticeStream(spark, inbox.output, hold_us=DAY)
    emitted = []
    *early, last = split_out_of_order(
        odd_tables["requests"] + odd_tables["replies"], DAY, files=3
    )

    def deliver(rows: list[dict]) -> None:
        inbox.deliver(requests=[r for r in rows if "foo" in r])
        inbox.deliver(replies=[r for r in rows if "foo" not in r])

    for batch in early:
        deliver(batch)
        with running(job.start(*inbox.streams(spark), config=LIVE_CONFIG)) as query:
            catch_up(query)
            emitted += to_tuples(job.notices())
    inbox.forget_last_commit()
    deliver(last)
    notices_df = meters.alert_notices(spark, inbox.path, inbox.output)
    assert_same_rows(notices_df, run_reference_sql(odd_dir, "alert_notices"))
    assert emitted and set(emitted) < set(to_tuples(notices_df))

    deliver(last[:1])
    with pytest.raises(StreamingQueryException, match="declared complete"):
        meters.alert_notices(spark, inbox.path, inbox.output)


def test_unbounded_stream_requires_watermark_delay(spark, inbox):
    with pytest.raises(ValueError, match="out of order"):
        outcomes.stream_first_reply(spark, inbox.path, trigger_interval="1 second")
