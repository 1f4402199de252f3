"""Tests that micro-batch plans avoid unnecessary scans and shuffles, even with edge-case rows."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from scoredesk.functions.clock import MINUTE
from scoredesk.jobs import meters
from scoredesk.sources.outputs import BatchTable
from scoredesk.streaming.matching import OutcomeStream
from tests.compare import assert_same_rows
from tests.made_up import START, reply, request


@pytest.fixture
def plans(monkeypatch) -> dict[str, list[str]]:
    """Capture the optimized plan's operators for each table's first write, keyed by table name."""
    operators_by_table = {}
    original_write = BatchTable.write

    def list_operators(node) -> list[str]:
        children = (node.children().apply(n) for n in range(node.children().size()))
        return [
            node.nodeName(),
            *(name for child in children for name in list_operators(child)),
        ]

    def spy_write(table, df, batch_id):
        plan = df._jdf.queryExecution().optimizedPlan()
        operators_by_table.setdefault(
            table.path.rpartition("/")[2], list_operators(plan)
        )
        return original_write(table, df, batch_id)

    monkeypatch.setattr(BatchTable, "write", spy_write)
    return operators_by_table


def test_simple_replies_and_initial_alert_checks_avoid_window_and_join(
    spark, inbox, plans
):
    # Synthetic data: ten requests per model, plus ten each with a null model or null submit time.
    groups = {"late": {"model_name": "late"}, "fine": {"model_name": "fine"}}
    groups |= {"nameless": {"model_name": None}, "timeless": {"submitted_at": None}}
    groups["timeless"]["admitted"] = False
    requests = [
        request(f"{group}{n}", timeout_ms=100, **overrides)
        for group, overrides in groups.items()
        for n in range(10)
    ]
    replies = [reply(f"fine{n}", 5) for n in range(10)] + [
        reply(None, 5),
        reply("unknown", 5),
    ]
    replies += [reply(f"late{n}", 5, logged_at=START + MINUTE) for n in range(8)]
    inbox.deliver(requests=requests * 2, replies=replies * 2)
    notices = meters.alert_notices(spark, inbox.path, inbox.output)
    expected = [
        ("late", "raised", START + MINUTE, 10),
        ("late", "withdrawn", START + 2 * MINUTE, 2),
    ]
    assert_same_rows(
        notices.select("model_name", "kind", "checked_at", "timeouts"), expected
    )
    assert (
        plans["steps"].count("InMemoryRelation") == 2 and "Window" not in plans["steps"]
    )
    assert (
        plans["notices"].count("LogicalRelation") == 1
        and "Join" not in plans["notices"]
    )


def test_unmatched_replies_table_scans_first_batch_once(spark, inbox, plans):
    def run_and_read_unmatched() -> DataFrame:
        job.run(*inbox.streams(spark))
        return job._unmatched.rows().select("request_id", "replied_at", "copies")

    # Synthetic data: duplicates, a null ID, a null reply time, and a null admitted flag.
    requests = [
        *map(request, ["once", "twice", None]),
        request("undecided", admitted=None),
    ]
    replies = [
        reply(key, 5)
        for key in ("once", "twice", "twice", None, "undecided", "unknown")
    ]
    inbox.deliver(
        requests=requests * 2, replies=[*replies, reply("once", 0, replied_at=None)]
    )
    job = OutcomeStream(spark, inbox.output, keep_unmatched=True)
    expected = [(key, START + 5, 1) for key in ("twice", "undecided", "unknown")]
    expected.append(("once", None, 1))
    assert_same_rows(run_and_read_unmatched(), expected)
    assert plans["unmatched"].count("InMemoryRelation") == 1

    inbox.deliver(requests=[request("unknown")], replies=[reply("once", -1)])
    expected += [
        ("unknown", START + 5, -1),
        ("once", START - 1, 1),
        ("once", START + 5, 1),
    ]
    assert_same_rows(run_and_read_unmatched(), expected)
