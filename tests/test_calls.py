"""Test that raw call validation matches strict JSON parsing in Python."""

from __future__ import annotations

import json
import random
import uuid
from collections import Counter, defaultdict

import pytest

from scoredesk.functions.clock import MINUTE
from scoredesk.jobs import calls, traffic
from scoredesk.sources.schemas import ALL_FEATURES_JSON
from tests.compare import assert_same_rows, to_tuples
from tests.made_up import START, write_tables

FEATURES = ("foo", "amount", "tenure_days", "channel")
JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}

# Synthetic payloads that pass or fail each validation rule. Many are intentionally malformed.
EDGE_CASE_PAYLOADS = r"""
{}
 { "foo" : " padded " }
{"foo": "a", "foo": 1}
{"foo": 1, "foo": "last"}
{"foo": "a", "foo": null}
{"f\u006fo": "escaped name", "": 1, "s": "s", "end": null}
{"foo": "\ud83d\ude00 \" \\ \/ \n \u0000"}
{"foo": "ends in a backslash\\"}
{"foo": "1", "amount": "1"}
{"foo": "{\"a\": 1}", "channel": "true"}
{"trace": {"a": 1, "a": [2, {"foo": 3}]}, "foo": ""}
{"amount": 1e2, "tenure_days": -0}
{"amount": 123456789012345678901234567890123456789012, "tenure_days": 2147483647}
{"amount": 0.1000000000000000055511151231257827, "tenure_days": -2147483648}
{"amount": 1e400}
{"tenure_days": 2147483648}
{"tenure_days": 1e2}
{"tenure_days": 1.0}
{"tenure_days": true}
{"amount": NaN}
{"amount": Infinity}
{"amount": 01}
{"amount": +1}
{"amount": .5}
{"amount": 1.}
{'foo': 'single'}
{foo: "bare"}
{"foo": "a",}
{"foo": "a"} {"foo": "b"}
{"foo": "a"},
{"foo": "a"}]
{"foo": "a"},{"end":null}]}
{"foo": "a"},{}],"items":[{}
{"foo": "a"} // comment
{"trace": [1,,2], "foo": "a"}
{"trace": {"a" 1}, "foo": "a"}
{"foo": "bad \x escape"}
{"foo": "cut \"short
{"foo": tru}
"text"
""
5
null
[]
""".splitlines() + [
    None,
    '{"foo": "raw\ttab"}',
    '\n{"foo": "a"}\r\n',
    '\N{BYTE ORDER MARK}{"foo": "a"}',
    '{"foo":\N{NO-BREAK SPACE}"a"}',
    json.dumps({"foo": '"$1\\\n' * 100_000}),
    json.dumps({"foo": '"' * 100_000})[:-2],
]


def parse_json_object(payload: str | None) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(payload, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def matches_declared_type(value: object, declared_type: str) -> bool:
    if value is None:
        return True
    if declared_type == "integer":
        return type(value) is int and -(2**31) <= value < 2**31
    return (
        JSON_TYPES[type(value)]
        == {"string": "string", "double": "number"}[declared_type]
    )


def reference_validate_call(call: dict, schemas: dict[int, list[dict]]) -> tuple:
    fields = schemas.get(call["schema_id"])
    parsed = parse_json_object(call["payload"])
    if fields is None:
        verdict = "unknown_schema"
    elif parsed is None:
        verdict = "malformed"
    elif any(not f["nullable"] and parsed.get(f["name"]) is None for f in fields):
        verdict = "missing_field"
    elif not all(
        matches_declared_type(parsed.get(f["name"]), f["type"]) for f in fields
    ):
        verdict = "wrong_type"
    else:
        values = {f["name"]: parsed.get(f["name"]) for f in fields}
        if values.get("amount") is not None:
            values["amount"] = float(values["amount"])
        features = [values.get(name) for name in FEATURES]
        metadata = (call["received_at"], call["timeout_ms"] or 0)
        return (call["call_id"], "accepted", *features, *metadata)
    return (call["call_id"], verdict, *[None] * 6)


@pytest.fixture(scope="module")
def tables(odd_tables) -> dict[str, list[dict]]:
    rng = random.Random(3)

    def mutate(text: str) -> str:
        pos = rng.randrange(len(text))
        return (
            text[:pos]
            + rng.choice(["", *'"\\{}[],: 1e.-s'])
            + text[pos + rng.randrange(2) :]
        )

    valid = [
        '{"foo":"a\\"b","amount":-1.5e3,"t":[{"x":null},true],"tenure_days":12}',
        '{"a":"s"}',
    ]
    payloads = EDGE_CASE_PAYLOADS + [
        mutate(mutate(rng.choice(valid))) for _ in range(3000)
    ]
    common = dict(
        caller_id=None, run_id=3, schema_id=4, timeout_ms=None, received_at=START
    )
    extra = [
        common | {"call_id": 1000 + i, "payload": text}
        for i, text in enumerate(payloads)
    ]
    schemas = [
        *odd_tables["feature_schemas"],
        {"schema_id": 4, "schema_json": ALL_FEATURES_JSON},
    ]
    return {"raw_calls": odd_tables["raw_calls"] + extra, "feature_schemas": schemas}


@pytest.fixture(scope="module")
def data_dir(tables, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("calls"), tables)


@pytest.fixture(scope="module")
def distinct(tables) -> list[dict]:
    return list({call["call_id"]: call for call in tables["raw_calls"]}.values())


@pytest.fixture(scope="module")
def schemas(tables) -> dict[int, list[dict]]:
    rows = tables["feature_schemas"]
    return {row["schema_id"]: json.loads(row["schema_json"])["fields"] for row in rows}


def test_intake_validates_and_parses_every_call(
    spark, data_dir, distinct, schemas, tmp_path
):
    result_df = calls.call_intake_job(spark, data_dir, str(tmp_path))
    expected = [reference_validate_call(call, schemas) for call in distinct]
    assert len({row[1] for row in expected}) == 5
    assert_same_rows(result_df.drop("request_id"), expected)

    requests_df = spark.read.parquet(str(tmp_path / "requests"))
    assert requests_df.columns[:6] == [*FEATURES, "request_id", "submitted_at"]
    ids = to_tuples(requests_df.select("call_id", "request_id"))
    assert_same_rows(
        result_df.filter("request_id IS NOT NULL").select("call_id", "request_id"), ids
    )
    assert len({uuid.UUID(request_id) for _, request_id in ids}) == len(ids)

    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "payload", "verdict"
    )
    invalid = [
        (c["payload"], row[1])
        for c, row in zip(distinct, expected)
        if row[1] != "accepted"
    ]
    assert_same_rows(quarantine_df, invalid)


def test_round_trip_returns_response_for_every_call(
    spark, data_dir, distinct, tmp_path
):
    queue_counts, expected = Counter(), []
    for call in sorted(
        distinct, key=lambda call: (call["received_at"], call["call_id"])
    ):
        parsed = parse_json_object(call["payload"])
        if parsed is None or not isinstance(parsed.get("foo"), str | None):
            response = ("invalid", None)
        else:
            queue_key = (call["run_id"], call["received_at"] // MINUTE)
            queue_counts[queue_key] += 1
            length = float(len(parsed.get("foo") or ""))
            response = (
                ("ok", length) if queue_counts[queue_key] <= 50 else ("rejected", None)
            )
        expected.append((call["call_id"], call["caller_id"], *response))

    result_df = calls.call_round_trip_job(spark, data_dir, str(tmp_path), capacity=50)
    assert_same_rows(result_df.drop("request_id"), expected)
    assert result_df.filter("(request_id IS NULL) != (status = 'invalid')").isEmpty()
    statuses = Counter(row[2] for row in expected)
    counters_df = spark.read.parquet(str(tmp_path / "counters"))
    totals_df = counters_df.selectExpr("sum(requests)", "sum(rejected)")
    assert to_tuples(totals_df) == [
        (statuses["ok"] + statuses["rejected"], statuses["rejected"])
    ]
    assert spark.read.parquet(str(tmp_path / "replies")).count() == statuses["ok"]


def test_envelope_is_deterministic_with_one_row_per_call(spark, data_dir, distinct):
    envelope_df = calls.request_envelope(spark, data_dir)
    expected = [
        (c["call_id"], c["received_at"], c["timeout_ms"] or 0) for c in distinct
    ]
    assert_same_rows(envelope_df.drop("request_id"), expected)
    assert_same_rows(calls.request_envelope(spark, data_dir), envelope_df.toArrow())


def test_profile_counts_every_top_level_field(spark, data_dir, distinct, schemas):
    times_by_key = defaultdict(list)
    for call in distinct:
        declared_fields = {
            field["name"] for field in schemas.get(call["schema_id"], [])
        }
        for name, value in (parse_json_object(call["payload"]) or {}).items():
            key = (
                call["schema_id"],
                name,
                JSON_TYPES[type(value)],
                name in declared_fields,
            )
            times_by_key[key].append(call["received_at"])
    expected = [
        (*key, len(times), min(times), max(times))
        for key, times in times_by_key.items()
    ]
    assert_same_rows(traffic.payload_field_profile(spark, data_dir), expected)
