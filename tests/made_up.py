"""Synthetic logs for tests. All IDs, texts, hosts and payloads are fictitious.

Timestamps lie on a coarse grid around hour and day boundaries, so ties and values that fall exactly
on deadlines, gap thresholds and window boundaries are common.
"""

from __future__ import annotations

import json
import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from scoredesk.functions.clock import (
    DAY,
    HOUR,
    MILLISECOND,
    MINUTE,
    SECOND,
    to_epoch_us,
)

START = to_epoch_us("2025-03-04")
NAN, INF = float("nan"), float("inf")

_TIME = pa.timestamp("us", "UTC")
_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_DOUBLE = pa.float64()
SCHEMAS = {
    "requests": {
        "request_id": _TEXT,
        "foo": _TEXT,
        "amount": _DOUBLE,
        "tenure_days": _INT,
        "channel": _TEXT,
        "caller_id": _LONG,
        "run_id": _LONG,
        "model_name": _TEXT,
        "submitted_at": _TIME,
        "timeout_ms": _INT,
        "admitted": pa.bool_(),
        "dequeued_at": _TIME,
        "retry_of": _TEXT,
        "logged_at": _TIME,
    },
    "replies": {
        "request_id": _TEXT,
        "result": _DOUBLE,
        "submitted_at": _TIME,
        "replied_at": _TIME,
        "run_id": _LONG,
        "reader_no": _INT,
        "logged_at": _TIME,
    },
    "raw_calls": {
        "call_id": _LONG,
        "caller_id": _LONG,
        "run_id": _LONG,
        "schema_id": _LONG,
        "payload": _TEXT,
        "timeout_ms": _INT,
        "received_at": _TIME,
    },
    "feedback": {
        "feedback_id": _LONG,
        "request_id": _TEXT,
        "label": _INT,
        "handling_cost": _DOUBLE,
        "labeled_at": _TIME,
    },
    "runs": {
        "run_id": _LONG,
        "host": _TEXT,
        "query_name": _TEXT,
        "cores": _INT,
        "parallelism": _INT,
        "trigger_interval": _TEXT,
        "options": pa.list_(pa.struct({"name": _TEXT, "value": _TEXT})),
        "started_at": _TIME,
        "stopped_at": _TIME,
    },
    "feature_schemas": {"schema_id": _LONG, "schema_json": _TEXT},
    "model_versions": {
        "version_id": _LONG,
        "model_name": _TEXT,
        "deployed_at": _TIME,
        "intercept": _DOUBLE,
        "w_length": _DOUBLE,
        "w_amount": _DOUBLE,
        "w_tenure": _DOUBLE,
        "channel_weights": pa.list_(pa.struct({"channel": _TEXT, "weight": _DOUBLE})),
    },
    "documents": {"doc_id": _LONG, "text": _TEXT},
    "labels": {"doc_id": _LONG, "quality": _INT},
    "embeddings": {"vec_id": _LONG, "embedding": pa.list_(pa.float32()), "label": _INT},
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "SomeString",
    "somestring",
    "two words  ",
    "\xe9",
    "e\N{COMBINING ACUTE ACCENT}",
    "\N{GRINNING FACE}",
    'line\nbreak "quoted"',
    "x" * 31,
    "x" * 32,
    "long " * 400 + "a",
    "long " * 400 + "b",
]

_BASE_TIMESTAMPS = [START + days * DAY for days in (0, 1, 2, 4, 5)] + [
    START + 2 * DAY + 30 * HOUR
]
_OFFSETS = [
    0,
    0,
    1,
    -1,
    100 * MILLISECOND,
    500 * MILLISECOND,
    5 * SECOND,
    10 * SECOND,
    10 * MINUTE,
]
_DELAYS = [
    0,
    1,
    -1500,
    1000,
    1001,
    5000,
    40_000,
    100_000,
    500_000,
    2 * SECOND,
    3 * HOUR,
]
_LAGS = [0, -SECOND, SECOND, 10 * SECOND, 10 * MINUTE, 10 * MINUTE + 1, DAY, 36 * HOUR]


def write_rows(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write rows to one Parquet file using the table's schema. Missing columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table])), path)


def write_tables(
    data_dir: Path, tables: Mapping[str, list[dict]], files: int = 3
) -> str:
    """Write each table under ``data_dir``, split into ``files`` Parquet part files."""
    for name, rows in tables.items():
        for part in range(files):
            write_rows(
                data_dir / f"{name}.parquet" / f"part-{part}.parquet",
                name,
                rows[part::files],
            )
    return str(data_dir)


def request(request_id: str, at: int = 0, **columns) -> dict:
    """Build an admitted request with no timeout, submitted ``at`` microseconds after ``START``."""
    defaults = dict(
        foo="SomeString", run_id=1, model_name="a", timeout_ms=0, admitted=True
    )
    times = {"submitted_at": START + at, "logged_at": START + at}
    return {"request_id": request_id} | defaults | times | columns


def reply(request_id: str, at: int, **columns) -> dict:
    """Build a reply delivered ``at`` microseconds after a request submitted at ``START``."""
    times = {"submitted_at": START, "replied_at": START + at, "logged_at": START + at}
    return (
        {"request_id": request_id, "result": 10.0, "run_id": 1, "reader_no": 0}
        | times
        | columns
    )


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate shuffled edge-case rows for every table."""
    rng = random.Random(seed)
    requests = _requests(rng)
    tables = {
        "requests": _add_duplicates(rng, requests) + [requests[0]] * 300,
        "replies": _replies(rng, requests),
        "feedback": _add_duplicates(rng, _generate_feedback(rng, requests)),
        "raw_calls": _add_duplicates(rng, _generate_calls(rng)),
        "runs": _make_runs(),
        "feature_schemas": _make_feature_schemas(),
        "embeddings": _make_embeddings(),
        "model_versions": _make_model_versions(),
        "documents": [
            {"doc_id": i, "text": rng.choice(EDGE_CASE_TEXTS)} for i in range(60)
        ],
        "labels": [
            {"doc_id": i, "quality": rng.choice([0, 1, None])} for i in range(20, 80)
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 10)


def _random_timestamp(rng: random.Random) -> int:
    return rng.choice(_BASE_TIMESTAMPS) + rng.choice([-1, 1, 1]) * sum(
        rng.choices(_OFFSETS, k=3)
    )


def _requests(rng: random.Random) -> list[dict]:
    baseline = [
        (_random_timestamp(rng), rng.choice([1, 1, 2, 3, 4, 5, 6, 99]))
        for _ in range(1500)
    ]
    burst = [
        (START + HOUR + rng.choice([0, 0, rng.randrange(MINUTE)]), 1)
        for _ in range(3100)
    ]
    ids = [f"{rng.getrandbits(40):010x}" for _ in baseline + burst]
    requests = [
        {
            "request_id": request_id,
            "foo": rng.choice([*EDGE_CASE_TEXTS, f"word{rng.randrange(500)}"]),
            "amount": rng.choice(
                [None, NAN, INF, -3.5, 0.0, *[rng.expovariate(0.02)] * 9]
            ),
            "tenure_days": rng.choice([None, 0, 7, rng.randrange(3000)]),
            "channel": rng.choice([None, "", "web", "WEB", "app ", "app", "voice"]),
            "caller_id": rng.choice([None, 1, 1, 1, 2, 3, rng.randrange(4, 40)]),
            "run_id": run_id,
            "model_name": (
                rng.choice("aaabbc") if at < START + 3 * DAY else rng.choice("abd")
            ),
            "submitted_at": at,
            "timeout_ms": rng.choice([0, 0, -5, 1, 40, 100, 5000, 2**31 - 1]),
            "admitted": rng.random() < 0.85,
            "dequeued_at": (
                at + rng.choice(_DELAYS[:-1]) if rng.random() < 0.9 else None
            ),
            "retry_of": rng.choice(
                [None] * 6 + [rng.choice(ids), ids[1], request_id, "gone"]
            ),
            "logged_at": at + rng.choice(_LAGS),
        }
        for request_id, (at, run_id) in zip(ids, baseline + burst)
    ]
    retry_chain = [
        request(
            f"chain-{i}", 5 * HOUR + i * SECOND, retry_of=f"chain-{i - 1}", run_id=2
        )
        for i in range(140)
    ]
    return requests + retry_chain


def _replies(rng: random.Random, requests: list[dict]) -> list[dict]:
    unlogged = [request(f"ghost-{i}", run_id=77) for i in range(20)]
    answered = [
        r for r in requests + unlogged for _ in range(rng.choice([0, 1, 1, 1, 2, 3]))
    ]
    replies = []
    for req in answered + [requests[2]] * 400 + [unlogged[0]] * 50:
        replied_at = req["submitted_at"] + rng.choice(
            [*_DELAYS, rng.randrange(200_000)]
        )
        replies.append(
            {
                "request_id": req["request_id"],
                "result": rng.choice(
                    [0.0, 0.5, 1.0, -1.0, NAN, *[round(rng.random(), 2)] * 5]
                ),
                "submitted_at": req["submitted_at"] + rng.choice([0] * 12 + [-HOUR, 7]),
                "replied_at": replied_at,
                "run_id": req["run_id"] + rng.choice([0] * 12 + [1]),
                "reader_no": rng.choice([-1, 0, 0, 1, 2, 9]),
                "logged_at": replied_at + rng.choice(_LAGS),
            }
        )
    return _add_duplicates(rng, replies)


def _generate_feedback(rng: random.Random, requests: list[dict]) -> list[dict]:
    sampled_requests = rng.choices(requests, k=4000) + [request("ghost-1")]
    return [
        {
            "feedback_id": feedback_id,
            "request_id": req["request_id"],
            "label": rng.choice(
                [0, 0, 1, int((req.get("tenure_days") or 0) > 5), None, 2]
            ),
            "handling_cost": rng.choice([None, NAN, INF, *[rng.uniform(5, 50)] * 5]),
            "labeled_at": START + 6 * DAY + rng.randrange(3) * SECOND,
        }
        for feedback_id, req in enumerate(sampled_requests)
    ]


def _generate_calls(rng: random.Random) -> list[dict]:
    def generate_payload() -> str | None:
        values = {
            "foo": [*EDGE_CASE_TEXTS, 5, ["a"]],
            "amount": [1.5, 7, -2e3, None, "1.5"],
            "tenure_days": [3, -(2**31), 2**31, 3.0, None],
            "channel": ["web", " App ", None, True],
            "Foo": ["other case"],
            "trace": [{"foo": "nested"}],
        }
        fields = {
            name: rng.choice(v) for name, v in values.items() if rng.random() < 0.6
        }
        text = json.dumps(
            fields, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
        )
        return rng.choice([text] * 12 + [None, "", text[:-1], f"[{text}]", f"{text} x"])

    return [
        {
            "call_id": call_id,
            "caller_id": rng.choice([None, 1, 2]),
            "run_id": rng.choice([1, 1, 2]),
            "schema_id": rng.choice([None, 9, 1, 1, 2, 2, 3]),
            "payload": generate_payload(),
            "timeout_ms": rng.choice([None, 0, 40]),
            "received_at": START + rng.choice([0, 1, MINUTE - 1, MINUTE]),
        }
        for call_id in range(600)
    ]


def _make_embeddings() -> list[dict]:
    """Build two classes with centroids (0, 1) and (4, 1), plus equidistant and invalid vectors."""
    vectors = [([0, 0], 7), ([0, 2], 7), ([4, 1], 3), ([2, 5], None), ([1, 1], None)]
    invalid_vectors = [None, [], [1], [1, None], [NAN, 1], [-INF, 1], [1, 1, 1]]
    vectors += [(vector, 1) for vector in invalid_vectors]
    return [
        dict(zip(SCHEMAS["embeddings"], (n, *vector)))
        for n, vector in enumerate(vectors)
    ]


def _make_feature_schemas() -> list[dict]:
    schemas = {
        1: [("foo", "string", True)],
        2: [
            ("channel", "string", True),
            ("tenure_days", "integer", True),
            ("amount", "double", False),
        ],
        3: [],
    }

    def to_json(fields: list[tuple]) -> str:
        entries = [
            dict(zip(("name", "type", "nullable"), field), metadata={})
            for field in fields
        ]
        return json.dumps({"type": "struct", "fields": entries})

    return [
        {"schema_id": key, "schema_json": to_json(fields)}
        for key, fields in schemas.items()
    ]


def _make_runs() -> list[dict]:
    option = {"name": "spark.locality.wait", "value": "0s"}
    incomplete = [{"name": None, "value": "1"}, {"name": "x", "value": None}, None]
    columns = [name for name in SCHEMAS["runs"] if name not in ("query_name", "cores")]
    runs = [
        (1, "h1", 2, "5 seconds", [option, option], START, None),
        (
            2,
            "h1",
            None,
            " 10  Minutes ",
            incomplete,
            START + 2 * DAY,
            START + 4 * DAY + 5 * SECOND,
        ),
        (3, "h1", 3, "1 HOUR", None, START + 2 * DAY, START + 5 * DAY),
        (4, "h2", 0, "hourly", [], START - DAY, START + DAY + 100 * MILLISECOND),
        (5, "h2", -1, "0 seconds", [option], START + DAY + SECOND, None),
        (6, "h3", 1, "1 second\n", [], START, None),
        (7, "h3", 1, "1234567 seconds", [], START + 9 * DAY, START + 10 * DAY),
    ]
    return [dict(zip(columns, run), query_name="scoring", cores=4) for run in runs]


def _make_model_versions() -> list[dict]:
    weights = [
        ("web", 0.5),
        ("web", 0.25),
        ("app", NAN),
        (None, 3.0),
        ("voice", None),
        ("", -1.0),
    ]
    versions = [
        (5, "a", START - DAY, 0.1, 0.01, 0.02, -0.001, weights),
        (2, "a", START + DAY, NAN, -0.01, 0.01, 0.002, []),
        (9, "a", START + DAY, -0.3, 5.0, -INF, 0.0, None),
        (1, "a", START + 9 * DAY, 1.0, 0.0, 0.0, 0.0, []),
        (3, "b", START + 2 * DAY, 0.2, -5.0, 0.01, 0.001, weights),
        (4, "b", START + 2 * DAY, -0.2, -0.002, 0.01, 0.001, weights),
        (6, "d", START + 9 * DAY, 0.0, 0.0, 0.0, 0.0, []),
    ]
    return [dict(zip(SCHEMAS["model_versions"], version)) for version in versions]
