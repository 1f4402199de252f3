"""Test point-in-time model version lookup over a long deployment history."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from scoredesk.operators import versions
from tests.compare import assert_same_rows, create_df

DAY_US = 86_400_000_000


def test_as_of_join_selects_active_version_with_bounded_fanout(spark):
    rng = random.Random(0)
    deployments = [("nightly", 20_000 + day) for day in range(400)]
    deployments += [
        ("nightly", 20_007),
        ("nightly", 2_000_000),
        ("rare", 1),
        ("rare", 20_200),
    ]
    version_rows = [
        {"version_id": version_id, "model_name": name, "deployed_at": day * DAY_US}
        for version_id, (name, day) in enumerate(deployments)
    ]
    requests = [
        {
            "request_id": f"{day} {offset}",
            "model_name": rng.choice(["nightly", "nightly", "rare", "unknown"]),
            "submitted_at": day * DAY_US + offset,
        }
        for day in (0, 1, *range(19_995, 20_405), 2_000_000)
        for offset in (-1, 0, rng.randrange(1, DAY_US))
    ]

    def get_active_version_id(request: dict) -> int | None:
        candidates = [
            (version["deployed_at"], version["version_id"])
            for version in version_rows
            if version["model_name"] == request["model_name"]
            and version["deployed_at"] <= request["submitted_at"]
        ]
        return max(candidates)[1] if candidates else None

    inputs_df = versions.select_model_inputs(create_df(spark, "requests", requests))
    versions_df = create_df(spark, "model_versions", version_rows)
    scored_df = versions.score_with_versions(inputs_df, versions_df).select(
        "request_id", "version_id"
    )
    assert_same_rows(
        scored_df,
        [
            (request["request_id"], get_active_version_id(request))
            for request in requests
        ],
    )
    intervals_df, _ = versions._build_validity_intervals(
        versions_df, F.col("submitted_at")
    )
    assert versions._join_candidate_intervals(
        inputs_df, intervals_df
    ).count() < 4 * len(requests)
