"""Aggregate counts of 64-bit keys across senders and return the totals to each, in packed rows.

Keys are partitioned into hash ranges. A *node* receives one row of sorted keys from each sender,
aggregates them into its partition of the count table, and joins each row to the result. Responses
preserve request order, so they do not need to include the keys.

The numbers of senders and ranges both grow with the data, so one row per (sender, range) pair would
soon hold a single key. Each sender therefore writes at most ``FAN_OUT`` rows. Larger range counts
use multiple levels, as in a butterfly network: a node partially aggregates a wide range for a subset
of senders and forwards it in subranges. This keeps rows large at any scale and avoids skew from hot
keys shared by all senders.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from scoredesk.llm.chunks import lengths_to_bounds
from scoredesk.llm.words import mix64

FAN_OUT = 2048
COUNT_REQUEST_SCHEMA = "node long, sender long, keys binary, counts binary"
_COUNT_RESPONSE_SCHEMA = "node long, sender long, totals binary"


@dataclass(frozen=True)
class CountNetwork:
    """An aggregation network with ``fan_out ** levels`` nodes per level, run in ``tasks`` tasks."""

    fan_out: int
    levels: int
    tasks: int

    @classmethod
    def of(cls, min_nodes: int, tasks: int) -> CountNetwork:
        """Build the shallowest network with at least ``min_nodes`` nodes per level."""
        levels = 1
        while FAN_OUT**levels < min_nodes:
            levels += 1
        return cls(max(math.ceil(min_nodes ** (1 / levels)), 2), levels, tasks)

    def ask(
        self, sender: int, keys: np.ndarray, counts: np.ndarray, level: int = 1
    ) -> pa.Table:
        """Build a sender's ``COUNT_REQUEST_SCHEMA`` rows from its per-key counts.

        ``keys`` must be non-empty, sorted and distinct.
        """
        n_salts = self.fan_out ** (self.levels - level)
        range_ids = (
            keys // (-(-(2**64) // self.fan_out**self.levels) * n_salts)
        ).view(np.int64)
        starts = np.flatnonzero(_is_run_start(range_ids))
        salt = int(mix64(np.array([sender], np.uint64))[0]) % n_salts
        deltas = np.diff(keys, prepend=np.uint64(0))
        deltas[starts] = keys[starts]
        return pa.table(
            {
                "node": range_ids[starts] * n_salts + salt,
                "sender": np.full(len(starts), sender),
                "keys": list(map(pack, np.split(deltas, starts[1:]))),
                "counts": list(map(pack, np.split(counts, starts[1:]))),
            }
        )

    def answer(self, requests: DataFrame, level: int = 1) -> DataFrame:
        """Return one response per request. Decode a sender's rows with :func:`decode_totals`."""
        by_node = requests.repartition(self.tasks, "node").groupBy("node")
        if level == self.levels:
            return by_node.applyInArrow(_answer_requests, _COUNT_RESPONSE_SCHEMA)

        def forward_requests(asked: pa.Table) -> pa.Table:
            merged = _MergedRequests(asked)
            return self.ask(
                asked["node"][0].as_py(), merged.keys, merged.sums(), level + 1
            )

        responses = self.answer(
            by_node.applyInArrow(forward_requests, COUNT_REQUEST_SCHEMA), level + 1
        )
        by_sender = responses.repartition(self.tasks, "sender").groupBy("sender")
        return by_node.cogroup(by_sender).applyInArrow(
            _propagate_responses, _COUNT_RESPONSE_SCHEMA
        )


class _MergedRequests:
    """The requests received by one node, with their deduplicated ``keys``."""

    def __init__(self, asked: pa.Table):
        key_arrays = [np.cumsum(unpack(deltas)) for deltas in asked["keys"].to_pylist()]
        self._asked = asked
        self._cuts = lengths_to_bounds(list(map(len, key_arrays)))[1:-1]
        keys = np.concatenate(key_arrays)
        self._order, self._opens = argsort_with_run_starts(keys)
        self.keys = keys[self._order[self._opens]]

    def sums(self) -> np.ndarray:
        """Sum the counts for each distinct key across all requests."""
        counts = np.concatenate(list(map(unpack, self._asked["counts"].to_pylist())))
        return np.add.reduceat(counts[self._order], np.flatnonzero(self._opens))

    def joined_to(self, totals: np.ndarray) -> pa.Table:
        """Build the responses by joining per-key totals back to the requests."""
        request_totals = np.empty(len(self._order), np.uint64)
        request_totals[self._order] = totals[np.cumsum(self._opens) - 1]
        packed = pa.array(map(pack, np.split(request_totals, self._cuts)), pa.binary())
        return self._asked.select(["node", "sender"]).append_column("totals", packed)


def decode_totals(answers: pa.Table) -> np.ndarray:
    """Decode one sender's responses into totals aligned with its sorted keys."""
    node_totals = map(unpack, answers.sort_by("node")["totals"].to_pylist())
    return np.concatenate([np.empty(0, np.uint64), *node_totals])


def argsort_with_run_starts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a stable argsort of ``keys`` and a mask of where each new key starts in that order."""
    # Several times faster than argsort alone: a plain sort on (high bits, index) nearly sorts the keys.
    index_bits = len(keys).bit_length()
    tagged_keys = np.sort(
        keys >> index_bits << index_bits | np.arange(len(keys), dtype=np.uint64)
    )
    approx_order = (tagged_keys & (2**index_bits - 1)).view(np.int64)
    order = approx_order[np.argsort(keys[approx_order], kind="stable")]
    return order, _is_run_start(keys[order])


def pack(values: np.ndarray) -> bytes:
    """Compress integers with zstd, splitting them into byte planes so small values pack well."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(planes.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    """Decode integers encoded by :func:`pack`."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def _is_run_start(values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def _answer_requests(asked: pa.Table) -> pa.Table:
    merged = _MergedRequests(asked)
    return merged.joined_to(merged.sums())


def _propagate_responses(asked: pa.Table, answers: pa.Table) -> pa.Table:
    return _MergedRequests(asked).joined_to(decode_totals(answers))
