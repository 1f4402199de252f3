"""Connected components over an edge list.

Alternates the large-star and small-star steps from Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). Neither step increases the edge count, and the number of iterations
is logarithmic in component size, regardless of topology.
"""

from __future__ import annotations

from itertools import cycle

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from scoredesk.plans.joins import splittable_join
from scoredesk.plans.workspace import materialize


def find_component_roots(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``links`` is a two-column edge list. Each iteration is materialized, so losing an executor
    recomputes at most one iteration.
    """
    node_columns = links.columns
    links = links.select(
        F.greatest(*node_columns).alias("high"), F.least(*node_columns).alias("low")
    )
    links = links.filter(F.col("high") != F.col("low"))
    for step in cycle((_large_star, _small_star)):
        links = materialize(links.distinct(), "links")
        nodes, n_unconverged = _find_min_neighbours(links)
        if not n_unconverged:
            break
        links = step(links, nodes)
    return links.select(F.col("high").alias("node"), F.col("low").alias("root"))


def to_star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce in-memory edges to one per non-root node, pointing to its component's minimum."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(node_indices, 2)
    parents = np.arange(len(nodes))
    while (unmerged := parents[left] != parents[right]).any():
        left = parents[left[unmerged]]
        right = parents[right[unmerged]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while (parents != parents[parents]).any():
            parents = parents[parents]
    non_root = parents != np.arange(len(nodes))
    return nodes[non_root], nodes[parents[non_root]]


def _find_min_neighbours(links: DataFrame) -> tuple[DataFrame, int]:
    """Return each node's smallest lower neighbour and the count of non-leaf, non-root nodes."""
    endpoints = F.array(
        F.struct(F.col("high").alias("node"), F.col("low").alias("lower")),
        F.struct(F.col("low").alias("node"), F.lit(None).alias("lower")),
    )
    nodes = (
        links.select(F.inline(endpoints))
        .groupBy("node")
        .agg(F.min("lower").alias("least"), F.count("*").alias("degree"))
    )
    observation = Observation()
    n_unconverged = F.count_if(
        F.col("least").isNotNull() & (F.col("degree") > 1)
    ).alias("unsettled")
    stored_nodes = materialize(
        nodes.observe(observation, n_unconverged), "neighbourhoods"
    )
    return stored_nodes.filter(F.col("least").isNotNull()), observation.get.get(
        "unsettled", 0
    )


def _large_star(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours to the smallest node in its neighbourhood."""
    min_neighbours = nodes.select(F.col("node").alias("low"), "least")
    joined = splittable_join(links, min_neighbours, ["low"], "left")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its smallest neighbour."""
    joined = splittable_join(
        links, nodes.select(F.col("node").alias("high"), "least"), ["high"]
    )
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(new_high.alias("high"), F.col("least").alias("low"))
