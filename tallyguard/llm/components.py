"""Connected components of a graph with integer nodes, using contraction in bounded-size groups."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, min_by, pmod, xxhash64

from tallyguard.llm.runtime import ship_library
from tallyguard.llm.text import splitmix64_mix
from tallyguard.operators.joins import join_summary
from tallyguard.sources.scratch import Scratch

EDGES_PER_GROUP = 500_000


def connected_components(
    edges: DataFrame,
    edge_count: int,
    scratch: Scratch,
    edges_per_group: int = EDGES_PER_GROUP,
) -> DataFrame:
    """Label each ``node`` in the edges (``a``, ``b``) with a representative of its ``component``.

    Edges are hash-partitioned into groups that fit in one task, which avoids skew from high-degree
    nodes. Each group computes its local components, and a node's leader is the node with the lowest
    hash that any group connects it to. Nodes sharing a leader are contracted, and the process
    repeats until the graph fits in one group. This takes about log n rounds for any graph shape.
    """
    ship_library(edges.sparkSession)
    edges = edges.select("a", "b")
    levels: list[DataFrame] = []
    while True:
        num_groups = math.ceil(edge_count / edges_per_group)
        leaders = scratch.save(
            _find_local_roots(edges, max(num_groups, 1), seed=len(levels))
        ).rows
        levels.append(leaders)
        if num_groups <= 1:
            break
        for endpoint in ("a", "b"):
            edges = join_summary(
                edges, leaders.toDF(endpoint, f"leader_{endpoint}"), [endpoint]
            )
        contracted = scratch.save(
            edges.selectExpr(
                "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
            )
            .filter("a != b")
            .distinct()
        )
        edges = contracted.rows
        edge_count = contracted.row_count

    components = levels.pop().toDF("node", "component")
    for leaders in reversed(levels):
        joined = join_summary(
            leaders, components.toDF("leader", "component"), ["leader"], "left"
        )
        components = joined.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return components


def _find_local_roots(edges: DataFrame, num_groups: int, seed: int) -> DataFrame:
    def find_group_roots(table: pa.Table) -> pa.Table:
        endpoints = np.concatenate([table["a"].to_numpy(), table["b"].to_numpy()])
        ranks = splitmix64_mix(
            endpoints.view(np.uint64) + splitmix64_mix(np.array([seed], np.uint64))
        ).view(np.int64)
        ranks, first_indices, local_ids = np.unique(
            ranks, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        roots = _find_component_roots(len(ranks), *local_ids.reshape(2, -1))
        return pa.table({"node": nodes, "rank": ranks[roots], "leader": nodes[roots]})

    return (
        edges.withColumn("group", pmod(xxhash64("a", "b"), num_groups))
        .groupBy("group")
        .applyInArrow(find_group_roots, "node long, rank long, leader long")
        .groupBy("node")
        .agg(min_by("leader", "rank").alias("leader"))
    )


def _find_component_roots(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Run union-find on 0-based nodes: link larger roots to smaller ones, then compress paths."""
    roots = np.arange(num_nodes)
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
