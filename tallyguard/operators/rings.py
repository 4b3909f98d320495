"""Fraud ring detection: connected components of accounts linked by fraudulent transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, struct, xxhash64

from tallyguard.functions.money import from_cents, to_cents
from tallyguard.operators.joins import join_summary
from tallyguard.sources.schema import ACCOUNT_COLUMNS
from tallyguard.sources.scratch import Scratch, materialize


def find_rings(transfers_df: DataFrame) -> DataFrame:
    """Return each account with its ring's ID (min account ID), size, transfer count and amount."""
    with Scratch(transfers_df.sparkSession, "ring_work") as scratch:
        edge_totals_df = scratch.save(
            transfers_df.groupBy(*ACCOUNT_COLUMNS).agg(
                count("*").alias("tx_count"), F.sum(to_cents("amount")).alias("cents")
            )
        ).rows
        accounts_df = (
            edge_totals_df.selectExpr(
                "stack(2, nameOrig, tx_count, cents, nameDest, 0L, 0D)"
            )
            .toDF("node", "tx_count", "cents")
            .groupBy("node")
            .agg(F.sum("tx_count").alias("tx_count"), F.sum("cents").alias("cents"))
        )
        edges_df = (
            edge_totals_df.select(*ACCOUNT_COLUMNS).toDF("a", "b").filter("a != b")
        )
        members_df = scratch.save(
            _assign_components(
                accounts_df, "node", _find_connected_components(edges_df, scratch)
            )
        ).rows
        rings_df = members_df.groupBy("component").agg(
            F.min("node").alias("ring_id"),
            count("*").alias("ring_size"),
            F.sum("tx_count").alias("ring_transfers"),
            from_cents(F.sum("cents")).alias("ring_amount"),
        )
        account_components_df = members_df.select(
            col("node").alias("account_id"), "component"
        )
        return materialize(
            join_summary(account_components_df, rings_df, ["component"]).drop(
                "component"
            ),
            "rings",
        )


def _find_connected_components(edges_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with a member of its component.

    Contracts the graph until no edges remain by merging nodes that share a leader. Each iteration
    removes at least a quarter of the nodes in expectation, regardless of graph topology, so a
    chain of n accounts takes about log n iterations, each on less data than the last.
    See Boegeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
    """
    leader_mappings: list[DataFrame] = []
    while True:
        leaders_df = scratch.save(
            _choose_leaders(edges_df, seed=len(leader_mappings))
        ).rows
        leader_mappings.append(leaders_df)
        for endpoint in ("a", "b"):
            edges_df = join_summary(
                edges_df, leaders_df.toDF(endpoint, f"leader_{endpoint}"), [endpoint]
            )
        contracted = scratch.save(
            edges_df.selectExpr(
                "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
            )
            .filter("a != b")
            .distinct()
        )
        if not contracted.row_count:
            break
        edges_df = contracted.rows

    components_df = leader_mappings.pop().toDF("node", "component")
    for leaders_df in reversed(leader_mappings):
        components_df = _assign_components(leaders_df, "leader", components_df).drop(
            "leader"
        )
    return components_df


def _choose_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    """Choose a leader for each node by minimum hash.

    The leader is the node's min-hash neighbour or that neighbour's own min-hash neighbour,
    whichever hashes lower. The second hop merges all accounts around a hub in one iteration.
    """
    min_neighbour_df = (
        edges_df.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        .groupBy("node")
        .agg(
            F.min(struct(xxhash64(lit(seed), "neighbour"), "neighbour")).alias("first")
        )
    )
    two_hop_df = join_summary(
        min_neighbour_df.withColumn("neighbour", col("first.neighbour")),
        min_neighbour_df.toDF("neighbour", "second"),
        ["neighbour"],
    )
    return two_hop_df.select(
        "node", least("first", "second")["neighbour"].alias("leader")
    )


def _assign_components(
    df: DataFrame, join_key: str, components_df: DataFrame
) -> DataFrame:
    """Look up each row's component by ``join_key``. An unmatched node is its own component."""
    joined_df = join_summary(
        df, components_df.toDF(join_key, "component"), [join_key], "left"
    )
    return joined_df.withColumn("component", coalesce("component", join_key))
