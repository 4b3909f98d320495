"""Graph algorithms that trace funds and propagate risk from fraudulent transfers."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, expr, lit, struct

from tallyguard.functions.clock import has_event_time
from tallyguard.functions.columns import is_true
from tallyguard.functions.money import to_cents
from tallyguard.functions.scores import is_fraud
from tallyguard.operators.joins import join_summary
from tallyguard.sources.scratch import MaterializedResult, Scratch, materialize

HOPS_BEFORE_DOUBLING = 10
PAGERANK_ITERATIONS = 10
DAMPING_FACTOR = 0.85


def trace_funds(
    transfers: DataFrame, plain_hops: int = HOPS_BEFORE_DOUBLING
) -> DataFrame:
    """Return every account reachable from a fraudulent transfer, with its earliest arrival step.

    Funds can leave an account only at or after the step at which they arrived. Each iteration
    expands the frontier: the accounts whose earliest arrival improved in the previous iteration.
    After ``plain_hops`` iterations, each one also adds shortcuts twice as long as the last (path
    doubling), so the iteration count is logarithmic in the length of a long laundering chain.
    """
    with Scratch(transfers.sparkSession, "tracing_work") as scratch:
        edges = scratch.save(
            transfers.filter(has_event_time())
            .groupBy(
                col("nameOrig").alias("source"), col("nameDest").alias("target"), "step"
            )
            .agg(bool_or(is_true(is_fraud())).alias("fraudulent"))
        )
        routes = edges.rows.selectExpr(
            "source", "step AS leaves", "target", "step AS arrives"
        )
        direct_recipients = (
            edges.rows.filter("fraudulent")
            .groupBy(col("target").alias("account_id"))
            .agg(F.min("step").alias("first_step"), lit(True).alias("direct_recipient"))
        )
        frontiers = [scratch.save(direct_recipients)]
        shortcuts = _build_shortcut_routes(routes, edges.row_count, scratch)
        while frontiers[-1].row_count:
            if len(frontiers) > plain_hops and (
                next_shortcuts := next(shortcuts, None)
            ):
                routes = routes.unionByName(next_shortcuts.rows)
            visited = scratch.read_together(frontiers)
            frontiers.append(
                scratch.save(_relax_frontier(frontiers[-1].rows, routes, visited))
            )

        arrivals_by_account = scratch.read_together(frontiers).groupBy("account_id")
        return materialize(
            arrivals_by_account.agg(
                F.min("first_step").alias("first_step"),
                bool_or("direct_recipient").alias("direct_recipient"),
            ),
            "traced_funds",
        )


def _relax_frontier(
    frontier: DataFrame, routes: DataFrame, visited: DataFrame
) -> DataFrame:
    """Return accounts one route from the frontier that are unvisited or now reached earlier."""
    outgoing_routes = join_summary(
        routes,
        frontier.selectExpr("account_id AS source", "first_step"),
        ["source"],
        also=expr("first_step <= leaves"),
    )
    return (
        outgoing_routes.selectExpr("target AS account_id", "arrives")
        .unionByName(
            visited.select("account_id", "first_step"), allowMissingColumns=True
        )
        .groupBy("account_id")
        .agg(F.min("arrives").alias("arrives"), F.min("first_step").alias("known_step"))
        .filter("known_step IS NULL OR arrives < known_step")
        .selectExpr("account_id", "arrives AS first_step", "false AS direct_recipient")
    )


def _build_shortcut_routes(
    routes: DataFrame, max_hops: int, scratch: Scratch
) -> Iterator[MaterializedResult]:
    """Yield routes of 2, 4, 8, ... hops, built from each account's earliest incoming transfer.

    There is at most one route per account and length. Each is a real, time-ordered sequence of
    transfers, so shortcuts speed up convergence without changing reachability or arrival steps.
    """
    current = (
        routes.filter("source != target")
        .groupBy("target")
        .agg(F.min(struct("arrives", "leaves", "source")).alias("earliest"))
        .select("target", "earliest.*")
    )
    for _ in range(max_hops.bit_length()):
        predecessors = current.selectExpr(
            "target AS source",
            "arrives AS ready",
            "source AS origin",
            "leaves AS sets_out",
        )
        joined = join_summary(
            current, predecessors, ["source"], also=expr("ready <= leaves")
        )
        doubled = scratch.save(
            joined.selectExpr(
                "origin AS source", "sets_out AS leaves", "target", "arrives"
            )
        )
        if not doubled.row_count:
            return
        yield doubled
        current = doubled.rows


def risk_rank(
    transfers: DataFrame,
    iterations: int = PAGERANK_ITERATIONS,
    damping_factor: float = DAMPING_FACTOR,
) -> DataFrame:
    """Compute personalised PageRank, weighted by summed amounts and seeded with fraud recipients.

    In each iteration an account propagates ``damping_factor`` of its risk to its recipients. The
    remainder is redistributed evenly across the seeds, or across all accounts if there are none.
    """
    with Scratch(transfers.sparkSession, "rank_work") as scratch:
        edges = scratch.save(
            transfers.groupBy(col("nameOrig").alias("account_id"), "nameDest").agg(
                F.sum(to_cents("amount")).alias("cents"),
                bool_or(is_true(is_fraud())).alias("fraudulent"),
            )
        ).rows
        accounts = scratch.save(
            edges.selectExpr(
                "stack(2, account_id, false, cents, nameDest, fraudulent, 0D)"
            )
            .toDF("account_id", "is_seed", "sent")
            .groupBy("account_id")
            .agg(bool_or("is_seed").alias("is_seed"), F.sum("sent").alias("sent")),
            seeds=count_if("is_seed"),
        )
        weighted_edges = scratch.save(
            join_summary(edges, accounts.rows, ["account_id"]).select(
                "account_id",
                "nameDest",
                (damping_factor * expr("cents / sent")).alias("share"),
            )
        ).rows
        seed_count = accounts.measures["seeds"]
        restart_accounts = (
            accounts.rows.filter("is_seed") if seed_count else accounts.rows
        )

        def distribute_risk(total: float) -> DataFrame:
            risk_per_account = total / max(seed_count or accounts.row_count, 1)
            return restart_accounts.select(
                "account_id", lit(risk_per_account).alias("risk")
            )

        # An account's risk is the sum of up to two rows: propagated risk and its restart share.
        risk = distribute_risk(1.0)
        for _ in range(iterations):
            propagated = scratch.save(
                join_summary(weighted_edges, risk, ["account_id"])
                .groupBy(col("nameDest").alias("account_id"))
                .agg(F.sum(expr("risk * share")).alias("risk")),
                total=F.sum("risk"),
            )
            risk = propagated.rows.unionByName(
                distribute_risk(1.0 - (propagated.measures["total"] or 0.0))
            )

        return materialize(
            accounts.rows.selectExpr("account_id", "is_seed", "0D AS risk")
            .unionByName(risk, allowMissingColumns=True)
            .groupBy("account_id")
            .agg(bool_or("is_seed").alias("is_seed"), F.sum("risk").alias("risk")),
            "risk_rank",
        )
