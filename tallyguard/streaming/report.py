"""Streaming daily fraud report with exact distinct counts and no limit on lateness.

A ledger table records each account's first occurrence per date, and a small table stores each
batch's totals and new account counts. The report is the sum of those totals. Earlier transactions
are never reread, the ledger is scanned once per batch, and accounts are tracked in a
date-partitioned table rather than in streaming state that could never expire.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from tallyguard.operators.cleaning import RECEIVED, SENT, on_both_sides
from tallyguard.operators.joins import prefilter_by_keys
from tallyguard.operators.masking import pack_accounts, unpack_accounts
from tallyguard.operators.reports import (
    format_report,
    report_rollup_aggs,
    build_daily_report,
    additive_report_aggs,
)
from tallyguard.operators.velocity import with_transaction_type
from tallyguard.sources.catalog import LOAD_PARTITION_COLUMNS, DAILY_REPORT
from tallyguard.sources.lake import Lake
from tallyguard.sources.rewrites import PartitionRewrites
from tallyguard.sources.schema import ACCOUNT_COLUMNS
from tallyguard.sources.tables import LOAD_ID, TableSpec
from tallyguard.streaming.sinks import MicroBatch, for_each_batch


def ledger_of(report: TableSpec) -> TableSpec:
    """Return the spec of the table that tracks the accounts a report has already counted."""
    partition_columns = (*report.partition_by, LOAD_ID)
    return TableSpec(
        f"{report.name}_ledger",
        "state",
        "The new accounts of each batch",
        partition_columns,
    )


def batch_totals_of(report: TableSpec) -> TableSpec:
    """Return the spec of the per-batch totals table that a report is aggregated from."""
    return TableSpec(
        f"{report.name}_batches",
        "state",
        "The totals of each batch",
        LOAD_PARTITION_COLUMNS,
    )


def start_report(
    lake: Lake, silver: DataFrame, report: TableSpec = DAILY_REPORT
) -> StreamingQuery:
    """Incrementally update a report, grouping ``silver`` by the report's date partition column."""
    (date_column,) = report.partition_by
    input_df = silver.select(
        date_column, "type", *ACCOUNT_COLUMNS, "amount", "isFraud", "is_high_value"
    )
    prepare_report(lake, input_df, report)
    return for_each_batch(lake, input_df, report.name, partial(update_report, report))


def prepare_report(lake: Lake, silver: DataFrame, report: TableSpec) -> None:
    """Prepare a report's tables for :func:`update_report`, using the schema of ``silver``."""
    empty_df = lake.spark.range(0).to(silver.schema.toNullable())
    lake.table(report).create(build_daily_report(empty_df, *report.partition_by).schema)
    # Finish any interrupted compaction, or the tables would be missing some batches.
    for spec in (ledger_of(report), batch_totals_of(report)):
        PartitionRewrites(lake.table(spec)).finish_interrupted()


def update_report(report: TableSpec, batch: MicroBatch) -> None:
    """Record a silver batch's new accounts and totals, then recompute the affected report dates."""
    (date_column,) = report.partition_by
    group_keys = [date_column, "transaction_type"]
    df = with_transaction_type(batch.rows)
    ledger, batch_totals = map(
        batch.lake.table, (ledger_of(report), batch_totals_of(report))
    )
    row_count, dates = df.agg(count("*"), collect_set(date_column)).first()

    accounts_df = on_both_sides(df).select(*group_keys, "side", "account")
    seen_df = accounts_df.filter("false")
    if ledger.exists():
        previous_df = ledger.read({date_column: dates}).filter(
            col(LOAD_ID) != batch.load_id
        )
        seen_df = prefilter_by_keys(
            previous_df, accounts_df, accounts_df.columns, 2 * row_count
        )
    unseen_df = _filter_unseen(
        pack_accounts(accounts_df, ["account"]), pack_accounts(seen_df, ["account"])
    )
    ledger.put_load(
        unpack_accounts(ledger.arrange(unseen_df), ["account"]),
        batch.load_id,
        arranged=True,
    )

    sides = {"unique_originators": SENT, "unique_recipients": RECEIVED}
    new_counts_df = (
        ledger.read({date_column: dates, LOAD_ID: [batch.load_id]})
        .groupBy(group_keys)
        .agg(
            *(count_if(col("side") == side).alias(name) for name, side in sides.items())
        )
    )
    totals_df = df.groupBy(group_keys).agg(*additive_report_aggs())
    batch.put(
        batch_totals.spec,
        totals_df.join(new_counts_df, group_keys, "left").fillna(0, list(sides)),
    )

    grouped = batch_totals.read({date_column: dates}).groupBy(group_keys)
    report_df = grouped.agg(
        *report_rollup_aggs(), *(F.sum(name).alias(name) for name in sides)
    )
    batch.lake.table(report).replace_partitions(format_report(report_df, date_column))


def _filter_unseen(df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` not in ``seen_df``, using one aggregation and no join."""
    known_df = seen_df.select(*df.columns, lit(True).alias("known"))
    return (
        df.withColumn("known", lit(False))
        .unionByName(known_df)
        .groupBy(df.columns)
        .agg(bool_or("known").alias("known"))
        .filter("NOT known")
        .drop("known")
    )
