"""Compaction of the small partitions that streaming queries write, one per micro-batch.

Tables support only a single writer, so stop a table's stream before compacting it.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql.functions import lit

from tallyguard.jobs.velocity_store import EVENT_VELOCITY, LIVE_VELOCITY
from tallyguard.sources.catalog import DAILY_REPORT, EVENT_DATE_REPORT, MERGED_SILVER
from tallyguard.sources.lake import Lake
from tallyguard.sources.rewrites import PartitionRewrites
from tallyguard.sources.scratch import generate_unique_name
from tallyguard.sources.tables import LOAD_ID, Table
from tallyguard.streaming import alerts, lateness, merging, quality, velocity
from tallyguard.streaming.report import batch_totals_of, ledger_of
from tallyguard.streaming.sinks import get_committed_batches

# All tables that receive one load per micro-batch, except the velocity window version tables.
PER_BATCH_TABLES = (
    MERGED_SILVER,
    *map(ledger_of, (DAILY_REPORT, EVENT_DATE_REPORT)),
    *map(batch_totals_of, (DAILY_REPORT, EVENT_DATE_REPORT)),
    alerts.ALERTS,
    velocity.CLOSED_WINDOWS,
    velocity.SCORE_FEED,
    lateness.DEDUPLICATED_TRANSACTIONS,
    lateness.LATE_ROWS,
    lateness.LATENESS_LOG,
    quality.ACCEPTED,
    quality.QUARANTINE,
    quality.RULE_METRICS,
    merging.INTAKE_LOG,
    merging.QUARANTINE,
    merging.RULE_OUTCOMES,
)


def compact_batches(table: Table) -> None:
    """Compact committed batches, which cannot be replayed, into one load with the same rows."""
    rewrites = PartitionRewrites(table)
    rewrites.finish_interrupted()
    batches = get_committed_batches(table.loads())
    if len(batches) > 1:
        load_id = generate_unique_name("merged")
        partition_filter = {LOAD_ID: batches}
        df = table.read(partition_filter).withColumn(LOAD_ID, lit(load_id))
        rewrites.apply(
            load_id, partition_filter, df.hint("rebalance", *table.spec.partition_by)
        )


def compact_streams(lake: Lake) -> None:
    """Compact every table that streams write per-batch loads to. Rerun if interrupted."""
    for table in map(lake.table, PER_BATCH_TABLES):
        if table.exists() and table.has_layout():
            compact_batches(table)
    for store in (LIVE_VELOCITY, EVENT_VELOCITY):
        PartitionRewrites(store.versions(lake)).finish_interrupted()
        if fragmented_dates := [
            day for day, count in Counter(store.dates(lake)).items() if count > 1
        ]:
            store.compact(lake, fragmented_dates, generate_unique_name("merged"))
