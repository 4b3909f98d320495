"""Real-time velocity scoring.

Streams that read from bronze key their state by account key and mask accounts on output. This
keeps their shuffles and state much smaller than keying by token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tallyguard.jobs.velocity_store import EVENT_VELOCITY, LIVE_VELOCITY, VelocityStore
from tallyguard.operators.cleaning import to_unmasked_silver
from tallyguard.operators.masking import mask_accounts, with_account_keys
from tallyguard.operators.velocity import (
    ACCOUNT_TYPE_KEYS,
    GOLD_KEYS,
    WINDOW_COLUMNS,
    compute_hourly_event_velocity,
    compute_streaming_velocity,
)
from tallyguard.session import run_writes_concurrently
from tallyguard.sources.catalog import LOAD_PARTITION_COLUMNS
from tallyguard.sources.lake import Lake
from tallyguard.sources.tables import LOAD_ID, TableSpec
from tallyguard.streaming.counters import keeping_counters
from tallyguard.streaming.lateness import timely
from tallyguard.streaming.open_windows import OpenWindowState, build_window_state_spec
from tallyguard.streaming.sinks import MicroBatch, for_each_batch

CLOSED_WINDOWS = TableSpec(
    "closed_velocity_windows",
    "gold",
    "Velocity windows that are final",
    LOAD_PARTITION_COLUMNS,
    sort_by=(*ACCOUNT_TYPE_KEYS, "window_start"),
)
SCORE_FEED = TableSpec(
    "velocity_score_feed",
    "gold",
    "Every provisional velocity score",
    LOAD_PARTITION_COLUMNS,
)
SCORE_FEED_COUNTS = build_window_state_spec("score_feed_tallies")


def start_live_velocity(lake: Lake, silver: DataFrame) -> StreamingQuery:
    """Continuously upsert gold velocity metrics by ingestion time, including open windows."""
    windows_df = compute_streaming_velocity(silver, GOLD_KEYS, lake.settings.scoring)
    return _start_upsert_stream(lake, windows_df, LIVE_VELOCITY)


def start_event_velocity(lake: Lake, bronze: DataFrame) -> StreamingQuery:
    """Continuously upsert velocity metrics by event time, excluding late-arriving rows."""
    on_time_df = with_account_keys(timely(bronze))
    windows_df = compute_hourly_event_velocity(
        on_time_df, EVENT_VELOCITY.keys, lake.settings.scoring
    )
    return _start_upsert_stream(
        lake, mask_accounts(windows_df, ["nameOrig"]), EVENT_VELOCITY
    )


def start_closed_windows(lake: Lake, bronze: DataFrame) -> StreamingQuery:
    """Append each velocity window once, when the watermark has passed its end."""

    def append_batch(batch: MicroBatch) -> None:
        # State partitioning spreads a sender's windows across all tasks. Repartition by sender so
        # that the tasks do not each store the same token.
        by_sender_df = batch.rows.repartition("nameOrig")
        batch.put(CLOSED_WINDOWS, mask_accounts(by_sender_df, ["nameOrig"]))

    windows_df = compute_streaming_velocity(
        to_unmasked_silver(bronze), GOLD_KEYS, lake.settings.scoring
    )
    lake.table(CLOSED_WINDOWS).create(windows_df.withColumn(LOAD_ID, lit("")).schema)
    with keeping_counters(lake, CLOSED_WINDOWS.name):
        return for_each_batch(lake, windows_df, CLOSED_WINDOWS.name, append_batch)


def start_score_feed(lake: Lake, bronze: DataFrame) -> StreamingQuery:
    """Append a window's metrics and score for every ingestion timestamp that changes them.

    ``update_no`` numbers a window's updates from 1, and ``updated_at`` is the ingestion timestamp
    of the update. The feed is therefore independent of micro-batch boundaries.
    """

    def append_batch(batch: MicroBatch) -> None:
        window_state = OpenWindowState(batch, SCORE_FEED_COUNTS, relevant=lit(True))
        ingestion_time = col("ingestion_timestamp")
        updates_df = (
            mask_accounts(window_state.states(), ["nameOrig"])
            .filter(ingestion_time.isNotNull())
            .select(
                *ACCOUNT_TYPE_KEYS,
                *WINDOW_COLUMNS,
                "update_no",
                ingestion_time.alias("updated_at"),
            )
        )
        run_writes_concurrently(
            batch.lake.spark,
            lambda: batch.put(SCORE_FEED, updates_df),
            window_state.keep,
        )

    return for_each_batch(lake, bronze, SCORE_FEED.name, append_batch)


def _start_upsert_stream(
    lake: Lake, windows_df: DataFrame, store: VelocityStore
) -> StreamingQuery:
    def write_versions(batch: MicroBatch) -> None:
        # Each task writes the windows whose state it holds. Repartitioning by date would cause
        # skew, sending nearly all of a live batch to the task for the current date.
        versions_df = store.as_versions(batch.rows, batch.load_id)
        store.versions(batch.lake).replace_partitions(versions_df, arranged=True)

    store.create(lake, windows_df)
    with keeping_counters(lake, store.name):
        return for_each_batch(lake, windows_df, store.name, write_versions, "update")
