"""Emit one alert per velocity window, in the micro-batch where it first becomes suspicious."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col
from pyspark.sql.streaming import StreamingQuery

from tallyguard.operators.masking import mask_accounts
from tallyguard.operators.velocity import ACCOUNT_TYPE_KEYS, affects_suspicion
from tallyguard.session import run_writes_concurrently
from tallyguard.sources.catalog import LOAD_PARTITION_COLUMNS
from tallyguard.sources.lake import Lake
from tallyguard.sources.tables import TableSpec
from tallyguard.streaming.open_windows import (
    WINDOW,
    OpenWindowState,
    build_window_state_spec,
)
from tallyguard.streaming.sinks import MicroBatch, for_each_batch

ALERTS = TableSpec(
    "velocity_alerts",
    "gold",
    "Each window that turned suspicious",
    LOAD_PARTITION_COLUMNS,
)
ALERT_WINDOW_STATE = build_window_state_spec("alert_tallies")


def start_alerts(lake: Lake, bronze: DataFrame) -> StreamingQuery:
    """Start a stream that appends an alert for each newly suspicious sender, type and window."""
    return for_each_batch(lake, bronze, ALERTS.name, _emit_alerts)


def _emit_alerts(batch: MicroBatch) -> None:
    state = OpenWindowState(
        batch, ALERT_WINDOW_STATE, affects_suspicion(batch.lake.settings.scoring)
    )
    ingested_at = col("ingestion_timestamp")
    alerts_df = (
        state.states()
        .filter("is_suspicious")
        .groupBy(*WINDOW, "window_start", "window_end")
        .agg(
            F.min(ingested_at).alias("triggered_at"),
            bool_or(ingested_at.isNull()).alias("alerted_before"),
        )
        .filter("NOT alerted_before")
        .select(*ACCOUNT_TYPE_KEYS, "window_start", "window_end", "triggered_at")
    )
    masked_df = mask_accounts(alerts_df, ["nameOrig"])
    run_writes_concurrently(
        batch.lake.spark, lambda: batch.put(ALERTS, masked_df), state.keep
    )
