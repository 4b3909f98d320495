"""Streaming jobs, each run by replaying a stored table in ingestion order.

The table is split into ``slices``, by default as few as its size allows. Unless noted otherwise,
the job is stopped and restarted between slices. To run a job on a live source instead, call its
``start_`` function in :mod:`tallyguard.streaming`.
"""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tallyguard.jobs.velocity_store import EVENT_VELOCITY
from tallyguard.models.classifier import FraudModel
from tallyguard.operators.cleaning import clean, to_silver, with_event_date
from tallyguard.operators.rules import INTAKE_RULES, load_rules, select_rules
from tallyguard.operators.velocity import ACCOUNT_TYPE_KEYS, GOLD_KEYS
from tallyguard.settings import Pace, Settings
from tallyguard.sources.catalog import EVENT_DATE_REPORT, MERGED_SILVER
from tallyguard.sources.inputs import INCOMING, read_bronze
from tallyguard.sources.lake import Lake
from tallyguard.sources.schema import BUSINESS_KEY, CORE_FIELDS
from tallyguard.sources.tables import LOAD_ID
from tallyguard.streaming import (
    alerts,
    lateness,
    merging,
    quality,
    report,
    scoring,
    velocity,
)
from tallyguard.streaming.counters import read_counter_totals
from tallyguard.streaming.replay import (
    replay,
    replay_by_date,
    replay_live,
    replay_with_fallback,
)

log = logging.getLogger(__name__)

# Maps each published counter to its rule, in evaluation order.
_MONITORED_RULES = {
    "dropped_origin": "non_null_origin",
    "dropped_destination": "non_null_destination",
    "warned_amount": "valid_amount",
    "warned_type": "valid_transaction_type",
    "bad_labels": "valid_fraud_flag",
}


def stream_velocity_scores(
    spark: SparkSession, data_dir: str, slices: int | None = None
) -> DataFrame:
    """Incrementally update event-time velocity scores, accepting rows up to two hours late.

    Using event time keeps file delays from distorting the scores. Rows that arrive too early or
    too late are counted and logged. Returns the final state of every window.
    """
    lake = Lake.fresh(spark, "stream_velocity")
    runs = replay(
        _activity(spark, data_dir), partial(velocity.start_event_velocity, lake), slices
    )
    dropped = read_counter_totals(lake, EVENT_VELOCITY.name, runs[-1])
    log.warning(
        "%d rows came too early and %d too late",
        dropped["too_early"],
        dropped["too_late"],
    )
    return EVENT_VELOCITY.read(lake).select(
        *ACCOUNT_TYPE_KEYS,
        "window_start",
        "tx_count",
        "total_amount",
        "max_amount",
        "fraud_count",
        "high_value_count",
        "fraud_score",
    )


def stream_velocity_closed_windows(
    spark: SparkSession, data_dir: str, slices: int | None = None
) -> DataFrame:
    """Append each velocity window to gold once, when the watermark has passed its end.

    Intended for append-only consumers: each window is emitted after a two-hour delay and is never
    updated. Open windows are excluded.
    """
    lake = Lake.fresh(spark, "closed_windows")
    replay(
        _activity(spark, data_dir), partial(velocity.start_closed_windows, lake), slices
    )
    closed_windows_df = lake.table(velocity.CLOSED_WINDOWS).read()
    return closed_windows_df.select(
        *GOLD_KEYS,
        "window_start",
        "window_end",
        "tx_count",
        "total_amount",
        "is_suspicious",
    )


def stream_velocity_live_updates(
    spark: SparkSession,
    data_dir: str,
    slices: int | None = None,
    interval: str = "200 milliseconds",
) -> DataFrame:
    """Emit provisional scores on a processing-time trigger, without restarting between slices.

    Lets dashboards show a burst in progress. Returns one row per window and ingestion time that
    updated it; the row with the highest ``update_no`` is the window's current state.
    """
    lake = Lake.fresh(spark, "score_feed", Settings(pace=Pace(interval)))
    replay_live(
        _activity(spark, data_dir), partial(velocity.start_score_feed, lake), slices
    )
    return lake.table(velocity.SCORE_FEED).read().drop(LOAD_ID)


def stream_alerts(
    spark: SparkSession, data_dir: str, slices: int | None = None
) -> DataFrame:
    """Raise one alert per velocity window, in the micro-batch where it first becomes suspicious.

    Alerts fire without waiting for the window to close and are never duplicated. Returns the
    alerts table, including the time each alert was triggered.
    """
    lake = Lake.fresh(spark, "stream_alerts")
    replay(_activity(spark, data_dir), partial(alerts.start_alerts, lake), slices)
    return lake.table(alerts.ALERTS).read().drop(LOAD_ID)


def stream_late_rows(
    spark: SparkSession, data_dir: str, slices: int | None = None
) -> DataFrame:
    """Route rows behind the event-time watermark to a side table and report daily late counts.

    A watermark would drop these rows silently; storing them allows scores to be backfilled. Returns
    one row per ingestion date. Each date is one micro-batch unless ``slices`` is set.
    """
    lake = Lake.fresh(spark, "late_rows", Settings(pace=Pace("0 seconds")))
    start_query = partial(lateness.start_late_row_diversion, lake)
    if slices:
        replay(read_bronze(spark, data_dir), start_query, slices)
    else:
        replay_by_date(read_bronze(spark, data_dir), start_query)
    return lateness.read_lateness_by_day(lake)


def stream_dedup(
    spark: SparkSession, data_dir: str, slices: int | None = None
) -> DataFrame:
    """Deduplicate transactions by business key within the watermark.

    Keys expire as the watermark advances, which keeps state bounded. Returns one row per business
    key among the clean rows that arrived within two hours of their event time.
    """
    lake = Lake.fresh(spark, "stream_dedup")
    replay(_activity(spark, data_dir), partial(lateness.start_dedup, lake), slices)
    deduplicated_df = lake.table(lateness.DEDUPLICATED_TRANSACTIONS).read()
    return deduplicated_df.select(
        *BUSINESS_KEY, "event_time", "type", "isFraud", "ingestion_timestamp"
    )


def stream_silver_merge(
    spark: SparkSession, data_dir: str, slices: int | None = None
) -> DataFrame:
    """Merge each micro-batch of new bronze rows into silver by business key.

    Keys are matched against the target table, so duplicates are detected however late they arrive.
    Returns the silver table, which holds the earliest ingested row for each key.
    """
    lake = Lake.fresh(spark, "stream_merge")
    replay(
        read_bronze(spark, data_dir), partial(merging.start_silver_merge, lake), slices
    )
    silver_df = lake.table(MERGED_SILVER).read()
    return silver_df.select(
        *BUSINESS_KEY, "isFraud", "ingestion_timestamp", "transaction_date"
    )


def stream_merge_to_gold(
    spark: SparkSession, data_dir: str, slices: int | None = None
) -> DataFrame:
    """Validate both inputs against all rules, merge them into silver and update both gold tables.

    An invalid fraud label fails the stream, which then restarts and quarantines such rows. Returns
    one reconciliation row per ingestion date: rejected, quarantined, duplicate and gold row counts.
    """
    lake = Lake.fresh(spark, "merge_to_gold", Settings(validate_silver=True))
    lenient_lake = replace(
        lake, settings=replace(lake.settings, quarantine_failures=True)
    )
    bronze_df = read_bronze(spark, data_dir).unionByName(
        read_bronze(spark, data_dir, INCOMING)
    )
    start_query = merging.start_merge_to_gold
    replay_with_fallback(
        bronze_df,
        partial(start_query, lake),
        partial(start_query, lenient_lake),
        slices,
    )
    return merging.read_outcomes_by_date(lake)


def stream_daily_report(
    spark: SparkSession, data_dir: str, slices: int | None = None
) -> DataFrame:
    """Incrementally update the daily fraud report by event date, with no lateness limit.

    Each micro-batch updates only the affected dates, and distinct account counts stay exact.
    Returns one row per event date and transaction type.
    """
    lake = Lake.fresh(spark, "stream_report")

    def start_query(stream_df: DataFrame) -> StreamingQuery:
        silver_df = with_event_date(to_silver(stream_df))
        return report.start_report(lake, silver_df, EVENT_DATE_REPORT)

    replay(_activity(spark, data_dir), start_query, slices)
    report_df = lake.table(EVENT_DATE_REPORT).read()
    return report_df.select(
        "event_date",
        "transaction_type",
        "total_transactions",
        "total_volume",
        "fraud_transactions",
        "fraud_rate",
        "unique_originators",
        "unique_recipients",
    )


def stream_quality_metrics(
    spark: SparkSession, data_dir: str, slices: int | None = None
) -> DataFrame:
    """Apply the silver data quality rules to a stream and return metrics by ingestion hour.

    Upstream quality issues surface within the hour. Accepted rows and per-batch counters are
    stored, and invalid labels are counted without failing the stream.
    """
    lake = Lake.fresh(spark, "stream_quality")
    rules = select_rules(load_rules(), _MONITORED_RULES.values())
    start_query = partial(quality.start_rule_monitor, lake, rules=rules)
    replay(read_bronze(spark, data_dir), start_query, slices)
    return quality.read_hourly_metrics(lake, _MONITORED_RULES).select(
        "ingestion_hour",
        "rows_in",
        "dropped_origin",
        "dropped_destination",
        "rows_kept",
        "warned_amount",
        "warned_type",
        "bad_labels",
    )


def stream_fail_and_resume(
    spark: SparkSession, data_dir: str, slices: int | None = None
) -> DataFrame:
    """Run a stream until a fail rule stops it, then restart it and quarantine the violating rows.

    This is the recovery path for bad input: the failed batch commits nothing before the restart,
    and no rows are lost after it. Returns accepted and quarantined rows, labelled by ``outcome``.
    """
    lake = Lake.fresh(spark, "fail_and_resume")
    incoming_df = read_bronze(spark, data_dir, INCOMING)
    rules = select_rules(load_rules(), INTAKE_RULES)
    start_query = partial(quality.start_rule_gate, lake, rules=rules)
    replay_with_fallback(
        incoming_df, start_query, partial(start_query, quarantine=True), slices
    )
    accepted_df, quarantined_df = (
        lake.table(spec)
        .read()
        .select(*incoming_df.columns, lit(outcome).alias("outcome"))
        for spec, outcome in (
            (quality.ACCEPTED, "accepted"),
            (quality.QUARANTINE, "quarantined"),
        )
    )
    return accepted_df.unionByName(quarantined_df)


def stream_model_scoring(
    spark: SparkSession, data_dir: str, slices: int | None = None
) -> DataFrame:
    """Train and save a fraud model on historical data, then score the incoming stream.

    Training and scoring share only the saved model, so they can run as separate jobs.
    Returns the table of scored clean rows.
    """
    lake = Lake.fresh(spark, "stream_scoring")
    FraudModel.train(clean(read_bronze(spark, data_dir))).save(
        spark, lake.model("fraud")
    )
    start_query = partial(
        scoring.start_model_scoring, lake, model_path=lake.model("fraud")
    )
    replay(read_bronze(spark, data_dir, INCOMING), start_query, slices)
    scored_df = lake.table(scoring.SCORED_TRANSACTIONS).read()
    return scored_df.select(*CORE_FIELDS, "ingestion_timestamp", "fraud_probability")


def _activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read bronze, selecting only the columns needed for velocity and reports."""
    return read_bronze(spark, data_dir).select(*CORE_FIELDS, "ingestion_timestamp")
