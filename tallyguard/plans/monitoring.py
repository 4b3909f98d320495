"""Data feed health checks for the team that operates the pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyguard.operators import monitoring
from tallyguard.operators.changes import exclude_steps, restated_steps
from tallyguard.operators.cleaning import clean, to_unmasked_silver
from tallyguard.sources.inputs import INCOMING, RESTATED, read_bronze
from tallyguard.sources.scratch import materialize


def ingestion_gaps(
    spark: SparkSession,
    data_dir: str,
    max_silent_minutes: int = monitoring.MAX_GAP_MINUTES,
) -> DataFrame:
    """Find periods in which no files were ingested.

    After an outage, the backlog arrives at once and inflates ingestion-time velocity, so alerts
    from that hour need extra review. Returns one row per gap, with the number of rows ingested in
    the 15-minute bucket in which ingestion resumed.
    """
    return monitoring.find_ingestion_gaps(
        read_bronze(spark, data_dir), max_silent_minutes
    )


def amount_drift_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure week-over-week drift in the amount distribution of each transaction type.

    The high-value threshold is fixed, so drift changes alert volume even when fraud is unchanged.
    Returns one row per week and type, computed from valid rows.
    """
    return monitoring.amount_drift(clean(read_bronze(spark, data_dir)))


def report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's current metrics with their end-of-day values.

    Late-arriving rows, label corrections and restatements keep changing past days; this shows how
    reliable recent metrics are. Returns one row per event date, with each transaction counted once.
    Transactions removed by a restatement are excluded from the current counts.
    """
    original_df = read_bronze(spark, data_dir).unionByName(
        read_bronze(spark, data_dir, INCOMING)
    )
    restated_df = read_bronze(spark, data_dir, RESTATED)
    retained_df = exclude_steps(
        original_df, materialize(restated_steps(restated_df), "restated_steps")
    )
    delivered_df, current_df = (
        to_unmasked_silver(df.union(restated_df)) for df in (original_df, retained_df)
    )
    return monitoring.report_revisions(delivered_df, current_df)
