"""Velocity scoring queries and the metrics used to tune them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyguard.functions.clock import QUARTERS_PER_HOUR
from tallyguard.operators import tuning, velocity
from tallyguard.operators.cleaning import clean, get_valid_transfers, to_unmasked_silver
from tallyguard.sources.inputs import read_bronze, read_input


def velocity_event_time_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute velocity and a fraud score per sender over sliding event-time windows.

    This is the baseline score for exploring raw data: no validation, no masking and no grouping by
    transaction type. Returns one row per sender and window.
    """
    windows_df = velocity.event_time_velocity(read_bronze(spark, data_dir))
    return windows_df.select(
        "nameOrig",
        "window_start",
        "window_end",
        *velocity.WINDOW_MEASURES,
        "fraud_score",
        "is_suspicious",
    )


def velocity_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the windows and accounts for each event-time score, in ascending score order.

    Shows how many alerts the score would raise.
    """
    hourly_df = velocity.compute_hourly_event_velocity(read_bronze(spark, data_dir))
    return tuning.summarize_scores(hourly_df, copies=QUARTERS_PER_HOUR)


def velocity_by_environment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert volume for each environment's window length, high-value and alert thresholds.

    Use this to compare configurations before deployment. They are read from the ``job_settings``
    table. Returns the window count per environment and score.
    """
    configs = tuning.read_scoring_configs(read_input(spark, data_dir, "job_settings"))
    return tuning.compute_alert_volume(
        to_unmasked_silver(read_bronze(spark, data_dir)), configs
    )


def velocity_score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of the label-free score at each alert threshold.

    The gold score uses the fraud label, which is not yet available for live traffic. This measures
    detection performance without the label.
    """
    silver_df = to_unmasked_silver(read_bronze(spark, data_dir))
    return tuning.backtest(velocity.velocity(silver_df, velocity.ACCOUNT_TYPE_KEYS))


def high_value_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged rows and detected fraud for every candidate high-value threshold.

    Shows the precision-recall trade-off behind the configured threshold. Returns one row per
    distinct amount among the clean, labelled rows.
    """
    return tuning.compute_threshold_curve(clean(read_bronze(spark, data_dir)))


def trailing_hour_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each clean transaction on its sender's activity over the trailing hour.

    Labels and later rows are not used, so the score is point-in-time correct as of the
    transaction's ingestion.
    """
    clean_df = clean(read_bronze(spark, data_dir))
    return velocity.trailing_velocity(
        clean_df.select(
            "step", "type", "amount", "nameOrig", "nameDest", "ingestion_timestamp"
        )
    )


def recipient_fan_in_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sliding windows per transfer recipient, flagging those with three or more senders.

    Per-sender velocity misses accounts that receive funds from many victims. Returns one row per
    recipient and window.
    """
    return velocity.compute_fan_in_velocity(
        get_valid_transfers(read_bronze(spark, data_dir))
    )
