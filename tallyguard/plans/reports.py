"""Dashboard queries over the daily fraud report."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyguard.operators import reports
from tallyguard.operators.cleaning import to_unmasked_silver
from tallyguard.sources.inputs import read_bronze


def report_range_by_type(
    spark: SparkSession,
    data_dir: str,
    first_date: date = date(2024, 1, 8),
    last_date: date = date(2024, 1, 28),
) -> DataFrame:
    """Aggregate the daily report into totals and rates per transaction type for a date range.

    Rates are computed from summed counts, as averaging daily rates overweights low-volume days.
    """
    return reports.compute_totals_by_type(
        _build_report_from_bronze(spark, data_dir), first_date, last_date
    )


def report_top_fraud_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five days with the highest fraud rate for each transaction type.

    Helps analysts prioritise reviews. Ties are broken by higher fraud count, then earlier date.
    """
    return reports.get_top_fraud_days(_build_report_from_bronze(spark, data_dir))


def report_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's fraud rate per type with the rate over the previous seven days.

    A spike requires more than double the prior rate and at least three fraudulent transactions,
    so a single case on a low-volume day is not flagged.
    """
    return reports.compute_fraud_trend(_build_report_from_bronze(spark, data_dir))


def report_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the fraud report by week and month, per type and across all types.

    Distinct accounts are counted from the transactions, because summing daily counts would
    double-count accounts that are active on multiple days.
    """
    return reports.build_period_rollup(to_unmasked_silver(read_bronze(spark, data_dir)))


def _build_report_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.build_daily_report(to_unmasked_silver(read_bronze(spark, data_dir)))
