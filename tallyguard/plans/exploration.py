"""Exploratory queries on the raw transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyguard.operators import profiling
from tallyguard.operators.cleaning import clean
from tallyguard.sources.inputs import read_bronze
from tallyguard.sources.schema import SOURCE_FIELDS


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source column: row count, null count, distinct count, min and max.

    Useful when writing data quality rules. For string columns, min and max refer to the string
    length.
    """
    return profiling.profile_columns(read_bronze(spark, data_dir), SOURCE_FIELDS)


def type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per raw type value, most frequent first.

    The data is not cleaned first, so misspelled and missing types appear alongside valid ones.
    """
    return profiling.count_by_type(read_bronze(spark, data_dir))


def fraud_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per fraud label.

    It shows how rare fraud is, and whether labels other than 0 and 1 occur.
    """
    return profiling.count_by(read_bronze(spark, data_dir), "isFraud")


def amount_stats_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total and mean amount per raw type value, largest total first.

    Shows which types dominate by amount rather than by transaction count.
    """
    return profiling.compute_amount_stats(read_bronze(spark, data_dir))


def fraud_rate_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate per type, highest first.

    Shows which types need monitoring. Rates are rounded to four decimal places.
    """
    return profiling.compute_fraud_rates(read_bronze(spark, data_dir))


def high_value_by_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-value transactions per fraud label.

    It shows how much legitimate traffic the high-value threshold catches along with the fraud.
    """
    return profiling.count_high_value_by_label(read_bronze(spark, data_dir))


def flag_fraud_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of the bank's fraud flag against the fraud label.

    Shows the existing control's true positives, false negatives and false positives.
    """
    return profiling.count_by_flag_and_label(read_bronze(spark, data_dir))


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the delay between event time and ingestion time.

    Useful for choosing a watermark. Returns one row per event date and delay band, including its
    fraud count.
    """
    return profiling.compute_ingestion_delays(read_bronze(spark, data_dir))


def balance_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count balance mismatches, overdrafts and emptied accounts in the cleaned data.

    Returns one row per type and label, to distinguish source data errors from fraud signals.
    """
    return profiling.audit_balances(clean(read_bronze(spark, data_dir)))
