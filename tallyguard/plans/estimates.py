"""Approximate aggregation queries that run in fixed memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyguard.jobs.gold import build_sender_sketches
from tallyguard.operators import sketches
from tallyguard.operators.cleaning import clean, to_unmasked_silver
from tallyguard.sources.catalog import SENDER_SKETCHES
from tallyguard.sources.inputs import read_bronze
from tallyguard.sources.lake import Lake


def daily_unique_accounts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct senders and recipients per ingestion date and type.

    Exact counts shuffle every account. The estimates shuffle a few kilobytes per group and task,
    and are typically accurate to within 1%.
    """
    return sketches.estimate_daily_accounts(
        to_unmasked_silver(read_bronze(spark, data_dir))
    )


def rolling_unique_accounts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sender sketches and use them to estimate rolling distinct counts.

    Unlike distinct counts, sketches are mergeable, so transactions are not rescanned. Returns one
    row per date, with trailing seven-day and cumulative sender counts.
    """
    lake = Lake.fresh(spark, "sender_sketches")
    build_sender_sketches(lake, to_unmasked_silver(read_bronze(spark, data_dir)))
    return sketches.estimate_rolling_senders(lake.table(SENDER_SKETCHES).read())


def amount_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles per type for fraudulent and other transactions.

    Helps choose a high-value threshold that separates the two groups, without a full sort.
    """
    return sketches.estimate_amount_percentiles(clean(read_bronze(spark, data_dir)))


def heavy_accounts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: accounts with at least 0.5% of all sender or recipient occurrences.

    These accounts dominate velocity alerts and may need their own thresholds. Runs in a single
    pass with fixed memory.
    """
    return sketches.find_heavy_hitters(read_bronze(spark, data_dir))
