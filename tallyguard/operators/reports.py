"""The daily fraud report and derived datasets for dashboards and audits."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    row_number,
    struct,
    to_date,
    trunc,
    try_divide,
    unix_date,
    when,
)

from tallyguard.functions.columns import is_true, sum_if
from tallyguard.functions.money import (
    combine_partial_sums,
    money_sum,
    money_partial_sums,
)
from tallyguard.functions.scores import is_fraud
from tallyguard.operators.cleaning import (
    VALID_ROW_CONDITION,
    RECEIVED,
    SENT,
    on_both_sides,
)
from tallyguard.operators.velocity import with_transaction_type
from tallyguard.sources.schema import ACCOUNT_COLUMNS, BUSINESS_KEY, TRANSACTION_TYPES

REPORT_KEYS = ("transaction_date", "transaction_type")
REPORT_COLUMNS = (
    "total_transactions",
    "total_volume",
    "avg_transaction_amount",
    "fraud_transactions",
    "legitimate_transactions",
    "fraud_volume",
    "high_value_transactions",
    "unique_originators",
    "unique_recipients",
    "fraud_rate",
    "fraud_volume_rate",
)
REPORT_COUNTS = (
    "total_transactions",
    "fraud_transactions",
    "legitimate_transactions",
    "high_value_transactions",
)
REPORT_VOLUMES = ("total_volume", "fraud_volume")
ALL_TYPES = "ALL"
GRAINS = ("week", "month")


def additive_report_aggs() -> list[Column]:
    """Return the report aggregates that are additive across days, types and batches."""
    return [
        count("*").alias("total_transactions"),
        count_if(is_fraud()).alias("fraud_transactions"),
        count_if(col("isFraud") == 0).alias("legitimate_transactions"),
        count_if("is_high_value").alias("high_value_transactions"),
        money_sum("amount").alias("total_volume"),
        money_sum(when(is_fraud(), col("amount")).otherwise(0.0)).alias("fraud_volume"),
    ]


def distinct_account_aggs() -> list[Column]:
    """Return the report's distinct account counts, which are non-additive."""
    return [
        count_distinct("nameOrig").alias("unique_originators"),
        count_distinct("nameDest").alias("unique_recipients"),
    ]


def report_rollup_aggs() -> list[Column]:
    """Return the aggregates that roll up the output of :func:`additive_report_aggs`."""
    count_aggs = [F.sum(column).alias(column) for column in REPORT_COUNTS]
    return count_aggs + [money_sum(column).alias(column) for column in REPORT_VOLUMES]


def with_rates(totals_df: DataFrame) -> DataFrame:
    """Add the average amount and both fraud rates, derived from each row's totals."""
    return totals_df.withColumns(
        {
            "avg_transaction_amount": try_divide("total_volume", "total_transactions"),
            "fraud_rate": try_divide("fraud_transactions", "total_transactions"),
            "fraud_volume_rate": try_divide("fraud_volume", "total_volume"),
        }
    )


def format_report(totals_df: DataFrame, date_column: str) -> DataFrame:
    """Add rates to the aggregates per date and type, and select the published report columns."""
    return with_rates(totals_df).select(
        date_column, "transaction_type", *REPORT_COLUMNS
    )


def build_daily_report(
    silver_df: DataFrame, date_column: str = "transaction_date"
) -> DataFrame:
    """Compute counts, volumes, exact distinct accounts and fraud rates per date and type."""
    grouped = with_transaction_type(silver_df).groupBy(date_column, "transaction_type")
    return format_report(
        grouped.agg(*additive_report_aggs(), *distinct_account_aggs()), date_column
    )


def build_daily_summary(silver_df: DataFrame) -> DataFrame:
    """Build the daily report with fewer columns. Spark prunes the unused aggregates."""
    return build_daily_report(silver_df).drop(
        "legitimate_transactions",
        "fraud_volume",
        "unique_recipients",
        "fraud_volume_rate",
    )


def compute_totals_by_type(
    report_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Roll up the daily report by type over an inclusive date range and recompute the rates."""
    totals_df = (
        report_df.filter(col("transaction_date").between(start_date, end_date))
        .groupBy("transaction_type")
        .agg(count("*").alias("active_days"), *report_rollup_aggs())
    )
    return with_rates(totals_df).select(
        "transaction_type",
        "active_days",
        "total_transactions",
        "total_volume",
        "fraud_transactions",
        "fraud_volume",
        "avg_transaction_amount",
        "fraud_rate",
        "fraud_volume_rate",
    )


def get_top_fraud_days(report_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` dates with the highest fraud rate for each type."""
    rank_window = Window.partitionBy("transaction_type").orderBy(
        desc("fraud_rate"), desc("fraud_transactions"), "transaction_date"
    )
    return report_df.select(
        "transaction_type",
        row_number().over(rank_window).alias("sort_rank"),
        "transaction_date",
        "total_transactions",
        "fraud_transactions",
        "fraud_rate",
    ).filter(col("sort_rank") <= top_n)


def compute_fraud_trend(
    report_df: DataFrame,
    lookback_days: int = 7,
    spike_factor: float = 2.0,
    min_fraud_count: int = 3,
) -> DataFrame:
    """Flag spikes in the daily fraud rate against the pooled rate of preceding calendar days."""
    lookback_window = (
        Window.partitionBy("transaction_type")
        .orderBy(unix_date("transaction_date"))
        .rangeBetween(-lookback_days, -1)
    )
    prior_rate = F.sum("fraud_transactions").over(lookback_window) / F.sum(
        "total_transactions"
    ).over(lookback_window)
    is_spike = (col("fraud_transactions") >= min_fraud_count) & (
        col("fraud_rate") > spike_factor * col("prior_rate")
    )
    return report_df.select(
        *REPORT_KEYS, "fraud_transactions", "fraud_rate", prior_rate.alias("prior_rate")
    ).withColumn("is_spike", is_true(is_spike))


def build_period_rollup(silver_df: DataFrame) -> DataFrame:
    """Compute weekly and monthly totals per type and overall, with exact distinct account counts.

    Distinct counts over four groupings would shuffle each account eight times. Instead, each
    account is shuffled once per side and period, with a bitmask of its transaction types.
    """
    keys = ["grain", "period_start", "transaction_type"]
    period_starts = [
        struct(lit(grain), trunc("transaction_date", grain)) for grain in GRAINS
    ]
    periods = inline(array(*period_starts)).alias("grain", "period_start")
    totals_df = (
        silver_df.groupBy("transaction_date", "type")
        .agg(*additive_report_aggs())
        .select("*", periods)
        .withColumn("transaction_type", explode(array("type", lit(ALL_TYPES))))
        .groupBy(*keys)
        .agg(*report_rollup_aggs())
    )

    bitmasks = {name: 1 << position for position, name in enumerate(TRANSACTION_TYPES)}
    bitmasks[ALL_TYPES] = sum(bitmasks.values())
    bitmask_by_type = map_from_arrays(lit(list(bitmasks)), lit(list(bitmasks.values())))
    side = col("side")
    account_count = col("count")
    account_counts_df = (
        silver_df.select(
            *ACCOUNT_COLUMNS, bitmask_by_type[col("type")].alias("bit"), periods
        )
        .transform(on_both_sides)
        .groupBy("grain", "period_start", "side", "account")
        .agg(bit_or("bit").alias("types"))
        .groupBy("grain", "period_start", "side", "types")
        .count()
        .select("*", explode(bitmask_by_type).alias("transaction_type", "wanted"))
        .filter("types & wanted != 0")
        .groupBy(*keys)
        .agg(
            F.sum(when(side == SENT, account_count)).alias("unique_originators"),
            F.sum(when(side == RECEIVED, account_count)).alias("unique_recipients"),
        )
    )
    return (
        with_rates(totals_df)
        .join(account_counts_df, keys)
        .select(
            *keys,
            "total_transactions",
            "total_volume",
            "fraud_transactions",
            "fraud_rate",
            "unique_originators",
            "unique_recipients",
        )
    )


def hourly_totals(
    inserted_df: DataFrame, deleted_df: DataFrame | None = None
) -> DataFrame:
    """Compute net counts and volume (inserted minus deleted rows) per step and type.

    ``exact_cents`` and ``outsize_volume`` store the unrounded volume for incremental updates.
    """
    changes_df = inserted_df.withColumn("sign", lit(1))
    if deleted_df is not None:
        changes_df = changes_df.unionByName(deleted_df.withColumn("sign", lit(-1)))
    sign = col("sign")
    return (
        with_transaction_type(changes_df)
        .filter(col("step").isNotNull())
        .groupBy("step", "transaction_type")
        .agg(
            F.sum(sign).alias("total_transactions"),
            *incremental_volume_columns(*money_partial_sums(sign * col("amount"))),
            sum_if(is_fraud(), sign).alias("fraud_transactions"),
        )
    )


def incremental_volume_columns(
    exact_cents: Column, outsize_volume: Column
) -> list[Column]:
    """Return the rounded ``total_volume`` column and the two partial sums it is derived from."""
    return [
        combine_partial_sums(exact_cents, outsize_volume).alias("total_volume"),
        exact_cents.alias("exact_cents"),
        outsize_volume.alias("outsize_volume"),
    ]


def summarize_velocity_by_date(
    velocity_df: DataFrame, transaction_type: str, start_date: date, end_date: date
) -> DataFrame:
    """Count one type's velocity rows, suspicious rows and suspicious accounts per date in range."""
    is_suspicious = col("is_suspicious")
    return (
        velocity_df.filter(col("transaction_type") == transaction_type)
        .filter(col("transaction_date").between(start_date, end_date))
        .groupBy("transaction_date")
        .agg(
            count("*").alias("velocity_rows"),
            count_if(is_suspicious).alias("suspicious_rows"),
            count_distinct(when(is_suspicious, col("nameOrig"))).alias(
                "suspicious_accounts"
            ),
        )
    )


def build_gold_overview(
    report_df: DataFrame, velocity_df: DataFrame, keys: Sequence[str] = REPORT_KEYS
) -> DataFrame:
    """Join the gold report totals with counts of total and suspicious velocity windows."""
    window_counts_df = velocity_df.groupBy(*keys).agg(
        count("*").alias("velocity_rows"),
        count_if("is_suspicious").alias("suspicious_rows"),
    )
    return (
        report_df.groupBy(*keys)
        .agg(*report_rollup_aggs())
        .join(window_counts_df, list(keys), "full")
    )


def reconcile_layers(
    bronze_df: DataFrame,
    silver_df: DataFrame,
    report_df: DataFrame,
    velocity_df: DataFrame,
) -> DataFrame:
    """Compare row counts and volumes per date across layers to detect data loss."""
    date_column = "transaction_date"
    layer_metrics = [
        bronze_df.groupBy(to_date("ingestion_timestamp").alias(date_column)).agg(
            count("*").alias("bronze_rows"),
            count_if(expr(f"({VALID_ROW_CONDITION}) IS NOT TRUE")).alias(
                "rejected_rows"
            ),
        ),
        silver_df.groupBy(date_column).agg(
            count("*").alias("silver_rows"),
            (count("*") - count_distinct(struct(*BUSINESS_KEY))).alias("repeated_rows"),
            money_sum("amount").alias("silver_volume"),
        ),
        report_df.groupBy(date_column).agg(
            F.sum("total_transactions").alias("report_transactions"),
            money_sum("total_volume").alias("report_volume"),
        ),
        velocity_df.groupBy(date_column).agg(
            F.sum("tx_count").alias("velocity_transactions")
        ),
    ]
    return reduce(
        lambda left, right: left.join(right, date_column, "full"), layer_metrics
    ).fillna(0)
