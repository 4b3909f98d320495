"""Data profiling for raw transactions, including invalid rows.

Ranked results have one row per category, so the ranking window only processes a few rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    expr,
    get,
    length,
    lit,
    posexplode,
    row_number,
    to_date,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType, IntegerType, LongType, NumericType

from tallyguard.functions.clock import event_time, to_micros
from tallyguard.functions.columns import quoted, integer_divide
from tallyguard.functions.csv_fields import is_number
from tallyguard.functions.money import money_sum, to_cents
from tallyguard.functions.scores import is_fraud
from tallyguard.settings import ALLOWED_LATENESS_HOURS, HIGH_VALUE_THRESHOLD
from tallyguard.sources.schema import BALANCE_COLUMNS

VERY_LATE_HOURS = 24
_SECONDS_PER_HOUR = 3600
_RATE_SCALE = 10_000
_NUMERIC_WIDENING_ORDER = (IntegerType(), LongType(), DoubleType())


def count_by(df: DataFrame, *columns: str) -> DataFrame:
    """Count rows grouped by the given columns, including groups with null keys."""
    return df.groupBy(*columns).agg(count("*").alias("row_count"))


def add_sort_rank(summary_df: DataFrame, *order_by: Column) -> DataFrame:
    """Add a 1-based ``sort_rank`` column that follows the given sort order."""
    return summary_df.withColumn(
        "sort_rank", row_number().over(Window.orderBy(*order_by))
    )


def count_by_type(df: DataFrame) -> DataFrame:
    """Count rows per transaction type, ranked by descending count."""
    return add_sort_rank(
        count_by(df, "type"), desc("row_count"), asc_nulls_last("type")
    )


def compute_amount_stats(df: DataFrame) -> DataFrame:
    """Compute the sum and mean of non-null amounts per type, ranked by descending sum."""
    stats_df = df.groupBy("type").agg(
        money_sum("amount").alias("total_amount"),
        try_divide(money_sum("amount"), count("amount")).alias("avg_amount"),
        count("*").alias("row_count"),
    )
    return add_sort_rank(
        stats_df, desc_nulls_last("total_amount"), asc_nulls_last("type")
    )


def compute_fraud_rates(df: DataFrame) -> DataFrame:
    """Compute the fraud rate per type, using integer arithmetic for exact half-up rounding."""
    counts_df = df.groupBy("type").agg(
        count("*").alias("total"), count_if(is_fraud()).alias("fraud_count")
    )
    total = col("total")
    scaled_rate = integer_divide(
        col("fraud_count") * (2 * _RATE_SCALE) + total, total * 2
    )
    rates_df = counts_df.withColumn("fraud_rate", scaled_rate / _RATE_SCALE)
    return add_sort_rank(rates_df, desc("fraud_rate"), asc_nulls_last("type"))


def count_high_value_by_label(
    df: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Count rows with an amount of at least ``threshold`` per fraud label."""
    return count_by(df.filter(col("amount") >= threshold), "isFraud")


def count_by_flag_and_label(df: DataFrame) -> DataFrame:
    """Count rows per bank flag and fraud label, ranked by those columns in ascending order."""
    group_keys = ("isFlaggedFraud", "isFraud")
    return add_sort_rank(count_by(df, *group_keys), *map(asc_nulls_first, group_keys))


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute null count, exact distinct count and min/max (length for strings) per column."""
    stack_args = [
        (
            f"{position}, double({quoted(name)}), string(NULL)"
            if isinstance(df.schema[name].dataType, NumericType)
            else f"{position}, double(NULL), string({quoted(name)})"
        )
        for position, name in enumerate(columns)
    ]
    value_counts_df = count_by(
        df.selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (position, number, text)"
        ),
        "position",
        "number",
        "text",
    )
    # Ensure one output row per column, even when the input is empty.
    all_columns_df = df.sparkSession.range(0, len(columns), 1, 1).selectExpr(
        "int(id) AS position", "0L AS row_count"
    )
    value_or_length = coalesce("number", length("text"))
    return (
        value_counts_df.unionByName(all_columns_df, allowMissingColumns=True)
        .groupBy(get(lit(list(columns)), "position").alias("column_name"))
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum(when(value_or_length.isNull(), col("row_count"))).alias("null_count"),
            count(value_or_length).alias("distinct_count"),
            F.min(value_or_length).alias("min_value"),
            F.max(value_or_length).alias("max_value"),
        )
    )


def infer_types(df: DataFrame, column_names: Sequence[str | None]) -> DataFrame:
    """Infer the narrowest type (int, bigint, double or string) that fits each string column."""
    type_names = [data_type.simpleString() for data_type in _NUMERIC_WIDENING_ORDER] + [
        "string"
    ]
    text = col("text")
    string_rank = len(_NUMERIC_WIDENING_ORDER)
    type_rank = when(text.isNull(), None)
    for rank, data_type in enumerate(_NUMERIC_WIDENING_ORDER):
        type_rank = type_rank.when(is_number(text, data_type), rank)
    unpivoted_df = df.select(posexplode(array(*df.columns)).alias("position", "text"))
    stats_df = unpivoted_df.groupBy("position").agg(
        F.max(type_rank.otherwise(string_rank)).alias("need"),
        count("*").alias("row_count"),
        count(text).alias("filled_count"),
    )
    all_columns_df = df.sparkSession.range(0, len(column_names), 1, 1).selectExpr(
        "int(id) AS position"
    )
    return (
        all_columns_df.join(stats_df, "position", "left")
        .fillna({"need": string_rank, "row_count": 0, "filled_count": 0})
        .select(
            (col("position") + 1).alias("column_no"),
            get(lit(list(column_names)).cast("array<string>"), "position").alias(
                "column_name"
            ),
            get(lit(type_names), "need").alias("inferred_type"),
            "row_count",
            "filled_count",
        )
    )


def compute_ingestion_delays(df: DataFrame) -> DataFrame:
    """Summarize event-to-ingestion delay per event date, to help choose a watermark."""
    delay = (to_micros("ingestion_timestamp") - to_micros(event_time())) / 1_000_000
    seconds = col("seconds")
    delay_band = (
        when(seconds.isNull(), "unknown")
        .when(seconds < 0, "early")
        .when(seconds < ALLOWED_LATENESS_HOURS * _SECONDS_PER_HOUR, "timely")
        .when(seconds < VERY_LATE_HOURS * _SECONDS_PER_HOUR, "late")
        .otherwise("very_late")
    )
    return (
        df.withColumn("seconds", delay)
        .groupBy(
            to_date(event_time()).alias("event_date"), delay_band.alias("delay_band")
        )
        .agg(
            count("*").alias("row_count"),
            count_if(is_fraud()).alias("fraud_count"),
            F.max(seconds).alias("max_delay_seconds"),
        )
    )


def audit_balances(df: DataFrame) -> DataFrame:
    """Count mismatched, overdrawn, emptied and missing balances per type and fraud label.

    A mismatch is a balance change that does not match the transaction amount.
    """
    amount_cents = to_cents("amount")
    sender_delta = when(col("type") == "CASH_IN", amount_cents).otherwise(-amount_cents)
    sender_before, sender_after, recipient_before, recipient_after = map(
        to_cents, BALANCE_COLUMNS
    )
    sender_mismatch = F.abs(sender_after - sender_before - sender_delta) > 0.5
    recipient_mismatch = F.abs(recipient_after - recipient_before + sender_delta) > 0.5
    has_null_balance = expr(
        " OR ".join(f"{column} IS NULL" for column in BALANCE_COLUMNS)
    )
    return df.groupBy("type", "isFraud").agg(
        count("*").alias("row_count"),
        count_if(sender_mismatch).alias("sender_mismatches"),
        count_if(recipient_mismatch).alias("recipient_mismatches"),
        count_if(sender_after < 0).alias("overdrawn"),
        count_if((sender_before > 0) & (sender_after == 0)).alias("emptied"),
        count_if(has_null_balance).alias("missing_balances"),
    )
