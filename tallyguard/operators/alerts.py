"""Build analyst cases and review queues from suspicious velocity windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    row_number,
    sequence,
    when,
)

from tallyguard.functions.clock import quarter_hour_index, quarter_hour_start
from tallyguard.functions.columns import is_true
from tallyguard.functions.money import from_cents
from tallyguard.operators.joins import join_summary
from tallyguard.operators.velocity import (
    GOLD_KEYS,
    affects_suspicion,
    compute_indexed_windows,
    quarters_per_window,
    with_transaction_type,
)
from tallyguard.settings import Scoring

REVIEW_QUEUE_LENGTH = 20


def fold_into_cases(rows: DataFrame, scoring: Scoring = Scoring()) -> DataFrame:
    """Merge each sender's overlapping or adjacent suspicious windows into cases.

    Every non-empty quarter hour is the first quarter of exactly one window. Summing first
    quarters therefore counts each transaction in a case once, without rescanning the input.
    """
    window_length = quarters_per_window(scoring)
    start = col("first_quarter")
    is_suspicious = col("is_suspicious")
    first_quarter_aggs = [
        F.sum(when(col("position") == 0, col(metric))).alias(f"first_{metric}")
        for metric in ("tx_count", "cents")
    ]
    windows_df = compute_indexed_windows(
        rows, ["nameOrig"], scoring, extra=first_quarter_aggs
    )

    sender_window = Window.partitionBy("nameOrig").orderBy(start)
    preceding_frame = sender_window.rowsBetween(Window.unboundedPreceding, -1)
    running_frame = sender_window.rowsBetween(Window.unboundedPreceding, 0)
    alert_end = when(is_suspicious, start + window_length)
    open_until = col("open_until")
    return (
        windows_df.withColumn("open_until", F.max(alert_end).over(preceding_frame))
        .filter(is_suspicious | (start < open_until))
        .withColumn(
            "case_no",
            count_if(is_suspicious & ~is_true(start <= open_until)).over(running_frame),
        )
        .groupBy("nameOrig", "case_no")
        .agg(
            quarter_hour_start(F.min(start)).alias("case_start"),
            quarter_hour_start(F.max(alert_end)).alias("case_end"),
            count_if(is_suspicious).alias("window_count"),
            F.sum("first_tx_count").alias("tx_count"),
            from_cents(F.sum("first_cents")).alias("total_amount"),
        )
        .drop("case_no")
    )


def suspicious_accounts_by_day(velocity_df: DataFrame) -> DataFrame:
    """Return the count and maximum amount of suspicious windows per date and account."""
    return (
        velocity_df.filter("is_suspicious")
        .groupBy("transaction_date", "nameOrig")
        .agg(
            count("*").alias("suspicious_windows"),
            F.max("max_amount").alias("max_amount"),
        )
    )


def build_review_queue(
    accounts_by_day: DataFrame, top_n: int = REVIEW_QUEUE_LENGTH
) -> DataFrame:
    """Return the ``top_n`` most suspicious accounts per date. Tasks emit only their local top N."""
    rank_window = Window.partitionBy("transaction_date").orderBy(
        desc("suspicious_windows"), desc("max_amount"), "nameOrig"
    )
    return accounts_by_day.select(
        "transaction_date",
        row_number().over(rank_window).alias("sort_rank"),
        "nameOrig",
        "suspicious_windows",
        "max_amount",
    ).filter(col("sort_rank") <= top_n)


def transactions_behind_alerts(
    rows: DataFrame, scoring: Scoring = Scoring()
) -> DataFrame:
    """Return transactions in suspicious windows, with the count and top score of those windows."""
    rows = with_transaction_type(rows)
    start = col("first_quarter")
    window_quarters = sequence(start, start + (quarters_per_window(scoring) - 1))
    alerted_quarters = (
        compute_indexed_windows(
            rows.filter(affects_suspicion(scoring)), GOLD_KEYS, scoring
        )
        .filter("is_suspicious")
        .withColumn("quarter", explode(window_quarters))
        .groupBy(*GOLD_KEYS, "quarter")
        .agg(
            count("*").cast("int").alias("suspicious_windows"),
            F.max("fraud_score").alias("top_score"),
        )
    )
    keyed_df = rows.withColumn("quarter", quarter_hour_index("ingestion_timestamp"))
    matched_df = join_summary(keyed_df, alerted_quarters, [*GOLD_KEYS, "quarter"])
    return matched_df.drop("quarter", "transaction_type")
