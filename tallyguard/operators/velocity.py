"""Account velocity measures and fraud scores over windows that slide every 15 minutes.

Rows are pre-aggregated into 15-minute buckets, which are then rolled up into windows within each
account's partition. The rows exploded for overlapping windows are therefore never shuffled, and
even the busiest account is reduced to 96 rows a day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
)

from tallyguard.functions.clock import (
    QUARTERS_PER_HOUR,
    from_instant,
    hours,
    quarter_hour_index,
    quarter_hour_start,
    to_instant,
    to_micros,
)
from tallyguard.functions.columns import sum_if
from tallyguard.functions.money import from_cents, money_sum, to_cents
from tallyguard.functions.scores import SCORE_LEVELS, fraud_score, is_fraud
from tallyguard.operators.cleaning import with_event_time
from tallyguard.operators.joins import join_summary
from tallyguard.operators.sizing import repartition_by_keys
from tallyguard.settings import ALLOWED_LATENESS_HOURS, Scoring

SLIDE_DURATION = "15 minutes"
WINDOW_START_OFFSETS = (
    f"explode(array({', '.join(f'INTERVAL {m} MINUTES' for m in (0, 15, 30, 45))}))"
)
MIN_FAN_IN_SENDERS = 3
ACCOUNT_TYPE_KEYS = ("nameOrig", "transaction_type")
GOLD_KEYS = (*ACCOUNT_TYPE_KEYS, "transaction_date")
WINDOW_MEASURES = (
    "tx_count",
    "total_amount",
    "avg_amount",
    "max_amount",
    "fraud_count",
    "high_value_count",
)
WINDOW_COLUMNS = (
    *WINDOW_MEASURES,
    "window_start",
    "window_end",
    "fraud_score",
    "is_suspicious",
)

ADDITIVE_MEASURES = (
    "tx_count",
    "amount_count",
    "cents",
    "fraud_count",
    "high_value_count",
)
_MICROS_PER_HOUR = 3_600_000_000


def with_transaction_type(rows: DataFrame) -> DataFrame:
    """Copy ``type`` to ``transaction_type``, the column name used in gold tables."""
    return rows.withColumn("transaction_type", col("type"))


def activity_aggs(scoring: Scoring) -> list[Column]:
    """Return the transaction aggregates that :func:`score_windows` takes as input."""
    amount = col("amount")
    return [
        count("*").alias("tx_count"),
        count(amount).alias("amount_count"),
        F.sum(to_cents(amount)).alias("cents"),
        F.max(amount).alias("max_amount"),
        count_if(is_fraud()).alias("fraud_count"),
        count_if(amount >= scoring.high_value_threshold).alias("high_value_count"),
    ]


def activity_rollup_aggs() -> list[Column]:
    """Return the expressions that roll up partial aggregates from :func:`activity_aggs`."""
    sums = [F.sum(measure).alias(measure) for measure in ADDITIVE_MEASURES]
    return [*sums, F.max("max_amount").alias("max_amount")]


def score_windows(windows: DataFrame, scoring: Scoring) -> DataFrame:
    """Add the total, mean, fraud score and ``is_suspicious`` to :func:`activity_aggs` results."""
    score = fraud_score(
        "high_value_count", "fraud_count" if scoring.use_labels else None
    )
    return windows.withColumns(
        {
            "total_amount": from_cents("cents"),
            "avg_amount": try_divide(from_cents("cents"), "amount_count"),
            "fraud_score": score,
            "is_suspicious": score >= scoring.fraud_score_threshold,
        }
    )


def affects_suspicion(scoring: Scoring) -> Column:
    """Return a filter for rows that can affect which windows are flagged as suspicious."""
    if SCORE_LEVELS[0] >= scoring.fraud_score_threshold:
        return lit(True)
    is_high_value = col("amount") >= scoring.high_value_threshold
    return is_high_value | is_fraud() if scoring.use_labels else is_high_value


def quarters_per_window(scoring: Scoring) -> int:
    """Return the window length in 15-minute buckets, which is also the windows per input row."""
    return scoring.velocity_window_hours * QUARTERS_PER_HOUR


def compute_indexed_windows(
    rows: DataFrame,
    keys: Sequence[str],
    scoring: Scoring = Scoring(),
    time: str = "ingestion_timestamp",
    extra: Sequence[Column] = (),
    in_key_ranges: bool = False,
) -> DataFrame:
    """Compute scored windows per key, indexed by their first bucket, ``first_quarter``.

    ``extra`` aggregates can use the bucket totals and their zero-based ``position`` in the window.
    ``in_key_ranges`` uses range partitioning instead of hash partitioning, so the result can be
    written to a table clustered by the leading keys without another shuffle.

    Triggers a count of the input to size the partitions for the expected number of windows.
    """
    timestamped = rows.filter(col(time).isNotNull())
    buckets = timestamped.groupBy(*keys, quarter_hour_index(time).alias("quarter")).agg(
        *activity_aggs(scoring)
    )
    partitioned = repartition_by_keys(
        buckets, keys, timestamped.count() * quarters_per_window(scoring), in_key_ranges
    )
    positions = sequence(lit(0), lit(quarters_per_window(scoring) - 1))
    windows = (
        partitioned.withColumn("position", explode(positions))
        .groupBy(*keys, expr("quarter - position").alias("first_quarter"))
        .agg(*activity_rollup_aggs(), *extra)
    )
    return score_windows(windows, scoring)


def velocity(
    rows: DataFrame,
    keys: Sequence[str] = GOLD_KEYS,
    scoring: Scoring = Scoring(),
    time: str = "ingestion_timestamp",
    in_key_ranges: bool = False,
) -> DataFrame:
    """Compute measures and a score for each key and non-empty sliding window over ``time``."""
    windows = compute_indexed_windows(
        with_transaction_type(rows), keys, scoring, time, in_key_ranges=in_key_ranges
    )
    return _with_window_bounds(
        windows, keys, scoring, quarter_hour_start("first_quarter")
    )


def compute_streaming_velocity(
    rows: DataFrame,
    keys: Sequence[str] = GOLD_KEYS,
    scoring: Scoring = Scoring(),
    time: str = "ingestion_timestamp",
    slide_duration: str = SLIDE_DURATION,
) -> DataFrame:
    """Compute :func:`velocity` as a single aggregation, suitable for Structured Streaming.

    A window's state is evicted once the watermark (latest time minus allowed lateness) passes
    its end.
    """
    window = F.window(
        "instant", f"{scoring.velocity_window_hours} hours", slide_duration
    )
    windows = (
        with_transaction_type(rows)
        .withColumn("instant", to_instant(time))
        .withWatermark("instant", f"{ALLOWED_LATENESS_HOURS} hours")
        .groupBy(*keys, window)
        .agg(*activity_aggs(scoring))
    )
    return _with_window_bounds(
        score_windows(windows, scoring), keys, scoring, from_instant("window.start")
    )


def compute_hourly_event_velocity(
    rows: DataFrame, keys: Sequence[str] = ("nameOrig",), scoring: Scoring = Scoring()
) -> DataFrame:
    """Compute hour-aligned event-time windows for a batch or streaming DataFrame.

    Event times are whole hours, so the windows starting 15, 30 and 45 minutes before an hour
    contain the same rows as the one starting on it. Computing only that window takes a quarter of
    the shuffle, state and storage. Rows without an event time are dropped.
    """
    return compute_streaming_velocity(
        with_event_time(rows), keys, scoring, "event_time", "1 hour"
    )


def expand_to_quarter_hours(hourly_windows: DataFrame) -> DataFrame:
    """Expand each :func:`compute_hourly_event_velocity` window into its four equivalent windows."""
    bounds = {
        bound: col(bound) - col("earlier") for bound in ("window_start", "window_end")
    }
    return (
        hourly_windows.withColumn("earlier", expr(WINDOW_START_OFFSETS))
        .withColumns(bounds)
        .drop("earlier")
    )


def event_time_velocity(
    rows: DataFrame, keys: Sequence[str] = ("nameOrig",), scoring: Scoring = Scoring()
) -> DataFrame:
    """Compute :func:`velocity` by event time instead of ingestion time."""
    return expand_to_quarter_hours(compute_hourly_event_velocity(rows, keys, scoring))


def trailing_velocity(rows: DataFrame, scoring: Scoring = Scoring()) -> DataFrame:
    """Score each row by its sender's activity in the trailing window, without using labels."""
    history = compute_trailing_activity(
        rows, ["nameOrig"], "ingestion_timestamp", scoring
    )
    with_history = join_summary(rows, history, ["nameOrig", "ingestion_timestamp"])
    return with_history.withColumn("fraud_score", fraud_score("high_value_count"))


def compute_trailing_activity(
    rows: DataFrame, keys: Sequence[str], time: str, scoring: Scoring = Scoring()
) -> DataFrame:
    """Compute the trailing row count, total amount and high-value count per key and ``time``.

    Time is split into blocks of one window length. A window ending at a given offset covers the
    current block up to that offset and the previous block after it. Both parts are running sums
    over one row per timestamp, so each window partition holds at most two blocks of a key.
    """
    window_micros = scoring.velocity_window_hours * _MICROS_PER_HOUR
    micros = col("micros")
    offset = col("offset")
    is_carryover = col("carried")
    timestamp_totals = (
        rows.groupBy(*keys, time)
        .agg(
            count("*").alias("tx_count"),
            F.sum(to_cents("amount")).alias("cents"),
            count_if(col("amount") >= scoring.high_value_threshold).alias(
                "high_value_count"
            ),
        )
        .withColumn("micros", to_micros(time))
        .withColumn("offset", pmod(micros, lit(window_micros)))
        .withColumn("carried", explode(lit([False, True])))
        .withColumn(
            "block", micros - offset + when(is_carryover, window_micros).otherwise(0)
        )
    )
    block_window = Window.partitionBy(*keys, "block").rowsBetween(
        Window.unboundedPreceding, 0
    )
    prefix_window = block_window.orderBy(offset, is_carryover)
    suffix_window = block_window.orderBy(offset.desc(), is_carryover)

    def trailing_sum(measure: str) -> Column:
        return sum_if(~is_carryover, measure).over(prefix_window) + sum_if(
            is_carryover, measure
        ).over(suffix_window)

    history = timestamp_totals.select(
        *keys,
        time,
        is_carryover,
        trailing_sum("tx_count").alias("tx_count"),
        from_cents(trailing_sum("cents")).alias("total_amount"),
        trailing_sum("high_value_count").alias("high_value_count"),
    )
    return history.filter(~is_carryover).drop("carried")


def compute_fan_in_velocity(
    transfers: DataFrame,
    scoring: Scoring = Scoring(),
    min_senders: int = MIN_FAN_IN_SENDERS,
) -> DataFrame:
    """Compute sliding windows per recipient, flagging ``min_senders`` or more distinct senders."""
    window = F.window(
        "ingestion_timestamp", f"{scoring.velocity_window_hours} hours", SLIDE_DURATION
    )
    windows = transfers.groupBy("nameDest", window).agg(
        count_distinct("nameOrig").alias("sender_count"),
        count("*").alias("tx_count"),
        money_sum("amount").alias("total_amount"),
        count_if(is_fraud()).alias("fraud_count"),
    )
    return windows.select(
        "nameDest",
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        "sender_count",
        "tx_count",
        "total_amount",
        "fraud_count",
        (col("sender_count") >= min_senders).alias("is_fan_in"),
    )


def _with_window_bounds(
    windows: DataFrame, keys: Sequence[str], scoring: Scoring, start: Column
) -> DataFrame:
    bounds = {
        "window_start": start,
        "window_end": start + hours(scoring.velocity_window_hours),
    }
    return windows.withColumns(bounds).select(*keys, *WINDOW_COLUMNS)
