"""Late-arriving data handling and streaming deduplication."""

from __future__ import annotations

from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    expr,
    struct,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallyguard.functions.clock import event_time, hours, to_instant
from tallyguard.functions.scores import is_fraud
from tallyguard.operators.cleaning import VALID_ROW_CONDITION, with_event_time
from tallyguard.settings import ALLOWED_LATENESS_HOURS
from tallyguard.sources.catalog import LOAD_PARTITION_COLUMNS
from tallyguard.sources.lake import Lake
from tallyguard.sources.schema import BUSINESS_KEY
from tallyguard.sources.tables import TableSpec
from tallyguard.streaming.counters import keeping_counters
from tallyguard.streaming.sinks import MicroBatch, for_each_batch

DEDUPLICATED_TRANSACTIONS = TableSpec(
    "transactions_deduplicated",
    "bronze",
    "The first timely copy of each transaction",
    LOAD_PARTITION_COLUMNS,
)
LATE_ROWS = TableSpec(
    "late_transactions",
    "quarantine",
    "Rows behind the watermark",
    LOAD_PARTITION_COLUMNS,
)
LATENESS_LOG = TableSpec(
    "lateness_log",
    "audit",
    "Watermark and late rows per day and batch",
    LOAD_PARTITION_COLUMNS,
)


def timely(bronze: DataFrame) -> DataFrame:
    """Return valid rows ingested within the allowed lateness after their event time.

    The filter is evaluated per row, so it is independent of batch size, and a future-dated row
    cannot advance the watermark. Rejected rows are reported in the stream's ``too_early`` and
    ``too_late`` counters.
    """
    ingestion_ts = col("ingestion_timestamp")
    event_ts = col("event_time")
    too_early = ingestion_ts < event_ts
    too_late = ingestion_ts >= event_ts + hours(ALLOWED_LATENESS_HOURS)
    observed_df = with_event_time(bronze.filter(VALID_ROW_CONDITION)).observe(
        "arrivals",
        count_if(too_early).alias("too_early"),
        count_if(too_late).alias("too_late"),
    )
    return observed_df.filter(~too_early & ~too_late)


def start_dedup(lake: Lake, bronze: DataFrame) -> StreamingQuery:
    """Append the first on-time row per business key, evicting keys older than the watermark.

    ``dropDuplicates`` would send every duplicate of a key to one task, whereas an aggregation
    combines them before the shuffle. A key is new when its first and last batch times are equal.
    """
    non_key_columns = [
        column for column in bronze.columns if column not in BUSINESS_KEY
    ]
    deduplicated_df = (
        timely(bronze)
        .withColumns(
            {"instant": to_instant("event_time"), "batch_time": current_timestamp()}
        )
        .withWatermark("instant", f"{ALLOWED_LATENESS_HOURS} hours")
        .groupBy(*BUSINESS_KEY, "instant")
        .agg(
            F.min(
                struct(col("ingestion_timestamp").alias("_at"), *non_key_columns)
            ).alias("first"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .filter("is_new")
        .select(*BUSINESS_KEY, event_time().alias("event_time"), "first.*")
        .drop("_at")
    )

    def write_batch(batch: MicroBatch) -> None:
        batch.put(DEDUPLICATED_TRANSACTIONS, batch.rows)

    with keeping_counters(lake, DEDUPLICATED_TRANSACTIONS.name):
        return for_each_batch(
            lake, deduplicated_df, DEDUPLICATED_TRANSACTIONS.name, write_batch, "update"
        )


def start_late_row_diversion(lake: Lake, bronze: DataFrame) -> StreamingQuery:
    """Quarantine rows that a watermark would silently drop, and log daily lateness metrics.

    The watermark advances once per ingestion date, to the latest event time of all earlier dates
    minus the allowed lateness. It is derived from the persisted log, so it survives restarts and
    is the same whether a micro-batch covers part of a day or several days.
    """

    def quarantine_late_rows(batch: MicroBatch) -> None:
        dated_df = batch.rows.withColumn("batch_date", to_date("ingestion_timestamp"))
        df = with_event_time(dated_df)
        watermarked_df = df.withColumn(
            "watermark", _watermark_column(_get_max_step_by_date(batch.lake, df))
        )
        is_late = col("event_time") < col("watermark")
        metrics_df = watermarked_df.groupBy("batch_date", "watermark").agg(
            F.max("step").alias("newest_step"),
            count("*").alias("rows_in"),
            count_if(is_late).alias("late_rows"),
            count_if(is_late & is_fraud()).alias("late_fraud_rows"),
            F.min(when(is_late, col("event_time"))).alias("oldest_late_event"),
        )
        batch.put_all(
            {LATE_ROWS: watermarked_df.filter(is_late), LATENESS_LOG: metrics_df}
        )

    return for_each_batch(lake, bronze, LATE_ROWS.name, quarantine_late_rows)


def read_lateness_by_day(lake: Lake) -> DataFrame:
    """Aggregate the :func:`start_late_row_diversion` log to one row per ingestion date."""
    sum_aggs = [
        F.sum(column).alias(column)
        for column in ("rows_in", "late_rows", "late_fraud_rows")
    ]
    grouped = lake.table(LATENESS_LOG).read().groupBy("batch_date", "watermark")
    return grouped.agg(*sum_aggs, F.min("oldest_late_event").alias("oldest_late_event"))


def _get_max_step_by_date(lake: Lake, df: DataFrame) -> dict[date, int]:
    """Return the maximum step per ingestion date, across this batch and the lateness log."""
    steps_df = df.selectExpr("batch_date", "step AS newest_step")
    log_table = lake.table(LATENESS_LOG)
    if log_table.exists():
        steps_df = steps_df.unionByName(log_table.read().select(steps_df.columns))
    return dict(steps_df.groupBy("batch_date").max("newest_step").collect())


def _watermark_column(max_step_by_date: dict[date, int]) -> Column:
    """Return the watermark for a row's ``batch_date``, or null for the first date."""
    days = sorted(max_step_by_date)
    running_max_steps = accumulate((max_step_by_date[day] for day in days), max)
    entries = ", ".join(
        f"DATE '{day}', {step}" for day, step in zip(days[1:], running_max_steps)
    )
    previous_max_step = expr(f"CAST(map({entries}) AS map<date, int>)[batch_date]")
    return event_time(previous_max_step) - hours(ALLOWED_LATENESS_HOURS)
