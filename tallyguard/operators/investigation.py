"""Account-level queries for fraud investigations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    size,
    struct,
    to_date,
    when,
)

from tallyguard.functions.accounts import masked_id
from tallyguard.functions.clock import event_time, has_event_time
from tallyguard.functions.columns import sum_if, integer_divide
from tallyguard.functions.money import from_cents, to_cents
from tallyguard.functions.scores import is_fraud
from tallyguard.operators.changes import VERSION_ORDER, latest_versions
from tallyguard.operators.cleaning import RECEIVED, SENT, on_both_sides, with_event_date
from tallyguard.operators.joins import join_summary, prefilter_by_keys
from tallyguard.operators.velocity import compute_trailing_activity
from tallyguard.settings import HIGH_VALUE_THRESHOLD, Scoring
from tallyguard.sources.schema import ACCOUNT_COLUMNS, BUSINESS_KEY

CASH_OUT_HOURS = 24


def account_profiles(silver: DataFrame) -> DataFrame:
    """Aggregate sent and received activity, counterparties and fraud counts per account.

    Rows are pre-aggregated by account pair. Counting an account's pairs then gives its distinct
    counterparties, and a hot account is spread across those pairs in the large shuffle.
    """
    pair_totals = silver.groupBy(*ACCOUNT_COLUMNS).agg(
        count("*").alias("tx_count"),
        F.sum(to_cents("amount")).alias("cents"),
        lit(1).alias("partners"),
        count_if(is_fraud()).alias("fraud_count"),
        F.min("ingestion_timestamp").alias("first_seen"),
        F.max("ingestion_timestamp").alias("last_seen"),
    )
    return (
        on_both_sides(pair_totals)
        .groupBy("account")
        .agg(
            _sum_for_side(SENT, "tx_count").alias("sent_count"),
            from_cents(_sum_for_side(SENT, "cents")).alias("sent_amount"),
            _sum_for_side(SENT, "partners").alias("recipients"),
            _sum_for_side(SENT, "fraud_count").alias("fraud_sent"),
            _sum_for_side(RECEIVED, "tx_count").alias("received_count"),
            from_cents(_sum_for_side(RECEIVED, "cents")).alias("received_amount"),
            _sum_for_side(RECEIVED, "partners").alias("senders"),
            _sum_for_side(RECEIVED, "fraud_count").alias("fraud_received"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def lookup_account_activity(silver: DataFrame, lookups: DataFrame) -> DataFrame:
    """Aggregate masked activity for each lookup, given as a cleartext ID and a date range.

    Rows are prefiltered to the requested accounts before the first shuffle. Lookups then join to
    daily totals rather than individual rows, so a hot account costs no more than any other. A
    null date leaves that end of the range unbounded.
    """
    requests = lookups.withColumn("masked_id", masked_id("account_id"))
    account_rows = on_both_sides(silver).withColumnRenamed("account", "masked_id")
    daily_totals = (
        prefilter_by_keys(account_rows, requests, ["masked_id"], lookups.count())
        .groupBy("masked_id", "transaction_date", "side")
        .agg(count("*").alias("tx_count"), F.sum(to_cents("amount")).alias("cents"))
    )
    in_range = expr(
        "transaction_date BETWEEN coalesce(from_date, transaction_date) "
        "AND coalesce(to_date, transaction_date)"
    )
    return (
        join_summary(requests, daily_totals, ["masked_id"], "left", also=in_range)
        .groupBy("lookup_id", "masked_id")
        .agg(
            _sum_for_side(SENT, "tx_count").alias("sent_count"),
            from_cents(_sum_for_side(SENT, "cents")).alias("sent_amount"),
            _sum_for_side(RECEIVED, "tx_count").alias("received_count"),
            from_cents(_sum_for_side(RECEIVED, "cents")).alias("received_amount"),
        )
    )


def cash_out_matches(rows: DataFrame, within_hours: int = CASH_OUT_HOURS) -> DataFrame:
    """Return transfers whose recipient withdrew the same amount at most ``within_hours`` later.

    A bucketed range join avoids pairing individual transfers and withdrawals. Withdrawals are
    counted per hour, and each time bucket collects its own counts and those of the next bucket,
    so each transfer joins to one short array.
    """
    timed_rows = rows.filter(has_event_time())
    step = col("step")
    bucket = integer_divide(step, within_hours + 1)
    withdrawals = (
        timed_rows.filter(col("type") == "CASH_OUT")
        .groupBy(col("nameOrig").alias("nameDest"), "amount", "step")
        .agg(count("*").alias("tx_count"), count_if(is_fraud()).alias("fraud_count"))
        .withColumn("block", explode(array(bucket - 1, bucket)))
        .groupBy("nameDest", "amount", "block")
        .agg(collect_list(struct("step", "tx_count", "fraud_count")).alias("nearby"))
    )
    transfers = timed_rows.filter(col("type") == "TRANSFER").withColumn("block", bucket)
    matches = col("matches")
    return (
        join_summary(transfers, withdrawals, ["nameDest", "amount", "block"])
        .withColumn(
            "matches",
            F.filter("nearby", lambda x: (x.step - step).between(0, within_hours)),
        )
        .filter(size(matches) > 0)
        .select(
            *rows.columns,
            aggregate(matches.tx_count, expr("0L"), lambda a, b: a + b).alias(
                "match_count"
            ),
            array_min(matches.step).alias("first_cash_out_step"),
            (array_max(matches.fraud_count) > 0).alias("cash_out_fraud"),
        )
    )


def detect_split_payments(silver: DataFrame, scoring: Scoring = Scoring()) -> DataFrame:
    """Detect structuring: small payments totalling a high value within a trailing one-hour window.

    Results are grouped by sender, recipient and date. Each window ends at a payment, has an
    exclusive start, and is assigned to its end date. Resent transactions are deduplicated.

    If there is an ``event_time`` column, it supplies the payment time and distinguishes otherwise
    identical payments. Rows where it is null, or before the calendar start after a clock reset,
    are dropped. Without that column, each business key is one transaction, timestamped by its
    first ingestion.
    """
    threshold = scoring.high_value_threshold
    below_threshold = silver.filter(col("amount") < threshold)
    if "event_time" in silver.columns:
        timed_rows = below_threshold.filter(col("event_time") >= event_time(lit(1)))
        payments = timed_rows.select(
            *BUSINESS_KEY, col("event_time").alias("paid_at")
        ).distinct()
    else:
        payments = below_threshold.groupBy(*BUSINESS_KEY).agg(
            F.min("ingestion_timestamp").alias("paid_at")
        )
    return (
        compute_trailing_activity(payments, ACCOUNT_COLUMNS, "paid_at", scoring)
        .filter(col("total_amount") >= threshold)
        .groupBy(to_date("paid_at").alias("transaction_date"), *ACCOUNT_COLUMNS)
        .agg(
            count("*").alias("window_count"),
            F.max("tx_count").alias("most_parts"),
            F.max("total_amount").alias("largest_sum"),
        )
    )


def detect_pass_through_days(
    rows: DataFrame, min_received: float = HIGH_VALUE_THRESHOLD, tolerance: float = 0.1
) -> DataFrame:
    """Find event dates on which an account's outflow roughly matches its incoming transfers.

    Outflow covers transfers and withdrawals at or after the hour of the day's first inflow. The
    totals may differ by ``tolerance`` times the received amount. Resent transactions are
    deduplicated to their latest version, and self-transactions are excluded.
    """
    is_inflow = col("side") == RECEIVED
    is_outflow = col("side") == SENT
    latest = latest_versions(rows.select(*BUSINESS_KEY, *VERSION_ORDER, "type"))
    movements = latest.filter(
        "type IN ('TRANSFER', 'CASH_OUT') AND nameOrig != nameDest"
    )
    group_cols = ["account", "event_date"]
    first_inflow = F.min(when(is_inflow, col("step"))).over(
        Window.partitionBy(*group_cols)
    )
    received = col("received_amount")
    sent = col("sent_amount")
    return (
        on_both_sides(with_event_date(movements))
        .filter(is_outflow | (col("type") == "TRANSFER"))
        .groupBy(*group_cols, "side", "step")
        .agg(
            count("*").alias("tx_count"),
            F.sum(to_cents("amount")).alias("cents"),
            count_if(is_fraud()).alias("fraud_count"),
        )
        .withColumn("first_inflow", first_inflow)
        .filter("step >= first_inflow")
        .groupBy(*group_cols)
        .agg(
            _sum_for_side(RECEIVED, "tx_count").alias("received_count"),
            from_cents(_sum_for_side(RECEIVED, "cents")).alias("received_amount"),
            _sum_for_side(SENT, "tx_count").alias("sent_count"),
            from_cents(_sum_for_side(SENT, "cents")).alias("sent_amount"),
            F.sum("fraud_count").alias("fraud_count"),
        )
        .filter(
            (received >= min_received)
            & (F.abs(sent - received) <= tolerance * received)
        )
    )


def _sum_for_side(side: int, measure: str) -> Column:
    return sum_if(col("side") == side, measure)
