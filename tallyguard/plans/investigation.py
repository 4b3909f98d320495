"""Fraud investigation queries for alert cases, transactions, accounts and transfer networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyguard.functions.scores import is_fraud
from tallyguard.operators import alerts, flows, investigation, rings
from tallyguard.operators.cleaning import clean, get_valid_transfers, to_unmasked_silver
from tallyguard.operators.masking import mask_accounts
from tallyguard.operators.velocity import velocity
from tallyguard.sources.inputs import read_bronze, read_input
from tallyguard.sources.schema import BUSINESS_KEY, CORE_FIELDS


def alert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each account's overlapping suspicious windows into cases.

    A single burst flags several windows but should be reviewed once. Returns one row per masked
    sender and case, with each transaction counted once.
    """
    cases_df = alerts.fold_into_cases(to_unmasked_silver(read_bronze(spark, data_dir)))
    return mask_accounts(cases_df, ["nameOrig"])


def top_suspicious_accounts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily review queue of the 20 accounts with the most suspicious windows.

    The queue is capped because analyst capacity is limited. Ties are broken by amount, descending.
    """
    velocity_df = velocity(to_unmasked_silver(read_bronze(spark, data_dir)))
    accounts_df = mask_accounts(
        alerts.suspicious_accounts_by_day(velocity_df), ["nameOrig"]
    )
    return alerts.build_review_queue(accounts_df)


def suspicious_window_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver transactions that fall within suspicious velocity windows.

    Analysts use these to drill down into an alert. Each transaction includes the count and maximum
    score of its suspicious windows.
    """
    flagged_df = alerts.transactions_behind_alerts(
        to_unmasked_silver(read_bronze(spark, data_dir))
    )
    return mask_accounts(flagged_df).select(
        *CORE_FIELDS, "ingestion_timestamp", "suspicious_windows", "top_score"
    )


def transfer_cash_out_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers whose recipient cashes out the same amount within 24 hours.

    Stolen funds are typically transferred and then withdrawn. Returns one row per matched transfer,
    with the number of matching cash-outs and the step of the earliest.
    """
    clean_df = clean(read_bronze(spark, data_dir)).select(
        *BUSINESS_KEY, "isFraud", "type"
    )
    return investigation.cash_out_matches(clean_df).drop("type")


def split_payments(
    spark: SparkSession, data_dir: str, table: str = "transactions_timed"
) -> DataFrame:
    """Detect high-value totals sent to one recipient within an hour as below-threshold payments.

    The velocity score counts only high-value rows, so splitting a payment evades it. Returns one
    row per date and masked account pair. If ``table`` has no ``event_time``, ingestion time is
    used, and equal payments within one step are indistinguishable from resent duplicates.
    """
    pairs_df = investigation.detect_split_payments(
        to_unmasked_silver(read_input(spark, data_dir, table))
    )
    return mask_accounts(pairs_df)


def pass_through_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect accounts that receive a high-value total and forward nearly all of it the same day.

    This catches intermediaries that exact amount matching misses because they keep a fee or split
    the funds. Returns one row per masked account and event date.
    """
    pass_through_df = investigation.detect_pass_through_days(
        to_unmasked_silver(read_bronze(spark, data_dir))
    )
    return mask_accounts(pass_through_df, ["account"])


def account_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each account's activity, counterparties and fraud counts as sender and recipient.

    This provides context for reviewing alerts. Returns one row per masked account.
    """
    profiles_df = investigation.account_profiles(
        to_unmasked_silver(read_bronze(spark, data_dir))
    )
    return mask_accounts(profiles_df, ["account"])


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by fraudulent transfers into rings (connected components).

    Alerts within one ring are best investigated together. Returns one row per account, with its
    ring's smallest account ID, size, transfer count and total amount.
    """
    return rings.find_rings(
        get_valid_transfers(read_bronze(spark, data_dir)).filter(is_fraud())
    )


def fraud_fund_tracing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every account reachable from a fraudulent transfer and the earliest step it is reached.

    These accounts may hold the stolen funds. Downstream transfers are traversed in chronological
    order to any depth, regardless of their own fraud label.
    """
    return flows.trace_funds(get_valid_transfers(read_bronze(spark, data_dir)))


def account_risk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk from known fraud recipients through the transfer graph.

    This ranks accounts that have no fraud label yet. Returns one row per account that sent or
    received a transfer; the risk scores sum to 1.
    """
    return flows.risk_rank(get_valid_transfers(read_bronze(spark, data_dir)))
