"""Table specifications for the lake: names, descriptions and storage layouts."""

from __future__ import annotations

from dataclasses import replace

from tallyguard.sources.tables import LOAD_ID, TableSpec

EVENT_DAY = "event_day"
DATE_PARTITION_COLUMNS = ("transaction_date",)
LOAD_PARTITION_COLUMNS = (LOAD_ID,)
GOLD_CLUSTER_COLUMNS = ("transaction_type", "transaction_date")

BRONZE = TableSpec("transactions_raw", "bronze", "Source records as they were ingested")
BRONZE_BY_DELIVERY = replace(BRONZE, partition_by=LOAD_PARTITION_COLUMNS)
CORRUPT_LINES = TableSpec(
    "corrupt_lines", "quarantine", "CSV lines that do not fit the schema"
)

ACCEPTED = TableSpec(
    "transactions_accepted", "bronze", "Bronze rows that passed the rules"
)
QUARANTINE = TableSpec(
    "transactions_quarantined", "quarantine", "Bronze rows that broke a rule"
)
ACCEPTED_BY_DELIVERY = replace(ACCEPTED, partition_by=LOAD_PARTITION_COLUMNS)
LOAD_VALIDATION_RESULTS = TableSpec(
    "load_verdicts", "audit", "Whether each file was accepted", LOAD_PARTITION_COLUMNS
)
DELIVERY_VALIDATION_RESULTS = replace(LOAD_VALIDATION_RESULTS, name="delivery_verdicts")
RULE_OUTCOMES = TableSpec(
    "rule_outcomes", "audit", "Rows checked and violating per rule"
)
DELIVERY_RULE_OUTCOMES = replace(
    RULE_OUTCOMES, name="delivery_rule_outcomes", partition_by=LOAD_PARTITION_COLUMNS
)
REFRESH_LOG = TableSpec(
    "refresh_log", "audit", "What each layer held after each refresh"
)
TOKEN_MAP = TableSpec(
    "account_tokens", "restricted", "Clear account ids with their tokens"
)

SILVER = TableSpec(
    "transactions_clean", "silver", "Valid transactions with masked account ids"
)
SILVER_BY_DELIVERY = replace(SILVER, partition_by=LOAD_PARTITION_COLUMNS)
# The event day is derived from the business key, so a merge reads only the affected partitions.
MERGED_SILVER = replace(
    SILVER, partition_by=(EVENT_DAY, LOAD_ID), sort_by=("nameOrig",)
)
SILVER_CHANGES = TableSpec(
    "silver_changes", "silver", "Records inserted, deleted or updated"
)
SILVER_REPLICA = TableSpec(
    "silver_replica", "silver", "A copy fed by changes", (EVENT_DAY,)
)

VELOCITY = TableSpec(
    "fraud_velocity_metrics",
    "gold",
    "Sliding-window activity and score per sender",
    DATE_PARTITION_COLUMNS,
)
DAILY_REPORT = TableSpec(
    "daily_fraud_report",
    "gold",
    "Fraud figures per date and type",
    DATE_PARTITION_COLUMNS,
    few_rows=True,
)
EVENT_DATE_REPORT = replace(
    DAILY_REPORT, name="daily_fraud_report_by_event", partition_by=("event_date",)
)
EVENT_DATE_VELOCITY = replace(
    VELOCITY, name="fraud_velocity_metrics_by_event", partition_by=("event_date",)
)
DAILY_SUMMARY = TableSpec(
    "daily_fraud_summary", "gold", "Main fraud figures per date and type"
)
HOURLY_TOTALS = TableSpec(
    "hourly_totals", "gold", "Totals per step and type", (EVENT_DAY,), few_rows=True
)
SENDER_SKETCHES = TableSpec(
    "sender_sketches", "gold", "A sketch of each date's distinct senders"
)


def apply_layout(spec: TableSpec, layout: str) -> TableSpec:
    """Return a gold table spec unchanged, or clustered by type and date instead of partitioned."""
    if layout == "clustered":
        return replace(spec, partition_by=(), cluster_by=GOLD_CLUSTER_COLUMNS)
    return spec
