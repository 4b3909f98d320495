"""Data quality checks for streaming queries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from tallyguard.functions.clock import hour_start
from tallyguard.functions.columns import sum_if
from tallyguard.operators.quality import (
    check_rules,
    failed_rule,
    build_rule_report,
    apply_drop_rules,
)
from tallyguard.operators.rules import DROP, FAIL, Rule, filter_rules_by_action
from tallyguard.sources import catalog
from tallyguard.sources.lake import Lake
from tallyguard.sources.tables import LOAD_ID, TableSpec
from tallyguard.streaming.sinks import MicroBatch, for_each_batch

ACCEPTED = replace(
    catalog.ACCEPTED,
    name="stream_accepted",
    partition_by=catalog.LOAD_PARTITION_COLUMNS,
)
QUARANTINE = replace(
    catalog.QUARANTINE,
    name="stream_quarantined",
    partition_by=catalog.LOAD_PARTITION_COLUMNS,
)
RULE_METRICS = TableSpec(
    "stream_rule_metrics",
    "audit",
    "Rule counters per batch and ingestion hour",
    catalog.LOAD_PARTITION_COLUMNS,
)


def start_rule_monitor(
    lake: Lake, bronze: DataFrame, rules: Sequence[Rule]
) -> StreamingQuery:
    """Apply drop rules and record hourly metrics for every rule. Fail rules are not enforced."""

    def monitor_batch(batch: MicroBatch) -> None:
        df = batch.rows.withColumn("ingestion_hour", hour_start("ingestion_timestamp"))
        metrics_df = build_rule_report(df, rules, by=["ingestion_hour"])
        batch.put_all(
            {ACCEPTED: apply_drop_rules(batch.rows, rules), RULE_METRICS: metrics_df}
        )

    return for_each_batch(lake, bronze, RULE_METRICS.name, monitor_batch)


def read_hourly_metrics(
    lake: Lake, rule_names_by_alias: Mapping[str, str]
) -> DataFrame:
    """Return hourly input and retained row counts, plus a violation count for each given rule."""
    violation_count = col("rows_violating")
    rows_in = F.sum(when(col("rule_no") == 1, col("rows_checked")))
    rows_dropped = sum_if(col("action") == DROP, violation_count)
    rule_aggs = [
        F.sum(when(col("rule_name") == rule_name, violation_count)).alias(alias)
        for alias, rule_name in rule_names_by_alias.items()
    ]
    grouped = lake.table(RULE_METRICS).read().groupBy("ingestion_hour")
    return grouped.agg(
        rows_in.alias("rows_in"),
        (rows_in - rows_dropped).alias("rows_kept"),
        *rule_aggs,
    )


def start_rule_gate(
    lake: Lake, bronze: DataFrame, rules: Sequence[Rule], quarantine: bool = False
) -> StreamingQuery:
    """Apply drop rules, and fail the query before writing a batch that violates a fail rule.

    Restart with ``quarantine=True`` to resume from that batch and quarantine the failing rows.
    """

    def enforce_rules(batch: MicroBatch) -> None:
        filtered_df = apply_drop_rules(batch.rows, rules)
        if quarantine:
            flagged_df = batch.rows.withColumn("failed_rule", failed_rule(rules))
            valid_df = filtered_df.filter(failed_rule(rules).isNull())
            batch.put_all(
                {
                    ACCEPTED: valid_df,
                    QUARANTINE: flagged_df.filter("failed_rule IS NOT NULL"),
                }
            )
        else:
            check_rules(batch.rows, filter_rules_by_action(rules, DROP, FAIL))
            batch.put(ACCEPTED, filtered_df)

    template_df = bronze.withColumns({"failed_rule": lit(""), LOAD_ID: lit("")})
    lake.table(QUARANTINE).create(template_df.schema)
    return for_each_batch(lake, bronze, ACCEPTED.name, enforce_rules)
