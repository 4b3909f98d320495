"""Streaming insert-only merge into silver by business key, with incremental updates to gold.

The first ingested row per key is kept, no matter how late a duplicate arrives. Rows are
deduplicated against the target table, so these queries are stateless.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, to_date
from pyspark.sql.streaming import StreamingQuery

from tallyguard.jobs.merges import insert_new
from tallyguard.jobs.silver import get_active_rules
from tallyguard.jobs.velocity_store import LIVE_VELOCITY, update_live_velocity
from tallyguard.operators.cleaning import VALID_ROW_CONDITION, to_silver
from tallyguard.operators.quality import (
    check_rules,
    failed_rule,
    build_rule_report,
    apply_drop_rules,
)
from tallyguard.operators.reports import build_gold_overview
from tallyguard.operators.rules import (
    DROP,
    FAIL,
    Rule,
    first_violation,
    filter_rules_by_action,
)
from tallyguard.sources import catalog
from tallyguard.sources.catalog import (
    LOAD_PARTITION_COLUMNS,
    DAILY_REPORT,
    MERGED_SILVER,
)
from tallyguard.sources.lake import Lake
from tallyguard.sources.rewrites import PartitionRewrites
from tallyguard.sources.tables import LOAD_ID, TableSpec
from tallyguard.streaming.report import prepare_report, update_report
from tallyguard.streaming.sinks import MicroBatch, for_each_batch

INTAKE_LOG = TableSpec(
    "merge_intake",
    "audit",
    "What the rules made of each date's rows",
    LOAD_PARTITION_COLUMNS,
)
RULE_OUTCOMES = replace(
    catalog.RULE_OUTCOMES,
    name="merge_rule_outcomes",
    partition_by=LOAD_PARTITION_COLUMNS,
)
QUARANTINE = replace(
    catalog.QUARANTINE, name="merge_quarantined", partition_by=LOAD_PARTITION_COLUMNS
)


def start_silver_merge(lake: Lake, bronze: DataFrame) -> StreamingQuery:
    """Insert valid rows with new keys into silver, applying rules if ``validate_silver`` is set."""

    def merge_batch(batch: MicroBatch) -> None:
        _insert(
            batch,
            _validate_batch(batch) if lake.settings.validate_silver else batch.rows,
        )

    return for_each_batch(lake, bronze, "silver_merge", merge_batch)


def start_merge_to_gold(lake: Lake, bronze: DataFrame) -> StreamingQuery:
    """Validate and merge each batch, then update the report and live velocity with the new rows."""

    def merge_and_update_gold(batch: MicroBatch) -> None:
        _insert(batch, _validate_batch(batch))
        inserted_df = batch.lake.table(MERGED_SILVER).read({LOAD_ID: [batch.load_id]})
        update_report(DAILY_REPORT, replace(batch, rows=inserted_df))
        update_live_velocity(batch.lake, inserted_df, batch.load_id)

    prepare_report(lake, to_silver(bronze), DAILY_REPORT)
    PartitionRewrites(LIVE_VELOCITY.versions(lake)).finish_interrupted()
    return for_each_batch(lake, bronze, "merge_to_gold", merge_and_update_gold)


def read_outcomes_by_date(lake: Lake) -> DataFrame:
    """Summarize the row outcomes of :func:`start_merge_to_gold` by ingestion date."""
    date_column = "transaction_date"
    count_columns = ("rejected_rows", "quarantined_rows", "admitted_rows")
    sum_aggs = [F.sum(column).alias(column) for column in count_columns]
    intake_df = lake.table(INTAKE_LOG).read().groupBy(date_column).agg(*sum_aggs)
    gold = build_gold_overview(
        lake.table(DAILY_REPORT).read(), LIVE_VELOCITY.read(lake), [date_column]
    )
    return (
        intake_df.join(gold, date_column, "left")
        .fillna(0)
        .selectExpr(
            date_column,
            "rejected_rows",
            "quarantined_rows",
            "admitted_rows - total_transactions AS resent_rows",
            "total_transactions",
            "total_volume",
            "fraud_transactions",
            "suspicious_rows",
        )
    )


def _insert(batch: MicroBatch, df: DataFrame) -> None:
    silver = to_silver(
        df, batch.lake.settings.scoring.high_value_threshold, unmasked=True
    )
    table = batch.lake.table(MERGED_SILVER)
    insert_new(table, silver, batch.load_id, one_per_key=True, unmasked=True)


def _validate_batch(batch: MicroBatch) -> DataFrame:
    """Record the batch's validation results and return the rows that pass.

    A row that violates a fail rule is quarantined if ``quarantine_failures`` is set. Otherwise it
    fails the query before any of the batch is written.
    """
    df = batch.rows
    rules = get_active_rules(batch.lake.settings)
    enforced_rules = [
        *filter_rules_by_action(rules, DROP, FAIL),
        Rule("silver_gate", VALID_ROW_CONDITION, DROP),
    ]
    action = first_violation([(rule, rule.action) for rule in enforced_rules], "admit")
    intake_df = df.groupBy(
        to_date("ingestion_timestamp").alias("transaction_date")
    ).agg(
        count_if(action == DROP).alias("rejected_rows"),
        count_if(action == FAIL).alias("quarantined_rows"),
        count_if(action == "admit").alias("admitted_rows"),
    )
    outputs = {INTAKE_LOG: intake_df, RULE_OUTCOMES: build_rule_report(df, rules)}
    if batch.lake.settings.quarantine_failures:
        flagged_df = df.withColumn("failed_rule", failed_rule(rules))
        outputs[QUARANTINE] = flagged_df.filter("failed_rule IS NOT NULL")
    else:
        check_rules(df, filter_rules_by_action(rules, DROP, FAIL))
    batch.put_all(outputs)
    return apply_drop_rules(df, rules).filter(failed_rule(rules).isNull())
