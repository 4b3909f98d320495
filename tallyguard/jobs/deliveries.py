"""Process one delivery end to end: bronze ingestion, validation, silver merge and gold refresh."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, collect_set, lit

from tallyguard.functions.clock import event_day
from tallyguard.jobs import merges
from tallyguard.jobs.gold import refresh_event_days
from tallyguard.jobs.silver import get_active_rules
from tallyguard.operators.changes import exclude_steps, restated_steps
from tallyguard.operators.cleaning import INSERT, to_silver
from tallyguard.operators.joins import join_summary
from tallyguard.operators.masking import mask_accounts
from tallyguard.operators.quality import (
    load_verdicts,
    build_rule_report,
    apply_drop_rules,
)
from tallyguard.session import run_writes_concurrently
from tallyguard.sources.catalog import (
    BRONZE_BY_DELIVERY,
    DELIVERY_RULE_OUTCOMES,
    DELIVERY_VALIDATION_RESULTS,
    EVENT_DAY,
    MERGED_SILVER,
)
from tallyguard.sources.lake import Lake
from tallyguard.sources.tables import LOAD_ID, Table

log = logging.getLogger(__name__)

MERGE_MODES = ("insert", "upsert", "restate")
# For duplicate keys within a delivery, an upsert keeps the row that sorts highest on these columns.
DELIVERY_ORDER = ("ingestion_timestamp", "isFraud", "type")
# Load id assigned to the existing rows of a batch-built table when it is migrated for merges.
REBUILT = "rebuilt"


class MergeResult(NamedTuple):
    """Checked and violating row counts per rule, and the rejected files with their failed rule."""

    rule_outcomes: DataFrame
    refused_files: DataFrame


def merge_delivery(
    lake: Lake, delivery: DataFrame, load_id: str, mode: str = "upsert"
) -> MergeResult:
    """Append a delivery to bronze, merge it into silver, and refresh gold for its event dates.

    If any row violates a fail rule, its entire file is rejected; other files are still processed.
    ``insert`` adds new business keys, ``upsert`` also updates existing rows with newer ones, and
    ``restate`` replaces the delivered hours, except those that appear in a rejected file.

    Every step is idempotent for a given ``load_id``, so a failed run can be retried. Reusing a
    load id for a different delivery raises an error before anything is written.
    """
    if mode not in MERGE_MODES:
        raise ValueError(f"mode must be one of {MERGE_MODES}")
    bronze = _append_to_bronze(lake, delivery, load_id)
    rules = get_active_rules(lake.settings)
    load_filter = {LOAD_ID: [load_id]}
    outcomes_table = lake.table(DELIVERY_RULE_OUTCOMES)
    validation_table = lake.table(DELIVERY_VALIDATION_RESULTS)
    run_writes_concurrently(
        lake.spark,
        lambda: outcomes_table.put_load(build_rule_report(bronze, rules), load_id),
        lambda: validation_table.put_load(load_verdicts(bronze, rules), load_id),
    )
    rejected_files = validation_table.read(load_filter).filter(
        "failed_rule IS NOT NULL"
    )
    rejections_by_rule = dict(rejected_files.groupBy("failed_rule").count().collect())
    for rule, file_count in rejections_by_rule.items():
        log.warning(
            "%s refuses %d files of %s; see %s",
            rule,
            file_count,
            load_id,
            validation_table.name,
        )

    rejected_names = rejected_files.select("source_file")
    if sum(rejections_by_rule.values()) <= merges.MAX_BROADCAST_KEYS:
        # Spark only knows the unfiltered size of the results, and might shuffle the delivery.
        rejected_names = broadcast(rejected_names)
    accepted = join_summary(
        apply_drop_rules(bronze, rules), rejected_names, ["source_file"], "left_anti"
    )
    silver = to_silver(
        accepted, lake.settings.scoring.high_value_threshold, unmasked=True
    )
    table = lake.table(MERGED_SILVER)
    _ensure_merge_partitioning(
        table, {EVENT_DAY: event_day(), "delta_operation": lit(INSERT)}
    )
    if mode == "insert":
        merges.insert_new(table, silver, load_id, unmasked=True)
    elif mode == "upsert":
        merges.upsert_latest(table, silver, load_id, DELIVERY_ORDER, unmasked=True)
    else:
        rejected_steps = restated_steps(
            join_summary(bronze, rejected_names, ["source_file"], "left_semi")
        )
        steps = exclude_steps(restated_steps(bronze), rejected_steps)
        merges.replace_steps(table, steps, mask_accounts(silver), load_id)

    refresh_event_days(lake, bronze.agg(collect_set(event_day())).first()[0])
    return MergeResult(outcomes_table.read(load_filter), rejected_files)


def _append_to_bronze(lake: Lake, delivery: DataFrame, load_id: str) -> DataFrame:
    """Write the delivery to bronze unless it is already loaded, and return the stored rows."""
    bronze = lake.table(BRONZE_BY_DELIVERY)
    _ensure_merge_partitioning(bronze, {})
    stored_count = bronze.require_within_load(delivery, load_id)
    if not stored_count:
        bronze.put_load(delivery, load_id)
    elif stored_count != delivery.count():
        raise ValueError(f"{bronze.name} already holds fewer rows as load {load_id!r}")
    return bronze.read({LOAD_ID: [load_id]}).drop(LOAD_ID)


def _ensure_merge_partitioning(
    table: Table, extra_columns: Mapping[str, Column]
) -> None:
    """Run a one-time migration of a batch-built table to the partition layout merges require."""
    if table.exists() and not table.has_layout():
        df = table.read().drop("processed_timestamp")
        table.overwrite(df.withColumns({**extra_columns, LOAD_ID: lit(REBUILT)}))
