"""Build the silver table from bronze."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from tallyguard.operators.cleaning import (
    VALID_ROW_CONDITION,
    with_processing_metadata,
    to_silver,
)
from tallyguard.operators.quality import apply_rules, check_rules, apply_drop_rules
from tallyguard.operators.rules import (
    DROP,
    FAIL,
    Rule,
    load_rules,
    filter_rules_by_action,
)
from tallyguard.settings import Settings
from tallyguard.sources.catalog import BRONZE_BY_DELIVERY, SILVER, SILVER_BY_DELIVERY
from tallyguard.sources.lake import Lake
from tallyguard.sources.tables import LOAD_ID


class PublishResult(NamedTuple):
    """The silver row count after publishing and the outcome of each rule."""

    row_count: int
    outcomes: list[Row]


def get_active_rules(settings: Settings) -> list[Rule]:
    """Return all rules if ``validate_silver`` is set, else the valid-row filter and fail rules."""
    rules = load_rules(settings.rules_file)
    if settings.validate_silver:
        return rules
    return [
        Rule("silver_gate", VALID_ROW_CONDITION, DROP),
        *filter_rules_by_action(rules, FAIL),
    ]


def refresh_silver(lake: Lake, bronze_name: str) -> int:
    """Overwrite silver with the named table's cleaned, masked rows and return the row count."""
    threshold = lake.settings.scoring.high_value_threshold
    return lake.table(SILVER).overwrite(
        to_silver(lake.spark.table(bronze_name), threshold)
    )


def append_new_deliveries(lake: Lake) -> int:
    """Append the bronze deliveries not yet in silver and return the number of rows added.

    Stored deliveries are immutable, so this incremental load is equivalent to a full rebuild.
    """
    bronze = lake.table(BRONZE_BY_DELIVERY)
    silver = lake.table(SILVER_BY_DELIVERY)
    new_rows = bronze.read({LOAD_ID: bronze.loads() - silver.loads()})
    if lake.settings.validate_silver:
        new_rows = apply_rules(new_rows, load_rules(lake.settings.rules_file))
    return silver.replace_partitions(
        to_silver(new_rows, lake.settings.scoring.high_value_threshold)
    )


def publish_validated(lake: Lake, bronze: DataFrame) -> PublishResult:
    """Validate bronze against the configured rules and overwrite silver.

    Rules are checked before anything is written, so a failed rule leaves silver unchanged.
    They run before the valid-row filter, which would otherwise hide most of what they warn about.
    """
    rules = load_rules(lake.settings.rules_file)
    outcomes = check_rules(bronze, rules)
    silver = to_silver(
        apply_drop_rules(bronze, rules), lake.settings.scoring.high_value_threshold
    )
    return PublishResult(
        lake.table(SILVER).overwrite(with_processing_metadata(silver)), outcomes
    )
