"""Apply silver validation and data quality rules to transactions and report the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyguard.jobs.quality import (
    load_files_atomically,
    run_rule_sets,
    split_by_drop_rules,
)
from tallyguard.operators import quality
from tallyguard.operators.cleaning import get_rejected_rows
from tallyguard.operators.rules import (
    DROP,
    INTAKE_RULES,
    load_rules,
    select_rules,
    filter_rules_by_action,
)
from tallyguard.sources.catalog import (
    LOAD_VALIDATION_RESULTS,
    QUARANTINE,
    RULE_OUTCOMES,
)
from tallyguard.sources.inputs import INCOMING, read_bronze, read_input
from tallyguard.sources.lake import Lake
from tallyguard.sources.tables import LOAD_ID


def silver_gate_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze rows rejected by silver validation, with the checks they failed.

    This explains the difference between bronze and silver row by row, for feedback to the source.
    """
    return get_rejected_rows(read_bronze(spark, data_dir))


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows checked and the violations for each silver rule, in rule order.

    This is a dry run of the rule file on bronze: violations neither drop rows nor raise. Each rule
    is evaluated only on rows that passed the preceding drop rules.
    """
    return quality.build_rule_report(read_bronze(spark, data_dir), load_rules())


def quality_survivors_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the drop rules and tag each remaining row with the warning rules it violates.

    Downstream consumers can then decide which flagged rows to use. The number of rows removed by
    each drop rule is logged.
    """
    rules = load_rules()
    valid_df = quality.apply_rules(
        read_bronze(spark, data_dir), filter_rules_by_action(rules, DROP)
    )
    return quality.tag_warnings(valid_df, rules)


def quality_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and quarantined rows separately, and return the latter with their failed rules.

    Every bronze row is written to exactly one of the two tables, so an audit can account for it.
    """
    lake = Lake.fresh(spark, "quarantine")
    split_by_drop_rules(lake, read_bronze(spark, data_dir), load_rules())
    return lake.table(QUARANTINE).read()


def quality_fail_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each file in the incoming delivery atomically.

    One invalid fraud label makes its entire file suspect, but should not block other files.
    Returns one row per file, with the committed row count or the rule that rejected it.
    """
    lake = Lake.fresh(spark, "fail_gate")
    incoming_df = read_bronze(spark, data_dir, INCOMING)
    load_files_atomically(lake, incoming_df, select_rules(load_rules(), INTAKE_RULES))
    return lake.table(LOAD_VALIDATION_RESULTS).read().drop("checksum", LOAD_ID)


def quality_configured_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the user-defined rule sets in ``quality_rules`` and return each rule's outcome.

    Teams can add checks without changing code. All rule sets run in a single pass over bronze, and
    a condition that cannot be evaluated raises ``InvalidRuleError`` with the rule's name.
    """
    lake = Lake.fresh(spark, "configured_rules")
    rule_sets = quality.read_rule_sets(read_input(spark, data_dir, "quality_rules"))
    run_rule_sets(lake, read_bronze(spark, data_dir), rule_sets)
    return lake.table(RULE_OUTCOMES).read()


def quality_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each silver rule's violation rate by ingestion date, including null outcomes.

    A source that starts sending nulls in a field violates no warning rule, but shows up here. Each
    rule is evaluated on all rows, independently of the preceding rules.
    """
    return quality.compute_daily_violation_rates(
        read_bronze(spark, data_dir), load_rules()
    )
