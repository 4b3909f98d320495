"""Apply data quality rules to DataFrames. Counts for all rules are computed in a single pass."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    raise_error,
    struct,
    to_date,
    when,
)

from tallyguard.functions.columns import sum_if
from tallyguard.operators.rules import (
    DROP,
    FAIL,
    WARN,
    Rule,
    first_violation,
    violated_rule_names,
    filter_rules_by_action,
)
from tallyguard.sources.inputs import collect_config_rows

log = logging.getLogger(__name__)

# Maps each rule set name to its rules, keyed by rule ID in evaluation order.
RuleSets = Mapping[str, Mapping[int, Rule]]

_OUTCOME_FIELDS = (
    "rule_name string, action string, rows_checked bigint, rows_violating bigint"
)


class RuleViolation(ValueError):
    """Raised when rows violate a fail rule."""


class InvalidRuleError(ValueError):
    """Raised when a rule's condition cannot be evaluated."""


class RuleCounters(NamedTuple):
    """Aggregate expressions for a rule's checked and violating row counts."""

    rule: Rule
    checked: Column
    violating: Column

    def outcome(self, *labels: object) -> Column:
        literals = [*labels, self.rule.name, self.rule.action]
        return struct(*map(lit, literals), self.checked, self.violating)


def build_rule_counters(
    df: DataFrame, rules: Sequence[Rule], marker_column: str = "_dropped_at"
) -> tuple[DataFrame, list[RuleCounters]]:
    """Return ``df`` with ``marker_column`` added, and the per-rule counters to aggregate on it."""
    drop_cases = [
        (rule, position) for position, rule in enumerate(rules) if rule.action == DROP
    ]
    dropped_at = col(marker_column)
    counters = []
    for position, rule in enumerate(rules):
        if rule.action == DROP:
            is_violation = dropped_at == position
        else:
            is_violation = when(dropped_at > position, rule.violated)
        counters.append(
            RuleCounters(rule, count_if(dropped_at >= position), count_if(is_violation))
        )
    return (
        df.withColumn(marker_column, first_violation(drop_cases, len(rules))),
        counters,
    )


def build_rule_report(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Count checked and violating rows per rule, overall or per group. Violations never raise."""
    marked_df, counters = build_rule_counters(df, rules)
    outcomes = [
        counter.outcome(rule_no) for rule_no, counter in enumerate(counters, start=1)
    ]
    return _aggregate_and_unpivot(
        marked_df, outcomes, f"rule_no int, {_OUTCOME_FIELDS}", by
    )


def check_rules(df: DataFrame, rules: Sequence[Rule]) -> list[Row]:
    """Collect the rule report, log violations, and raise if a fail rule is violated."""
    outcomes = build_rule_report(df, rules).collect()
    violations = [outcome for outcome in outcomes if outcome.rows_violating]
    for outcome in violations:
        log.warning("%s", _format_violation(outcome))
    for outcome in violations:
        if outcome.action == FAIL:
            raise RuleViolation(_format_violation(outcome))
    return outcomes


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Check the rules eagerly, then return the rows that pass all drop rules."""
    check_rules(df, rules)
    return apply_drop_rules(df, rules)


def apply_drop_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass all drop rules."""
    return df.filter(
        first_violation(
            [(rule, False) for rule in filter_rules_by_action(rules, DROP)], True
        )
    )


def tag_warnings(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add a ``warnings`` column listing the warn rules that each row violates."""
    return df.withColumn(
        "warnings", violated_rule_names(filter_rules_by_action(rules, WARN))
    )


def get_dropped_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return dropped rows, tagged with the first violated drop rule and the full list of them."""
    drop_rules = filter_rules_by_action(rules, DROP)
    dropped_by = first_violation([(rule, rule.name) for rule in drop_rules], None).cast(
        "string"
    )
    tag_columns = {
        "dropped_by": dropped_by,
        "failed_rules": violated_rule_names(drop_rules),
    }
    return df.withColumns(tag_columns).filter(col("dropped_by").isNotNull())


def failed_rule(rules: Sequence[Rule]) -> Column:
    """Return the first violated fail rule's name, or null if none or the row is dropped first."""
    cases = [
        (rule, rule.name if rule.action == FAIL else None)
        for rule in filter_rules_by_action(rules, DROP, FAIL)
    ]
    return first_violation(cases, None).cast("string")


def apply_rules_lazily(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply drop and fail rules lazily for streaming. A fail rule violation aborts the query.

    The error is raised inside a filter because Spark would prune it from an unused column.
    """
    cases = [
        (
            rule,
            raise_error(f"rule {rule.name} failed") if rule.action == FAIL else False,
        )
        for rule in filter_rules_by_action(rules, DROP, FAIL)
    ]
    return df.filter(first_violation(cases, True))


def load_verdicts(
    df: DataFrame, rules: Sequence[Rule], load_column: str = "source_file"
) -> DataFrame:
    """Summarize rule results per load. A single fail rule violation rejects the entire load."""
    row_action = first_violation(
        [(rule, rule.action) for rule in filter_rules_by_action(rules, DROP, FAIL)],
        "keep",
    )
    has_failed_rule = col("failed_rule").isNotNull()
    return (
        df.select(
            load_column,
            row_action.alias("fate"),
            failed_rule(rules).alias("failed_rule"),
        )
        .groupBy(load_column, "failed_rule")
        .agg(count("*").alias("rows"), count_if(col("fate") == DROP).alias("dropped"))
        .groupBy(load_column)
        .agg(
            F.sum("rows").alias("rows_in"),
            F.sum("dropped").alias("rows_dropped"),
            sum_if(has_failed_rule, "rows").alias("rows_violating"),
            when(bool_or(has_failed_rule), 0)
            .otherwise(F.sum("rows") - F.sum("dropped"))
            .alias("rows_committed"),
            F.min("failed_rule").alias("failed_rule"),
        )
    )


def compute_daily_violation_rates(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Compute each rule's violation rate per ingestion date.

    Every rule is evaluated on all rows, and null results count as violations.
    """
    count_aggs = [
        struct(
            lit(rule.name),
            count("*"),
            count_if(~expr(rule.condition)),
            count_if(expr(rule.condition).isNull()),
        )
        for rule in rules
    ]
    rule_counts_df = _aggregate_and_unpivot(
        df.withColumn("transaction_date", to_date("ingestion_timestamp")),
        count_aggs,
        "rule_name string, rows_checked bigint, rows_false bigint, rows_null bigint",
        by=["transaction_date"],
    )
    return rule_counts_df.withColumn(
        "violation_rate", expr("(rows_false + rows_null) / rows_checked")
    )


def read_rule_sets(rules_df: DataFrame) -> RuleSets:
    """Read rule sets from a table with one row per rule, ordering each set by ``rule_id``."""
    rule_sets: dict[str, dict[int, Rule]] = {}
    for row in sorted(collect_config_rows(rules_df), key=lambda row: row.rule_id):
        rule = Rule(
            row.rule_name, row.rule_condition, row.on_violation, row.description
        )
        rule_sets.setdefault(row.rule_set, {})[row.rule_id] = rule
    return rule_sets


def build_rule_sets_report(df: DataFrame, rule_sets: RuleSets) -> DataFrame:
    """Build the rule report for multiple independent rule sets in a single pass."""
    outcomes = []
    for index, (name, rules) in enumerate(rule_sets.items()):
        df, counters = build_rule_counters(
            df, list(rules.values()), f"_dropped_at_{index}"
        )
        outcomes += [
            counter.outcome(rule_id, name) for rule_id, counter in zip(rules, counters)
        ]
    report_df = _aggregate_and_unpivot(
        df, outcomes, f"rule_id bigint, rule_set string, {_OUTCOME_FIELDS}"
    )
    return report_df.withColumn(
        "would_abort", (col("action") == FAIL) & (col("rows_violating") > 0)
    )


def validate_rule_expressions(df: DataFrame, rules: Iterable[Rule]) -> None:
    """Raise for the first rule that is not a valid row-level predicate. No data is read."""
    for rule in rules:
        try:
            df.filter(~expr(rule.condition))
        except PySparkException as error:
            raise InvalidRuleError(
                f"rule {rule.name} cannot be evaluated: {error}"
            ) from error


def validate_rules_on_data(df: DataFrame, rules: Sequence[Rule]) -> None:
    """Raise for the first rule that causes a runtime error. Scans the data once per rule."""
    for rule_count, rule in enumerate(rules, start=1):
        try:
            build_rule_report(df, rules[:rule_count]).collect()
        except PySparkException as error:
            raise InvalidRuleError(
                f"rule {rule.name} cannot be evaluated: {error}"
            ) from error


def _aggregate_and_unpivot(
    df: DataFrame, aggregates: Sequence[Column], fields_ddl: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute struct aggregates in one aggregation, then unpivot them into one row each."""
    struct_array = (
        array(*aggregates).cast(f"array<struct<{fields_ddl}>>").alias("together")
    )
    return df.groupBy(*by).agg(struct_array).select(*by, inline("together"))


def _format_violation(outcome: Row) -> str:
    return (
        f"rule {outcome.rule_name} ({outcome.action}) is violated by "
        f"{outcome.rows_violating} of {outcome.rows_checked} rows"
    )
