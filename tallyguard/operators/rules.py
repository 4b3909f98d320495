"""Data quality rules: SQL conditions with an action, evaluated in order.

Each rule applies only to rows that passed the preceding drop rules. A drop rule removes rows whose
condition is false or null. Warn and fail rules are violated only when the condition is false,
unless the rule is strict, in which case null is also a violation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import yaml
from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr, lit, when

from tallyguard.settings import read_config_text

WARN, DROP, FAIL = "warn", "drop", "fail"
# Bundled rules that determine whether an incoming batch is accepted for ingestion.
INTAKE_RULES = ("non_null_origin", "non_null_destination", "valid_fraud_flag")


@dataclass(frozen=True)
class Rule:
    """A SQL condition that valid rows satisfy, and the action to take on violation."""

    name: str
    condition: str
    on_violation: str | None = WARN
    description: str | None = None
    strict: bool = False

    @property
    def action(self) -> str:
        """The effective action: ``drop`` or ``fail`` on an exact match, otherwise ``warn``."""
        return self.on_violation if self.on_violation in (DROP, FAIL) else WARN

    @property
    def violated(self) -> Column:
        """Whether a row violates this rule, independent of other rules. Never null."""
        predicate = expr(self.condition)
        if self.strict or self.action == DROP:
            return ~predicate.eqNullSafe(True)
        return predicate.eqNullSafe(False)


def load_rules(path: str | None = None, strict: bool = False) -> list[Rule]:
    """Load the ``rules`` or ``expectations`` list from YAML, defaulting to the silver rules."""
    config = yaml.safe_load(read_config_text(path, "silver_rules.yaml"))
    entries = config["rules" if "rules" in config else "expectations"]
    return [
        Rule(
            entry["name"],
            entry["condition"],
            entry.get("on_violation"),
            entry.get("description"),
            entry.get("strict", strict),
        )
        for entry in entries
    ]


def select_rules(rules: Sequence[Rule], names: Iterable[str]) -> list[Rule]:
    """Select rules by name, in the order given by ``names``."""
    rules_by_name = {rule.name: rule for rule in rules}
    return [rules_by_name[name] for name in names]


def filter_rules_by_action(rules: Sequence[Rule], *actions: str) -> list[Rule]:
    """Return the rules with one of the given actions, preserving order."""
    return [rule for rule in rules if rule.action in actions]


def first_violation(cases: Sequence[tuple[Rule, object]], default: object) -> Column:
    """Return the first violated rule's value, or ``default``. Later rules are not evaluated."""
    if not cases:
        return lit(default)
    (rule, value), *remaining_cases = cases
    case_expr = when(rule.violated, value)
    for rule, value in remaining_cases:
        case_expr = case_expr.when(rule.violated, value)
    return case_expr.otherwise(default)


def violated_rule_names(rules: Sequence[Rule]) -> Column:
    """Return the comma-separated names of violated rules in order, or an empty string if none."""
    return concat_ws(",", *[when(rule.violated, rule.name) for rule in rules])
