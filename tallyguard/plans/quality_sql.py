"""Reference SQL for the data quality queries."""

from tallyguard.plans.shared_sql import IS_KNOWN_TYPE

# Silver data quality rules in evaluation order, as (name, action, condition).
_RULES = (
    ("valid_amount", "warn", "amount > 0"),
    ("valid_transaction_type", "warn", IS_KNOWN_TYPE),
    ("non_null_origin", "drop", "nameOrig IS NOT NULL"),
    ("non_null_destination", "drop", "nameDest IS NOT NULL"),
    ("valid_fraud_flag", "fail", "isFraud IN (0, 1)"),
    ("valid_flagged_fraud", "drop", "isFlaggedFraud IN (0, 1)"),
    (
        "valid_balance_non_negative",
        "warn",
        "newbalanceOrig >= 0 AND newbalanceDest >= 0",
    ),
    (
        "high_value_flag_consistency",
        "warn",
        "NOT (amount > 200000 AND type IN ('TRANSFER', 'CASH_OUT') AND isFlaggedFraud = 0)",
    ),
)


def _passes_drop_rules_sql(rule_count: int) -> str:
    conditions = [
        condition for _, action, condition in _RULES[:rule_count] if action == "drop"
    ]
    return " AND ".join(["true", *conditions])


def _violation_cases_sql(target_action: str, truth_test: str) -> str:
    return ", ".join(
        f"CASE WHEN ({condition}) {truth_test} THEN '{name}' END"
        for name, action, condition in _RULES
        if action == target_action
    )


SILVER_REJECTED_ROWS = f"""
SELECT *, coalesce(amount <= 0, true) AS bad_amount, coalesce(NOT {IS_KNOWN_TYPE}, true) AS bad_type,
    nameOrig IS NULL AS no_origin, nameDest IS NULL AS no_destination
FROM transactions_raw WHERE bad_amount OR bad_type OR no_origin OR no_destination"""

RULE_REPORT = " UNION ALL ".join(
    f"""SELECT {position + 1} AS rule_no, '{name}' AS rule_name, '{action}' AS action,
        count(*) AS rows_checked,
        count(*) FILTER (({condition}) IS {"NOT TRUE" if action == "drop" else "FALSE"})
            AS rows_violating
    FROM transactions_raw WHERE {_passes_drop_rules_sql(position)}"""
    for position, (name, action, condition) in enumerate(_RULES)
)

ACCEPTED_ROWS_WITH_WARNINGS = f"""
SELECT *, concat_ws(',', {_violation_cases_sql("warn", "IS FALSE")}) AS warnings
FROM transactions_raw WHERE {_passes_drop_rules_sql(len(_RULES))}"""

QUARANTINED_ROWS = f"""
SELECT *, coalesce({_violation_cases_sql("drop", "IS NOT TRUE")}) AS dropped_by,
    concat_ws(',', {_violation_cases_sql("drop", "IS NOT TRUE")}) AS failed_rules
FROM transactions_raw WHERE dropped_by IS NOT NULL"""

FILE_VALIDATION_RESULTS = """
SELECT *, CASE WHEN rows_violating = 0 THEN rows_in - rows_dropped ELSE 0 END AS rows_committed,
    CASE WHEN rows_violating > 0 THEN 'valid_fraud_flag' END AS failed_rule
FROM (
    SELECT source_file, count(*) AS rows_in, count(*) FILTER (dropped) AS rows_dropped,
        count(*) FILTER (NOT dropped AND isFraud NOT IN (0, 1)) AS rows_violating
    FROM (SELECT *, nameOrig IS NULL OR nameDest IS NULL AS dropped FROM transactions_incoming)
    GROUP BY source_file)"""

DAILY_VIOLATION_RATES = " UNION ALL ".join(
    f"""SELECT ingestion_timestamp::DATE AS transaction_date, '{name}' AS rule_name,
        count(*) AS rows_checked, count(*) FILTER (({condition}) IS FALSE) AS rows_false,
        count(*) FILTER (({condition}) IS NULL) AS rows_null,
        (rows_false + rows_null) / rows_checked AS violation_rate
    FROM transactions_raw GROUP BY transaction_date""" for name, _, condition in _RULES
)
