import pytest
from pyspark.errors import PySparkException

from tallyguard.jobs.quality import (
    load_files_atomically,
    run_rule_sets,
    split_by_drop_rules,
)
from tallyguard.jobs.silver import publish_validated
from tallyguard.operators.quality import (
    RuleViolation,
    InvalidRuleError,
    apply_rules,
    apply_rules_lazily,
    build_rule_report,
)
from tallyguard.operators.rules import Rule, load_rules
from tallyguard.plans.quality import quality_configured_rules
from tallyguard.sources.catalog import ACCEPTED, QUARANTINE, SILVER
from tallyguard.sources.inputs import read_bronze
from tests.support import bag, bronze, read_table, sql, tx


def test_rule_file_requires_only_name_and_condition(tmp_path):
    (tmp_path / "rules.yaml").write_text(
        "expectations:\n"
        "  - {name: positive, condition: amount > 0, owner: finance}\n"
        "  - {name: timed, condition: step > 0, on_violation: drop}\n"
    )
    rules = load_rules(str(tmp_path / "rules.yaml"))
    assert [(rule.name, rule.action) for rule in rules] == [
        ("positive", "warn"),
        ("timed", "drop"),
    ]


@pytest.mark.parametrize(
    ("action", "strict", "violating"),
    [
        ("warn", False, 1),
        ("fail", False, 1),
        ("drop", False, 2),
        ("warn", True, 2),
        ("fail", True, 2),
    ],
)
def test_null_condition_result_violates_drop_and_strict_rules(
    spark, action, strict, violating
):
    df = bronze(spark, [tx(isFraud=label) for label in (1, 2, None)])
    report = build_rule_report(
        df, [Rule("label", "isFraud IN (0, 1)", action, strict=strict)]
    )
    assert bag(report, "rows_checked", "rows_violating") == {(3, violating): 1}


def test_dropped_row_does_not_trigger_later_fail_rule(spark):
    df = bronze(spark, [tx(nameOrig=None, isFraud=9), tx(amount=-1.0)])
    assert bag(apply_rules(df, load_rules()), "amount") == {(-1.0,): 1}
    assert bag(apply_rules_lazily(df, load_rules()), "amount") == {(-1.0,): 1}


def test_fail_rule_raises_even_if_later_rule_drops_row(spark):
    df = bronze(spark, [tx(isFraud=2, isFlaggedFraud=None)])
    with pytest.raises(RuleViolation, match="valid_fraud_flag"):
        apply_rules(df, load_rules())
    with pytest.raises(PySparkException, match="valid_fraud_flag"):
        apply_rules_lazily(df, load_rules()).select("step").collect()


def test_validation_failure_leaves_silver_unchanged(spark, lake):
    row_count, rule_results = publish_validated(
        lake, bronze(spark, [tx(), tx(amount=0.0)])
    )
    assert row_count == 1
    assert {row.rule_name for row in rule_results if row.rows_violating} == {
        "valid_amount"
    }
    before = bag(lake.table(SILVER).read())
    with pytest.raises(RuleViolation, match="valid_fraud_flag"):
        publish_validated(lake, bronze(spark, [tx(), tx(), tx(isFraud=2, amount=0.0)]))
    assert bag(lake.table(SILVER).read()) == before
    assert lake.table(SILVER).read().first().processed_timestamp is not None


def test_every_row_is_either_accepted_or_quarantined(spark, lake, awkward_dir):
    df = read_bronze(spark, awkward_dir)
    split_by_drop_rules(lake, df, load_rules())
    accepted, quarantined = (
        bag(lake.table(spec).read(), *df.columns) for spec in (ACCEPTED, QUARANTINE)
    )
    assert accepted + quarantined == bag(df)
    assert not accepted & quarantined


def test_no_rows_are_loaded_from_rejected_file(spark, lake):
    rejected_file = [tx(source_file="bad.csv"), tx(source_file="bad.csv", isFraud=2)]
    accepted_file = [tx(isFraud=None), tx(nameDest=None, isFraud=2)]
    assert (
        load_files_atomically(
            lake, bronze(spark, rejected_file + accepted_file), load_rules()
        )
        == 1
    )
    assert bag(lake.table(ACCEPTED).read(), "source_file", "isFraud") == {
        ("a.csv", None): 1
    }


def test_file_loads_are_idempotent_and_preserve_accepted_files(spark, lake):
    initial = [tx(), tx()]
    corrected = [tx(source_file="b.csv")]
    for batch in (
        initial,
        [tx(source_file="b.csv", isFraud=2)],
        initial,
        initial + corrected,
    ):
        load_files_atomically(lake, bronze(spark, batch), load_rules())
        assert bag(lake.table(ACCEPTED).read(), "source_file")["a.csv",] == 2
    assert lake.table(ACCEPTED).read().count() == 3


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_configured_rules_match_per_rule_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = []
    filters_by_rule_set = {}
    for rule in sorted(
        read_table(data_dir, "quality_rules"), key=lambda rule: rule["rule_id"]
    ):
        action = (
            rule["on_violation"] if rule["on_violation"] in ("drop", "fail") else "warn"
        )
        prior_filters = filters_by_rule_set.setdefault(rule["rule_set"], ["true"])
        violation_sql = f"({rule['rule_condition']}) IS {'NOT TRUE' if action == 'drop' else 'FALSE'}"
        _, [(rows_checked, rows_violating)] = sql(
            data_dir,
            f"SELECT count(*), count(*) FILTER ({violation_sql}) FROM transactions_raw "
            f"WHERE {' AND '.join(prior_filters)}",
        )
        rule_fields = (rule["rule_id"], rule["rule_set"], rule["rule_name"], action)
        expected.append(
            (
                *rule_fields,
                rows_checked,
                rows_violating,
                action == "fail" and rows_violating > 0,
            )
        )
        if action == "drop":
            prior_filters.append(f"({rule['rule_condition']})")
    assert sorted(bag(quality_configured_rules(spark, data_dir))) == expected


@pytest.mark.parametrize(
    "condition",
    ["amount >", "no_such_column = 1", "amount", "sum(amount) > 0", "int(type) = 1"],
)
def test_invalid_condition_error_includes_rule_name(spark, lake, condition):
    rules = {
        1: Rule("sound", "amount > 0"),
        2: Rule("faulty", condition),
        3: Rule("last", "true"),
    }
    with pytest.raises(InvalidRuleError, match="rule faulty"):
        run_rule_sets(lake, bronze(spark, [tx()]), {"mine": rules})
