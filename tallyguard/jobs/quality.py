"""Data quality checks that persist their results and rejected rows for auditing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, to_json, xxhash64

from tallyguard.operators import quality
from tallyguard.operators.joins import join_summary
from tallyguard.operators.rules import Rule
from tallyguard.session import run_writes_concurrently
from tallyguard.sources.catalog import (
    ACCEPTED,
    ACCEPTED_BY_DELIVERY,
    LOAD_VALIDATION_RESULTS,
    QUARANTINE,
    RULE_OUTCOMES,
)
from tallyguard.sources.lake import Lake
from tallyguard.sources.scratch import Scratch
from tallyguard.sources.tables import LOAD_ID


def split_by_drop_rules(lake: Lake, df: DataFrame, rules: Sequence[Rule]) -> list[int]:
    """Write each row to either the accepted or the quarantine table and return both counts."""
    return run_writes_concurrently(
        lake.spark,
        lambda: lake.table(ACCEPTED).overwrite(quality.apply_drop_rules(df, rules)),
        lambda: lake.table(QUARANTINE).overwrite(quality.get_dropped_rows(df, rules)),
    )


def load_files_atomically(
    lake: Lake, delivery: DataFrame, rules: Sequence[Rule]
) -> int:
    """Load each source file atomically and return the delivery's accepted row count.

    Earlier deliveries are preserved. Files are identified by name and checksum, so a redelivered
    file is not loaded twice, while a rejected file can be fixed and resubmitted. Validation
    results are written before any rows; if the job stops in between, rerun it.
    """
    results_table = lake.table(LOAD_VALIDATION_RESULTS)
    file_key = ["source_file", "checksum"]
    checksum = F.sum(xxhash64(to_json(struct("*"))).cast("decimal(38, 0)")).alias(
        "checksum"
    )
    checksums = delivery.groupBy("source_file").agg(checksum)
    with Scratch(lake.spark, "verdict_work") as scratch:
        staged = scratch.save(
            join_summary(
                quality.load_verdicts(delivery, rules), checksums, ["source_file"]
            ),
            checksum=F.sum("checksum"),
        )
        load_id, file_results = (
            f"delivery_{staged.measures['checksum'] or 0}",
            staged.rows,
        )
        if results_table.exists():
            loaded_files = (
                results_table.read()
                .filter(col(LOAD_ID) != load_id)
                .filter("failed_rule IS NULL")
            )
            file_results = join_summary(
                file_results, loaded_files, file_key, "left_anti"
            )
        results_table.put_load(file_results, load_id)
    valid_files = results_table.read({LOAD_ID: [load_id]}).filter("failed_rule IS NULL")
    accepted_rows = join_summary(
        quality.apply_drop_rules(delivery, rules),
        valid_files,
        ["source_file"],
        "left_semi",
    )
    return lake.table(ACCEPTED_BY_DELIVERY).put_load(accepted_rows, load_id)


def run_rule_sets(lake: Lake, df: DataFrame, rule_sets: quality.RuleSets) -> int:
    """Write each rule's outcome. If a condition cannot be evaluated, the error identifies it."""
    for rules in rule_sets.values():
        quality.validate_rule_expressions(df, rules.values())
    try:
        return lake.table(RULE_OUTCOMES).overwrite(
            quality.build_rule_sets_report(df, rule_sets)
        )
    except PySparkException:
        # The single pass cannot tell which rule raised the error, so evaluate each one separately.
        for rules in rule_sets.values():
            quality.validate_rules_on_data(df, list(rules.values()))
        raise
