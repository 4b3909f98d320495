"""Streaming queries for the bronze and silver layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyguard.functions.columns import quoted
from tallyguard.jobs.silver import get_active_rules
from tallyguard.operators.cleaning import with_processing_metadata, to_silver
from tallyguard.operators.quality import build_rule_counters, apply_rules_lazily
from tallyguard.sources.catalog import BRONZE, SILVER
from tallyguard.sources.files import FileSystemClient
from tallyguard.sources.lake import Lake
from tallyguard.sources.landing import stream_landing
from tallyguard.sources.schema import load_schema
from tallyguard.streaming.counters import keeping_counters
from tallyguard.streaming.sinks import append_to_table


def start_bronze(lake: Lake) -> StreamingQuery:
    """Ingest each new CSV file in the landing folder into bronze exactly once."""
    settings = lake.settings
    folder = lake.landing_folder
    FileSystemClient(lake.spark, folder).make_folder(folder)
    schema = load_schema(settings.schema_file)
    landing_df = stream_landing(
        lake.spark, folder, schema, settings.pace, settings.multi_line
    )
    return append_to_table(lake, landing_df, BRONZE)


def start_silver(lake: Lake, bronze: DataFrame) -> StreamingQuery:
    """Mask valid bronze rows and append them to silver, stopping on a fail rule violation.

    The stream's counters record violations of each active rule, keyed by rule number and name.
    """
    rules = get_active_rules(lake.settings)
    flagged_df, counters = build_rule_counters(bronze, rules)
    if counters:
        numbered_counters = enumerate(counters, start=1)
        violations = (
            counter.violating.alias(f"{i} {counter.rule.name}")
            for i, counter in numbered_counters
        )
        flagged_df = flagged_df.observe("violations", *violations)
    validated_df = apply_rules_lazily(flagged_df, rules).select(
        *map(quoted, bronze.columns)
    )
    silver = to_silver(validated_df, lake.settings.scoring.high_value_threshold)
    with keeping_counters(lake, SILVER.name):
        return append_to_table(lake, with_processing_metadata(silver), SILVER)
