"""Batch medallion pipeline from the landing folder to gold, run in full or for selected layers."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tallyguard.functions.money import money_sum
from tallyguard.jobs.bronze import load_landing, ingest_deliveries
from tallyguard.jobs.gold import build_report, build_summary, build_velocity
from tallyguard.jobs.silver import (
    append_new_deliveries,
    publish_validated,
    refresh_silver,
)
from tallyguard.session import run_writes_concurrently
from tallyguard.sources.catalog import BRONZE, DAILY_REPORT, DAILY_SUMMARY, SILVER
from tallyguard.sources.lake import Lake
from tallyguard.sources.tables import LOAD_ID

LAYERS = ("bronze", "silver", "gold")
_GOLD_BUILDERS = {
    "velocity": build_velocity,
    "report": build_report,
    "summary": build_summary,
}


def sort_layers_by_dependency(layers: Collection[str]) -> list[str]:
    """Sort the selected layers from bronze to gold. Raise ``ValueError`` for unknown names."""
    if unknown := set(layers) - set(LAYERS):
        raise ValueError(f"unknown layers {sorted(unknown)}; choose among {LAYERS}")
    return [layer for layer in LAYERS if layer in layers]


def refresh_layers(
    lake: Lake,
    layers: Collection[str] = LAYERS,
    deliveries: Mapping[str, DataFrame] | None = None,
) -> dict[str, int]:
    """Refresh the selected layers in dependency order, and return the row count written per table.

    Each layer is built from the stored upstream layer, and unselected layers are left unchanged.
    Bronze and silver are rebuilt from the landing folder, unless the environment ingests named
    ``deliveries``; in that case each appends only the deliveries it has not loaded yet.
    """
    layers = sort_layers_by_dependency(layers)
    row_counts = {}
    if "bronze" in layers:
        from_landing = deliveries is None
        row_counts["bronze"] = (
            load_landing(lake) if from_landing else ingest_deliveries(lake, deliveries)
        )
    if "silver" in layers:
        row_counts["silver"] = _refresh_silver_from_bronze(lake)
    if "gold" in layers:
        silver = lake.table(SILVER).read()
        table_names = lake.settings.gold_tables
        builders = [partial(_GOLD_BUILDERS[name], lake, silver) for name in table_names]
        for name, row_count in zip(
            table_names, run_writes_concurrently(lake.spark, *builders)
        ):
            row_counts[f"gold.{name}"] = row_count
    return row_counts


def layer_totals(lake: Lake) -> DataFrame:
    """Return the transaction count and total amount for each stored layer."""
    report_spec = (
        DAILY_REPORT if "report" in lake.settings.gold_tables else DAILY_SUMMARY
    )
    layer_metrics = {
        "bronze": (BRONZE, count("*"), "amount"),
        "silver": (SILVER, count("*"), "amount"),
        "gold": (report_spec, F.sum("total_transactions"), "total_volume"),
    }
    totals = [
        lake.table(spec).read().agg(lit(layer), count_expr, money_sum(amount_col))
        for layer, (spec, count_expr, amount_col) in layer_metrics.items()
    ]
    return (
        reduce(DataFrame.union, totals)
        .toDF("layer", "transactions", "total_amount")
        .fillna(0)
    )


def _refresh_silver_from_bronze(lake: Lake) -> int:
    bronze = lake.table(BRONZE)
    bronze_df = bronze.read()
    if LOAD_ID in bronze_df.columns:
        return append_new_deliveries(lake)
    if lake.settings.validate_silver:
        return publish_validated(lake, bronze_df).row_count
    return refresh_silver(lake, bronze.name)
