"""Publish each layer separately and audit where unmasked account ids are stored."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from tallyguard.functions.accounts import TOKEN_PATTERN
from tallyguard.jobs.medallion import refresh_layers
from tallyguard.operators.masking import mask_accounts, token_map
from tallyguard.operators.sizing import scale_partitions_for_accounts
from tallyguard.sources.catalog import (
    BRONZE,
    DAILY_REPORT,
    DAILY_SUMMARY,
    SILVER,
    TOKEN_MAP,
    VELOCITY,
)
from tallyguard.sources.lake import Lake
from tallyguard.sources.schema import ACCOUNT_COLUMNS

_UNMASKED_LAYERS = ("bronze", "restricted")


def export_masked(bronze: DataFrame, export_dir: str) -> DataFrame:
    """Mask both account ids, write all rows to a new Parquet directory and read them back."""
    masked = mask_accounts(bronze)
    masked.write.parquet(export_dir)
    return bronze.sparkSession.read.schema(masked.schema).parquet(export_dir)


def build_token_map(lake: Lake, bronze: DataFrame, secret: str) -> int:
    """Overwrite the restricted map from unmasked ids to tokens and return the number of ids."""
    with scale_partitions_for_accounts(bronze):
        return lake.table(TOKEN_MAP).overwrite(token_map(bronze, secret))


def publish_layers(lake: Lake, export_dir: str, secret: str) -> DataFrame:
    """Build silver, gold, the token map and a masked export from bronze, then audit them.

    Each table is written to the database configured for its layer, so access can be granted per
    layer. ``secret`` is the key for the map's second token and is not persisted.
    """
    bronze = lake.table(BRONZE).read()
    export_masked(bronze, export_dir)
    build_token_map(lake, bronze, secret)
    refresh_layers(lake, ["silver", "gold"])
    return audit_unmasked_ids(lake, export_dir)


def audit_unmasked_ids(lake: Lake, export_dir: str) -> DataFrame:
    """Report each published dataset's layer, location, and total and unmasked row counts.

    In bronze and the token map, every id counts as unmasked. Elsewhere, only non-token ids do.
    """

    def audit_dataset(
        df: DataFrame, dataset: str, layer: str, location: str
    ) -> DataFrame:
        id_columns = [
            col(name) for name in (*ACCOUNT_COLUMNS, "account_id") if name in df.columns
        ]
        unmasked_checks = (
            c.isNotNull() if layer in _UNMASKED_LAYERS else ~c.rlike(TOKEN_PATTERN)
            for c in id_columns
        )
        labels = map(lit, (dataset, layer, location))
        return df.agg(
            *labels, count("*"), count_if(reduce(or_, unmasked_checks, lit(False)))
        )

    audits = [
        audit_dataset(
            lake.table(spec).read(), spec.name, spec.tier, lake.database(spec.tier)
        )
        for spec in (BRONZE, SILVER, TOKEN_MAP, DAILY_REPORT, DAILY_SUMMARY, VELOCITY)
        if lake.table(spec).exists()
    ]
    exported = lake.spark.read.parquet(export_dir)
    audits.append(audit_dataset(exported, "masked_bronze", "export", export_dir))
    columns = ("dataset", "layer", "location", "row_count", "clear_id_rows")
    return reduce(DataFrame.union, audits).toDF(*columns)
