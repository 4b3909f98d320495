"""Deduplication and change tracking for resent, corrected and restated transactions.

Deduplication uses aggregation rather than window ranking, so even a heavily duplicated
transaction is partially aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from tallyguard.operators.joins import join_summary
from tallyguard.sources.schema import BUSINESS_KEY

# Sort columns for versions: the highest value is the latest version. Nulls sort first.
VERSION_ORDER = ("ingestion_timestamp", "isFraud", "isFlaggedFraud", "newbalanceDest")
# Values of the change feed's change_type column.
INSERTED, DELETED = "insert", "delete"
BEFORE_UPDATE = "update_preimage"
AFTER_UPDATE = "update_postimage"


def latest_versions(rows: DataFrame, order: Sequence[str] = VERSION_ORDER) -> DataFrame:
    """Return the latest row per business key, with ``first_ingested`` and a ``copies`` count."""
    other_cols = [
        column for column in rows.columns if column not in (*BUSINESS_KEY, *order)
    ]
    return (
        rows.groupBy(*BUSINESS_KEY)
        .agg(
            F.max(struct(*order, *other_cols)).alias("latest"),
            F.min("ingestion_timestamp").alias("first_ingested"),
            count("*").alias("copies"),
        )
        .select(*BUSINESS_KEY, "latest.*", "first_ingested", "copies")
    )


def earliest_versions(rows: DataFrame) -> DataFrame:
    """Return the earliest row per business key, breaking ties by lowest label, nulls last."""
    order = ["ingestion_timestamp", isnull("isFraud").alias("_unlabelled"), "isFraud"]
    other_cols = [
        c
        for c in rows.columns
        if c not in (*BUSINESS_KEY, "ingestion_timestamp", "isFraud")
    ]
    return (
        rows.groupBy(*BUSINESS_KEY)
        .agg(F.min(struct(*order, *other_cols)).alias("earliest"))
        .select(*BUSINESS_KEY, "earliest.*")
        .select(rows.columns)
    )


def restated_steps(restatement: DataFrame) -> DataFrame:
    """Return the distinct steps (hours) a restatement replaces, including those of invalid rows."""
    return restatement.select("step").filter(col("step").isNotNull()).distinct()


def filter_by_steps(rows: DataFrame, steps: DataFrame) -> DataFrame:
    """Return the rows whose step is in ``steps``."""
    return join_summary(rows, steps, ["step"], "left_semi")


def exclude_steps(rows: DataFrame, steps: DataFrame) -> DataFrame:
    """Return the rows whose step is not in ``steps``."""
    return join_summary(rows, steps, ["step"], "left_anti")


def change_feed(
    old: DataFrame, new: DataFrame, key: Sequence[str] = BUSINESS_KEY
) -> DataFrame:
    """Return the records found in only one of two snapshots, each with its ``change_type``.

    Snapshots are compared as sets of full records. A record whose key is in both snapshots is an
    ``update_preimage`` or ``update_postimage``; otherwise it is a ``delete`` or an ``insert``.
    """
    is_new = col("is_new")
    in_old = col("in_old")
    in_new = col("in_new")
    records = (
        old.withColumn("is_new", lit(False))
        .unionByName(new.withColumn("is_new", lit(True)))
        .groupBy(*old.columns)
        .agg(bool_or(~is_new).alias("in_old"), bool_or(is_new).alias("in_new"))
    )
    key_presence = records.groupBy(*key).agg(
        (bool_or(in_old) & bool_or(in_new)).alias("lasts")
    )
    change_type = (
        when(col("lasts") & in_old, BEFORE_UPDATE)
        .when(col("lasts"), AFTER_UPDATE)
        .when(in_old, DELETED)
        .otherwise(INSERTED)
    )
    changed = join_summary(records.filter(in_old != in_new), key_presence, key)
    return changed.select(*old.columns, change_type.alias("change_type"))


def label_history(rows: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per business key and fraud label version.

    Each version is valid from its ingestion until the next label change. Labels are first
    deduplicated per key and ingestion time, so each window partition holds at most one row per
    ingested file.
    """
    labels = rows.groupBy(
        *BUSINESS_KEY, col("ingestion_timestamp").alias("valid_from")
    ).agg(F.max("isFraud").alias("isFraud"))
    key_window = Window.partitionBy(*BUSINESS_KEY).orderBy("valid_from")
    is_unchanged = lag("isFraud").over(key_window).eqNullSafe(col("isFraud"))
    return (
        labels.withColumn("opens", (row_number().over(key_window) == 1) | ~is_unchanged)
        .filter("opens")
        .select(
            *BUSINESS_KEY,
            row_number().over(key_window).alias("version_no"),
            "isFraud",
            "valid_from",
            lead("valid_from").over(key_window).alias("valid_to"),
        )
    )
