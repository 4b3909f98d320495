"""Queries that update silver and gold for resent, corrected, late and restated transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyguard.jobs import gold, merges, velocity_store
from tallyguard.operators import changes
from tallyguard.operators.cleaning import clean, to_silver, to_unmasked_silver
from tallyguard.operators.masking import mask_accounts
from tallyguard.operators.reports import REPORT_KEYS
from tallyguard.sources.catalog import (
    DAILY_REPORT,
    MERGED_SILVER,
    SILVER_CHANGES,
    SILVER_REPLICA,
)
from tallyguard.sources.inputs import (
    HISTORY,
    INCOMING,
    RESTATED,
    read_all_deliveries,
    read_bronze,
)
from tallyguard.sources.lake import Lake
from tallyguard.sources.schema import BUSINESS_KEY, CORE_FIELDS, SOURCE_FIELDS
from tallyguard.sources.scratch import materialize
from tallyguard.sources.tables import LOAD_ID

_VERSION_FIELDS = ("isFraud", "isFlaggedFraud", "newbalanceDest", "ingestion_timestamp")


def silver_insert_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a delivery into the silver table, inserting only new business keys.

    The source resends transactions, so a plain append would create duplicates. Existing rows are
    never updated. Returns the table, with rows from this merge flagged as ``inserted``.
    """
    table = Lake.fresh(spark, "insert_merge").table(MERGED_SILVER)
    merges.seed_silver(table, _read_silver_history(spark, data_dir), HISTORY)
    merges.insert_new(
        table, to_silver(read_bronze(spark, data_dir, INCOMING)), INCOMING
    )
    is_inserted = (col(LOAD_ID) == INCOMING).alias("inserted")
    return table.read().select(
        *CORE_FIELDS,
        "isFlaggedFraud",
        "ingestion_timestamp",
        "source_file",
        is_inserted,
    )


def silver_dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate silver to the latest version of each transaction and count its copies.

    A resent record may correct a label, flag or balance, so the most recently ingested version is
    kept. Returns one row per business key.
    """
    rows = _read_silver_history(spark, data_dir).select(*BUSINESS_KEY, *_VERSION_FIELDS)
    latest = mask_accounts(changes.latest_versions(rows))
    return latest.select(*rows.columns, "first_ingested", "copies")


def silver_upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a delivery into the silver table, applying resent rows as corrections.

    A row replaces the existing one only if it was ingested later, so the result is independent of
    delivery order. Returns the table, with one row per business key.
    """
    table = Lake.fresh(spark, "upsert").table(MERGED_SILVER)
    merges.seed_silver(
        table, _read_silver_history(spark, data_dir), HISTORY, latest_only=True
    )
    incoming = to_silver(read_bronze(spark, data_dir, INCOMING), unmasked=True)
    merges.upsert_latest(table, incoming, INCOMING, unmasked=True)
    return table.read().select(*BUSINESS_KEY, *_VERSION_FIELDS, "delta_operation")


def silver_restatement_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the silver table by overwriting the hours that the source re-exported.

    Unlike a merge, this also removes transactions deleted at the source. Other days are left
    unchanged. Returns the table, with the new rows flagged as ``restated``.
    """
    table = Lake.fresh(spark, "backfill").table(MERGED_SILVER)
    merges.seed_silver(table, _read_silver_history(spark, data_dir), HISTORY)
    restatement = read_bronze(spark, data_dir, RESTATED)
    merges.replace_steps(
        table, changes.restated_steps(restatement), to_silver(restatement), RESTATED
    )
    is_restated = (col(LOAD_ID) == RESTATED).alias("restated")
    return table.read().select(
        *CORE_FIELDS, "isFlaggedFraud", "ingestion_timestamp", is_restated
    )


def silver_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the silver change feed (inserts, deletes and updates) for a restatement.

    Consumers can apply the feed instead of rereading the restated hours. Each update produces two
    rows: a preimage and a postimage.
    """
    before, after = (
        to_unmasked_silver(rows).select(*SOURCE_FIELDS)
        for rows in _read_restated_steps(spark, data_dir)
    )
    table = Lake.fresh(spark, "change_feed").table(SILVER_CHANGES)
    table.overwrite(mask_accounts(changes.change_feed(before, after)))
    return table.read()


def silver_replica_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a downstream silver replica using only the change feed.

    This avoids a full reload. The replica is seeded with the deduplicated history, then the
    restatement's change feed is applied. Returns the replica, with one row per distinct record.
    """
    table = Lake.fresh(spark, "replica").table(SILVER_REPLICA)
    merges.seed_replica(table, _read_silver_history(spark, data_dir))
    merges.apply_change_feed(table, silver_change_feed(spark, data_dir), RESTATED)
    return table.read().select(*SOURCE_FIELDS)


def silver_label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each transaction's fraud label across all deliveries.

    Supports point-in-time audits of past reports. Returns one row per business key and version;
    ``valid_to`` is null for the current version.
    """
    all_deliveries = to_unmasked_silver(read_all_deliveries(spark, data_dir))
    return mask_accounts(changes.label_history(all_deliveries))


def gold_report_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the daily report for the dates in a delivery, and return it.

    The result matches a full rebuild, but files for other dates are not rewritten. Rows for the
    recomputed dates are flagged as ``refreshed``.
    """
    lake = Lake.fresh(spark, "report_refresh")
    history = _read_silver_history(spark, data_dir)
    incoming = to_unmasked_silver(read_bronze(spark, data_dir, INCOMING))
    gold.build_report(lake, history)
    refreshed_dates = gold.refresh_report(lake, history.unionByName(incoming), incoming)
    report = lake.table(DAILY_REPORT).read()
    return report.select(
        *REPORT_KEYS,
        "total_transactions",
        "total_volume",
        "fraud_transactions",
        "unique_originators",
        "unique_recipients",
        col("transaction_date").isin(refreshed_dates).alias("refreshed"),
    )


def gold_velocity_late_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late data into the event-time velocity table and return new or increased scores.

    Transactions that miss the watermark can still complete a burst of activity. Returns one row
    per masked sender and window whose score has not been reported before.
    """
    lake = Lake.fresh(spark, "late_repair")
    velocity_store.build_event_velocity(
        lake, _read_silver_history(spark, data_dir), HISTORY
    )
    late_events = to_silver(read_bronze(spark, data_dir, INCOMING))
    velocity_store.merge_late_events(lake, late_events, INCOMING)
    return velocity_store.get_score_changes(lake, INCOMING)


def gold_totals_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the hourly totals from a restatement's inserts and deletes.

    Counts and sums support retraction, so unchanged rows are not reaggregated. Returns one row per
    step and type that still has transactions, with the change in its counts.
    """
    lake = Lake.fresh(spark, "hourly_totals")
    gold.build_hourly_totals(lake, clean(read_bronze(spark, data_dir)), HISTORY)
    deleted, inserted = map(clean, _read_restated_steps(spark, data_dir))
    gold.apply_to_hourly_totals(lake, inserted, deleted, RESTATED)
    return gold.read_hourly_totals_with_changes(lake, RESTATED)


def _read_silver_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_unmasked_silver(read_bronze(spark, data_dir))


def _read_restated_steps(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the original and re-exported bronze rows for the restated steps."""
    restatement = read_bronze(spark, data_dir, RESTATED)
    # Materialize the steps so Spark knows they are small and avoids shuffling the history.
    steps = materialize(changes.restated_steps(restatement), "restated_steps")
    original = changes.filter_by_steps(read_bronze(spark, data_dir), steps)
    return original, restatement.filter(col("step").isNotNull())
