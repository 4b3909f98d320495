"""Build the gold tables and update them incrementally."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, max_by, struct, when

from tallyguard.functions.clock import event_day_to_date, event_day
from tallyguard.operators.cleaning import with_event_date
from tallyguard.operators.masking import mask_accounts, pack_accounts, unpack_accounts
from tallyguard.operators.reports import (
    incremental_volume_columns,
    build_daily_report,
    build_daily_summary,
    hourly_totals,
)
from tallyguard.operators.sizing import (
    scale_partitions_for_accounts,
    room_for_groups,
    repartition_by_keys,
)
from tallyguard.operators.sketches import build_daily_sender_sketches
from tallyguard.operators.velocity import (
    ACCOUNT_TYPE_KEYS,
    GOLD_KEYS,
    WINDOW_COLUMNS,
    compute_hourly_event_velocity,
    expand_to_quarter_hours,
    quarters_per_window,
    velocity,
)
from tallyguard.sources.catalog import (
    DAILY_REPORT,
    DAILY_SUMMARY,
    EVENT_DATE_REPORT,
    EVENT_DATE_VELOCITY,
    EVENT_DAY,
    HOURLY_TOTALS,
    MERGED_SILVER,
    SENDER_SKETCHES,
    VELOCITY,
    apply_layout,
)
from tallyguard.sources.lake import Lake
from tallyguard.sources.rewrites import PartitionRewrites
from tallyguard.sources.scratch import Scratch, generate_unique_name


def build_velocity(lake: Lake, silver: DataFrame, unmasked: bool = False) -> int:
    """Overwrite the velocity table, and return its row count.

    The output has four times as many rows as silver, so windows are computed in the partitions
    they are written from: range-partitioned by key, with the table's layout columns first.
    ``unmasked`` input reduces shuffles to a quarter of the size, and is masked before the write.
    """
    spec = apply_layout(VELOCITY, lake.settings.gold_layout)
    keys = list(dict.fromkeys(spec.partition_by + spec.cluster_by + GOLD_KEYS))
    windows = velocity(silver, keys, lake.settings.scoring, in_key_ranges=True)
    if unmasked:
        windows = mask_accounts(windows, ["nameOrig"])
    windows = windows.select(*GOLD_KEYS, *WINDOW_COLUMNS)
    with room_for_groups(lake.spark, silver.count()):
        return lake.table(spec).overwrite(windows, arranged=True)


def build_report(lake: Lake, silver: DataFrame) -> int:
    """Overwrite the daily report, and return its row count."""
    spec = apply_layout(DAILY_REPORT, lake.settings.gold_layout)
    with scale_partitions_for_accounts(silver):
        return lake.table(spec).overwrite(build_daily_report(silver))


def build_summary(lake: Lake, silver: DataFrame) -> int:
    """Overwrite the daily summary, and return its row count."""
    with scale_partitions_for_accounts(silver):
        return lake.table(DAILY_SUMMARY).overwrite(build_daily_summary(silver))


def build_sender_sketches(lake: Lake, silver: DataFrame) -> int:
    """Overwrite the daily sender sketches, and return the number of dates."""
    return lake.table(SENDER_SKETCHES).overwrite(build_daily_sender_sketches(silver))


def refresh_report(lake: Lake, silver: DataFrame, delivery: DataFrame) -> list[date]:
    """Recompute the report for the dates of a delivery already in ``silver``; return those dates.

    Distinct counts are not additive, so the affected dates are reread. Other dates are skipped.
    """
    if lake.settings.gold_layout != "partitioned":
        raise ValueError(
            "only a report that is partitioned by date can be refreshed by date"
        )
    dates = sorted(delivery.agg(collect_set("transaction_date")).first()[0])
    if dates:
        # Unlike isin, the range predicate is pushed down even if the date derives from a timestamp.
        date_col = col("transaction_date")
        affected_df = silver.filter(
            date_col.between(dates[0], dates[-1]) & date_col.isin(dates)
        )
        with scale_partitions_for_accounts(affected_df):
            lake.table(DAILY_REPORT).replace_partitions(build_daily_report(affected_df))
    return dates


def refresh_event_days(lake: Lake, days: Collection[int]) -> None:
    """Recompute the event-date report and velocity tables from merged silver for the given days.

    A correction never moves a transaction to another event day, so other days are unaffected.
    Days that no longer exist in silver are deleted.
    """
    days = [day for day in days if day]
    silver = pack_accounts(
        with_event_date(lake.table(MERGED_SILVER).read({EVENT_DAY: days}))
    )
    report_table = lake.table(EVENT_DATE_REPORT)
    velocity_table = lake.table(EVENT_DATE_VELOCITY)
    scoring = lake.settings.scoring
    keys = (*ACCOUNT_TYPE_KEYS, "event_date")
    if scoring.velocity_window_hours == 1:
        # These windows do not overlap, so Spark can compute them in their output partitions.
        window_count = silver.count() * quarters_per_window(scoring)
        partitioned_df = repartition_by_keys(
            silver, ("event_date", "nameOrig", "type"), window_count, True
        )
        hourly = compute_hourly_event_velocity(partitioned_df, keys, scoring)
    else:
        hourly = velocity_table.arrange(
            compute_hourly_event_velocity(silver, keys, scoring)
        )
    partition_filter = {"event_date": [event_day_to_date(day) for day in days]}
    with scale_partitions_for_accounts(silver):
        for table, df in (
            (
                report_table,
                report_table.arrange(build_daily_report(silver, "event_date")),
            ),
            (
                velocity_table,
                expand_to_quarter_hours(unpack_accounts(hourly, ["nameOrig"])),
            ),
        ):
            table.create(df.schema)
            rewrites = PartitionRewrites(table)
            rewrites.finish_interrupted()
            rewrites.apply(generate_unique_name("refresh"), partition_filter, df)


def build_hourly_totals(lake: Lake, silver: DataFrame, load_id: str) -> int:
    """Overwrite the totals per step and type, and return their row count."""
    return lake.table(HOURLY_TOTALS).overwrite(
        _with_change_columns(hourly_totals(silver), load_id)
    )


def apply_to_hourly_totals(
    lake: Lake, inserted: DataFrame, deleted: DataFrame, load_id: str
) -> None:
    """Apply silver inserts and deletes to the stored totals, once per ``load_id``.

    Each group records the last load that changed it and that load's deltas. Groups with no
    remaining transactions are deleted.
    """
    table = lake.table(HOURLY_TOTALS)
    rewrites = PartitionRewrites(table)
    if rewrites.is_applied(load_id):
        return
    with Scratch(lake.spark, "totals_work") as scratch:
        deltas = scratch.save(
            _with_change_columns(hourly_totals(inserted, deleted), load_id),
            days=collect_set(EVENT_DAY),
        )
        partition_filter = {EVENT_DAY: deltas.measures["days"]}
        last_change = struct("transactions_change", "fraud_change", "changed_by")
        totals = (
            table.read(partition_filter)
            .unionByName(deltas.rows)
            .groupBy(EVENT_DAY, "step", "transaction_type")
            .agg(
                F.sum("total_transactions").alias("total_transactions"),
                *incremental_volume_columns(
                    F.sum("exact_cents"), F.sum("outsize_volume")
                ),
                F.sum("fraud_transactions").alias("fraud_transactions"),
                max_by(last_change, col("changed_by") == load_id).alias("last"),
            )
            .filter("total_transactions > 0")
        )
        rewrites.apply(
            load_id, partition_filter, totals.select("*", "last.*").drop("last")
        )


def read_hourly_totals_with_changes(lake: Lake, load_id: str) -> DataFrame:
    """Read the stored totals with per-group deltas for ``load_id``, which must be the latest load."""
    changed_by_load = col("changed_by") == load_id
    change_columns = {
        column: when(changed_by_load, col(column)).otherwise(0)
        for column in ("transactions_change", "fraud_change")
    }
    totals = lake.table(HOURLY_TOTALS).read().withColumns(change_columns)
    return totals.drop("changed_by", EVENT_DAY, "exact_cents", "outsize_volume")


def _with_change_columns(totals: DataFrame, load_id: str) -> DataFrame:
    return totals.withColumns(
        {
            "transactions_change": col("total_transactions"),
            "fraud_change": col("fraud_transactions"),
            "changed_by": lit(load_id),
            EVENT_DAY: event_day(),
        }
    )
