"""Test that table updates are idempotent and recover from interrupted writes."""

from datetime import date

import pytest

from tallyguard.jobs import gold, merges, velocity_store
from tallyguard.operators import joins
from tallyguard.operators.changes import change_feed, restated_steps
from tallyguard.operators.cleaning import to_silver, to_unmasked_silver
from tallyguard.operators.reports import build_daily_report
from tallyguard.operators.velocity import event_time_velocity
from tallyguard.plans import changes, changes_sql
from tallyguard.settings import Scoring, Settings
from tallyguard.sources.catalog import DAILY_REPORT, MERGED_SILVER, SILVER_REPLICA
from tallyguard.sources.files import FileSystemClient
from tallyguard.sources.inputs import read_bronze
from tallyguard.sources.lake import Lake
from tallyguard.sources.schema import SOURCE_FIELDS
from tests.support import assert_matches_sql, at, bag, bronze, tx


class SimulatedCrash(Exception):
    pass


def silver(spark, *rows):
    return to_silver(bronze(spark, rows))


def crash_during_partition_swap(monkeypatch, operation):
    """Run an operation, failing after old partitions are removed but before new ones move in."""
    original_move = FileSystemClient.move

    def failing_move(fs, source, target):
        if "/rows/" in source:
            raise SimulatedCrash
        original_move(fs, source, target)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(FileSystemClient, "move", failing_move)
        operation()


def test_insert_new_is_idempotent(spark, lake):
    table = lake.table(MERGED_SILVER)
    merges.insert_new(table, silver(spark, tx(step=None)), "first")
    source_df = silver(
        spark, tx(step=None, nameOrig="M1", isFraud=1), tx(step=30), tx(step=30)
    )
    assert merges.insert_new(table, source_df, "second") == 2
    merges.insert_new(table, source_df, "second")
    assert merges.insert_new(table, source_df, "third") == 0
    assert bag(table.read(), "step", "isFraud") == {(None, 0): 1, (30, 0): 2}


def test_insert_new_completes_partial_load_with_duplicate_rows(spark, lake):
    table = lake.table(MERGED_SILVER)
    merges.insert_new(table, silver(spark, tx()), "delivery")
    merges.insert_new(table, silver(spark, tx(), tx(), tx(step=99)), "delivery")
    assert bag(table.read(), "step") == {(1,): 2, (99,): 1}


def test_insert_new_rejects_reused_load_id_with_different_rows(spark, lake):
    table = lake.table(MERGED_SILVER)
    merges.insert_new(table, silver(spark, tx()), "delivery")
    with pytest.raises(ValueError, match="already holds other rows"):
        merges.insert_new(table, silver(spark, tx(amount=7.0)), "delivery")
    assert bag(table.read(), "amount") == {(100.0,): 1}


def test_interrupted_upsert_recovers_on_retry(spark, lake, monkeypatch):
    table = lake.table(MERGED_SILVER)
    merges.upsert_latest(
        table, silver(spark, tx(), tx(amount=7.0), tx(step=99)), "first"
    )
    source_df = silver(
        spark, tx(isFraud=None, ingestion_timestamp=at(days=1)), tx(amount=8.0)
    )
    crash_during_partition_swap(
        monkeypatch, lambda: merges.upsert_latest(table, source_df, "second")
    )
    assert table.read().count() == 1
    for load_id in ("second", "second", "third"):
        merges.upsert_latest(table, source_df, load_id)
        assert bag(table.read(), "step", "amount", "isFraud", "delta_operation") == {
            (1, 100.0, None, "UPDATE"): 1,
            (1, 7.0, 0, "INSERT"): 1,
            (1, 8.0, 0, "INSERT"): 1,
            (99, 100.0, 0, "INSERT"): 1,
        }


def test_interrupted_upsert_recovers_when_table_is_missing_from_catalog(
    spark, lake, monkeypatch
):
    table = lake.table(MERGED_SILVER)
    merges.upsert_latest(table, silver(spark, tx(), tx(amount=7.0)), "first")
    source_df = silver(spark, tx(isFraud=1, ingestion_timestamp=at(days=1)))
    crash_during_partition_swap(
        monkeypatch, lambda: merges.upsert_latest(table, source_df, "second")
    )
    spark.sql(f"DROP TABLE {table.name}")
    assert not table.exists()
    merges.upsert_latest(table, source_df, "second")
    assert bag(table.read(), "amount", "isFraud") == {(100.0, 1): 1, (7.0, 0): 1}


def test_upsert_rewrites_only_updated_partitions_and_handles_existing_duplicates(
    spark, lake
):
    def tx_on(day, **fields):
        return tx(ingestion_timestamp=at(days=day), **fields)

    table = lake.table(MERGED_SILVER)
    existing_rows = [tx_on(1), tx_on(1), tx_on(1, step=99), tx_on(3, step=99)]
    merges.insert_new(table, silver(spark, *existing_rows), "first")
    unaffected_files = {
        path for path in table.read().inputFiles() if "event_day=5/" in path
    }
    incoming_rows = [
        tx_on(2, isFraud=1),
        tx_on(2, step=99, isFraud=1),
        tx_on(2, step=100),
    ]
    assert merges.upsert_latest(table, silver(spark, *incoming_rows), "second") == 2
    assert bag(table.read(), "step", "isFraud") == {(1, 1): 1, (99, 0): 2, (100, 0): 1}
    assert unaffected_files and unaffected_files <= set(table.read().inputFiles())


def test_interrupted_backfill_recovers_and_preserves_other_partitions(
    spark, lake, monkeypatch
):
    table = lake.table(MERGED_SILVER)
    merges.insert_new(
        table, silver(spark, *(tx(step=step) for step in (1, 2, 30, 99))), "first"
    )
    unaffected_files = {
        path for path in table.read().inputFiles() if "event_day=5/" in path
    }
    backfill_df = bronze(
        spark, [tx(step=1, amount=5.0), tx(step=30, amount=None), tx(step=None)]
    )

    def backfill():
        merges.replace_steps(
            table, restated_steps(backfill_df), to_silver(backfill_df), "second"
        )

    crash_during_partition_swap(monkeypatch, backfill)
    for _ in range(2):
        backfill()
        assert bag(table.read(), "step", "amount") == {
            (1, 5.0): 1,
            (2, 100.0): 1,
            (99, 100.0): 1,
        }
    assert unaffected_files and unaffected_files <= set(table.read().inputFiles())


def test_change_feed_syncs_replica_to_new_snapshot(spark, lake, monkeypatch):
    old_df = bronze(
        spark, [tx(), tx(step=None, isFraud=None), tx(step=30), tx(step=99)]
    )
    new_df = silver(spark, tx(), tx(step=None, isFraud=1), tx(step=2), tx(step=99))
    feed = change_feed(
        to_silver(old_df).select(*SOURCE_FIELDS), new_df.select(*SOURCE_FIELDS)
    )
    table = lake.table(SILVER_REPLICA)
    merges.seed_replica(table, to_unmasked_silver(old_df))
    crash_during_partition_swap(
        monkeypatch, lambda: merges.apply_change_feed(table, feed, "feed")
    )
    for load_id in ("feed", "the same feed again"):
        merges.apply_change_feed(table, feed, load_id)
        assert bag(table.read(), *SOURCE_FIELDS) == bag(new_df, *SOURCE_FIELDS)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (changes.silver_insert_merge, changes_sql.SILVER_AFTER_INSERTS),
        (changes.silver_upsert_corrections, changes_sql.SILVER_AFTER_UPSERT),
        (changes.gold_velocity_late_repair, changes_sql.REPAIRED_SCORES),
    ],
    ids=["insert", "upsert", "repair"],
)
def test_merge_above_broadcast_threshold(
    spark, awkward_dir, monkeypatch, query, statement
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_FINGERPRINTS", 0)
    monkeypatch.setattr(merges, "MAX_BROADCAST_KEYS", 0)
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, statement)


def test_report_refresh_rewrites_only_affected_dates(spark, lake):
    day_two_tx = tx(ingestion_timestamp=at(days=1))
    history_df = silver(spark, tx(), day_two_tx)
    incoming_df = silver(spark, day_two_tx)
    combined_df = history_df.union(incoming_df)
    report = lake.table(DAILY_REPORT)
    gold.build_report(lake, history_df)
    original_files = set(report.read().inputFiles())
    for _ in range(2):
        assert gold.refresh_report(lake, combined_df, incoming_df) == [date(2024, 1, 2)]
    (unaffected_file,) = original_files & set(report.read().inputFiles())
    assert "2024-01-01" in unaffected_file
    assert bag(report.read()) == bag(
        build_daily_report(combined_df), *report.read().columns
    )


def test_changes_are_applied_to_hourly_totals_exactly_once(spark, lake, monkeypatch):
    deleted_rows = [tx(isFraud=1), tx(step=99)]
    gold.build_hourly_totals(
        lake, silver(spark, *deleted_rows, tx(), tx(step=2)), "first"
    )

    def apply_changes():
        inserted_df = silver(spark, tx(amount=0.1), tx(amount=0.2))
        gold.apply_to_hourly_totals(
            lake, inserted_df, silver(spark, *deleted_rows), "second"
        )

    crash_during_partition_swap(monkeypatch, apply_changes)
    for _ in range(2):
        apply_changes()
        assert sorted(bag(gold.read_hourly_totals_with_changes(lake, "second"))) == [
            (1, "TRANSFER", 3, 100.3, 0, 1, -1),
            (2, "TRANSFER", 1, 100.0, 0, 0, 0),
        ]


def test_retracting_outlier_amount_keeps_total_exact(spark, lake):
    outlier = tx(amount=1e15)
    gold.build_hourly_totals(
        lake, silver(spark, outlier, tx(amount=10.24), tx(amount=0.07)), "a"
    )
    gold.apply_to_hourly_totals(lake, silver(spark, tx()), silver(spark, outlier), "b")
    assert bag(gold.read_hourly_totals_with_changes(lake, "b"), "total_volume") == {
        (110.31,): 1
    }


@pytest.mark.parametrize("hours", [1, 3])
def test_late_event_merge_matches_rebuild_before_and_after_compaction(
    spark, awkward_dir, hours
):
    scoring = Scoring(velocity_window_hours=hours)
    store = velocity_store.ACCOUNT_VELOCITY
    lake = Lake.fresh(spark, "test", Settings(scoring=scoring))
    history_df = read_bronze(spark, awkward_dir)
    late_df = to_silver(read_bronze(spark, awkward_dir, "transactions_incoming"))
    rebuilt_df = event_time_velocity(
        to_silver(history_df).union(late_df), scoring=scoring
    )

    velocity_store.build_event_velocity(lake, to_unmasked_silver(history_df), "first")
    for _ in range(2):
        velocity_store.merge_late_events(lake, late_df, "second")
    assert bag(store.read(lake), *rebuilt_df.columns) == bag(rebuilt_df)

    store.compact(lake, [day for (day,) in bag(store.read(lake), "event_date")], "tidy")
    assert bag(store.read(lake), *rebuilt_df.columns) == bag(rebuilt_df)
    assert 4 * store.versions(lake).read().count() == rebuilt_df.count()
