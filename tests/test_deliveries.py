"""Test merging a delivery through all layers and publishing each layer to its own location."""

from datetime import date

import pytest

from tallyguard.jobs.deliveries import merge_delivery
from tallyguard.jobs.medallion import refresh_layers
from tallyguard.plans import layers, layers_sql
from tallyguard.settings import Settings
from tallyguard.sources.catalog import (
    BRONZE,
    DAILY_REPORT,
    EVENT_DATE_REPORT,
    EVENT_DATE_VELOCITY,
    SILVER,
)
from tallyguard.sources.lake import Lake
from tests.support import assert_matches_sql, at, bag, bronze, write_landing_csv, tx
from tests.test_merges import crash_during_partition_swap


def test_correction_passes_validation_and_reaches_gold_on_retry(spark, monkeypatch):
    lake = Lake.fresh(spark, "test", Settings(validate_silver=True))
    first_df = bronze(spark, [tx(), tx(step=30), tx(step=2, isFlaggedFraud=2)])
    rejected_rows = [
        tx(source_file="bad.csv", step=3),
        tx(source_file="bad.csv", step=4, isFraud=9),
    ]
    second_df = bronze(
        spark, [tx(isFraud=1, ingestion_timestamp=at(days=3)), *rejected_rows]
    )

    def snapshot_layers():
        specs = (BRONZE, SILVER, EVENT_DATE_REPORT, EVENT_DATE_VELOCITY)
        return [bag(lake.table(spec).read()) for spec in specs]

    merge_delivery(lake, first_df, "first")
    crash_during_partition_swap(
        monkeypatch, lambda: merge_delivery(lake, second_df, "second")
    )
    merge_result = merge_delivery(lake, second_df, "second")
    rejected_files = bag(merge_result.refused_files, "source_file", "failed_rule")
    assert rejected_files == {("bad.csv", "valid_fraud_flag"): 1}
    assert merge_result.rule_outcomes.count() == 8
    report_df = lake.table(EVENT_DATE_REPORT).read()
    assert bag(report_df, "event_date", "total_transactions", "fraud_transactions") == {
        (date(2024, 1, 1), 1, 1): 1,
        (date(2024, 1, 2), 1, 0): 1,
    }
    assert lake.table(EVENT_DATE_VELOCITY).read().filter("is_suspicious").count() == 4

    snapshot = snapshot_layers()
    merge_delivery(lake, first_df, "first")
    for conflicting_df in (second_df, first_df.union(second_df)):
        with pytest.raises(ValueError, match="already holds"):
            merge_delivery(lake, conflicting_df, "first")
    assert snapshot_layers() == snapshot


def test_gold_refresh_includes_delivery_merged_after_batch_load(spark):
    lake = Lake.fresh(spark, "test", Settings(gold_tables=("report",)))
    write_landing_csv(lake.landing_folder, "a.csv", [tx()])
    refresh_layers(lake)
    invalid_row = tx(amount=1.0, isFraud=9, source_file="bad.csv")
    merge_delivery(
        lake, bronze(spark, [tx(), tx(amount=7.0), invalid_row]), "next", "insert"
    )
    refresh_layers(lake, ["gold"])
    assert bag(lake.table(DAILY_REPORT).read(), "total_volume") == {
        (100.0,): 1,
        (7.0,): 1,
    }


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_each_layer_is_published_to_separate_location(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    export_dir = f"{tmp_path}/shared"
    audit_df = layers.layer_schemas_publish(spark, data_dir, export_folder=export_dir)
    assert_matches_sql(
        audit_df.drop("location"), data_dir, layers_sql.UNMASKED_IDS_BY_DATASET
    )
    locations = set(bag(audit_df, "layer", "location"))
    assert (
        len(locations)
        == len(dict(locations))
        == len(set(dict(locations).values()))
        == 5
    )
    assert dict(locations)["export"] == export_dir
