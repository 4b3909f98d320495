from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyguard.jobs.medallion import refresh_layers
from tallyguard.jobs.velocity_store import LIVE_VELOCITY
from tallyguard.operators.quality import RuleViolation
from tallyguard.settings import Pace, Scoring, Settings, load_settings
from tallyguard.sources.catalog import DAILY_REPORT, SILVER
from tallyguard.sources.lake import Lake
from tallyguard.sources.tables import LOAD_ID
from tallyguard.streaming.alerts import ALERTS
from tallyguard.streaming.compaction import compact_streams
from tallyguard.streaming.counters import read_counter_totals
from tallyguard.streaming.medallion import stream_layers
from tallyguard.streaming.replay import drain_and_stop
from tallyguard.streaming.report import ledger_of
from tests.support import bag, bronze, write_landing_csv, tx

ROWS = [
    tx(),
    tx(amount=20000.0, isFraud=1),
    tx(type="DEBIT"),
    tx(amount=0.0, isFraud=9),
]
EXPECTED_REPORT = {("TRANSFER", 2, 20100.0, 0.5): 1, ("DEBIT", 1, 100.0, 0.0): 1}


def read_report(lake):
    report = lake.table(DAILY_REPORT).read()
    return bag(
        report, "transaction_type", "total_transactions", "total_volume", "fraud_rate"
    )


def test_stream_config_differs_by_environment():
    configs = [load_settings(env).pace for env in ("dev", "staging", "prod")]
    assert configs == [Pace("10 seconds", 1), Pace("5 seconds", 5), Pace("once", 10)]
    assert load_settings("prod").scoring == Scoring()


def test_invalid_settings_are_rejected(lake):
    with pytest.raises(ValueError, match="unknown environment"):
        load_settings("production")
    with pytest.raises(TypeError, match="databse"):
        Settings.from_dict({"databse": "x"})
    with pytest.raises(ValueError, match="gold_layout"):
        Settings(gold_layout="both")
    with pytest.raises(ValueError, match="platinum"):
        refresh_layers(lake, ["platinum"])


@pytest.mark.parametrize("layout", ["partitioned", "clustered"])
def test_batch_job_runs_in_dependency_order_and_is_idempotent(spark, layout):
    settings = Settings(gold_layout=layout, table_names={SILVER.name: "my_silver"})
    lake = Lake.fresh(spark, "test", settings)
    write_landing_csv(lake.landing_folder, "a.csv", ROWS)
    for _ in range(2):
        row_counts = refresh_layers(lake, ["gold", "silver", "bronze"])
        gold_counts = {"gold.velocity": 8, "gold.report": 2, "gold.summary": 2}
        assert row_counts == {"bronze": 4, "silver": 3, **gold_counts}
        assert read_report(lake) == EXPECTED_REPORT
    ids_df = spark.table(f"{lake.settings.database}.my_silver").select(
        "nameOrig", "nameDest"
    )
    assert {len(token) for row in ids_df.collect() for token in row} == {64}


def test_streaming_job_updates_gold_while_running(spark):
    lake = Lake.fresh(spark, "test", Settings(pace=Pace("100 milliseconds", 1)))
    queries = stream_layers(lake)
    write_landing_csv(lake.landing_folder, "a.csv", ROWS[:1])
    write_landing_csv(lake.landing_folder, "b.csv", ROWS[1:])
    for query in queries:
        drain_and_stop(query)
    assert read_report(lake) == EXPECTED_REPORT
    assert sum(row.tx_count for row in LIVE_VELOCITY.read(lake).collect()) == 4 * 3


def test_streaming_job_fails_on_clean_row_with_invalid_fraud_label(lake):
    write_landing_csv(lake.landing_folder, "a.csv", ROWS)
    stream_layers(lake)
    write_landing_csv(lake.landing_folder, "b.csv", [tx(), tx(isFraud=2)])
    with pytest.raises(StreamingQueryException, match="valid_fraud_flag"):
        stream_layers(lake)
    assert lake.table(SILVER).read().count() == 3
    assert not lake.spark.streams.active


def test_streaming_job_resumes_with_empty_catalog(spark, lake):
    write_landing_csv(lake.landing_folder, "a.csv", ROWS[:1])
    stream_layers(lake)
    for table in spark.catalog.listTables(lake.settings.database):
        if not table.isTemporary:
            object_type = "VIEW" if table.tableType == "VIEW" else "TABLE"
            spark.sql(f"DROP {object_type} {lake.settings.database}.{table.name}")
    assert LIVE_VELOCITY.read(lake).count() == 4
    write_landing_csv(lake.landing_folder, "b.csv", ROWS[1:])
    stream_layers(lake)
    assert read_report(lake) == EXPECTED_REPORT


def test_refresh_layers_loads_deliveries_incrementally(spark, lake):
    deliveries = {"first": bronze(spark, ROWS)}
    assert refresh_layers(lake, ["bronze", "silver"], deliveries) == {
        "bronze": 4,
        "silver": 3,
    }
    deliveries["second"] = bronze(spark, [tx()])
    assert refresh_layers(lake, ["bronze", "silver"], deliveries) == {
        "bronze": 1,
        "silver": 1,
    }
    assert refresh_layers(lake, ["bronze", "silver"], deliveries) == {
        "bronze": 0,
        "silver": 0,
    }
    assert lake.table(SILVER).read().count() == 4


def test_batch_job_enforces_silver_quality_rules_when_enabled(spark):
    lake = Lake.fresh(spark, "test", Settings(validate_silver=True))
    write_landing_csv(lake.landing_folder, "a.csv", [tx(), tx(isFlaggedFraud=2)])
    assert refresh_layers(lake, ["bronze", "silver"]) == {"bronze": 2, "silver": 1}
    write_landing_csv(lake.landing_folder, "b.csv", [tx(isFraud=2)])
    with pytest.raises(RuleViolation, match="valid_fraud_flag"):
        refresh_layers(lake)


def test_streaming_job_applies_quality_rules_and_counts_violations(spark):
    lake = Lake.fresh(spark, "test", Settings(validate_silver=True))
    rows = [tx(), tx(isFlaggedFraud=2), tx(newbalanceOrig=-1.0), tx(amount=0.0)]
    write_landing_csv(lake.landing_folder, "a.csv", rows)
    _, silver_query = stream_layers(lake, ["bronze", "silver"])
    assert lake.table(SILVER).read().count() == 2
    assert read_counter_totals(lake, SILVER.name, silver_query) == {
        "1 valid_amount": 1,
        "6 valid_flagged_fraud": 1,
        "7 valid_balance_non_negative": 1,
    }


def test_streaming_job_deduplicates_redelivered_rows_on_merge(spark):
    lake = Lake.fresh(spark, "test", Settings(merge_silver=True))
    for name in ("a.csv", "b.csv"):
        write_landing_csv(
            lake.landing_folder,
            name,
            [row | {"step": step} for step, row in enumerate(ROWS, 1)],
        )
        stream_layers(lake)
    assert read_report(lake) == EXPECTED_REPORT


def test_compaction_preserves_results_when_last_batch_is_replayed(spark):
    lake = Lake.fresh(spark, "test", Settings(raise_alerts=True))
    for index, row in enumerate(ROWS[:3]):
        write_landing_csv(lake.landing_folder, f"{index}.csv", [row])
        stream_layers(lake)
    expected_windows = bag(LIVE_VELOCITY.read(lake))
    ledger = lake.table(ledger_of(DAILY_REPORT))
    compact_streams(lake)
    assert len({partition[LOAD_ID] for partition in ledger.partitions()}) == 2

    # Delete the checkpoint commit file so the stream replays its last micro-batch.
    for commit_file in ("2", ".2.crc"):
        Path(lake.checkpoint(DAILY_REPORT.name), "commits", commit_file).unlink()
    assert stream_layers(lake, ["gold"])[0].lastProgress.batchId >= 2
    assert read_report(lake) == EXPECTED_REPORT
    assert bag(LIVE_VELOCITY.read(lake)) == expected_windows
    assert lake.table(ALERTS).read().count() == 4
