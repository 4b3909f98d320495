"""Test that jobs keep per-row I/O low and task sizes bounded as the input grows."""

import re
from contextlib import ExitStack
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, nullif, spark_partition_id

from tallyguard.jobs import gold, merges, velocity_store
from tallyguard.jobs.deliveries import merge_delivery
from tallyguard.operators import joins, sizing
from tallyguard.operators.cleaning import to_silver
from tallyguard.operators.masking import pack_accounts, unpack_accounts
from tallyguard.operators.velocity import velocity
from tallyguard.plans import changes, investigation, layers, masking, streams
from tallyguard.plans.velocity import velocity_score_backtest
from tallyguard.settings import Settings
from tallyguard.sources import catalog
from tallyguard.sources.inputs import read_bronze
from tallyguard.sources.lake import Lake
from tallyguard.sources.tables import Table
from tallyguard.streaming.open_windows import OpenWindowState
from tallyguard.streaming.sinks import MicroBatch
from tallyguard.streaming.velocity import SCORE_FEED_COUNTS
from tests.support import (
    at,
    bag,
    bronze,
    configured,
    get_executed_plan,
    tx,
    write_tables,
)


def open_parquet_files(df):
    return [pq.ParquetFile(Path.from_uri(path)) for path in df.inputFiles()]


def test_delivery_is_stored_compressed_and_sorted_by_sender(spark, lake):
    rows = [tx(nameOrig=f"C{n % 20}", amount=1.0 + n) for n in range(100)]
    merge_delivery(lake, bronze(spark, rows), "first")
    for spec in (catalog.MERGED_SILVER, catalog.EVENT_DATE_VELOCITY):
        files = open_parquet_files(lake.table(spec).read())
        assert {file.metadata.row_group(0).column(0).compression for file in files} == {
            "ZSTD"
        }
    for file in open_parquet_files(lake.table(catalog.MERGED_SILVER).read()):
        senders = file.read()["nameOrig"].to_pylist()
        assert senders == sorted(senders)


@pytest.mark.parametrize(
    ("words", "most_passed"), [(joins.MAX_FILTER_WORDS, 110), (1, 2000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most_passed
):
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", words)
    df = spark.range(2000).select(nullif("id", lit(0)).alias("key"))
    keys_df = df.filter("key IS NULL OR key < 100")
    candidates, unmatched = map(
        bag, joins.KeyBloomFilter.of_all(keys_df, ["key"]).split(df, ["key"])
    )
    assert candidates >= bag(keys_df) and candidates.total() <= most_passed
    assert candidates + unmatched == bag(df)


def test_account_packing_halves_token_size_and_round_trips_all_ids(spark):
    ids = ["0f" * 32, "0F" * 32, "0f" * 32 + "\n", "x" * 32, "é", "", None]
    packed_df = pack_accounts(
        bronze(spark, [tx(nameOrig=account_id) for account_id in ids])
    )
    assert packed_df.filter("length(nameOrig) = 32").count() == 1
    assert bag(unpack_accounts(packed_df), "nameOrig") == {
        (account_id,): 1 for account_id in ids
    }


def test_live_velocity_merges_only_windows_that_may_already_exist(spark, lake):
    first_df, second_df = (
        to_silver(
            bronze(spark, [tx(ingestion_timestamp=at(minutes=n)) for n in minutes])
        )
        for minutes in ([100, 120], [125, 165, 600])
    )
    original_merge = velocity_store._added_to_stored
    with patch.object(
        velocity_store, "_added_to_stored", wraps=original_merge
    ) as merge_spy:
        for df, load_id in ((first_df, "first"), (second_df, "second")):
            velocity_store.update_live_velocity(lake, df, load_id)
    assert [call.args[2].count() for call in merge_spy.call_args_list] == [4]
    expected_df = velocity(first_df.union(second_df))
    assert bag(velocity_store.LIVE_VELOCITY.read(lake), *expected_df.columns) == bag(
        expected_df
    )


@pytest.fixture
def many_senders(tmp_path, monkeypatch):
    """Write tables that yield 2,000 suspicious windows, with a target of 100 rows per task."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    rows = [tx(nameOrig=f"C{n}", isFraud=1) for n in range(500)]
    return write_tables(tmp_path, transactions_raw=rows)


def assert_written_by_small_tasks(windows_df):
    rows_per_file = [file.metadata.num_rows for file in open_parquet_files(windows_df)]
    assert sum(rows_per_file) == 2000 and max(rows_per_file) <= 200


def test_clustered_velocity_is_built_by_small_tasks(spark, many_senders):
    lake = Lake.fresh(spark, "test", Settings(gold_layout="clustered"))
    gold.build_velocity(lake, to_silver(read_bronze(spark, many_senders)))
    assert_written_by_small_tasks(lake.table(catalog.VELOCITY).read())


def test_velocity_by_date_is_built_by_small_tasks(spark, many_senders):
    assert_written_by_small_tasks(layers.gold_velocity_metrics(spark, many_senders))


def test_upsert_aggregates_only_rows_with_duplicate_keys(spark, tmp_path):
    existing_rows = [tx(amount=1.0 + n) for n in (0, *range(100))]
    incoming_rows = [
        tx(amount=1.0 + n, ingestion_timestamp=at(days=1)) for n in range(90, 120)
    ]
    data_dir = write_tables(
        tmp_path, transactions_raw=existing_rows, transactions_incoming=incoming_rows
    )
    with patch.object(
        merges, "latest_versions", wraps=merges.latest_versions
    ) as dedup_spy:
        merged_df = changes.silver_upsert_corrections(spark, data_dir)
    assert [call.args[0].count() for call in dedup_spy.call_args_list] == [2, 0]
    assert bag(merged_df, "delta_operation") == {("INSERT",): 110, ("UPDATE",): 10}


def test_alert_cases_are_aggregated_by_small_tasks(spark, many_senders):
    partition_sizes = bag(
        investigation.alert_cases(spark, many_senders), spark_partition_id()
    )
    assert partition_sizes.total() == 500 and max(partition_sizes.values()) <= 50


def test_backtest_partition_count_scales_with_window_count(spark, many_senders):
    assert "20), REPARTITION_BY_NUM" in get_executed_plan(
        velocity_score_backtest(spark, many_senders)
    )


def run_and_read_velocity(query, spark, data_dir):
    with patch.object(Lake, "open", wraps=Lake.open) as open_spy:
        query(spark, data_dir)
    return Lake.open(*open_spy.call_args.args).table(catalog.VELOCITY).read()


def test_reconciled_velocity_is_built_by_small_tasks(spark, many_senders):
    windows_df = run_and_read_velocity(layers.layer_reconciliation, spark, many_senders)
    assert_written_by_small_tasks(windows_df)


def test_published_velocity_is_built_by_small_tasks(spark, many_senders):
    windows_df = run_and_read_velocity(
        layers.layer_schemas_publish, spark, many_senders
    )
    assert_written_by_small_tasks(windows_df)


@pytest.mark.parametrize(
    ("query", "tasks"),
    [
        (
            layers.layer_schemas_publish,
            {catalog.TOKEN_MAP: 10, catalog.DAILY_REPORT: 10, catalog.VELOCITY: 5},
        ),
        (layers.gold_velocity_metrics, {catalog.VELOCITY: 5}),
        (layers.medallion_selective_refresh, {catalog.DAILY_SUMMARY: 10}),
        (layers.medallion_merge_run, {catalog.EVENT_DATE_REPORT: 10}),
        (changes.gold_report_incremental, {catalog.DAILY_REPORT: 10}),
        (masking.mask_token_map, {catalog.TOKEN_MAP: 10}),
    ],
)
def test_account_aggregations_scale_beyond_session_shuffle_partitions(
    spark, tmp_path, monkeypatch, query, tasks
):
    rows = [tx(nameOrig=f"C{n}", nameDest=f"M{n}") for n in range(500)]
    data_dir = write_tables(tmp_path, transactions_raw=rows, transactions_incoming=rows)
    shuffle_pattern = (
        r"hashpartitioning\(.*(?:nameOrig|account_id).*, (\d+)\), ENSURE_REQUIREMENTS"
    )
    original_counted = Table._counted
    partition_counts = {spec: [] for spec in tasks}

    def record_partition_counts(table, df):
        if table.spec in partition_counts:
            partition_counts[table.spec] += map(
                int, re.findall(shuffle_pattern, get_executed_plan(df))
            )
        return original_counted(table, df)

    monkeypatch.setattr(Table, "_counted", record_partition_counts)
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        query(spark, data_dir)
    for spec, min_partitions in tasks.items():
        assert min(partition_counts[spec]) >= min_partitions, spec.name


@pytest.mark.parametrize(("own", "within"), [(None, "30"), ("10", "30"), ("50", "50")])
def test_overlapping_jobs_restore_session_partition_config_on_failure(
    spark, own, within
):
    with configured(spark, {sizing.INITIAL_PARTITIONS: own} if own else {}):
        with pytest.raises(OSError), ExitStack() as first_job:
            first_job.enter_context(
                sizing.room_for_groups(spark, 20 * sizing.ROWS_PER_TASK)
            )
            with sizing.room_for_groups(spark, 30 * sizing.ROWS_PER_TASK):
                first_job.close()
                assert spark.conf.get(sizing.INITIAL_PARTITIONS) == within
                raise OSError("the write failed")
        assert spark.conf.get(sizing.INITIAL_PARTITIONS, None) == own


def test_review_queue_partition_count_scales_with_window_count(spark, many_senders):
    queue_df = investigation.top_suspicious_accounts_daily(spark, many_senders)
    assert "20), REPARTITION_BY_NUM" in get_executed_plan(queue_df)


def test_streaming_merge_aggregates_only_rows_with_duplicate_keys(
    spark, tmp_path, monkeypatch
):
    rows = [tx(amount=1.0 + n) for n in (0, *range(50))]
    rows += [tx(amount=1.0 + n, ingestion_timestamp=at(days=1)) for n in range(47, 100)]
    original_dedup = merges.earliest_versions
    input_counts = []

    def record_input_count(candidates_df):
        input_counts.append(candidates_df.count())
        return original_dedup(candidates_df)

    monkeypatch.setattr(merges, "earliest_versions", record_input_count)
    merged_df = streams.stream_silver_merge(
        spark, write_tables(tmp_path, transactions_raw=rows)
    )
    assert input_counts == [2, 6]
    assert bag(merged_df, "ingestion_timestamp") == {
        (at(minutes=20),): 50,
        (at(days=1),): 50,
    }


def test_open_windows_are_exploded_after_shuffle_even_across_midnight(spark, lake):
    df = bronze(
        spark, [tx(ingestion_timestamp=at(days=1, minutes=n)) for n in (-10, 20)]
    )
    states_df = OpenWindowState(
        MicroBatch(df, lake, 0, "first"), SCORE_FEED_COUNTS, lit(True)
    ).states()
    downstream_plan, explode_node, _ = get_executed_plan(states_df).partition(
        "Generate explode"
    )
    assert explode_node and "Exchange" not in downstream_plan
    updates = [(n, 1) for n in range(-60, 30, 15)] + [(-30, 2), (-15, 2)]
    expected = {(at(days=1, minutes=n), update_no): 1 for n, update_no in updates}
    assert bag(states_df, "window_start", "update_no") == expected


def test_closed_windows_are_clustered_by_sender(spark, tmp_path):
    rows = [
        *(tx(nameOrig=f"C{n}") for n in range(50)),
        tx(ingestion_timestamp=at(days=1)),
    ]
    data_dir = write_tables(tmp_path, transactions_raw=rows)
    closed_df = streams.stream_velocity_closed_windows(spark, data_dir, slices=1)
    senders_per_file = [
        file.read()["nameOrig"].to_pylist() for file in open_parquet_files(closed_df)
    ]
    assert sum(map(len, senders_per_file)) == 200
    assert all(
        senders == sorted(4 * list(set(senders))) for senders in senders_per_file
    )
