"""Check that streaming output is independent of micro-batch boundaries and restarts."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tallyguard.jobs.velocity_store import EVENT_VELOCITY, LIVE_VELOCITY
from tallyguard.operators.cleaning import to_silver
from tallyguard.operators.rules import load_rules
from tallyguard.operators.velocity import ACCOUNT_TYPE_KEYS, velocity
from tallyguard.plans import streams, streams_sql
from tallyguard.settings import Pace, Scoring, Settings
from tallyguard.sources.catalog import MERGED_SILVER
from tallyguard.sources.inputs import read_bronze
from tallyguard.sources.lake import Lake
from tallyguard.sources.scratch import materialize
from tallyguard.sources.tables import LOAD_ID
from tallyguard.streaming import alerts, lateness, quality
from tallyguard.streaming.compaction import PER_BATCH_TABLES, compact_streams
from tallyguard.streaming.counters import DROPPED_BY_WATERMARK, read_counter_totals
from tallyguard.streaming.merging import INTAKE_LOG, start_silver_merge
from tallyguard.streaming.replay import Replay, drain_and_stop, replay, replay_live
from tallyguard.streaming.velocity import (
    CLOSED_WINDOWS,
    start_closed_windows,
    start_event_velocity,
)
from tests.support import (
    assert_matches_sql,
    at,
    bag,
    bronze,
    configured,
    tx,
    write_tables,
)

BATCH_HANDLERS = {
    streams.stream_velocity_scores: streams_sql.ON_TIME_EVENT_SCORES,
    streams.stream_alerts: streams_sql.ALERTS,
    streams.stream_late_rows: streams_sql.LATE_ROWS_BY_DAY,
    streams.stream_dedup: streams_sql.DEDUPLICATED_ON_TIME_ROWS,
    streams.stream_silver_merge: streams_sql.EARLIEST_SILVER_ROWS,
    streams.stream_daily_report: streams_sql.REPORT_BY_EVENT_DATE,
    streams.stream_quality_metrics: streams_sql.HOURLY_RULE_COUNTERS,
    streams.stream_fail_and_resume: streams_sql.ACCEPTED_AND_QUARANTINED,
    streams.stream_velocity_closed_windows: streams_sql.CLOSED_WINDOWS,
    streams.stream_velocity_live_updates: streams_sql.PROVISIONAL_SCORES,
    streams.stream_merge_to_gold: streams_sql.MERGE_OUTCOMES_BY_DATE,
}


@pytest.fixture(scope="module")
def busy_night_dir(tmp_path_factory):
    """Write five hours of data around midnight so windows, hours and keys span micro-batches."""
    rows = [
        tx(
            step=23 + minute // 60 - (4 if minute % 70 == 0 else minute % 20 // 10),
            nameOrig=f"C{minute % 3}",
            amount=10000.0 if minute % 40 else 5.0,
            isFraud=int(minute == 160),
            ingestion_timestamp=at(hours=22, minutes=minute),
        )
        for minute in range(0, 300, 10)
    ]
    invalid_row = tx(isFraud=2, ingestion_timestamp=at(hours=24))
    return write_tables(
        tmp_path_factory.mktemp("night"),
        transactions_raw=rows,
        transactions_incoming=[*rows, invalid_row],
    )


@pytest.fixture(scope="module")
def twice_delivered(spark, busy_night_dir):
    """Check each query with every micro-batch delivered twice and return a future per query.

    The checks run concurrently because a single small stream leaves cores idle.
    """
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_twice(writer, handler):
        def process_batch_twice(batch_df, batch_id):
            materialized_df = materialize(batch_df, "test")
            handler(materialized_df, batch_id)
            handler(materialized_df, batch_id)

        return original_foreach_batch(writer, process_batch_twice)

    def check_query(query):
        session = spark.newSession()
        result = query(session, busy_night_dir, slices=5)
        assert_matches_sql(result, busy_night_dir, BATCH_HANDLERS[query])
        (session_call,) = (
            call for call in open_spy.call_args_list if call.args[0] is session
        )
        assert_compaction_preserves_rows(Lake.open(*session_call.args))

    with (
        patch.object(DataStreamWriter, "foreachBatch", foreach_batch_twice),
        patch.object(Lake, "open", wraps=Lake.open) as open_spy,
        ThreadPoolExecutor(len(BATCH_HANDLERS)) as pool,
    ):
        return {query: pool.submit(check_query, query) for query in BATCH_HANDLERS}


@pytest.mark.parametrize("query", BATCH_HANDLERS, ids=lambda query: query.__name__)
def test_output_is_unchanged_by_batch_redelivery_and_compaction(twice_delivered, query):
    twice_delivered[query].result()


def assert_compaction_preserves_rows(lake):
    tables = [table for table in map(lake.table, PER_BATCH_TABLES) if table.exists()]
    stores = [
        store
        for store in (EVENT_VELOCITY, LIVE_VELOCITY)
        if store.versions(lake).exists()
    ]

    def take_snapshot():
        table_rows = [bag(table.read().drop(LOAD_ID)) for table in tables]
        return table_rows + [bag(store.read(lake)) for store in stores]

    before = take_snapshot()
    compact_streams(lake)
    assert take_snapshot() == before
    assert all(len(table.loads()) <= 2 for table in tables)
    assert all(
        len(set(store.dates(lake))) == len(store.dates(lake)) for store in stores
    )


@pytest.fixture
def counted_state(spark):
    with configured(
        spark, {"spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": True}
    ):
        yield


def test_replay_slice_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr("tallyguard.streaming.replay.SLICE_ROWS_PER_CORE", 1)
    num_cores = spark.sparkContext.defaultParallelism
    rows = [tx(ingestion_timestamp=at(hours=hour)) for hour in range(6)] * num_cores
    with Replay(bronze(spark, rows)) as table_replay:
        assert len(list(table_replay.arrivals())) == 6


def test_outlier_timestamp_does_not_skew_replay_slices(spark):
    rows = [tx(ingestion_timestamp=at(minutes=minute)) for minute in range(2000)]
    rows.append(tx(ingestion_timestamp=at(days=5000)))
    batch_sizes = []

    def start_query(stream):
        return stream.writeStream.foreachBatch(
            lambda df, _: batch_sizes.append(df.count())
        ).start()

    replay_live(bronze(spark, rows), start_query, slices=2)
    assert sum(batch_sizes) == 2001
    assert batch_sizes == pytest.approx([1000, 1000], abs=10)


def test_event_velocity_counts_rejected_rows_and_evicts_expired_windows(
    spark, lake, counted_state
):
    def make_row(step, ingestion_hour):
        return tx(step=step, ingestion_timestamp=at(hours=ingestion_hour))

    rows = [
        make_row(1, 0),
        make_row(700, 1),
        make_row(1, 2),
        make_row(3, 3),
        make_row(50, 49),
    ]
    runs = replay(bronze(spark, rows), partial(start_event_velocity, lake))
    assert read_counter_totals(lake, EVENT_VELOCITY.name, runs[-1]) == {
        "too_early": 1,
        "too_late": 1,
    }
    assert runs[-1].lastProgress.stateOperators[0].numRowsTotal == 1


def test_counters_persist_beyond_recent_progress_retention(spark):
    lake = Lake.fresh(spark, "test", Settings(pace=Pace("0 seconds")))
    late_df = bronze(
        spark, [tx(ingestion_timestamp=at(days=day)) for day in range(1, 7)]
    )
    with configured(spark, {"spark.sql.streaming.numRecentProgressUpdates": 3}):
        run = replay_live(late_df, partial(start_event_velocity, lake), slices=6)
    assert read_counter_totals(lake, EVENT_VELOCITY.name, run) == {"too_late": 6}


def test_dedup_evicts_keys_older_than_watermark(spark, lake, counted_state):
    rows = [tx(step=step, ingestion_timestamp=at(hours=step)) for step in (1, 2, 3, 50)]
    runs = replay(bronze(spark, rows), partial(lateness.start_dedup, lake))
    assert runs[-1].lastProgress.stateOperators[0].numRowsTotal == 1
    assert lake.table(lateness.DEDUPLICATED_TRANSACTIONS).read().count() == 4


def run_micro_batch(spark, source_dir, rows, start_query):
    """Process rows as a single micro-batch, letting tests deliver data out of timestamp order."""
    df = bronze(spark, rows)
    df.write.mode("append").parquet(str(source_dir))
    return drain_and_stop(
        start_query(spark.readStream.schema(df.schema).parquet(str(source_dir)))
    )


def test_row_older_than_watermark_is_reported_as_dropped(spark, lake, tmp_path):
    start_query = partial(start_closed_windows, lake)
    run_micro_batch(spark, tmp_path, [tx(ingestion_timestamp=at(hours=9))], start_query)
    run = run_micro_batch(spark, tmp_path, [tx()], start_query)
    assert read_counter_totals(lake, CLOSED_WINDOWS.name, run) == {
        DROPPED_BY_WATERMARK: 4
    }


def test_alert_fires_immediately_and_does_not_repeat_after_state_eviction(
    spark, lake, tmp_path
):
    start_query = partial(alerts.start_alerts, lake)
    alert_counts = []
    large_tx = tx(amount=10000.0)
    for rows in (
        [large_tx],
        [large_tx],
        [large_tx],
        [tx(ingestion_timestamp=at(hours=9))],
        [tx(isFraud=1)],
    ):
        run_micro_batch(spark, tmp_path, rows, start_query)
        alert_counts.append(lake.table(alerts.ALERTS).read().count())
    assert alert_counts == [0, 4, 4, 4, 4]
    assert (
        lake.table(alerts.ALERT_WINDOW_STATE)
        .read()
        .filter("nameOrig IS NOT NULL")
        .isEmpty()
    )


@pytest.mark.parametrize(
    "scoring", [Scoring(5.0, 2, 0.9, use_labels=False), Scoring(1e9, 1, 0.1)]
)
def test_alerts_respect_scoring_config(spark, busy_night_dir, scoring):
    lake = Lake.fresh(spark, "test", Settings(scoring=scoring))
    df = read_bronze(spark, busy_night_dir)
    replay(df, partial(alerts.start_alerts, lake))
    window_cols = (*ACCOUNT_TYPE_KEYS, "window_start", "window_end")
    suspicious_df = velocity(to_silver(df), ACCOUNT_TYPE_KEYS, scoring).filter(
        "is_suspicious"
    )
    assert bag(lake.table(alerts.ALERTS).read(), *window_cols) == bag(
        suspicious_df, *window_cols
    )


def test_silver_merge_is_idempotent_across_replays(
    spark, lake, busy_night_dir, tmp_path
):
    df = read_bronze(spark, busy_night_dir)
    replay(df, partial(start_silver_merge, lake), slices=2)
    expected = bag(lake.table(MERGED_SILVER).read())
    reopened_lake = Lake.open(
        spark, replace(lake.settings, checkpoint_folder=str(tmp_path))
    )
    replay(df, partial(start_silver_merge, reopened_lake), slices=3)
    assert bag(lake.table(MERGED_SILVER).read()) == expected


def test_silver_merge_writes_nothing_when_batch_fails_validation(spark, tmp_path):
    lake = Lake.fresh(spark, "test", Settings(validate_silver=True))
    with pytest.raises(StreamingQueryException, match="valid_fraud_flag"):
        run_micro_batch(
            spark, tmp_path, [tx(), tx(isFraud=9)], partial(start_silver_merge, lake)
        )
    assert (
        not lake.table(MERGED_SILVER).exists() and not lake.table(INTAKE_LOG).exists()
    )


def test_failed_batch_is_not_written_until_stream_resumes(spark, lake):
    next_day_tx = partial(tx, ingestion_timestamp=at(days=1))
    accepted = lake.table(quality.ACCEPTED)
    quarantine = lake.table(quality.QUARANTINE)
    with Replay(
        bronze(spark, [tx(), next_day_tx(amount=1.0), next_day_tx(isFraud=2)])
    ) as table_replay:
        start_query = partial(
            quality.start_rule_gate, lake, table_replay.stream, load_rules()
        )
        with pytest.raises(StreamingQueryException, match="valid_fraud_flag"):
            for _ in table_replay.arrivals():
                drain_and_stop(start_query())
        assert (accepted.read().count(), quarantine.read().count()) == (1, 0)
        drain_and_stop(start_query(quarantine=True))
    assert bag(accepted.read(), "amount") == {(100.0,): 1, (1.0,): 1}
    assert bag(quarantine.read(), "failed_rule") == {("valid_fraud_flag",): 1}


@pytest.mark.parametrize("tables", ["busy_night_dir", "empty_dir"])
def test_latest_update_per_window_matches_batch_score(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    updates_df = streams.stream_velocity_live_updates(spark, data_dir, slices=4)
    latest = {}
    for *values, _, _ in updates_df.orderBy("update_no").collect():
        update = dict(zip(updates_df.columns, values))
        window_key = (
            update["nameOrig"],
            update["transaction_type"],
            update["window_start"],
        )
        assert (
            window_key not in latest
            or update["tx_count"] > latest[window_key]["tx_count"]
        )
        latest[window_key] = update
    expected_df = velocity(to_silver(read_bronze(spark, data_dir)), ACCOUNT_TYPE_KEYS)
    assert Counter(tuple(update.values()) for update in latest.values()) == bag(
        expected_df
    )
    assert not latest or updates_df.count() > len(latest)
