from collections import Counter
from datetime import date, timedelta

import pyarrow.parquet as pq

from tallyguard.jobs.gold import build_velocity
from tallyguard.operators.alerts import fold_into_cases
from tallyguard.operators.cleaning import clean, to_silver, with_event_time
from tallyguard.operators.reports import build_daily_report, compute_fraud_trend
from tallyguard.operators.velocity import (
    event_time_velocity,
    compute_streaming_velocity,
    trailing_velocity,
    velocity,
)
from tallyguard.settings import Scoring, Settings
from tallyguard.sources.catalog import VELOCITY
from tallyguard.sources.inputs import read_bronze
from tallyguard.sources.lake import Lake
from tests.support import at, bag, bronze, configured, tx

CUSTOM_SCORING = Scoring(0.2, 3, 0.4, use_labels=False)


def test_windows_are_end_exclusive_and_scored_by_high_value_count(spark):
    rows = [
        tx(amount=10000.0, ingestion_timestamp=at(hours=1, minutes=m))
        for m in (0, 45, 60)
    ]
    windows = (
        velocity(bronze(spark, rows), ["nameOrig"]).orderBy("window_start").collect()
    )
    assert (windows[0].window_start, windows[0].window_end) == (
        at(minutes=15),
        at(minutes=75),
    )
    assert [window.fraud_score for window in windows] == [0.4] * 3 + [0.7] * 4 + [0.4]
    assert [window.is_suspicious for window in windows] == [False] * 3 + [True] * 4 + [
        False
    ]


def test_scoring_can_ignore_fraud_labels(spark):
    df = clean(bronze(spark, [tx(isFraud=1)]))
    assert bag(velocity(df), "fraud_score") == {(0.9,): 4}
    assert bag(velocity(df, scoring=Scoring(use_labels=False)), "fraud_score") == {
        (0.1,): 4
    }


def test_quarter_hour_preaggregation_matches_direct_window_aggregation(
    spark, awkward_dir
):
    df = clean(read_bronze(spark, awkward_dir))
    expected_df = compute_streaming_velocity(df, scoring=CUSTOM_SCORING)
    assert bag(velocity(df, scoring=CUSTOM_SCORING)) == bag(expected_df)


def test_hourly_preaggregation_matches_quarter_hour_preaggregation(spark, awkward_dir):
    df = read_bronze(spark, awkward_dir)
    expected_df = velocity(
        with_event_time(df), ["nameOrig"], CUSTOM_SCORING, "event_time"
    )
    assert bag(event_time_velocity(df, scoring=CUSTOM_SCORING)) == bag(expected_df)


def test_multi_hour_trailing_window_matches_brute_force_count(spark, awkward_dir):
    df = clean(read_bronze(spark, awkward_dir))
    duration = timedelta(hours=3)
    events = df.select("nameOrig", "ingestion_timestamp").collect()
    expected = Counter(
        (
            sender,
            time,
            sum(s == sender and time - duration < t <= time for s, t in events),
        )
        for sender, time in events
    )
    scored_df = trailing_velocity(df, CUSTOM_SCORING)
    assert bag(scored_df, "nameOrig", "ingestion_timestamp", "tx_count") == expected


def test_adjacent_windows_merge_into_one_case_without_double_counting(spark):
    labels_by_minute = {120: 1, 225: 1, 345: 1, 74: 0, 75: 0, 284: 0, 285: 0}
    rows = [
        tx(ingestion_timestamp=at(minutes=m), isFraud=label)
        for m, label in labels_by_minute.items()
    ]
    assert sorted(bag(fold_into_cases(bronze(spark, rows)))) == [
        ("C1", at(minutes=75), at(minutes=285), 8, 4, 400.0),
        ("C1", at(minutes=300), at(minutes=405), 4, 1, 100.0),
    ]


def test_spike_requires_more_than_twice_prior_fraud_rate(spark):
    def make_day_rows(day, fraud_count):
        return [
            tx(ingestion_timestamp=at(days=day), isFraud=int(n < fraud_count))
            for n in range(30)
        ]

    rows = (
        make_day_rows(0, 3)
        + make_day_rows(1, 6)
        + make_day_rows(8, 13)
        + make_day_rows(16, 30)
    )
    trend = compute_fraud_trend(build_daily_report(clean(bronze(spark, rows))))
    assert bag(trend.filter("is_spike"), "transaction_date") == {(date(2024, 1, 9),): 1}


def test_clustered_files_have_non_overlapping_type_and_date_ranges(spark, sample_dir):
    lake = Lake.fresh(spark, "test", Settings(gold_layout="clustered"))
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        build_velocity(lake, to_silver(read_bronze(spark, sample_dir)))
    files = [
        pq.read_table(path).to_pydict()
        for path in lake.table(VELOCITY).read().inputFiles()
    ]
    keys_per_file = [
        list(zip(file["transaction_type"], file["transaction_date"])) for file in files
    ]
    all_keys = [key for keys in sorted(keys_per_file) for key in keys]
    assert len(keys_per_file) == 8
    assert all_keys == sorted(all_keys)
