"""Tests for the physical plan properties needed to run at scale."""

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tallyguard.operators import alerts, changes, investigation, velocity
from tallyguard.operators.cleaning import clean
from tallyguard.operators.joins import (
    MAX_BROADCAST_FINGERPRINTS,
    join_salted,
    prefilter_by_keys,
)
from tallyguard.plans import exploration, reports
from tallyguard.plans import investigation as investigation_plans
from tallyguard.sources.inputs import read_bronze
from tests.support import at, bag, configured, get_executed_plan, tx, write_tables

# These thresholds make Spark plan a few thousand rows as it would terabytes under normal settings.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture(scope="module")
def many_copies(spark, tmp_path_factory):
    """Return a cleaned, skewed DataFrame dominated by duplicates of one fraudulent transfer."""
    uniform_rows = [
        tx(
            type=tx_type,
            nameOrig=f"C{n}",
            nameDest=f"C{n}",
            ingestion_timestamp=at(minutes=n),
        )
        for n in range(200)
        for tx_type in ("TRANSFER", "CASH_OUT")
    ]
    tmp_dir = tmp_path_factory.mktemp("copies")
    data_dir = write_tables(
        tmp_dir, transactions_raw=[tx(isFraud=1)] * 20000 + uniform_rows
    )
    return clean(read_bronze(spark, data_dir)).repartition(8)


@pytest.mark.parametrize(
    "operator",
    [
        velocity.trailing_velocity,
        alerts.transactions_behind_alerts,
        investigation.cash_out_matches,
    ],
)
def test_join_to_aggregate_splits_skewed_partitions(spark, many_copies, operator):
    with configured(spark, LARGE_DATA_CONF):
        assert "skew=true" in get_executed_plan(operator(many_copies))


@pytest.mark.parametrize(
    "operator",
    [
        changes.latest_versions,
        changes.label_history,
        velocity.velocity,
        alerts.fold_into_cases,
    ],
)
def test_partial_aggregation_precedes_first_shuffle(spark, sample_dir, operator):
    plan = get_executed_plan(operator(clean(read_bronze(spark, sample_dir))))
    assert "partial_" in plan.rpartition("Exchange")[2]


def test_salted_join_distributes_duplicates_and_preserves_rows(spark, many_copies):
    row_count = many_copies.count()
    sender_counts = many_copies.groupBy("nameOrig").count()
    joined_df = join_salted(many_copies, sender_counts, "nameOrig", "count", row_count)
    with configured(spark, {**LARGE_DATA_CONF, "spark.sql.adaptive.enabled": "false"}):
        assert max(bag(joined_df, spark_partition_id()).values()) < row_count / 3
    assert bag(joined_df) == bag(
        many_copies.join(sender_counts, "nameOrig"), *joined_df.columns
    )


def test_no_shuffle_after_window_explode(spark, sample_dir):
    df = clean(read_bronze(spark, sample_dir))
    for operator in (
        velocity.velocity,
        velocity.event_time_velocity,
        alerts.fold_into_cases,
    ):
        after_explode, explode_node, _ = get_executed_plan(operator(df)).partition(
            "Generate explode"
        )
        assert explode_node and "Exchange" not in after_explode


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        high_value_plan = get_executed_plan(
            exploration.high_value_by_fraud(spark, sample_dir)
        )
        date_range_plan = get_executed_plan(
            reports.report_range_by_type(spark, sample_dir)
        )
    assert "GreaterThanOrEqual(amount,10000.0)" in high_value_plan
    assert "ReadSchema: struct<amount:double,isFraud:int>" in high_value_plan
    assert "GreaterThanOrEqual(ingestion_timestamp,2024-01-08" in date_range_plan
    assert "Expand" not in date_range_plan


def test_review_queue_applies_partial_limit_before_final_shuffle(spark, sample_dir):
    plan = get_executed_plan(
        investigation_plans.top_suspicious_accounts_daily(spark, sample_dir)
    )
    assert "20, Partial" in plan


def test_prefilter_broadcasts_keys_only_within_limit(spark):
    target_df = spark.range(100)
    source_df = spark.range(5).select(col("id"))
    with configured(spark, LARGE_DATA_CONF):
        assert "BroadcastHashJoin" in get_executed_plan(
            prefilter_by_keys(target_df, source_df, ["id"], 5)
        )
    assert (
        prefilter_by_keys(target_df, source_df, ["id"], MAX_BROADCAST_FINGERPRINTS + 1)
        is target_df
    )
