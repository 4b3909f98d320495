"""Check that queries exactly match their reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyguard.plans import (
    changes,
    changes_sql,
    exploration,
    exploration_sql,
    ingestion,
    ingestion_sql,
    investigation,
    investigation_sql,
    layers,
    layers_sql,
    masking,
    masking_sql,
    monitoring,
    monitoring_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
    velocity,
    velocity_sql,
)
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    ingestion.bronze_batch_load: ingestion_sql.LOADED_BRONZE,
    ingestion.bronze_stream_ingest: ingestion_sql.LOADED_BRONZE,
    ingestion.bronze_batch_append: ingestion_sql.FILE_INVENTORY,
    ingestion.bronze_schema_evolution: ingestion_sql.SCHEMA_EVOLVED_BRONZE,
    ingestion.csv_schema_inference: ingestion_sql.INFERRED_COLUMNS,
    ingestion.csv_corrupt_quarantine: ingestion_sql.CORRUPT_LINES,
    layers.silver_batch_refresh: layers_sql.SILVER_ROWS,
    layers.silver_validated_build: layers_sql.VALIDATED_SILVER_ROWS,
    layers.gold_velocity_metrics: layers_sql.VELOCITY_METRICS,
    layers.gold_daily_fraud_report: layers_sql.DAILY_FRAUD_REPORT,
    layers.gold_clustered_slice: layers_sql.TRANSFER_WEEK_SLICE,
    layers.medallion_batch_run: layers_sql.LANDED_DAILY_SUMMARY,
    layers.medallion_stream_run: layers_sql.LANDED_GOLD_OVERVIEW,
    layers.medallion_merge_run: layers_sql.GOLD_AFTER_EACH_DELIVERY,
    layers.medallion_selective_refresh: layers_sql.LAYERS_AFTER_EACH_RUN,
    layers.layer_reconciliation: layers_sql.RECONCILED_LAYERS,
    quality.silver_gate_rejects: quality_sql.SILVER_REJECTED_ROWS,
    quality.quality_rule_report: quality_sql.RULE_REPORT,
    quality.quality_survivors_tagged: quality_sql.ACCEPTED_ROWS_WITH_WARNINGS,
    quality.quality_quarantine: quality_sql.QUARANTINED_ROWS,
    quality.quality_fail_gate: quality_sql.FILE_VALIDATION_RESULTS,
    quality.quality_daily_trend: quality_sql.DAILY_VIOLATION_RATES,
    masking.masked_bronze_export: masking_sql.MASKED_BRONZE,
    masking.mask_token_map: masking_sql.TOKEN_MAP,
    masking.masked_views_by_role: masking_sql.VISIBLE_VALUES_BY_ROLE,
    masking.mask_collision_audit: masking_sql.MASK_COLLISIONS,
    masking.masked_account_lookup: masking_sql.ACCOUNT_LOOKUP_RESULTS,
    changes.silver_insert_merge: changes_sql.SILVER_AFTER_INSERTS,
    changes.silver_dedup_latest: changes_sql.LATEST_VERSIONS,
    changes.silver_upsert_corrections: changes_sql.SILVER_AFTER_UPSERT,
    changes.silver_restatement_backfill: changes_sql.SILVER_AFTER_RESTATEMENT,
    changes.silver_change_feed: changes_sql.RESTATEMENT_CHANGES,
    changes.silver_label_history: changes_sql.LABEL_HISTORY,
    changes.gold_report_incremental: changes_sql.REFRESHED_REPORT,
    changes.gold_velocity_late_repair: changes_sql.REPAIRED_SCORES,
    changes.gold_totals_from_changes: changes_sql.TOTALS_AFTER_RESTATEMENT,
    reports.report_range_by_type: reports_sql.RANGE_TOTALS_BY_TYPE,
    reports.report_top_fraud_days: reports_sql.TOP_FRAUD_DAYS,
    reports.report_fraud_trend: reports_sql.FRAUD_TREND,
    reports.report_period_rollup: reports_sql.PERIOD_ROLLUP,
    exploration.bronze_column_profile: exploration_sql.COLUMN_PROFILE,
    exploration.type_distribution: exploration_sql.ROWS_BY_TYPE,
    exploration.fraud_split: exploration_sql.ROWS_BY_LABEL,
    exploration.amount_stats_by_type: exploration_sql.AMOUNTS_BY_TYPE,
    exploration.fraud_rate_by_type: exploration_sql.FRAUD_RATES_BY_TYPE,
    exploration.high_value_by_fraud: exploration_sql.HIGH_VALUE_ROWS_BY_LABEL,
    exploration.flag_fraud_matrix: exploration_sql.ROWS_BY_FLAG_AND_LABEL,
    exploration.arrival_delay_profile: exploration_sql.ARRIVAL_DELAYS,
    exploration.balance_mismatch_audit: exploration_sql.BALANCE_MISMATCHES,
    velocity.velocity_event_time_scores: velocity_sql.EVENT_TIME_SCORES,
    velocity.velocity_score_summary: velocity_sql.SCORE_SUMMARY,
    velocity.velocity_by_environment: velocity_sql.ALERT_VOLUME_BY_ENVIRONMENT,
    velocity.velocity_score_backtest: velocity_sql.SCORE_BACKTEST,
    velocity.high_value_threshold_curve: velocity_sql.THRESHOLD_CURVE,
    velocity.trailing_hour_velocity: velocity_sql.TRAILING_HOUR_SCORES,
    velocity.recipient_fan_in_velocity: velocity_sql.FAN_IN_WINDOWS,
    investigation.alert_cases: investigation_sql.ALERT_CASES,
    investigation.top_suspicious_accounts_daily: investigation_sql.DAILY_REVIEW_QUEUE,
    investigation.suspicious_window_transactions: investigation_sql.TRANSACTIONS_BEHIND_ALERTS,
    investigation.transfer_cash_out_matches: investigation_sql.CASH_OUT_MATCHES,
    investigation.account_risk_profile: investigation_sql.ACCOUNT_PROFILES,
    investigation.fraud_rings: investigation_sql.FRAUD_RINGS,
    investigation.fraud_fund_tracing: investigation_sql.TRACED_FUNDS,
    streams.stream_velocity_scores: streams_sql.ON_TIME_EVENT_SCORES,
    streams.stream_velocity_closed_windows: streams_sql.CLOSED_WINDOWS,
    streams.stream_velocity_live_updates: streams_sql.PROVISIONAL_SCORES,
    streams.stream_alerts: streams_sql.ALERTS,
    streams.stream_late_rows: streams_sql.LATE_ROWS_BY_DAY,
    streams.stream_dedup: streams_sql.DEDUPLICATED_ON_TIME_ROWS,
    streams.stream_silver_merge: streams_sql.EARLIEST_SILVER_ROWS,
    streams.stream_merge_to_gold: streams_sql.MERGE_OUTCOMES_BY_DATE,
    streams.stream_daily_report: streams_sql.REPORT_BY_EVENT_DATE,
    streams.stream_quality_metrics: streams_sql.HOURLY_RULE_COUNTERS,
    streams.stream_fail_and_resume: streams_sql.ACCEPTED_AND_QUARANTINED,
    monitoring.ingestion_gaps: monitoring_sql.INGESTION_GAPS,
    monitoring.amount_drift_by_week: monitoring_sql.WEEKLY_AMOUNT_DRIFT,
    monitoring.report_revisions: monitoring_sql.REVISIONS_BY_DAY,
    changes.silver_replica_from_changes: changes_sql.RECORDS_AFTER_RESTATEMENT,
    investigation.split_payments: investigation_sql.SPLIT_PAYMENTS,
    investigation.pass_through_accounts: investigation_sql.PASS_THROUGH_DAYS,
    masking.mask_linkage_risk: masking_sql.LINKAGE_RISK,
}


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run selected cases in parallel sessions, since one small query leaves most cores idle."""

    def check_query(query, data_dir):
        assert_matches_sql(
            query(spark.newSession(), data_dir), data_dir, SQL_BY_QUERY[query]
        )

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["query"], item.callspec.params["tables"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(spark.sparkContext.defaultParallelism)
    yield {
        (query, dir_fixture): pool.submit(
            check_query, query, request.getfixturevalue(dir_fixture)
        )
        for query, dir_fixture in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query, tables):
    comparisons[query, tables].result()
