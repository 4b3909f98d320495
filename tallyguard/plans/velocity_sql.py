"""Reference SQL for the velocity queries."""

from tallyguard.plans.shared_sql import (
    FRAUD_COUNT,
    HIGH_VALUE_COUNT,
    LABEL_FREE_SCORE,
    SCORE,
    clean_rows_sql,
    explode_windows_sql,
    silver,
    timed,
    total,
    velocity,
)

EVENT_TIME_SCORES = f"""
SELECT nameOrig, window_start, window_end, * EXCLUDE (nameOrig, window_start, window_end)
FROM {velocity(timed("transactions_raw"), "nameOrig", "event_time")}"""

SCORE_SUMMARY = f"""
SELECT fraud_score, row_number() OVER (ORDER BY fraud_score)::INTEGER AS sort_rank, is_suspicious,
    count(*) AS window_count, count(DISTINCT [nameOrig]) AS account_count,
    sum(count(*)) OVER (PARTITION BY is_suspicious)::BIGINT AS class_window_count
FROM ({EVENT_TIME_SCORES}) GROUP BY fraud_score, is_suspicious"""

ALERT_VOLUME_BY_ENVIRONMENT = f"""
WITH offsets AS (
    SELECT environment, coalesce(high_value_threshold, 10000) AS threshold,
        coalesce(fraud_score_threshold, 0.7) AS alert_level,
        unnest(range(0, 60 * CASE WHEN velocity_window_hours BETWEEN 1 AND 24
            THEN velocity_window_hours ELSE 1 END, 15)) AS minutes_back
    FROM job_settings),
windows AS (
    SELECT environment, alert_level, {FRAUD_COUNT} AS fraud_count,
        count(*) FILTER (amount >= threshold) AS high_value_count
    FROM {silver()}, offsets
    GROUP BY environment, alert_level, nameOrig, type,
        time_bucket(INTERVAL 15 MINUTE, ingestion_timestamp) - to_minutes(minutes_back))
SELECT environment, {SCORE} AS fraud_score, count(*) AS window_count,
    {SCORE} >= alert_level AS is_suspicious
FROM windows GROUP BY ALL"""

SCORE_BACKTEST = f"""
WITH cases AS (
    SELECT {LABEL_FREE_SCORE} AS score, fraud_count > 0 AS fraud
    FROM {velocity(silver(), "nameOrig, type")})
SELECT cutoff, count(*) FILTER (score >= cutoff AND fraud) AS true_positives,
    count(*) FILTER (score >= cutoff AND NOT fraud) AS false_positives,
    count(*) FILTER (score < cutoff AND fraud) AS false_negatives,
    count(*) FILTER (score < cutoff AND NOT fraud) AS true_negatives,
    true_positives / nullif(true_positives + false_positives, 0) AS alert_precision,
    true_positives / nullif(true_positives + false_negatives, 0) AS alert_recall
FROM (SELECT unnest([0.1, 0.4, 0.7, 0.9])::DOUBLE AS cutoff) LEFT JOIN cases ON true
GROUP BY cutoff"""

THRESHOLD_CURVE = f"""
SELECT DISTINCT amount AS threshold, count(*) OVER downward AS marked_rows,
    {FRAUD_COUNT} OVER downward AS caught_rows, caught_rows / marked_rows AS mark_precision,
    caught_rows / nullif({FRAUD_COUNT} OVER (), 0) AS mark_recall
FROM {clean_rows_sql()} WHERE isFraud IN (0, 1) WINDOW downward AS (ORDER BY amount DESC)"""

TRAILING_HOUR_SCORES = f"""
SELECT *, {LABEL_FREE_SCORE} AS fraud_score FROM (
    SELECT step, type, amount, nameOrig, nameDest, ingestion_timestamp,
        count(*) OVER history AS tx_count,
        (sum(amount::DECIMAL(38, 2)) OVER history)::VARCHAR::DOUBLE AS total_amount,
        {HIGH_VALUE_COUNT} OVER history AS high_value_count
    FROM {clean_rows_sql()}
    WINDOW history AS (PARTITION BY nameOrig ORDER BY epoch_us(ingestion_timestamp)
        RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW))"""

FAN_IN_WINDOWS = f"""
SELECT nameDest, window_start, window_end, count(DISTINCT nameOrig) AS sender_count,
    count(*) AS tx_count, {total()} AS total_amount, {FRAUD_COUNT} AS fraud_count,
    sender_count >= 3 AS is_fan_in
FROM {explode_windows_sql(clean_rows_sql())} WHERE type = 'TRANSFER' GROUP BY nameDest, window_start, window_end"""
