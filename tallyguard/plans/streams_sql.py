"""Reference SQL for the output tables of the streaming queries."""

from tallyguard.plans.shared_sql import (
    FRAUD_COUNT,
    GOLD_KEYS,
    HIGH_VALUE_COUNT,
    IS_CLEAN,
    BUSINESS_KEY_SQL,
    IS_KNOWN_TYPE,
    SCORE,
    clean_rows_sql,
    explode_windows_sql,
    union_all_sql,
    report,
    silver,
    timed,
    total,
    velocity,
)


def _on_time_rows_sql(relation: str) -> str:
    return f"""(FROM {timed(relation)} WHERE ingestion_timestamp >= event_time
        AND ingestion_timestamp < event_time + INTERVAL 2 HOUR)"""


ON_TIME_EVENT_SCORES = f"""
SELECT nameOrig, transaction_type, window_start, tx_count, total_amount, max_amount, fraud_count,
    high_value_count, fraud_score
FROM {velocity(_on_time_rows_sql(silver()), "nameOrig, transaction_type", "event_time")}"""

CLOSED_WINDOWS = f"""
SELECT {GOLD_KEYS}, window_start, window_end, tx_count, total_amount, is_suspicious
FROM {velocity(silver(), GOLD_KEYS)}
WHERE window_end <= (SELECT max(ingestion_timestamp) FROM {clean_rows_sql()}) - INTERVAL 2 HOUR"""

PROVISIONAL_SCORES = f"""
WITH windowed AS (FROM {explode_windows_sql(silver())}),
changes AS (
    SELECT DISTINCT nameOrig, type, window_start, ingestion_timestamp AS updated_at FROM windowed)
SELECT nameOrig, transaction_type, count(*) AS tx_count, {total()} AS total_amount,
    total_amount / tx_count AS avg_amount, max(amount) AS max_amount, {FRAUD_COUNT} AS fraud_count,
    {HIGH_VALUE_COUNT} AS high_value_count, window_start, window_end, {SCORE} AS fraud_score,
    fraud_score >= 0.7 AS is_suspicious, count(DISTINCT ingestion_timestamp) AS update_no,
    updated_at
FROM changes JOIN windowed USING (nameOrig, type, window_start)
WHERE ingestion_timestamp <= updated_at
GROUP BY nameOrig, transaction_type, window_start, window_end, updated_at"""

ALERTS = f"""
SELECT nameOrig, transaction_type, window_start, window_end,
    min(ingestion_timestamp) AS triggered_at
FROM (
    FROM {explode_windows_sql(silver())}
    WINDOW so_far AS (PARTITION BY nameOrig, type, window_start ORDER BY ingestion_timestamp)
    QUALIFY {FRAUD_COUNT} OVER so_far > 0 OR {HIGH_VALUE_COUNT} OVER so_far >= 2)
GROUP BY ALL"""

LATE_ROWS_BY_DAY = f"""
WITH events AS (
    SELECT *, ingestion_timestamp::DATE AS batch_date FROM {timed("transactions_raw")}),
watermarks AS (
    SELECT batch_date, max(max(event_time)) OVER (ORDER BY batch_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 HOUR AS watermark
    FROM events GROUP BY batch_date)
SELECT batch_date, watermark, count(*) AS rows_in,
    count(*) FILTER (event_time < watermark) AS late_rows,
    count(*) FILTER (event_time < watermark AND isFraud = 1) AS late_fraud_rows,
    min(event_time) FILTER (event_time < watermark) AS oldest_late_event
FROM events JOIN watermarks USING (batch_date) GROUP BY batch_date, watermark"""

DEDUPLICATED_ON_TIME_ROWS = f"""
SELECT {BUSINESS_KEY_SQL}, event_time, type, isFraud, ingestion_timestamp FROM {_on_time_rows_sql(clean_rows_sql())}
QUALIFY row_number() OVER (
    PARTITION BY {BUSINESS_KEY_SQL} ORDER BY ingestion_timestamp, type, isFraud NULLS FIRST) = 1"""

EARLIEST_SILVER_ROWS = f"""
SELECT {BUSINESS_KEY_SQL}, isFraud, ingestion_timestamp, transaction_date FROM {silver()}
QUALIFY row_number() OVER (
    PARTITION BY {BUSINESS_KEY_SQL} ORDER BY ingestion_timestamp, isFraud NULLS LAST) = 1"""

MERGE_OUTCOMES_BY_DATE = f"""
WITH judged AS (
    SELECT *, CASE WHEN nameOrig IS NULL OR nameDest IS NULL THEN 'rejected'
        WHEN isFraud NOT IN (0, 1) THEN 'quarantined'
        WHEN isFlaggedFraud IN (0, 1) AND {IS_CLEAN} THEN 'survivor' ELSE 'rejected' END AS outcome
    FROM {union_all_sql("transactions_raw", "transactions_incoming")}),
merged AS (
    FROM {silver("judged")} WHERE outcome = 'survivor' QUALIFY row_number() OVER (
        PARTITION BY {BUSINESS_KEY_SQL} ORDER BY ingestion_timestamp, isFraud NULLS LAST, type) = 1),
intake AS (
    SELECT ingestion_timestamp::DATE AS transaction_date,
        count(*) FILTER (outcome = 'rejected') AS rejected_rows,
        count(*) FILTER (outcome = 'quarantined') AS quarantined_rows,
        count(*) FILTER (outcome = 'survivor') AS survivors
    FROM judged GROUP BY ALL),
stored AS (
    SELECT transaction_date, count(*) AS n, {total()} AS volume, {FRAUD_COUNT} AS fraud
    FROM merged GROUP BY ALL),
alerts AS (
    SELECT transaction_date, count(*) AS suspicious
    FROM {velocity("merged", GOLD_KEYS)} WHERE is_suspicious GROUP BY ALL)
SELECT transaction_date, rejected_rows, quarantined_rows, survivors - coalesce(n, 0) AS resent_rows,
    coalesce(n, 0) AS total_transactions, coalesce(volume, 0) AS total_volume,
    coalesce(fraud, 0) AS fraud_transactions, coalesce(suspicious, 0) AS suspicious_rows
FROM intake LEFT JOIN stored USING (transaction_date) LEFT JOIN alerts USING (transaction_date)"""

REPORT_BY_EVENT_DATE = f"""
SELECT event_date, transaction_type, total_transactions, total_volume, fraud_transactions,
    fraud_rate, unique_originators, unique_recipients
FROM {report(f"(SELECT *, event_time::DATE AS event_date FROM {timed(silver())})", "event_date")}"""

HOURLY_RULE_COUNTERS = f"""
SELECT date_trunc('hour', ingestion_timestamp) AS ingestion_hour, count(*) AS rows_in,
    count(*) FILTER (nameOrig IS NULL) AS dropped_origin,
    count(nameOrig) FILTER (nameDest IS NULL) AS dropped_destination,
    count(*) FILTER (kept) AS rows_kept, count(*) FILTER (kept AND amount <= 0) AS warned_amount,
    count(*) FILTER (kept AND NOT {IS_KNOWN_TYPE}) AS warned_type,
    count(*) FILTER (kept AND isFraud NOT IN (0, 1)) AS bad_labels
FROM (SELECT *, nameOrig IS NOT NULL AND nameDest IS NOT NULL AS kept FROM transactions_raw)
GROUP BY ingestion_hour"""

ACCEPTED_AND_QUARANTINED = """
SELECT *, CASE WHEN isFraud NOT IN (0, 1) THEN 'quarantined' ELSE 'accepted' END AS outcome
FROM transactions_incoming WHERE nameOrig IS NOT NULL AND nameDest IS NOT NULL"""
