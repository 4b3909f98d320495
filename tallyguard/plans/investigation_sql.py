"""SQL definitions of the expected investigation query results."""

from tallyguard.plans.shared_sql import (
    FRAUD_COUNT,
    GOLD_KEYS,
    IS_VALID_STEP,
    BUSINESS_KEY_SQL,
    clean_rows_sql,
    silver,
    timed,
    total,
    velocity,
)

_SUSPICIOUS_WINDOWS = f"(FROM {velocity(silver(), GOLD_KEYS)} WHERE is_suspicious)"
_TRANSFERS = f"(FROM {clean_rows_sql()} WHERE type = 'TRANSFER')"

ALERT_CASES = f"""
WITH alerts AS (
    SELECT nameOrig, window_start, window_end, coalesce(window_start >
        lag(window_end) OVER (PARTITION BY nameOrig ORDER BY window_start), true) AS opens
    FROM {velocity(silver(), "nameOrig")} WHERE is_suspicious),
cases AS (
    SELECT nameOrig, min(window_start) AS case_start, max(window_end) AS case_end,
        count(*) AS window_count
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY nameOrig ORDER BY window_start)
              AS case_no FROM alerts)
    GROUP BY nameOrig, case_no)
SELECT nameOrig, case_start, case_end, window_count, count(*) AS tx_count, {total()} AS total_amount
FROM cases JOIN {silver()} USING (nameOrig)
WHERE ingestion_timestamp >= case_start AND ingestion_timestamp < case_end
GROUP BY nameOrig, case_start, case_end, window_count"""

DAILY_REVIEW_QUEUE = f"""
SELECT transaction_date, row_number() OVER (PARTITION BY transaction_date
        ORDER BY suspicious_windows DESC, max_amount DESC, nameOrig)::INTEGER AS sort_rank,
    nameOrig, suspicious_windows, max_amount
FROM (SELECT transaction_date, nameOrig, count(*) AS suspicious_windows,
          max(max_amount) AS max_amount
      FROM {_SUSPICIOUS_WINDOWS} GROUP BY transaction_date, nameOrig)
QUALIFY sort_rank <= 20"""

TRANSACTIONS_BEHIND_ALERTS = f"""
SELECT step, type, amount, nameOrig, nameDest, isFraud, ingestion_timestamp,
    count(*)::INTEGER AS suspicious_windows, max(fraud_score) AS top_score
FROM (SELECT *, row_number() OVER () AS row_id FROM {silver()})
JOIN {_SUSPICIOUS_WINDOWS} USING ({GOLD_KEYS})
WHERE ingestion_timestamp >= window_start AND ingestion_timestamp < window_end
GROUP BY row_id, step, type, amount, nameOrig, nameDest, isFraud, ingestion_timestamp"""

CASH_OUT_MATCHES = f"""
WITH timed AS (SELECT *, row_number() OVER () AS row_id FROM {clean_rows_sql()} WHERE {IS_VALID_STEP})
SELECT t.step, t.nameOrig, t.nameDest, t.amount, t.isFraud, count(*) AS match_count,
    min(c.step) AS first_cash_out_step, count(*) FILTER (c.isFraud = 1) > 0 AS cash_out_fraud
FROM timed t JOIN timed c
    ON c.nameOrig = t.nameDest AND c.amount = t.amount AND c.step - t.step BETWEEN 0 AND 24
WHERE t.type = 'TRANSFER' AND c.type = 'CASH_OUT'
GROUP BY t.row_id, t.step, t.nameOrig, t.nameDest, t.amount, t.isFraud"""

ACCOUNT_PROFILES = f"""
SELECT account, count(*) FILTER (sent) AS sent_count,
    {total("CASE WHEN sent THEN amount ELSE 0 END")} AS sent_amount,
    count(DISTINCT nameDest) FILTER (sent) AS recipients,
    count(*) FILTER (sent AND isFraud = 1) AS fraud_sent,
    count(*) FILTER (NOT sent) AS received_count,
    {total("CASE WHEN sent THEN 0 ELSE amount END")} AS received_amount,
    count(DISTINCT nameOrig) FILTER (NOT sent) AS senders,
    count(*) FILTER (NOT sent AND isFraud = 1) AS fraud_received,
    min(ingestion_timestamp) AS first_seen, max(ingestion_timestamp) AS last_seen
FROM (SELECT *, unnest([nameOrig, nameDest]) AS account, unnest([true, false]) AS sent
      FROM {silver()})
GROUP BY account"""

FRAUD_RINGS = f"""
WITH RECURSIVE fraud AS (FROM {_TRANSFERS} WHERE isFraud = 1),
links AS (
    SELECT nameOrig AS a, nameDest AS b FROM fraud UNION SELECT nameDest, nameOrig FROM fraud),
connected AS (
    SELECT a AS account_id, a AS member FROM links
    UNION SELECT account_id, b FROM connected JOIN links ON a = member),
members AS (
    SELECT account_id, min(member) AS ring_id, count(*) AS ring_size
    FROM connected GROUP BY account_id),
traffic AS (
    SELECT ring_id, count(*) AS ring_transfers, {total()} AS ring_amount
    FROM fraud JOIN members ON nameOrig = account_id GROUP BY ring_id)
SELECT * FROM members JOIN traffic USING (ring_id)"""

TRACED_FUNDS = f"""
WITH RECURSIVE hops AS (FROM {_TRANSFERS} WHERE {IS_VALID_STEP}),
reached AS (
    SELECT nameDest AS account_id, step AS at_step, true AS direct FROM hops WHERE isFraud = 1
    UNION SELECT nameDest, step, false
    FROM reached JOIN hops ON nameOrig = account_id AND step >= at_step)
SELECT account_id, min(at_step) AS first_step, bool_or(direct) AS direct_recipient
FROM reached GROUP BY account_id"""

SPLIT_PAYMENTS = f"""
WITH parts AS (
    SELECT DISTINCT {BUSINESS_KEY_SQL}, event_time FROM {silver("transactions_timed")}
    WHERE amount < 10000 AND event_time >= '2024-01-01'),
hours AS (
    SELECT nameOrig, nameDest, ends, count(*) AS n, {total()} AS money
    FROM (SELECT DISTINCT nameOrig, nameDest, event_time AS ends FROM parts)
    JOIN parts USING (nameOrig, nameDest)
    WHERE event_time <= ends AND event_time > ends - INTERVAL 1 HOUR GROUP BY ALL)
SELECT ends::DATE AS transaction_date, nameOrig, nameDest, count(*) AS window_count,
    max(n) AS most_parts, max(money) AS largest_sum
FROM hours WHERE money >= 10000 GROUP BY ALL"""

PASS_THROUGH_DAYS = f"""
WITH moved AS (
    SELECT *, event_time::DATE AS event_date FROM {timed(silver())} WHERE nameOrig <> nameDest
    QUALIFY row_number() OVER (PARTITION BY {BUSINESS_KEY_SQL} ORDER BY ingestion_timestamp DESC, isFraud DESC,
        isFlaggedFraud DESC, newbalanceDest DESC, type DESC) = 1),
received AS (
    SELECT nameDest AS account, event_date, min(step) AS first_step, count(*) AS received_count,
        {total()} AS received_amount, {FRAUD_COUNT} AS received_fraud
    FROM moved WHERE type = 'TRANSFER' GROUP BY ALL)
SELECT account, r.event_date, received_count, received_amount, count(*) AS sent_count,
    {total()} AS sent_amount, received_fraud + {FRAUD_COUNT} AS fraud_count
FROM received r JOIN moved m ON nameOrig = account AND m.event_date = r.event_date
WHERE type IN ('TRANSFER', 'CASH_OUT') AND step >= first_step AND received_amount >= 10000
GROUP BY account, r.event_date, received_count, received_amount, received_fraud
HAVING abs(sent_amount - received_amount) <= 0.1::DOUBLE * received_amount"""
