"""SQL definitions of the expected monitoring query results."""

from tallyguard.plans.shared_sql import (
    HIGH_VALUE_COUNT,
    BUSINESS_KEY_SQL,
    clean_rows_sql,
    union_all_sql,
    silver,
    timed,
)

INGESTION_GAPS = """
WITH moments AS (
    SELECT lag(ingestion_timestamp) OVER (ORDER BY ingestion_timestamp) AS silent_from,
        ingestion_timestamp AS silent_until,
        sum(count(*)) OVER (PARTITION BY time_bucket(INTERVAL 15 MINUTE, ingestion_timestamp)) AS n
    FROM transactions_raw GROUP BY ingestion_timestamp)
SELECT silent_from, silent_until,
    (epoch_us(silent_until) - epoch_us(silent_from)) / 60000000 AS minutes,
    n::BIGINT AS rows_on_resuming
FROM moments WHERE silent_until > silent_from + INTERVAL 30 MINUTE"""

WEEKLY_AMOUNT_DRIFT = f"""
WITH banded AS (
    SELECT date_trunc('week', transaction_date)::DATE AS week, type, amount,
        floor(4 * log10(amount)) AS band
    FROM {clean_rows_sql()}),
weeks AS (SELECT week, type, count(*) AS n, {HIGH_VALUE_COUNT} AS high FROM banded GROUP BY ALL),
bands AS (SELECT week, type, band, count(*) AS n FROM banded GROUP BY ALL),
compared AS (
    SELECT w.week, w.type, w.n AS row_count, v.n AS before, w.high / w.n AS high_value_share,
        v.high / v.n AS prior_high_value_share, a.n AS now, coalesce(b.n, 0) AS prior,
        now / row_count > prior / before AS grew
    FROM weeks w JOIN bands a ON a.week = w.week AND a.type = w.type
    LEFT JOIN weeks v ON v.week = w.week - 7 AND v.type = w.type
    LEFT JOIN bands b ON b.week = v.week AND b.type = v.type AND b.band = a.band)
SELECT week AS week_start, type AS transaction_type, row_count,
    coalesce(before, 0) AS prior_row_count, high_value_share, prior_high_value_share,
    sum(if(grew, now, 0)) / row_count - sum(if(grew, prior, 0)) / before AS shifted_share
FROM compared GROUP BY week, type, row_count, before, high_value_share, prior_high_value_share"""

_RAW_AND_INCOMING = union_all_sql("transactions_raw", "transactions_incoming")
_QUALIFY_LATEST = f"""QUALIFY row_number() OVER (
    PARTITION BY {BUSINESS_KEY_SQL} ORDER BY ingestion_timestamp DESC, isFraud DESC NULLS LAST) = 1"""

REVISIONS_BY_DAY = f"""
WITH unreplaced AS (FROM {_RAW_AND_INCOMING} ANTI JOIN transactions_restated USING (step)),
at_close AS (
    FROM {timed(silver(union_all_sql(_RAW_AND_INCOMING, "transactions_restated")))}
    WHERE transaction_date <= event_time::DATE {_QUALIFY_LATEST}),
standing AS (FROM {timed(silver(union_all_sql("unreplaced", "transactions_restated")))} {_QUALIFY_LATEST})
SELECT event_time::DATE AS event_date, count(c.type) AS transactions_at_close,
    count(s.type) AS transactions_now, count(*) FILTER (c.isFraud = 1) AS fraud_at_close,
    count(*) FILTER (s.isFraud = 1) AS fraud_now,
    count(c.type || s.type) FILTER (c.isFraud IS DISTINCT FROM s.isFraud) AS relabelled_since,
    count(*) FILTER (s.type IS NULL) AS withdrawn_since
FROM at_close c FULL JOIN standing s USING ({BUSINESS_KEY_SQL}, event_time) GROUP BY event_date"""
