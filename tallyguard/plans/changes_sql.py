"""Reference SQL for the queries on resent, corrected, late and restated transactions."""

from tallyguard.plans.shared_sql import (
    FRAUD_COUNT,
    BUSINESS_KEY_SQL,
    SOURCE_COLUMNS,
    clean_rows_sql,
    union_all_sql,
    report,
    silver,
    timed,
    total,
    velocity,
)

_INCOMING_SILVER = silver("transactions_incoming")
_RESTATED_SILVER = silver("transactions_restated")
_SILVER_WITH_INCOMING = silver(
    union_all_sql("transactions_raw", "transactions_incoming")
)
_OUTPUT_COLUMNS = "step, type, amount, nameOrig, nameDest, isFraud, isFlaggedFraud, ingestion_timestamp"
_IS_RESTATED = """coalesce(
    step IN (SELECT step FROM transactions_restated WHERE step IS NOT NULL), false)"""
_KEY_JOIN_CONDITION = """a.step IS NOT DISTINCT FROM b.step AND a.nameOrig = b.nameOrig
    AND a.nameDest = b.nameDest AND a.amount = b.amount"""


def _latest_versions_sql(relation: str) -> str:
    return f"""
    SELECT {BUSINESS_KEY_SQL}, isFraud, isFlaggedFraud, newbalanceDest, ingestion_timestamp,
        min(ingestion_timestamp) OVER (PARTITION BY {BUSINESS_KEY_SQL}) AS first_ingested,
        count(*) OVER (PARTITION BY {BUSINESS_KEY_SQL}) AS copies
    FROM {relation}
    QUALIFY row_number() OVER (PARTITION BY {BUSINESS_KEY_SQL} ORDER BY ingestion_timestamp DESC,
        isFraud DESC NULLS LAST, isFlaggedFraud DESC NULLS LAST,
        newbalanceDest DESC NULLS LAST) = 1"""


SILVER_AFTER_INSERTS = f"""
SELECT {_OUTPUT_COLUMNS}, source_file, false AS inserted FROM {silver()}
UNION ALL
SELECT {_OUTPUT_COLUMNS}, source_file, true FROM {_INCOMING_SILVER} a ANTI JOIN {silver()} b ON {_KEY_JOIN_CONDITION}"""

LATEST_VERSIONS = _latest_versions_sql(silver())

SILVER_AFTER_UPSERT = f"""
SELECT {BUSINESS_KEY_SQL}, isFraud, isFlaggedFraud, newbalanceDest, ingestion_timestamp,
    CASE WHEN incoming AND count(*) OVER (PARTITION BY {BUSINESS_KEY_SQL}) = 2
        THEN 'UPDATE' ELSE 'INSERT' END AS delta_operation
FROM (SELECT *, false AS incoming FROM ({LATEST_VERSIONS})
      UNION ALL SELECT *, true FROM ({_latest_versions_sql(_INCOMING_SILVER)}))
QUALIFY row_number() OVER (PARTITION BY {BUSINESS_KEY_SQL} ORDER BY ingestion_timestamp DESC, incoming) = 1"""

SILVER_AFTER_RESTATEMENT = f"""
SELECT {_OUTPUT_COLUMNS}, false AS restated FROM {silver()} WHERE NOT {_IS_RESTATED}
UNION ALL SELECT {_OUTPUT_COLUMNS}, true FROM {_RESTATED_SILVER} WHERE step IS NOT NULL"""

RESTATEMENT_CHANGES = f"""
WITH before AS (SELECT {SOURCE_COLUMNS} FROM {silver()} WHERE {_IS_RESTATED}),
after AS (SELECT {SOURCE_COLUMNS} FROM {_RESTATED_SILVER} WHERE step IS NOT NULL)
SELECT *, CASE WHEN EXISTS (FROM after b WHERE {_KEY_JOIN_CONDITION})
    THEN 'update_preimage' ELSE 'delete' END AS change_type
FROM (FROM before EXCEPT FROM after) a
UNION ALL
SELECT *, CASE WHEN EXISTS (FROM before b WHERE {_KEY_JOIN_CONDITION})
    THEN 'update_postimage' ELSE 'insert' END
FROM (FROM after EXCEPT FROM before) a"""

RECORDS_AFTER_RESTATEMENT = f"""
SELECT {SOURCE_COLUMNS} FROM {silver()} WHERE NOT {_IS_RESTATED}
UNION SELECT {SOURCE_COLUMNS} FROM {_RESTATED_SILVER} WHERE step IS NOT NULL"""

LABEL_HISTORY = f"""
WITH seen AS (
    SELECT {BUSINESS_KEY_SQL}, ingestion_timestamp AS valid_from, max(isFraud) AS isFraud
    FROM {silver(union_all_sql("transactions_raw", "transactions_incoming", "transactions_restated"))}
    GROUP BY ALL),
openings AS (
    FROM seen WINDOW w AS (PARTITION BY {BUSINESS_KEY_SQL} ORDER BY valid_from)
    QUALIFY row_number() OVER w = 1 OR lag(isFraud) OVER w IS DISTINCT FROM isFraud)
SELECT {BUSINESS_KEY_SQL}, (row_number() OVER w)::INTEGER AS version_no, isFraud, valid_from,
    lead(valid_from) OVER w AS valid_to
FROM openings WINDOW w AS (PARTITION BY {BUSINESS_KEY_SQL} ORDER BY valid_from)"""

REFRESHED_REPORT = f"""
SELECT transaction_date, transaction_type, total_transactions, total_volume, fraud_transactions,
    unique_originators, unique_recipients,
    transaction_date IN (SELECT transaction_date FROM {_INCOMING_SILVER}) AS refreshed
FROM {report(_SILVER_WITH_INCOMING)}"""

REPAIRED_SCORES = f"""
SELECT nameOrig, window_start, after.tx_count, before.fraud_score AS old_score,
    after.fraud_score AS new_score
FROM {velocity(timed(_SILVER_WITH_INCOMING), "nameOrig", "event_time")} after
LEFT JOIN {velocity(timed(silver()), "nameOrig", "event_time")} before
    USING (nameOrig, window_start)
WHERE old_score IS DISTINCT FROM new_score"""

TOTALS_AFTER_RESTATEMENT = f"""
WITH before AS (
    SELECT step, type, count(*) AS n, {FRAUD_COUNT} AS fraud FROM {clean_rows_sql()} GROUP BY step, type),
after AS (
    SELECT step, type, count(*) AS n, {total()} AS volume, {FRAUD_COUNT} AS fraud
    FROM ({SILVER_AFTER_RESTATEMENT}) WHERE step IS NOT NULL GROUP BY step, type)
SELECT step, type AS transaction_type, after.n AS total_transactions, volume AS total_volume,
    after.fraud AS fraud_transactions, after.n - coalesce(before.n, 0) AS transactions_change,
    after.fraud - coalesce(before.fraud, 0) AS fraud_change
FROM after LEFT JOIN before USING (step, type)"""
