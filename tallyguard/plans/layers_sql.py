"""SQL definitions of the expected silver and gold build results."""

from tallyguard.plans.shared_sql import (
    GOLD_KEYS,
    IS_VALID_STEP,
    BUSINESS_KEY_SQL,
    LANDED_ROWS,
    clean_rows_sql,
    union_all_sql,
    report,
    silver,
    timed,
    total,
    velocity,
)

SILVER_ROWS = f"""
SELECT step, type, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest, isFraud,
    isFlaggedFraud, ingestion_timestamp, source_file, nameOrig, nameDest, transaction_date,
    amount >= 10000 AS is_high_value
FROM {silver()}"""

VALIDATED_SILVER_ROWS = f"""
SELECT *, 'INSERT' AS delta_operation FROM ({SILVER_ROWS}) WHERE isFlaggedFraud IN (0, 1)"""

VELOCITY_METRICS = f"SELECT * FROM {velocity(silver(), GOLD_KEYS)}"

DAILY_FRAUD_REPORT = f"SELECT * FROM {report(silver())}"

TRANSFER_WEEK_SLICE = f"""
SELECT transaction_date, count(*) AS velocity_rows,
    count(*) FILTER (is_suspicious) AS suspicious_rows,
    count(DISTINCT nameOrig) FILTER (is_suspicious) AS suspicious_accounts
FROM ({VELOCITY_METRICS})
WHERE transaction_type = 'TRANSFER' AND transaction_date BETWEEN '2024-01-15' AND '2024-01-21'
GROUP BY transaction_date"""

LANDED_DAILY_SUMMARY = f"""
SELECT * EXCLUDE (legitimate_transactions, fraud_volume, unique_recipients, fraud_volume_rate)
FROM {report(silver(LANDED_ROWS))}"""

LANDED_GOLD_OVERVIEW = f"""
SELECT transaction_date, transaction_type, total_transactions, total_volume,
    count(*) AS velocity_rows, count(*) FILTER (is_suspicious) AS suspicious_rows
FROM {report(silver(LANDED_ROWS))}
JOIN {velocity(silver(LANDED_ROWS), GOLD_KEYS)} USING (transaction_date, transaction_type)
GROUP BY ALL"""

_RAW_AND_INCOMING = union_all_sql("transactions_raw", "transactions_incoming")

LAYERS_AFTER_EACH_RUN = " UNION ALL ".join(
    f"""SELECT unnest({runs}) AS run_no, '{layer}' AS layer, count(*) AS transactions,
        coalesce({total()}, 0) AS total_amount FROM {relation}"""
    for layer, runs, relation in (
        ("bronze", [1], "transactions_raw"),
        ("bronze", [2, 3, 4], _RAW_AND_INCOMING),
        ("silver", [1, 2, 3], clean_rows_sql()),
        ("silver", [4], clean_rows_sql(_RAW_AND_INCOMING)),
        ("gold", [1, 2, 3], clean_rows_sql()),
        ("gold", [4], clean_rows_sql(_RAW_AND_INCOMING)),
    )
)

RECONCILED_LAYERS = f"""
WITH bronze AS (
    SELECT ingestion_timestamp::DATE AS transaction_date, count(*) AS bronze_rows
    FROM transactions_raw GROUP BY ALL),
kept AS (
    SELECT transaction_date, count(*) AS n, count(DISTINCT ({BUSINESS_KEY_SQL})) AS keys, {total()} AS volume
    FROM {silver()} GROUP BY transaction_date)
SELECT transaction_date, bronze_rows, bronze_rows - coalesce(n, 0) AS rejected_rows,
    coalesce(n, 0) AS silver_rows, coalesce(n - keys, 0) AS repeated_rows,
    coalesce(volume, 0) AS silver_volume, silver_rows AS report_transactions,
    silver_volume AS report_volume, 4 * silver_rows AS velocity_transactions
FROM bronze LEFT JOIN kept USING (transaction_date)"""

_MERGED = timed("merged")

GOLD_AFTER_EACH_DELIVERY = f"""
WITH delivered AS (
    SELECT 1 AS came_with, * FROM transactions_raw
    UNION ALL SELECT 2, * FROM transactions_incoming),
accepted AS (
    FROM delivered WHERE nameOrig IS NOT NULL AND nameDest IS NOT NULL
    QUALIFY count(*) FILTER (isFraud NOT IN (0, 1)) OVER (PARTITION BY came_with, source_file) = 0),
merged AS (
    SELECT *, DATE '2024-01-01' + (step - 1) // 24 AS event_date
    FROM {silver("accepted")} JOIN (VALUES (1), (2)) runs(delivery_no) ON came_with <= delivery_no
    WHERE isFlaggedFraud IN (0, 1) AND {IS_VALID_STEP}
    QUALIFY row_number() OVER (PARTITION BY delivery_no, {BUSINESS_KEY_SQL}
        ORDER BY ingestion_timestamp DESC, came_with, isFraud DESC NULLS LAST, type DESC) = 1)
SELECT delivery_no, event_date, transaction_type, total_transactions, total_volume,
    fraud_transactions, count(*) FILTER (is_suspicious) AS suspicious_rows
FROM {report(_MERGED, "delivery_no, event_date")}
JOIN {velocity(_MERGED, "delivery_no, event_date, transaction_type, nameOrig", "event_time")}
    USING (delivery_no, event_date, transaction_type)
GROUP BY ALL"""

UNMASKED_IDS_BY_DATASET = " UNION ALL ".join(
    f"""SELECT '{dataset}' AS dataset, '{layer}' AS layer, count(*) AS row_count,
        count({unmasked_id_expr}) AS clear_id_rows FROM {relation}"""
    for dataset, layer, unmasked_id_expr, relation in (
        (
            "transactions_raw",
            "bronze",
            "coalesce(nameOrig, nameDest)",
            "transactions_raw",
        ),
        ("masked_bronze", "export", "NULL", "transactions_raw"),
        ("transactions_clean", "silver", "NULL", clean_rows_sql()),
        ("daily_fraud_report", "gold", "NULL", report(silver())),
        ("fraud_velocity_metrics", "gold", "NULL", velocity(silver(), GOLD_KEYS)),
        (
            "account_tokens",
            "restricted",
            "id",
            """(SELECT DISTINCT unnest([nameOrig, nameDest]) AS id FROM transactions_raw)
            WHERE id IS NOT NULL""",
        ),
    )
)
