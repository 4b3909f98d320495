"""Shared DuckDB SQL fragments for building the reference queries.

The reference queries favour simplicity over performance and share no code with the Spark jobs,
so they can validate the jobs' output independently.
"""

SOURCE_COLUMNS = """step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest,
    oldbalanceDest, newbalanceDest, isFraud, isFlaggedFraud"""
BUSINESS_KEY_SQL = "step, nameOrig, nameDest, amount"
IS_KNOWN_TYPE = "type IN ('CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER')"
IS_CLEAN = (
    f"amount > 0 AND nameOrig IS NOT NULL AND nameDest IS NOT NULL AND {IS_KNOWN_TYPE}"
)
IS_VALID_STEP = "step BETWEEN 1 AND 743"
EVENT_TIME = "TIMESTAMP '2024-01-01' + to_hours(step - 1)"
FRAUD_COUNT = "count(*) FILTER (isFraud = 1)"
HIGH_VALUE_COUNT = "count(*) FILTER (amount >= 10000)"
LABEL_FREE_SCORE = """CASE high_value_count
    WHEN 0 THEN 0.1 WHEN 1 THEN 0.4 WHEN 2 THEN 0.7 ELSE 0.9 END::DOUBLE"""
SCORE = f"CASE WHEN fraud_count > 0 THEN 0.9::DOUBLE ELSE {LABEL_FREE_SCORE} END"


def total(amount_expr: str = "amount") -> str:
    """Return SQL for an exact decimal sum, cast to the nearest double."""
    return f"sum(({amount_expr})::DECIMAL(38, 6))::VARCHAR::DOUBLE"


def mask_account_sql(account_id: str) -> str:
    """Return SQL that masks an account ID with a SHA-256 hash."""
    return f"sha256(regexp_replace({account_id}, '[CM]', '', 'g'))"


def clean_rows_sql(table: str = "transactions_raw") -> str:
    """Return a subquery for the rows that pass silver validation."""
    return f"""(SELECT *, ingestion_timestamp::DATE AS transaction_date, type AS transaction_type
        FROM {table} WHERE {IS_CLEAN})"""


def silver(table: str = "transactions_raw") -> str:
    """Return a subquery for the clean rows, with both account IDs masked."""
    return f"""(SELECT * REPLACE ({mask_account_sql("nameOrig")} AS nameOrig,
        {mask_account_sql("nameDest")} AS nameDest) FROM {clean_rows_sql(table)})"""


def timed(relation: str) -> str:
    """Return a subquery that filters to rows with a valid step and adds ``event_time``."""
    return (
        f"(SELECT *, {EVENT_TIME} AS event_time FROM {relation} WHERE {IS_VALID_STEP})"
    )


def explode_windows_sql(relation: str, time_col: str = "ingestion_timestamp") -> str:
    """Return a subquery that explodes each row into its four one-hour sliding windows."""
    return f"""(SELECT *, window_start + INTERVAL 1 HOUR AS window_end FROM (
        SELECT *, time_bucket(INTERVAL 15 MINUTE, {time_col}) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start FROM {relation}))"""


def velocity(relation: str, keys: str, time_col: str = "ingestion_timestamp") -> str:
    """Return a subquery for the velocity metrics and fraud score per key and window."""
    return f"""(SELECT *, {SCORE} AS fraud_score, {SCORE} >= 0.7 AS is_suspicious FROM (
        SELECT {keys}, count(*) AS tx_count, {total()} AS total_amount,
            {total()} / count(amount) AS avg_amount, max(amount) AS max_amount,
            {FRAUD_COUNT} AS fraud_count, {HIGH_VALUE_COUNT} AS high_value_count,
            window_start, window_end
        FROM {explode_windows_sql(relation, time_col)} GROUP BY {keys}, window_start, window_end))"""


def report(relation: str, date_col: str = "transaction_date") -> str:
    """Return a subquery for the fraud report by date and transaction type."""
    fraud_volume = total("CASE WHEN isFraud = 1 THEN amount ELSE 0 END")
    return f"""(SELECT {date_col}, transaction_type, count(*) AS total_transactions,
            {total()} AS total_volume, {total()} / count(*) AS avg_transaction_amount,
            {FRAUD_COUNT} AS fraud_transactions,
            count(*) FILTER (isFraud = 0) AS legitimate_transactions,
            {fraud_volume} AS fraud_volume, {HIGH_VALUE_COUNT} AS high_value_transactions,
            count(DISTINCT nameOrig) AS unique_originators,
            count(DISTINCT nameDest) AS unique_recipients,
            {FRAUD_COUNT} / count(*) AS fraud_rate,
            {fraud_volume} / {total()} AS fraud_volume_rate
        FROM {relation} GROUP BY {date_col}, transaction_type)"""


def union_all_sql(*tables: str) -> str:
    """Return a subquery that combines the tables with UNION ALL."""
    return "(" + " UNION ALL ".join(f"SELECT * FROM {table}" for table in tables) + ")"


def integer(text: str, sql_type: str = "INTEGER") -> str:
    """Return SQL that parses a CSV field as an integer, yielding null if invalid."""
    return f"""CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+')
        THEN try_cast({text} AS {sql_type}) END"""


def double(text: str) -> str:
    """Return SQL that parses a CSV field as a double, yielding null if invalid."""
    return f"""CASE WHEN regexp_full_match({text},
        '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
        THEN try_cast({text} AS DOUBLE) END"""


GOLD_KEYS = "nameOrig, transaction_type, transaction_date"

# Data lines from the landing files, with their CSV fields split into the list column f.
SPLIT_LINES = """(SELECT *, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda text: nullif(CASE WHEN text LIKE '"%"' THEN replace(text[2:-2], '""', '"')
            ELSE text END, '')) AS f
    FROM landing_lines WHERE line_no <> 1 AND replace(line_text, ' ', '') <> '')"""

# Cast expressions for the numeric fields, keyed by position. Values may be padded, so trim first.
NUMERIC_FIELD_EXPRESSIONS = {
    position: parse(f"trim(f[{position}])")
    for parse, positions in ((integer, (1, 10, 11)), (double, (3, 5, 6, 8, 9)))
    for position in positions
}

LANDED_ROWS = f"""(SELECT {NUMERIC_FIELD_EXPRESSIONS[1]} AS step, f[2] AS type, {NUMERIC_FIELD_EXPRESSIONS[3]} AS amount,
        f[4] AS nameOrig, {NUMERIC_FIELD_EXPRESSIONS[5]} AS oldbalanceOrg, {NUMERIC_FIELD_EXPRESSIONS[6]} AS newbalanceOrig,
        f[7] AS nameDest, {NUMERIC_FIELD_EXPRESSIONS[8]} AS oldbalanceDest, {NUMERIC_FIELD_EXPRESSIONS[9]} AS newbalanceDest,
        {NUMERIC_FIELD_EXPRESSIONS[10]} AS isFraud, {NUMERIC_FIELD_EXPRESSIONS[11]} AS isFlaggedFraud,
        landed_at AS ingestion_timestamp, file_name AS source_file
    FROM {SPLIT_LINES})"""
