"""Reference SQL for the exploratory queries."""

from tallyguard.plans.shared_sql import (
    EVENT_TIME,
    FRAUD_COUNT,
    IS_VALID_STEP,
    SOURCE_COLUMNS,
    clean_rows_sql,
    total,
)

_RANGE_EXPRESSIONS = {
    name: f"length({name})" if name in ("type", "nameOrig", "nameDest") else name
    for name in SOURCE_COLUMNS.replace(",", " ").split()
}


def _sort_rank_sql(query: str, order_by: str) -> str:
    return f"SELECT *, row_number() OVER (ORDER BY {order_by})::INTEGER AS sort_rank FROM ({query})"


COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS row_count,
        count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
        min({range_expr})::DOUBLE AS min_value, max({range_expr})::DOUBLE AS max_value
    FROM transactions_raw""" for name, range_expr in _RANGE_EXPRESSIONS.items()
)

ROWS_BY_TYPE = _sort_rank_sql(
    "SELECT type, count(*) AS row_count FROM transactions_raw GROUP BY type",
    "row_count DESC, type NULLS LAST",
)

ROWS_BY_LABEL = (
    "SELECT isFraud, count(*) AS row_count FROM transactions_raw GROUP BY isFraud"
)

AMOUNTS_BY_TYPE = _sort_rank_sql(
    f"""SELECT type, {total()} AS total_amount, {total()} / count(amount) AS avg_amount,
        count(*) AS row_count
    FROM transactions_raw GROUP BY type""",
    "total_amount DESC NULLS LAST, type NULLS LAST",
)

FRAUD_RATES_BY_TYPE = _sort_rank_sql(
    f"""SELECT type, count(*) AS total, {FRAUD_COUNT} AS fraud_count,
        round(10000 * fraud_count / total) / 10000 AS fraud_rate
    FROM transactions_raw GROUP BY type""",
    "fraud_rate DESC, type NULLS LAST",
)

HIGH_VALUE_ROWS_BY_LABEL = """
SELECT isFraud, count(*) AS row_count FROM transactions_raw WHERE amount >= 10000
GROUP BY isFraud"""

ROWS_BY_FLAG_AND_LABEL = _sort_rank_sql(
    "SELECT isFlaggedFraud, isFraud, count(*) AS row_count FROM transactions_raw GROUP BY ALL",
    "isFlaggedFraud NULLS FIRST, isFraud NULLS FIRST",
)

ARRIVAL_DELAYS = f"""
SELECT event_time::DATE AS event_date,
    CASE WHEN seconds < 0 THEN 'early' WHEN seconds < 7200 THEN 'timely'
         WHEN seconds < 86400 THEN 'late' WHEN seconds IS NOT NULL THEN 'very_late'
         ELSE 'unknown' END AS delay_band,
    count(*) AS row_count, {FRAUD_COUNT} AS fraud_count, max(seconds) AS max_delay_seconds
FROM (SELECT isFraud, CASE WHEN {IS_VALID_STEP} THEN {EVENT_TIME} END AS event_time,
          (epoch_us(ingestion_timestamp) - epoch_us(event_time)) / 1e6 AS seconds
      FROM transactions_raw)
GROUP BY event_date, delay_band"""

BALANCE_MISMATCHES = f"""
SELECT type, isFraud, count(*) AS row_count,
    count(*) FILTER (abs(oldbalanceOrg - paid - newbalanceOrig) > 0.005) AS sender_mismatches,
    count(*) FILTER (abs(oldbalanceDest + paid - newbalanceDest) > 0.005) AS recipient_mismatches,
    count(*) FILTER (newbalanceOrig < 0) AS overdrawn,
    count(*) FILTER (oldbalanceOrg > 0 AND newbalanceOrig = 0) AS emptied,
    count(*) - count(oldbalanceOrg + newbalanceOrig + oldbalanceDest + newbalanceDest)
        AS missing_balances
FROM (SELECT *, CASE WHEN type = 'CASH_IN' THEN -amount ELSE amount END AS paid FROM {clean_rows_sql()})
GROUP BY type, isFraud"""
