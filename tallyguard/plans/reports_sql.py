"""Reference SQL for the dashboard queries."""

from tallyguard.plans.shared_sql import (
    FRAUD_COUNT,
    clean_rows_sql,
    report,
    silver,
    total,
)

RANGE_TOTALS_BY_TYPE = f"""
SELECT transaction_type, count(DISTINCT transaction_date) AS active_days,
    count(*) AS total_transactions, {total()} AS total_volume, {FRAUD_COUNT} AS fraud_transactions,
    {total("CASE WHEN isFraud = 1 THEN amount ELSE 0 END")} AS fraud_volume,
    total_volume / total_transactions AS avg_transaction_amount,
    fraud_transactions / total_transactions AS fraud_rate,
    fraud_volume / total_volume AS fraud_volume_rate
FROM {clean_rows_sql()} WHERE transaction_date BETWEEN '2024-01-08' AND '2024-01-28'
GROUP BY transaction_type"""

TOP_FRAUD_DAYS = f"""
SELECT transaction_type,
    row_number() OVER (PARTITION BY transaction_type
        ORDER BY fraud_rate DESC, fraud_transactions DESC, transaction_date)::INTEGER AS sort_rank,
    transaction_date, total_transactions, fraud_transactions, fraud_rate
FROM {report(clean_rows_sql())} QUALIFY sort_rank <= 5"""

FRAUD_TREND = f"""
WITH days AS {report(clean_rows_sql())}
SELECT *, coalesce(fraud_transactions >= 3 AND fraud_rate > 2 * prior_rate, false) AS is_spike
FROM (
    SELECT transaction_date, transaction_type, fraud_transactions, fraud_rate,
        (SELECT sum(b.fraud_transactions) / sum(b.total_transactions) FROM days b
         WHERE b.transaction_type = a.transaction_type
            AND a.transaction_date - b.transaction_date BETWEEN 1 AND 7) AS prior_rate
    FROM days a)"""

PERIOD_ROLLUP = " UNION ALL ".join(
    f"""SELECT '{grain}' AS grain, date_trunc('{grain}', transaction_date)::DATE AS period_start,
        {type_expr} AS transaction_type, count(*) AS total_transactions, {total()} AS total_volume,
        {FRAUD_COUNT} AS fraud_transactions, {FRAUD_COUNT} / count(*) AS fraud_rate,
        count(DISTINCT nameOrig) AS unique_originators,
        count(DISTINCT nameDest) AS unique_recipients
    FROM {silver()} GROUP BY 2, 3"""
    for grain in ("week", "month")
    for type_expr in ("type", "'ALL'")
)
