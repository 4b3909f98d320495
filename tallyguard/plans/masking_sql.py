"""SQL definitions of the expected masking query results."""

from tallyguard.plans.shared_sql import mask_account_sql, silver, total

_ACCOUNT_OCCURRENCES = """(
    SELECT 'nameOrig' AS column_name, nameOrig AS account_id FROM transactions_raw
    UNION ALL SELECT 'nameDest', nameDest FROM transactions_raw)"""
_KEYED_HASH = "sha256('demo-secret' || account_id)"

MASKED_BRONZE = f"""
SELECT * REPLACE ({mask_account_sql("nameOrig")} AS nameOrig, {mask_account_sql("nameDest")} AS nameDest)
FROM transactions_raw"""

TOKEN_MAP = f"""
SELECT account_id, {mask_account_sql("account_id")} AS masked_id,
    sha256(regexp_replace(account_id, '^[CM]', '')) AS prefix_masked_id, {_KEYED_HASH} AS keyed_id,
    count(*) AS mentions
FROM {_ACCOUNT_OCCURRENCES} WHERE account_id IS NOT NULL GROUP BY account_id"""

VISIBLE_VALUES_BY_ROLE = f"""
WITH treatments AS (
    SELECT reader_role, 'nameOrig' AS column_name, orig_treatment AS treatment FROM mask_policies
    UNION ALL SELECT reader_role, 'nameDest', dest_treatment FROM mask_policies)
SELECT reader_role, column_name,
    CASE WHEN treatment = 'clear' OR account_id IS NULL THEN account_id
         WHEN treatment = 'hash' THEN {mask_account_sql("account_id")}
         WHEN treatment = 'keyed' THEN {_KEYED_HASH}
         ELSE 'REDACTED' END AS shown_value,
    count(*) AS row_count
FROM {_ACCOUNT_OCCURRENCES} JOIN treatments USING (column_name) GROUP BY ALL"""

MASK_COLLISIONS = f"""
SELECT {mask_account_sql("account_id")} AS masked_id, count(DISTINCT account_id) AS id_count,
    min(account_id) AS first_id, max(account_id) AS last_id, count(*) AS mentions,
    bool_or(account_id LIKE 'C%') AND bool_or(account_id LIKE 'M%') AS customer_and_merchant
FROM {_ACCOUNT_OCCURRENCES} WHERE account_id IS NOT NULL GROUP BY masked_id HAVING id_count > 1"""

ACCOUNT_LOOKUP_RESULTS = f"""
WITH sides AS (
    SELECT unnest([nameOrig, nameDest]) AS account, unnest([true, false]) AS sent,
        amount, transaction_date
    FROM {silver()})
SELECT lookup_id, {mask_account_sql("account_id")} AS masked_id,
    count(*) FILTER (sent) AS sent_count,
    {total("CASE WHEN sent THEN amount ELSE 0 END")} AS sent_amount,
    count(*) FILTER (NOT sent) AS received_count,
    {total("CASE WHEN NOT sent THEN amount ELSE 0 END")} AS received_amount
FROM account_lookups LEFT JOIN sides ON account = {mask_account_sql("account_id")}
    AND transaction_date >= coalesce(from_date, DATE '0001-01-01')
    AND transaction_date <= coalesce(to_date, DATE '9999-12-31')
GROUP BY lookup_id, account_id"""

LINKAGE_RISK = f"""
WITH senders AS (
    SELECT count(DISTINCT nameOrig) OVER (PARTITION BY type, step, amount)
            AS "hour and exact amount",
        count(DISTINCT nameOrig) OVER (PARTITION BY type, amount) AS "exact amount",
        count(DISTINCT nameOrig) OVER (PARTITION BY type, step, round_even(amount / 100, 0))
            AS "hour and amount in hundreds"
    FROM {silver()})
SELECT knowledge, count(*) AS row_count, count(*) FILTER (n = 1) AS exposed_rows,
    exposed_rows / row_count AS exposed_share
FROM (UNPIVOT senders ON COLUMNS(*) INTO NAME knowledge VALUE n) GROUP BY knowledge"""
