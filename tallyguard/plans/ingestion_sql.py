"""SQL definitions of the expected ingestion query results."""

from tallyguard.plans.shared_sql import (
    IS_VALID_STEP,
    LANDED_ROWS,
    NUMERIC_FIELD_EXPRESSIONS,
    SPLIT_LINES,
    double,
    integer,
    total,
)

LOADED_BRONZE = f"SELECT * FROM {LANDED_ROWS}"

FILE_INVENTORY = f"""
SELECT source_file, count(*) AS row_count, count(*) FILTER (appended) AS appended_rows,
    {total()} AS total_amount, max(ingestion_timestamp) AS last_ingested
FROM (SELECT *, false AS appended FROM transactions_raw
      UNION ALL SELECT *, true FROM transactions_incoming)
GROUP BY source_file"""

SCHEMA_EVOLVED_BRONZE = """
SELECT * FROM transactions_raw UNION ALL BY NAME SELECT * FROM transactions_extended"""

INFERRED_COLUMNS = f"""
WITH header AS (
    SELECT unnest(range(1, 12))::INTEGER AS column_no,
        string_split(arg_min(line_text, file_name), ',') AS names
    FROM landing_lines WHERE line_no = 1),
cells AS (
    SELECT column_no, f[column_no] AS text
    FROM (SELECT f, unnest(range(1, 12)) AS column_no FROM {SPLIT_LINES}))
SELECT header.column_no, nullif(trim(names[header.column_no], '"'), '') AS column_name,
    CASE count(text)
        WHEN 0 THEN 'string'
        WHEN count({integer("text")}) THEN 'int'
        WHEN count({integer("text", "BIGINT")}) THEN 'bigint'
        WHEN count({double("text")}) THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(cells.column_no) AS row_count, count(text) AS filled_count
FROM header LEFT JOIN cells ON header.column_no = cells.column_no
GROUP BY header.column_no, names"""

_UNPARSABLE = " OR ".join(
    f"(f[{position}] IS NOT NULL AND {cast_expr} IS NULL)"
    for position, cast_expr in NUMERIC_FIELD_EXPRESSIONS.items()
)

CORRUPT_LINES = f"""
SELECT file_name, line_no, line_text,
    CASE WHEN len(f) < 11 THEN 'too_few_fields'
         WHEN len(f) > 11 THEN 'too_many_fields'
         WHEN {_UNPARSABLE} THEN 'bad_value' END AS reason
FROM {SPLIT_LINES} WHERE reason IS NOT NULL"""

# Spark decides how exported rows are split across files, so only the totals are deterministic.
EXPORTED_DAYS = f"""
SELECT CASE WHEN {IS_VALID_STEP} THEN ceil(step / 24) ELSE 0 END::INTEGER AS day_no,
    count(*) AS row_count, {total()} AS total_amount
FROM transactions_raw GROUP BY day_no"""
