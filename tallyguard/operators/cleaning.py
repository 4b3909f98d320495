"""Bronze-to-silver transformations: row validation and derived columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit, posexplode, to_date

from tallyguard.functions.clock import event_time, has_event_time, utc_now
from tallyguard.operators.masking import mask_accounts, with_account_keys
from tallyguard.settings import HIGH_VALUE_THRESHOLD
from tallyguard.sources.schema import ACCOUNT_COLUMNS, TRANSACTION_TYPES

# Conditions a valid row must satisfy, keyed by the flag column that is set when one fails.
VALIDATION_CHECKS = {
    "bad_amount": "amount > 0",
    "bad_type": f"type IN {TRANSACTION_TYPES}",
    "no_origin": "nameOrig IS NOT NULL",
    "no_destination": "nameDest IS NOT NULL",
}
VALID_ROW_CONDITION = " AND ".join(VALIDATION_CHECKS.values())

INSERT, UPDATE = "INSERT", "UPDATE"
SENT, RECEIVED = 0, 1


def clean(
    bronze: DataFrame, high_value_threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Return valid rows with a transaction date and high-value flag. IDs remain unmasked."""
    return bronze.filter(VALID_ROW_CONDITION).withColumns(
        {
            "transaction_date": to_date("ingestion_timestamp"),
            "is_high_value": col("amount") >= high_value_threshold,
        }
    )


def to_silver(
    bronze: DataFrame,
    high_value_threshold: float = HIGH_VALUE_THRESHOLD,
    unmasked: bool = False,
) -> DataFrame:
    """Return cleaned rows in silver column order, with both account IDs masked.

    With ``unmasked``, use account keys instead, for a merge that applies masking itself.
    """
    trailing_cols = [*ACCOUNT_COLUMNS, "transaction_date", "is_high_value"]
    leading_cols = [column for column in bronze.columns if column not in trailing_cols]
    rows = clean(bronze, high_value_threshold).select(*leading_cols, *trailing_cols)
    return with_account_keys(rows) if unmasked else mask_accounts(rows)


def to_unmasked_silver(bronze: DataFrame) -> DataFrame:
    """Return cleaned rows with account keys in place of IDs, for jobs that defer masking.

    Keys group exactly as tokens do and are much cheaper to shuffle, but they expose the IDs. Pass
    the result through ``mask_accounts`` before storing or displaying any account in it.
    """
    return with_account_keys(clean(bronze))


def get_valid_transfers(bronze: DataFrame) -> DataFrame:
    """Return the valid transfers, which form the edges of the account graph."""
    return bronze.filter(VALID_ROW_CONDITION).filter(col("type") == "TRANSFER")


def with_processing_metadata(silver: DataFrame) -> DataFrame:
    """Add the processing timestamp and mark each row as an insert."""
    return silver.withColumns(
        {"processed_timestamp": utc_now(), "delta_operation": lit(INSERT)}
    )


def get_rejected_rows(bronze: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with one failure flag column per check."""
    flags = {
        flag: expr(f"({check}) IS NOT TRUE")
        for flag, check in VALIDATION_CHECKS.items()
    }
    return bronze.filter(f"({VALID_ROW_CONDITION}) IS NOT TRUE").withColumns(flags)


def with_event_time(rows: DataFrame) -> DataFrame:
    """Derive ``event_time`` from the step, keeping only steps within the calendar range."""
    return rows.filter(has_event_time()).withColumn("event_time", event_time())


def with_event_date(rows: DataFrame) -> DataFrame:
    """Derive ``event_date`` from the step, keeping only steps within the calendar range."""
    return rows.filter(has_event_time()).withColumn("event_date", to_date(event_time()))


def on_both_sides(rows: DataFrame) -> DataFrame:
    """Explode rows by ``side``: ``account`` is the sender for SENT, the recipient for RECEIVED."""
    return rows.select(
        "*", posexplode(array(*ACCOUNT_COLUMNS)).alias("side", "account")
    )
