"""Transaction schemas and column groups."""

from __future__ import annotations

import json

from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from tallyguard.settings import read_config_text

# The five transaction types defined by the source.
TRANSACTION_TYPES = ("CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER")
ACCOUNT_COLUMNS = ("nameOrig", "nameDest")
BALANCE_COLUMNS = (
    "oldbalanceOrg",
    "newbalanceOrig",
    "oldbalanceDest",
    "newbalanceDest",
)
# The source has no transaction id; these fields together identify a transaction.
BUSINESS_KEY = ("step", "nameOrig", "nameDest", "amount")
# The columns needed to recognise a transaction in query results.
CORE_FIELDS = ("step", "type", "amount", "nameOrig", "nameDest", "isFraud")


def load_schema(path: str | None = None) -> StructType:
    """Load the source schema from a Spark JSON schema file, defaulting to the bundled one."""
    return StructType.fromJson(
        json.loads(read_config_text(path, "transaction_schema.json"))
    )


SOURCE_SCHEMA = load_schema()
SOURCE_FIELDS = tuple(SOURCE_SCHEMA.names)
BRONZE_SCHEMA = StructType(
    [
        *SOURCE_SCHEMA,
        StructField("ingestion_timestamp", TimestampNTZType()),
        StructField("source_file", StringType()),
    ]
)
