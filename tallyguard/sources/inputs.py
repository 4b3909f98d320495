"""Read input tables stored as ``<name>.parquet`` in one directory, and small config tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession

from tallyguard.sources.files import FileSystemClient
from tallyguard.sources.schema import BRONZE_SCHEMA

# The three deliveries in arrival order. Each name also serves as the delivery's load id.
HISTORY = "transactions_raw"
INCOMING = "transactions_incoming"
RESTATED = "transactions_restated"
MAX_CONFIGURATION_ROWS = 10_000


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, inferring the schema from its files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_bronze(spark: SparkSession, data_dir: str, name: str = HISTORY) -> DataFrame:
    """Read a table with the explicit bronze schema, which avoids a schema inference job."""
    return spark.read.schema(BRONZE_SCHEMA).parquet(f"{data_dir}/{name}.parquet")


def read_all_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of all deliveries, including resent and restated rows."""
    deliveries = [
        read_bronze(spark, data_dir, name) for name in (HISTORY, INCOMING, RESTATED)
    ]
    return reduce(DataFrame.unionByName, deliveries)


def register_bronze(spark: SparkSession, data_dir: str, table_name: str) -> None:
    """Register the transaction history as an external table without copying its files."""
    fs = FileSystemClient(spark, data_dir)
    path = fs.absolute(f"{data_dir}/{HISTORY}.parquet")
    # The catalog would treat a missing path as an empty table.
    if not fs.exists(path):
        raise FileNotFoundError(path)
    spark.catalog.createTable(table_name, path, "parquet", BRONZE_SCHEMA)


def collect_config_rows(config_df: DataFrame) -> list[Row]:
    """Collect the rules, policies or settings used to build a plan; raise above the row limit."""
    rows = config_df.take(MAX_CONFIGURATION_ROWS + 1)
    if len(rows) > MAX_CONFIGURATION_ROWS:
        raise ValueError(
            f"a configuration table may have at most {MAX_CONFIGURATION_ROWS} rows"
        )
    return rows
