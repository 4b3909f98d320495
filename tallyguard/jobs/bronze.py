"""Ingest transactions into the bronze table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.types import DataType, StructField, StructType

from tallyguard.functions.money import money_sum
from tallyguard.operators.line_checks import corrupt_lines, parse_valid_records
from tallyguard.operators.profiling import infer_types
from tallyguard.session import run_writes_concurrently
from tallyguard.sources.archive import filter_data_lines
from tallyguard.sources.catalog import BRONZE, BRONZE_BY_DELIVERY, CORRUPT_LINES
from tallyguard.sources.lake import Lake
from tallyguard.sources.landing import read_landing, read_untyped
from tallyguard.sources.schema import load_schema
from tallyguard.sources.tables import LOAD_ID


def load_landing(lake: Lake) -> int:
    """Overwrite bronze with the contents of the landing folder, and return the row count."""
    schema = load_schema(lake.settings.schema_file)
    landing_df = read_landing(
        lake.spark, lake.landing_folder, schema, lake.settings.multi_line
    )
    return lake.table(BRONZE).overwrite(landing_df)


def ingest_deliveries(lake: Lake, deliveries: Mapping[str, DataFrame]) -> int:
    """Append the deliveries whose load ids are not yet in bronze, and return the added row count.

    Each delivery is written atomically as a single partition.
    """
    bronze = lake.table(BRONZE_BY_DELIVERY)
    existing_loads = bronze.loads()
    return sum(
        bronze.put_load(deliveries[name], name)
        for name in deliveries
        if name not in existing_loads
    )


def file_inventory(lake: Lake, load_id: str) -> DataFrame:
    """Summarize bronze per source file, including the number of rows appended by ``load_id``."""
    per_file = lake.table(BRONZE_BY_DELIVERY).read().groupBy("source_file")
    return per_file.agg(
        count("*").alias("row_count"),
        count_if(col(LOAD_ID) == load_id).alias("appended_rows"),
        money_sum("amount").alias("total_amount"),
        F.max("ingestion_timestamp").alias("last_ingested"),
    )


def append_with_schema_evolution(lake: Lake, delivery: DataFrame) -> int:
    """Append a delivery by column name, first adding any new columns to the bronze schema.

    Existing files are not rewritten: columns missing from a delivery read as null for its rows.
    """
    bronze = lake.table(BRONZE)
    bronze.widen(delivery.schema)
    return bronze.append(delivery.to(bronze.read().schema))


def validate_and_load_lines(lake: Lake, lines: DataFrame) -> list[int]:
    """Parse valid lines into bronze and quarantine corrupt lines; return both row counts."""
    data_lines = filter_data_lines(lines)
    schema = load_schema(lake.settings.schema_file)
    return run_writes_concurrently(
        lake.spark,
        lambda: lake.table(BRONZE).overwrite(parse_valid_records(data_lines, schema)),
        lambda: lake.table(CORRUPT_LINES).overwrite(corrupt_lines(data_lines, schema)),
    )


def infer_schema(spark: SparkSession, folder: str) -> StructType:
    """Infer a schema that fits every value in the CSV files, for use with ``read_landing``."""
    columns = infer_types(*read_untyped(spark, folder)).collect()
    return StructType(
        [
            StructField(name or f"field_{position}", DataType.fromDDL(inferred_type))
            for position, name, inferred_type, *_ in sorted(columns)
        ]
    )
