"""Queries that ingest CSV files and deliveries into bronze, and export tables to CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyguard.functions.clock import event_day
from tallyguard.functions.money import money_sum
from tallyguard.jobs import bronze
from tallyguard.operators.profiling import infer_types
from tallyguard.settings import Settings, load_settings
from tallyguard.sources.archive import restore_files
from tallyguard.sources.catalog import BRONZE, CORRUPT_LINES
from tallyguard.sources.export import ROWS_PER_FILE, export_by_day
from tallyguard.sources.inputs import INCOMING, read_bronze, read_input
from tallyguard.sources.lake import Lake
from tallyguard.sources.landing import read_landing, read_untyped
from tallyguard.sources.schema import SOURCE_FIELDS
from tallyguard.sources.scratch import Scratch
from tallyguard.streaming.layers import start_bronze
from tallyguard.streaming.replay import drain_and_stop, replay_file_arrivals


def bronze_batch_load(
    spark: SparkSession, data_dir: str, schema_file: str | None = None
) -> DataFrame:
    """Overwrite bronze with the CSV files in a landing folder.

    The archived lines are restored to files and parsed using the schema file. Bronze rejects no
    records, so downstream layers can be rebuilt from it; unparseable fields become null. Returns
    the table, with one row per data line.
    """
    lake = Lake.fresh(spark, "bronze_load", Settings(schema_file=schema_file))
    restore_files(read_input(spark, data_dir, "landing_lines"), lake.landing_folder)
    bronze.load_landing(lake)
    return lake.table(BRONZE).read()


def bronze_stream_ingest(
    spark: SparkSession, data_dir: str, environment: str = "backfill"
) -> DataFrame:
    """Stream CSV files into bronze as they arrive, appending each exactly once.

    The archived files are replayed in their original order, and the stream is stopped and
    restarted partway through. The environment controls the ingestion rate. Returns the table,
    which matches the batch load result.
    """
    lake = Lake.fresh(spark, "bronze_stream", load_settings(environment))
    for _ in replay_file_arrivals(
        read_input(spark, data_dir, "landing_lines"), lake.landing_folder
    ):
        drain_and_stop(start_bronze(lake))
    return lake.table(BRONZE).read()


def bronze_batch_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the next delivery to bronze and summarize the table by source file.

    Existing rows are unchanged and nothing is deduplicated, so a resent row appears twice.
    Operators can use the summary to reconcile a delivery with the provider's reported contents.
    """
    lake = Lake.fresh(spark, "bronze_append")
    bronze.ingest_deliveries(lake, {"history": read_bronze(spark, data_dir)})
    bronze.ingest_deliveries(lake, {"next": read_bronze(spark, data_dir, INCOMING)})
    return bronze.file_inventory(lake, "next")


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a delivery with a newer schema to bronze and return the evolved table.

    The source can add, drop or reorder columns without breaking ingestion. Columns are matched by
    name, existing files are not rewritten, and missing columns are null.
    """
    lake = Lake.fresh(spark, "bronze_evolution")
    lake.table(BRONZE).overwrite(read_bronze(spark, data_dir))
    bronze.append_with_schema_evolution(
        lake, read_input(spark, data_dir, "transactions_extended")
    )
    return lake.table(BRONZE).read()


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of a landing folder and report each column's name, type and completeness.

    Use this when onboarding a new source. All values are scanned rather than sampled, because any
    value that does not fit the inferred type would be read as null.
    """
    folder = f"{Scratch(spark, 'unfamiliar_files').path}/landing"
    restore_files(read_input(spark, data_dir, "landing_lines"), folder)
    return infer_types(*read_untyped(spark, folder, width=len(SOURCE_FIELDS)))


def csv_corrupt_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid CSV lines and quarantine those that do not match the schema.

    A plain load silently turns malformed values into nulls. Returns the quarantine table: each raw
    line with its file, line number and rejection reason, so it can be repaired.
    """
    lake = Lake.fresh(spark, "line_checks")
    bronze.validate_and_load_lines(lake, read_input(spark, data_dir, "landing_lines"))
    return lake.table(CORRUPT_LINES).read()


def landing_batch_export(
    spark: SparkSession,
    data_dir: str,
    rows_per_file: int = ROWS_PER_FILE,
    max_files: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Export bronze as small CSV files in event order, for replay by a file stream.

    Each file covers one event day, and days are published in order. ``output_dir`` defaults to a
    directory under the shared scratch location. The export is read back for verification,
    returning one row per day with its row count, total amount and file statistics.
    """
    output_dir = output_dir or Scratch(spark, "exported_files").path
    export_by_day(read_bronze(spark, data_dir), output_dir, rows_per_file, max_files)
    return (
        read_landing(spark, output_dir, multi_line=True)
        .groupBy(event_day().alias("day_no"), "source_file")
        .agg(count("*").alias("rows"), money_sum("amount").alias("amount"))
        .groupBy("day_no")
        .agg(
            F.sum("rows").alias("row_count"),
            money_sum("amount").alias("total_amount"),
            count("*").alias("file_count"),
            F.max("rows").alias("largest_file_rows"),
        )
    )
