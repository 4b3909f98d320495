"""Build silver and gold tables, individually or end to end from the landing folder."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyguard.jobs import gold, silver
from tallyguard.jobs.deliveries import merge_delivery
from tallyguard.jobs.medallion import LAYERS, layer_totals, refresh_layers
from tallyguard.jobs.publishing import publish_layers
from tallyguard.jobs.velocity_store import LIVE_VELOCITY
from tallyguard.operators import reports
from tallyguard.operators.cleaning import to_unmasked_silver
from tallyguard.operators.velocity import GOLD_KEYS, WINDOW_COLUMNS
from tallyguard.plans.masking import DEMO_SECRET
from tallyguard.settings import Settings, load_settings
from tallyguard.sources import catalog
from tallyguard.sources.archive import restore_files
from tallyguard.sources.inputs import (
    HISTORY,
    INCOMING,
    read_bronze,
    read_input,
    register_bronze,
)
from tallyguard.sources.lake import Lake
from tallyguard.streaming.medallion import stream_layers
from tallyguard.streaming.replay import drain_and_stop, replay_file_arrivals


def silver_batch_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver from bronze: keep valid rows, mask IDs, and add the date and high-value flag.

    Silver is exposed to analysts and feeds gold, so it contains no unmasked account IDs.
    Returns the table, with one row per valid bronze row.
    """
    lake = Lake.fresh(spark, "silver_refresh")
    bronze_name = lake.table(catalog.BRONZE).name
    register_bronze(spark, data_dir, bronze_name)
    silver.refresh_silver(lake, bronze_name)
    return lake.table(catalog.SILVER).read()


def silver_validated_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate against the rule file and publish silver, or fail the entire run.

    Warnings are counted and logged, drop rules remove rows, and an invalid fraud label raises
    ``RuleViolation`` before any write. Returns the table without ``processed_timestamp``.
    """
    lake = Lake.fresh(spark, "silver_validated")
    silver.publish_validated(lake, read_bronze(spark, data_dir))
    return lake.table(catalog.SILVER).read().drop("processed_timestamp")


def gold_velocity_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of sliding-window activity and fraud scores per sender and type.

    The main fraud signal is several high-value transactions from one account within an hour.
    Returns one row per masked sender, type, ingestion date and one-hour window. Windows slide every
    15 minutes, so each transaction is counted in four windows.
    """
    lake = Lake.fresh(spark, "gold_velocity")
    gold.build_velocity(
        lake, to_unmasked_silver(read_bronze(spark, data_dir)), unmasked=True
    )
    return lake.table(catalog.VELOCITY).read().select(*GOLD_KEYS, *WINDOW_COLUMNS)


def gold_daily_fraud_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold report of counts, volumes, accounts and fraud rates per date and type.

    Dashboards read this small aggregate instead of the transactions. Dates are ingestion dates, and
    distinct account counts are exact.
    """
    lake = Lake.fresh(spark, "gold_report")
    gold.build_report(lake, to_unmasked_silver(read_bronze(spark, data_dir)))
    report_df = lake.table(catalog.DAILY_REPORT).read()
    return report_df.select(*reports.REPORT_KEYS, *reports.REPORT_COLUMNS)


def gold_clustered_slice(
    spark: SparkSession,
    data_dir: str,
    transaction_type: str = "TRANSFER",
    first_date: date = date(2024, 1, 15),
    last_date: date = date(2024, 1, 21),
) -> DataFrame:
    """Write the velocity table clustered by type and date, then query one type and date range.

    Each file covers a narrow range of both columns, so the dashboard's filter skips nearly all
    files. Returns one row per date with counts of windows, suspicious windows and their accounts.
    """
    lake = Lake.fresh(spark, "gold_clustered", Settings(gold_layout="clustered"))
    gold.build_velocity(
        lake, to_unmasked_silver(read_bronze(spark, data_dir)), unmasked=True
    )
    velocity_df = lake.table(catalog.VELOCITY).read()
    return reports.summarize_velocity_by_date(
        velocity_df, transaction_type, first_date, last_date
    )


def medallion_batch_run(
    spark: SparkSession, data_dir: str, environment: str = "prod"
) -> DataFrame:
    """Run the batch job from CSV files through bronze and silver to the daily summary.

    Each layer is overwritten from the persisted upstream layer, so the job is idempotent.
    Returns the summary, with one row per landing date and type.
    """
    settings = replace(load_settings(environment), gold_tables=("summary",))
    lake = Lake.fresh(spark, "medallion_batch", settings)
    restore_files(read_input(spark, data_dir, "landing_lines"), lake.landing_folder)
    refresh_layers(lake)
    return lake.table(catalog.DAILY_SUMMARY).read()


def medallion_stream_run(
    spark: SparkSession, data_dir: str, environment: str = "backfill"
) -> DataFrame:
    """Run the streaming job from CSV files through bronze and silver into both gold tables.

    All four streams are stopped and restarted between file arrivals. An otherwise valid row with an
    invalid fraud label fails the job. Returns a combined overview of both gold tables, with one row
    per landing date and type.
    """
    lake = Lake.fresh(spark, "medallion_stream", load_settings(environment))
    for _ in replay_file_arrivals(
        read_input(spark, data_dir, "landing_lines"), lake.landing_folder
    ):
        for query in stream_layers(lake):
            drain_and_stop(query)
    overview_df = reports.build_gold_overview(
        lake.table(catalog.DAILY_REPORT).read(), LIVE_VELOCITY.read(lake)
    )
    measures = (
        "total_transactions",
        "total_volume",
        "velocity_rows",
        "suspicious_rows",
    )
    return overview_df.select(*reports.REPORT_KEYS, *measures)


def medallion_merge_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate two deliveries, upsert them into silver, and snapshot gold metrics after each.

    A corrected record updates the metrics for its original event date. A file with an invalid fraud
    label is rejected entirely. Returns one row per delivery, event date and type.
    """
    lake = Lake.fresh(spark, "medallion_merge", Settings(validate_silver=True))
    keys = ("event_date", "transaction_type")
    measures = (
        "total_transactions",
        "total_volume",
        "fraud_transactions",
        "suspicious_rows",
    )
    report_table, velocity_table = map(
        lake.table, (catalog.EVENT_DATE_REPORT, catalog.EVENT_DATE_VELOCITY)
    )
    refresh_log = lake.table(catalog.REFRESH_LOG)
    for delivery_no, table_name in enumerate((HISTORY, INCOMING), start=1):
        merge_delivery(lake, read_bronze(spark, data_dir, table_name), table_name)
        overview_df = reports.build_gold_overview(
            report_table.read(), velocity_table.read(), keys
        )
        refresh_log.append(
            overview_df.select(lit(delivery_no).alias("delivery_no"), *keys, *measures)
        )
    return refresh_log.read()


def layer_schemas_publish(
    spark: SparkSession,
    data_dir: str,
    environment: str = "prod",
    export_folder: str | None = None,
    secret: str = DEMO_SECRET,
) -> DataFrame:
    """Publish each layer to its own database, write a masked export, and audit for unmasked IDs.

    This allows per-layer access control: only bronze and the restricted token map should contain
    unmasked IDs. ``export_folder`` defaults to a folder under the lake root. Returns one row per
    dataset.
    """
    settings = replace(load_settings(environment), gold_tables=("report", "velocity"))
    lake = Lake.fresh(spark, "published", settings)
    lake.table(catalog.BRONZE).overwrite(read_bronze(spark, data_dir))
    return publish_layers(lake, export_folder or f"{lake.root}/masked_bronze", secret)


def medallion_selective_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh selected layers before and after a new delivery, recording totals after each run.

    Bronze is usually refreshed far more often than gold. The four runs refresh all layers, then
    bronze, then gold, then silver and gold; the delivery reaches gold only in the last run. Returns
    one row per run and layer.
    """
    lake = Lake.fresh(spark, "medallion_selective", Settings(gold_tables=("summary",)))
    initial = {"history": read_bronze(spark, data_dir)}
    updated = {**initial, "next": read_bronze(spark, data_dir, INCOMING)}
    runs = [
        (LAYERS, initial),
        (["bronze"], updated),
        (["gold"], updated),
        (["silver", "gold"], updated),
    ]
    refresh_log = lake.table(catalog.REFRESH_LOG)
    for run_no, (layers, deliveries) in enumerate(runs, start=1):
        refresh_layers(lake, layers, deliveries)
        refresh_log.append(layer_totals(lake).select(lit(run_no).alias("run_no"), "*"))
    return refresh_log.read()


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and both gold tables, then reconcile daily row counts and amounts across layers.

    Each metric is read from the persisted layer it describes, so data loss between layers appears
    as a mismatch. The velocity table should count each silver row four times.
    """
    lake = Lake.fresh(
        spark, "reconciliation", Settings(gold_tables=("report", "velocity"))
    )
    register_bronze(spark, data_dir, lake.table(catalog.BRONZE).name)
    refresh_layers(lake, ["silver", "gold"])
    table_specs = (
        catalog.BRONZE,
        catalog.SILVER,
        catalog.DAILY_REPORT,
        catalog.VELOCITY,
    )
    return reports.reconcile_layers(*(lake.table(spec).read() for spec in table_specs))
