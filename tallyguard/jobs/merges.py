"""Merge into silver by business key: inserts, upserts, hourly backfills and change data feeds.

Every change is a load with a caller-supplied id, such as the delivery name. Loads are idempotent:
rerunning one under the same id gives the same result, whether or not the first run finished.

Input may be passed ``unmasked``. Masking is then deferred until after the large shuffle, because
tokens would double its size. Most keys are unique, so only rows that may share a key with another
row are grouped or joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    flatten,
    lit,
    sort_array,
    when,
)

from tallyguard.functions.accounts import masked_id
from tallyguard.functions.clock import event_day
from tallyguard.operators.changes import (
    AFTER_UPDATE,
    INSERTED,
    VERSION_ORDER,
    earliest_versions,
    filter_by_steps,
    latest_versions,
    exclude_steps,
)
from tallyguard.operators.cleaning import INSERT, UPDATE
from tallyguard.operators.joins import KeyBloomFilter, join_summary
from tallyguard.operators.masking import mask_accounts
from tallyguard.sources.catalog import EVENT_DAY
from tallyguard.sources.rewrites import PartitionRewrites
from tallyguard.sources.schema import ACCOUNT_COLUMNS, BUSINESS_KEY, SOURCE_FIELDS
from tallyguard.sources.scratch import Scratch
from tallyguard.sources.tables import LOAD_ID, PartitionFilter, Table

# Masked ids have a fixed length, so this many silver keys or records take under 100 MB.
MAX_BROADCAST_KEYS = 300_000


def seed_silver(
    table: Table, unmasked: DataFrame, load_id: str, latest_only: bool = False
) -> int:
    """Overwrite the table with historical ``unmasked`` silver rows and return the row count.

    Ids are masked after the shuffles, because tokens would more than double the shuffle size.
    Set ``latest_only`` to keep one row per key, as upserts require.
    """
    rows = _get_latest_records(unmasked, VERSION_ORDER) if latest_only else unmasked
    return table.overwrite(
        _prepare_for_write(table, rows, load_id, unmasked=True), arranged=True
    )


def insert_new(
    table: Table,
    silver: DataFrame,
    load_id: str,
    one_per_key: bool = False,
    unmasked: bool = False,
) -> int:
    """Insert rows whose key was not written by another load and return the inserted row count.

    Duplicate keys within the load are all inserted, unless ``one_per_key`` is set, which keeps only
    the earliest ingested row. Reusing a ``load_id`` for a different delivery is rejected.
    """
    masked = mask_accounts(silver) if unmasked else silver
    existing_keys = masked.select(*BUSINESS_KEY).filter("false")
    PartitionRewrites(table).finish_interrupted()
    if table.exists():
        table.require_within_load(masked, load_id)
        existing = _read_candidate_matches(table, masked).filter(
            col(LOAD_ID) != load_id
        )
        existing_keys = existing.select(*BUSINESS_KEY)
    if not one_per_key:
        rows = join_summary(masked, existing_keys.distinct(), BUSINESS_KEY, "left_anti")
        return table.replace_partitions(_with_load_metadata(rows, load_id))

    duplicate_filter = KeyBloomFilter.of_repeated(
        masked.select(*BUSINESS_KEY).union(existing_keys), BUSINESS_KEY
    )
    key_columns = [
        masked_id(c) if unmasked and c in ACCOUNT_COLUMNS else c for c in BUSINESS_KEY
    ]
    possible_duplicates, unique_rows = duplicate_filter.split(silver, key_columns)
    possible_duplicates = (
        mask_accounts(possible_duplicates) if unmasked else possible_duplicates
    )
    # Existing keys get a null timestamp, so they rank as the earliest version. This avoids a join.
    candidates = possible_duplicates.unionByName(
        existing_keys, allowMissingColumns=True
    )
    deduplicated = earliest_versions(candidates).filter(
        "ingestion_timestamp IS NOT NULL"
    )
    rows = _prepare_for_write(table, unique_rows, load_id, unmasked)
    return table.replace_partitions(
        rows.unionByName(_prepare_for_write(table, deduplicated, load_id)), True
    )


def upsert_latest(
    table: Table,
    silver: DataFrame,
    load_id: str,
    order_by: Sequence[str] = VERSION_ORDER,
    unmasked: bool = False,
) -> int:
    """Upsert the latest ingested row per key and return the number of rows inserted or updated.

    ``order_by`` ranks each key's rows within the load. An existing row is replaced only by one
    ingested later. Only the days and loads that contain a replaced row are rewritten.
    """
    rewrites = PartitionRewrites(table)
    if rewrites.is_applied(load_id):
        return 0
    latest = _get_latest_records(silver, order_by)
    if not table.exists():
        rows = _prepare_for_write(table, latest, load_id, unmasked)
        table.create(rows.schema)
        return rewrites.apply(load_id, {LOAD_ID: [load_id]}, rows)

    if unmasked:
        silver = mask_accounts(silver)
        latest = mask_accounts(latest)
    existing = (
        _read_candidate_matches(table, silver)
        .filter(col(LOAD_ID) != load_id)
        .groupBy(*BUSINESS_KEY)
        .agg(
            F.max("ingestion_timestamp").alias("stored_at"),
            sort_array(collect_set(LOAD_ID)).alias("stored_by"),
        )
    )
    is_update = col("ingestion_timestamp") > col("stored_at")
    upserts = (
        join_summary(
            _with_load_metadata(latest, load_id), existing, BUSINESS_KEY, "left"
        )
        .filter(col("stored_by").isNull() | is_update)
        .withColumn("delta_operation", when(is_update, UPDATE).otherwise(INSERT))
    )
    with Scratch(table.spark, "upsert_work") as scratch:
        changes = scratch.save(
            upserts,
            replaced=count_if(is_update),
            days=collect_set(when(is_update, col(EVENT_DAY))),
            loads=flatten(collect_set(when(is_update, col("stored_by")))),
        )
        metrics = changes.measures
        scope = {EVENT_DAY: metrics["days"], LOAD_ID: set(metrics["loads"])}
        updated_keys = changes.rows.filter(is_update).select(*BUSINESS_KEY)
        inserts = changes.rows.drop("stored_at", "stored_by")
        rewrites.apply(
            load_id,
            scope,
            _apply_deletes_and_inserts(
                table, scope, updated_keys, metrics["replaced"], inserts
            ),
        )
    return changes.row_count


def replace_steps(
    table: Table, steps: DataFrame, silver: DataFrame, load_id: str
) -> None:
    """Replace the existing rows for ``steps`` with the corresponding rows from ``silver``.

    Only the day partitions containing those steps are read and rewritten.
    """
    rewrites = PartitionRewrites(table)
    if rewrites.is_applied(load_id):
        return
    with Scratch(table.spark, "backfill_work") as scratch:
        staged_steps = scratch.save(steps, days=collect_set(event_day()))
        scope = {EVENT_DAY: staged_steps.measures["days"]}
        retained = exclude_steps(table.read(scope), staged_steps.rows)
        inserts = _with_load_metadata(
            filter_by_steps(silver, staged_steps.rows), load_id
        )
        rewrites.apply(load_id, scope, retained.unionByName(table.arrange(inserts)))


def seed_replica(table: Table, unmasked: DataFrame) -> int:
    """Overwrite the table with the distinct ``unmasked`` silver records and return the count."""
    records = (
        unmasked.select(*SOURCE_FIELDS).distinct().withColumn(EVENT_DAY, event_day())
    )
    return table.overwrite(mask_accounts(table.arrange(records)), arranged=True)


def apply_change_feed(table: Table, feed: DataFrame, load_id: str) -> None:
    """Apply a change feed's inserts, updates and deletes to a replica.

    Only the day partitions present in the feed are read and rewritten.
    """
    rewrites = PartitionRewrites(table)
    if rewrites.is_applied(load_id):
        return
    changes = feed.withColumn(EVENT_DAY, event_day())
    row_count, days = changes.agg(count("*"), collect_set(EVENT_DAY)).first()
    # Delete every record in the feed first, so an insert never duplicates an existing record.
    deletes = changes.drop("change_type")
    scope = {EVENT_DAY: days}
    inserts = changes.filter(col("change_type").isin(INSERTED, AFTER_UPDATE)).drop(
        "change_type"
    )
    rewrites.apply(
        load_id,
        scope,
        _apply_deletes_and_inserts(table, scope, deletes, row_count, inserts),
    )


def _with_load_metadata(silver: DataFrame, load_id: str) -> DataFrame:
    return silver.withColumns(
        {"delta_operation": lit(INSERT), EVENT_DAY: event_day(), LOAD_ID: lit(load_id)}
    )


def _prepare_for_write(
    table: Table, silver: DataFrame, load_id: str, unmasked: bool = False
) -> DataFrame:
    """Add load metadata, arrange the rows for writing and mask account ids if needed."""
    rows = table.arrange(_with_load_metadata(silver, load_id))
    return mask_accounts(rows) if unmasked else rows


def _get_latest_records(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the latest row for each business key."""
    possible_duplicates, unique_rows = KeyBloomFilter.of_repeated(
        rows, BUSINESS_KEY
    ).split(rows, BUSINESS_KEY)
    return unique_rows.unionByName(
        latest_versions(possible_duplicates, order_by).select(rows.columns)
    )


def _read_candidate_matches(table: Table, incoming: DataFrame) -> DataFrame:
    """Read the existing rows whose business key may match an incoming row."""
    existing = table.read(
        {EVENT_DAY: incoming.agg(collect_set(event_day())).first()[0]}
    )
    candidates, _ = KeyBloomFilter.of_all(incoming, BUSINESS_KEY).split(
        existing, BUSINESS_KEY
    )
    return candidates


def _apply_deletes_and_inserts(
    table: Table,
    scope: PartitionFilter,
    deletes: DataFrame,
    delete_count: int,
    inserts: DataFrame,
) -> DataFrame:
    """Return the rows in ``scope`` minus ``deletes``, plus ``inserts``, arranged for writing.

    A small delete set is broadcast, which preserves the layout of the existing rows. Otherwise
    the join shuffles only the candidate matches, so only those need to be repartitioned.
    """
    existing = table.read(scope)
    if delete_count <= MAX_BROADCAST_KEYS:
        retained = join_summary(
            existing, broadcast(deletes), deletes.columns, "left_anti"
        )
        return retained.unionByName(table.arrange(inserts))
    deletes = deletes.to(existing.select(deletes.columns).schema)
    candidates, unaffected = KeyBloomFilter.of_all(deletes, deletes.columns).split(
        existing, deletes.columns
    )
    retained = join_summary(candidates, deletes, deletes.columns, "left_anti")
    return unaffected.unionByName(table.arrange(retained.unionByName(inserts)))
