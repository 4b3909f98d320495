"""Merge-on-read velocity tables whose windows are updated by streaming or late-arriving data.

A few late rows touch every date, and a stream updates the current date every few seconds.
Rewriting those partitions each time would cost far more than the change itself. Instead, changed
windows are appended as new versions, and a view shows each window's version with the highest
transaction count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, lit, to_date, when

from tallyguard.functions.clock import from_micros, hours, to_micros
from tallyguard.functions.money import to_cents
from tallyguard.operators.joins import prefilter_by_keys
from tallyguard.operators.masking import mask_accounts, pack_accounts, unpack_accounts
from tallyguard.operators.velocity import (
    ACCOUNT_TYPE_KEYS,
    WINDOW_START_OFFSETS,
    GOLD_KEYS,
    WINDOW_COLUMNS,
    WINDOW_MEASURES,
    activity_rollup_aggs,
    compute_hourly_event_velocity,
    expand_to_quarter_hours,
    score_windows,
    velocity,
)
from tallyguard.sources.lake import Lake
from tallyguard.sources.rewrites import PartitionRewrites
from tallyguard.sources.scratch import Scratch
from tallyguard.sources.tables import LOAD_ID, PartitionFilter, Table, TableSpec

_VERSIONED_COLUMNS = (*WINDOW_MEASURES, "fraud_score", "is_suspicious")


@dataclass(frozen=True)
class VelocityStore:
    """A view ``name`` of the current windows per key, backed by the table ``name``_versions.

    An event-time store persists only the windows that start on the hour, partitioned by
    ``event_date``; its view derives the others.
    """

    name: str
    keys: tuple[str, ...]
    by_event_time: bool

    @property
    def date_column(self) -> str:
        return "event_date" if self.by_event_time else "transaction_date"

    @property
    def window_key(self) -> list[str]:
        return [*self.keys, self.date_column, "window_start", "window_end"]

    def versions(self, lake: Lake) -> Table:
        comment = f"Every version of the windows in {self.name}"
        partition_columns = (self.date_column, LOAD_ID)
        return lake.table(
            TableSpec(f"{self.name}_versions", "gold", comment, partition_columns)
        )

    def create(self, lake: Lake, template: DataFrame) -> None:
        """Create the versions table and its view for windows with the schema of ``template``."""
        self.versions(lake).create(self.as_versions(template, "").schema)
        self._declare_view(lake)

    def read(self, lake: Lake) -> DataFrame:
        """Return the current state of every window, matching the view.

        A date written by a single load, such as a compacted date, has one version of each window.
        Only the other dates need to be deduplicated.
        """
        table = self.versions(lake)
        versions = table.read()
        partitions = table.partitions()
        self._declare_view(lake)
        loads_per_date = Counter(
            partition[self.date_column] for partition in partitions
        )
        single_load_partitions = [
            partition
            for partition in partitions
            if loads_per_date[partition[self.date_column]] == 1
        ]
        is_single_load_date = col(self.date_column).isin(
            [part[self.date_column] for part in single_load_partitions]
        )
        # Loads that a running stream appends after this listing must not bypass deduplication.
        is_listed_load = col(LOAD_ID).isin(
            [part[LOAD_ID] for part in single_load_partitions]
        )
        single_load_rows = versions.filter(is_single_load_date & is_listed_load)
        deduplicated = self.fullest(versions.filter(~is_single_load_date))
        current = deduplicated.unionByName(
            single_load_rows.select(deduplicated.columns)
        )
        return expand_to_quarter_hours(current) if self.by_event_time else current

    def dates(self, lake: Lake, scope: PartitionFilter | None = None) -> list[date]:
        """Return the date of each stored partition in ``scope``."""
        partitions = self.versions(lake).partitions(scope)
        return [
            date.fromisoformat(partition[self.date_column]) for partition in partitions
        ]

    def as_versions(self, windows: DataFrame, load_id: str) -> DataFrame:
        """Convert windows to versions table rows. Only a repair populates ``previous_score``."""
        extra_columns = {
            "previous_score": lit(None).cast("double"),
            LOAD_ID: lit(load_id),
        }
        if self.by_event_time:
            extra_columns[self.date_column] = to_date("window_start")
        return windows.withColumns(extra_columns)

    def fullest(self, versions: DataFrame) -> DataFrame:
        """Return the version with the highest transaction count for each window."""
        return versions.sparkSession.sql(self._fullest("{versions}"), versions=versions)

    def compact(self, lake: Lake, dates: Collection[date], load_id: str) -> None:
        """Drop superseded versions on the given dates without changing the view's results."""
        versions = self.versions(lake)
        scope = {self.date_column: dates}
        rewrites = PartitionRewrites(versions)
        if not rewrites.is_applied(load_id):
            current = self.as_versions(self.fullest(versions.read(scope)), load_id)
            rewrites.apply(load_id, scope, versions.arrange(current))

    def _declare_view(self, lake: Lake) -> None:
        query = self._fullest(self.versions(lake).name)
        if self.by_event_time:
            query = f"""
                SELECT * EXCEPT (window_start, window_end, earlier),
                       window_start - earlier AS window_start, window_end - earlier AS window_end
                FROM ({query}) LATERAL VIEW {WINDOW_START_OFFSETS} AS earlier"""
        view = lake.qualified(self.name, "gold")
        lake.spark.sql(f"CREATE VIEW IF NOT EXISTS {view} AS {query}")

    def _fullest(self, source: str) -> str:
        key = ", ".join(self.window_key)
        aggregates = ", ".join(
            f"max_by({column}, tx_count) AS {column}" for column in _VERSIONED_COLUMNS
        )
        return f"SELECT {key}, {aggregates} FROM {source} GROUP BY {key}"


LIVE_VELOCITY = VelocityStore(
    "live_velocity_metrics", ACCOUNT_TYPE_KEYS, by_event_time=False
)
EVENT_VELOCITY = VelocityStore(
    "event_velocity_metrics", ACCOUNT_TYPE_KEYS, by_event_time=True
)
ACCOUNT_VELOCITY = VelocityStore(
    "account_velocity_metrics", ("nameOrig",), by_event_time=True
)


def build_event_velocity(
    lake: Lake,
    unmasked: DataFrame,
    load_id: str,
    store: VelocityStore = ACCOUNT_VELOCITY,
) -> int:
    """Overwrite an event-time store with masked windows computed from ``unmasked`` silver rows."""
    windows = compute_hourly_event_velocity(unmasked, store.keys, lake.settings.scoring)
    store.create(lake, windows)
    versions = store.versions(lake)
    arranged = versions.arrange(store.as_versions(windows, load_id))
    return versions.overwrite(mask_accounts(arranged, ["nameOrig"]), arranged=True)


def merge_late_events(
    lake: Lake,
    late_silver: DataFrame,
    load_id: str,
    store: VelocityStore = ACCOUNT_VELOCITY,
) -> None:
    """Merge late-arriving transactions into the existing windows, once per ``load_id``.

    All measures are additive, so earlier transactions do not need to be reread.
    """
    rewrites = PartitionRewrites(store.versions(lake))
    if rewrites.is_applied(load_id):
        return
    late_windows = compute_hourly_event_velocity(
        late_silver, store.keys, lake.settings.scoring
    )
    with Scratch(lake.spark, "repair_work") as scratch:
        repaired = _added_to_stored(lake, store, late_windows, load_id, scratch)
        rewrites.apply(load_id, {LOAD_ID: [load_id]}, repaired)


def update_live_velocity(lake: Lake, silver: DataFrame, load_id: str) -> None:
    """Merge new silver rows into the ingestion-time windows. The latest load is safe to replay.

    Windows that start later than every existing window on these dates need no merge, so they are
    written directly by the tasks that compute them.
    """
    store = LIVE_VELOCITY
    scoring = lake.settings.scoring
    versions = store.versions(lake)
    start = col("window_start")

    def compute_windows(df: DataFrame) -> DataFrame:
        keys = (store.date_column, *store.keys)
        windows = velocity(
            pack_accounts(df, ["nameOrig"]), keys, scoring, in_key_ranges=True
        )
        return unpack_accounts(windows, ["nameOrig"]).select(
            *GOLD_KEYS, *WINDOW_COLUMNS
        )

    windows = compute_windows(silver)
    store.create(lake, windows)
    dates = silver.agg(collect_set(store.date_column)).first()[0]
    existing = versions.read({store.date_column: dates}).filter(col(LOAD_ID) != load_id)
    last_start_micros = existing.agg(to_micros(F.max(start))).first()[0]
    with Scratch(lake.spark, "velocity_work") as scratch:
        rows = store.as_versions(windows, load_id)
        if last_start_micros is not None:
            last_start = from_micros(lit(last_start_micros))
            last_end = last_start + hours(scoring.velocity_window_hours)
            overlapping = compute_windows(
                silver.filter(col("ingestion_timestamp") < last_end)
            )
            merged = _added_to_stored(
                lake, store, overlapping.filter(start <= last_start), load_id, scratch
            )
            rows = rows.filter(start > last_start).unionByName(merged)
        versions.replace_partitions(rows, arranged=True)


def _added_to_stored(
    lake: Lake, store: VelocityStore, windows: DataFrame, load_id: str, scratch: Scratch
) -> DataFrame:
    """Return new versions of ``windows``, merging their measures with those from other loads."""
    versions = store.versions(lake)
    start_micros = to_micros("window_start")
    staged = scratch.save(
        store.as_versions(windows, load_id),
        dates=collect_set(col(store.date_column).cast("string")),
        earliest=F.min(start_micros),
    )
    dates = [date.fromisoformat(day) for day in staged.measures["dates"]]
    earliest_start = from_micros(lit(staged.measures["earliest"] or 0))
    existing = versions.read({store.date_column: dates}).filter(
        (col(LOAD_ID) != load_id) & (col("window_start") >= earliest_start)
    )
    candidates = prefilter_by_keys(
        existing, staged.rows, store.window_key, staged.row_count
    )
    # In the union below, only incoming rows have a load id; it is null for existing rows.
    is_incoming = col(LOAD_ID).isNotNull()
    merged = (
        staged.rows.unionByName(store.fullest(candidates), allowMissingColumns=True)
        .withColumns(
            {"cents": to_cents("total_amount"), "amount_count": col("tx_count")}
        )
        .groupBy(store.window_key)
        .agg(
            *activity_rollup_aggs(),
            bool_or(is_incoming).alias("changed"),
            F.max(when(~is_incoming, col("fraud_score"))).alias("previous_score"),
        )
        .filter("changed")
    )
    rescored = score_windows(merged, lake.settings.scoring).withColumn(
        LOAD_ID, lit(load_id)
    )
    return versions.arrange(rescored.select(staged.rows.columns))


def get_score_changes(
    lake: Lake, load_id: str, store: VelocityStore = ACCOUNT_VELOCITY
) -> DataFrame:
    """Return windows a repair created or scored higher. Compaction discards this history."""
    repaired = store.versions(lake).read({LOAD_ID: [load_id]})
    changed = repaired.filter("previous_score IS DISTINCT FROM fraud_score")
    return expand_to_quarter_hours(changed).select(
        *store.keys,
        "window_start",
        "tx_count",
        col("previous_score").alias("old_score"),
        col("fraud_score").alias("new_score"),
    )
