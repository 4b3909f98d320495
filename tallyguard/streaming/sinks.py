"""Start streaming queries with the environment's trigger settings and exactly-once sinks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyguard.session import is_local_mode, run_writes_concurrently
from tallyguard.sources.files import FileSystemClient
from tallyguard.sources.lake import Lake
from tallyguard.sources.tables import TableSpec

# Use the RocksDB state store because the open windows of all accounts may not fit on the heap.
# Row count tracking for progress reports is disabled because it costs a read for every write.
STATE_STORE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a mounted disk, Spark's default checkpoint file manager spawns several processes per rename.
MOUNTED_DISK_OPTIONS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}

# The streaming query ID followed by the zero-padded batch ID.
_BATCH_LOAD_ID = re.compile(r"[0-9a-f-]{36}-[0-9]{10}")


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch, with the lake bound to the streaming query's Spark session.

    ``load_id`` is stable when the batch is replayed after a failure and unique across batches,
    including those of an earlier query that started from a different checkpoint.
    """

    rows: DataFrame
    lake: Lake
    number: int
    load_id: str

    def put(self, spec: TableSpec, df: DataFrame) -> int:
        """Write a DataFrame to a table under this batch's load ID."""
        return self.lake.table(spec).put_load(df, self.load_id)

    def put_all(self, dfs_by_table: Mapping[TableSpec, DataFrame]) -> list[int]:
        """Write to several tables concurrently under this batch's load ID."""
        writes = [partial(self.put, spec, df) for spec, df in dfs_by_table.items()]
        return run_writes_concurrently(self.lake.spark, *writes)


def append_to_table(
    lake: Lake, stream_df: DataFrame, spec: TableSpec
) -> StreamingQuery:
    """Append a stream to a dedicated table, committing each batch atomically and exactly once."""
    table = lake.table(spec)
    if not table.is_stream_sink() and FileSystemClient(
        lake.spark, table.location
    ).names_in(table.location):
        raise ValueError(
            f"{table.name} holds rows of a batch job, which a stream would hide"
        )
    table.create(stream_df.schema)
    writer = _configure_stream_writer(stream_df.writeStream, lake, spec.name).format(
        table.file_format
    )
    with _apply_stream_defaults(lake):
        return writer.toTable(table.name, partitionBy=list(spec.partition_by) or None)


def for_each_batch(
    lake: Lake,
    stream_df: DataFrame,
    job_name: str,
    batch_handler: Callable[[MicroBatch], object],
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``batch_handler`` on each micro-batch. It must be idempotent, as batches may replay."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        session = batch_df.sparkSession
        query_id = session.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch_handler(
            MicroBatch(
                batch_df,
                replace(lake, spark=session),
                batch_id,
                f"{query_id}-{batch_id:010d}",
            )
        )

    writer = _configure_stream_writer(stream_df.writeStream, lake, job_name).outputMode(
        output_mode
    )
    with _apply_stream_defaults(lake):
        return writer.foreachBatch(process_batch).start()


def get_committed_batches(load_ids: Iterable[str]) -> list[str]:
    """Return the micro-batch load IDs that are followed by a later batch of the same query."""
    batch_load_ids = sorted(set(filter(_BATCH_LOAD_ID.fullmatch, load_ids)))
    latest_by_query = {
        load_id.rpartition("-")[0]: load_id for load_id in batch_load_ids
    }
    return [
        load_id for load_id in batch_load_ids if load_id not in latest_by_query.values()
    ]


def _configure_stream_writer(
    writer: DataStreamWriter, lake: Lake, job_name: str
) -> DataStreamWriter:
    trigger_settings = lake.settings.pace
    trigger = (
        {"availableNow": True}
        if trigger_settings.once
        else {"processingTime": trigger_settings.trigger_interval}
    )
    named_writer = writer.queryName(lake.stream_name(job_name))
    return named_writer.option("checkpointLocation", lake.checkpoint(job_name)).trigger(
        **trigger
    )


@contextmanager
def _apply_stream_defaults(lake: Lake) -> Iterator[None]:
    """Temporarily apply defaults for unset options while a query starts and clones the session."""
    spark = lake.spark
    defaults = dict(STATE_STORE_OPTIONS)
    if FileSystemClient(spark, lake.checkpoint_folder).is_mounted:
        defaults |= MOUNTED_DISK_OPTIONS
    # Local mode only: a query's shuffle partition count is fixed on its first run, when a cluster
    # may still be scaling up.
    if is_local_mode(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_options = [
        option for option in defaults if spark.conf.get(option, None) is None
    ]
    for option in unset_options:
        spark.conf.set(option, defaults[option])
    try:
        yield
    finally:
        for option in unset_options:
            spark.conf.unset(option)
