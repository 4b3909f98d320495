"""Replay of historical data through a streaming job in arrival order.

Used to backfill or test a new stream. Spark writes the history once, as multi-file slices. Each
slice is then delivered in turn by moving its folder into the stream's source directory.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    greatest,
    least,
    lit,
    percentile_approx,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery

from tallyguard.functions.clock import to_micros
from tallyguard.functions.columns import integer_divide
from tallyguard.operators.quality import RuleViolation
from tallyguard.sources.archive import restore_files
from tallyguard.sources.arrivals import arrival_order
from tallyguard.sources.scratch import Scratch
from tallyguard.sources.tables import UNLIMITED_FILE_AGE, COMPRESSION

# A query holds state for an entire slice at once, so slice size must not grow with the history.
SLICE_ROWS_PER_CORE = 1_000_000
# Use two slices even for a short history, so that the job has to resume from its checkpoint.
MIN_SLICES = 2
MIN_FILE_ROWS = 20_000

QueryStarter = Callable[[DataFrame], StreamingQuery]


class Replay:
    """Context manager that exposes a table as a ``stream``, delivered one slice at a time.

    Slices cover equal ingestion time ranges, so rows ingested together arrive together. The slice
    count defaults to a value based on table and cluster size. With ``by_date``, each ingestion
    date is one slice.
    """

    def __init__(
        self, bronze: DataFrame, slices: int | None = None, by_date: bool = False
    ) -> None:
        spark = bronze.sparkSession
        self._scratch = Scratch(spark, "replay")
        self._waiting = f"{self._scratch.path}/waiting"
        self._arrived = f"{self._scratch.path}/arrived"
        if by_date and not bronze.isEmpty():
            dated_df = bronze.withColumn("slice", to_date("ingestion_timestamp"))
            dated_df.write.partitionBy("slice").parquet(self._waiting)
        else:
            _write_slices(bronze, self._waiting, slices)
        self._scratch.files.make_folder(self._arrived)
        reader = spark.readStream.options(
            recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE
        )
        self.stream = reader.schema(bronze.schema).parquet(self._arrived)

    def arrivals(self) -> Iterator[str]:
        """Move one slice into the stream's source directory per iteration, and yield its name."""
        fs = self._scratch.files
        for name in sorted(
            fs.names_in(self._waiting), key=lambda name: (len(name), name)
        ):
            fs.move(f"{self._waiting}/{name}", f"{self._arrived}/{name}")
            yield name

    def __enter__(self) -> Replay:
        return self

    def __exit__(self, *_: object) -> None:
        self._scratch.discard()


def replay(
    bronze: DataFrame, start_query: QueryStarter, slices: int | None = None
) -> list[StreamingQuery]:
    """Start, drain and stop the query once per slice, and return the stopped queries."""
    with Replay(bronze, slices) as source:
        return [drain_and_stop(start_query(source.stream)) for _ in source.arrivals()]


def replay_live(
    bronze: DataFrame, start_query: QueryStarter, slices: int | None = None
) -> StreamingQuery:
    """Replay all slices through a single run of a query with a processing-time trigger."""
    with Replay(bronze, slices) as source:
        return _process_arrivals(start_query(source.stream), source.arrivals())


def replay_by_date(
    bronze: DataFrame, start_query: QueryStarter, dates_per_run: int = 14
) -> None:
    """Replay one batch per ingestion date on a processing-time trigger, with periodic restarts."""
    with Replay(bronze, by_date=True) as source:
        dates = source.arrivals()
        for first_date in dates:
            _process_arrivals(
                start_query(source.stream),
                chain([first_date], islice(dates, dates_per_run - 1)),
            )


def replay_with_fallback(
    bronze: DataFrame,
    start_strict: QueryStarter,
    start_lenient: QueryStarter,
    slices: int | None = None,
) -> None:
    """Like :func:`replay`, but resume with ``start_lenient`` after a fail rule violation."""
    start_query = start_strict
    with Replay(bronze, slices) as source:
        for _ in source.arrivals():
            try:
                drain_and_stop(start_query(source.stream))
            except StreamingQueryException as exc:
                if RuleViolation.__name__ not in str(exc):
                    raise
                start_query = start_lenient
                drain_and_stop(start_query(source.stream))


def _process_arrivals(query: StreamingQuery, arrivals: Iterable[str]) -> StreamingQuery:
    try:
        for _ in arrivals:
            # The first call can return early if a trigger listed files just before the slice arrived.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    return query


def drain_and_stop(query: StreamingQuery) -> StreamingQuery:
    """Wait for the query to process all available data, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return query


def replay_file_arrivals(lines_df: DataFrame, landing_folder: str) -> Iterator[int]:
    """Restore archived CSV files to the landing folder in arrival order, yielding after each slice.

    Files get increasing modification times, since the file source reads them in that order.
    """
    slices = _compute_slice_count(lines_df.sparkSession, lines_df.count())
    with Scratch(lines_df.sparkSession, "_replay", parent=landing_folder) as scratch:
        fs = scratch.files
        staging_folder = f"{scratch.path}/waiting"
        timestamps = _generate_increasing_timestamps()
        restore_files(lines_df, staging_folder)
        folders = sorted(fs.names_in(staging_folder), key=arrival_order)
        for i in range(slices):
            slice_folders = folders[
                i * len(folders) // slices : (i + 1) * len(folders) // slices
            ]
            for folder, timestamp in zip(slice_folders, timestamps):
                for path in fs.matching(f"{staging_folder}/{folder}/*/part-*"):
                    fs.set_modified(path, timestamp)
                fs.move(f"{staging_folder}/{folder}", f"{landing_folder}/{folder}")
            yield len(slice_folders)


def _generate_increasing_timestamps() -> Iterator[int]:
    """Yield the current time in epoch milliseconds, adjusted to be strictly increasing."""
    timestamp = 0
    while True:
        timestamp = max(timestamp + 1, time.time_ns() // 1_000_000)
        yield timestamp


def _write_slices(bronze: DataFrame, folder: str, slices: int | None) -> None:
    spark = bronze.sparkSession
    micros = to_micros("ingestion_timestamp")
    # Ignore clock-skew outliers, which would stretch the range and put all other rows in one slice.
    percentiles = percentile_approx(micros, [0.002, 0.998], accuracy=1000)
    row_count, bounds = bronze.agg(count("*"), percentiles).first()
    if not row_count:
        bronze.write.parquet(f"{folder}/slice=0")
        return
    lower, upper = bounds
    slices = slices or _compute_slice_count(spark, row_count)
    clamped_micros = least(greatest(micros, lit(lower)), lit(upper))
    slice_index = integer_divide(clamped_micros - lower, (upper - lower) // slices + 1)
    # Aim for one file per core so that each micro-batch uses the whole cluster.
    rows_per_file = math.ceil(
        row_count / (slices * spark.sparkContext.defaultParallelism)
    )
    writer = bronze.withColumn("slice", slice_index).write.partitionBy("slice")
    writer = writer.option("maxRecordsPerFile", max(rows_per_file, MIN_FILE_ROWS))
    writer.parquet(folder, compression=COMPRESSION)


def _compute_slice_count(spark: SparkSession, row_count: int) -> int:
    rows_per_slice = SLICE_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    return max(MIN_SLICES, math.ceil(row_count / rows_per_slice))
