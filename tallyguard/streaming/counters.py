"""Streaming query counters, persisted by batch ID.

Spark retains only the last 100 progress updates and loses them on restart, so each update with a
nonzero counter is written next to the query's checkpoint as it arrives.
"""

from __future__ import annotations

import json
import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryProgress,
)

from tallyguard.sources.files import FileSystemClient
from tallyguard.sources.lake import Lake

# Counts partial aggregates that arrived after their window's state was evicted.
DROPPED_BY_WATERMARK = "dropped_by_watermark"

_write_lock = threading.Lock()


@contextmanager
def keeping_counters(lake: Lake, job: str) -> Iterator[None]:
    """Persist the observed metrics and watermark counters of the job started in this block."""
    listener = _CounterListener(lake, job)
    lake.spark.streams.addListener(listener)
    try:
        yield
    except BaseException:
        lake.spark.streams.removeListener(listener)
        raise


def read_counter_totals(
    lake: Lake, job: str, query: StreamingQuery | None = None
) -> Counter[str]:
    """Return a job's counters, summed across all batches and runs.

    Counters are saved asynchronously. Pass the current ``query`` to include its latest batch.
    """
    for progress in query.recentProgress if query else []:
        _save_counters(lake, job, progress)
    folder = _get_counters_folder(lake, job)
    if not FileSystemClient(lake.spark, folder).exists(folder):
        return Counter()
    counters_df = lake.spark.read.json(
        folder, "name string, count long", pathGlobFilter="*.json"
    )
    return Counter(dict(counters_df.groupBy("name").sum("count").collect()))


class _CounterListener(StreamingQueryListener):
    """Saves counters for a job's next run and unregisters itself when that run terminates."""

    def __init__(self, lake: Lake, job: str) -> None:
        self._lake = lake
        self._job = job
        self._run_id = None

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if self._run_id is None and event.name == self._lake.stream_name(self._job):
            self._run_id = event.runId

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        if event.progress.runId == self._run_id:
            _save_counters(self._lake, self._job, event.progress)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.runId == self._run_id:
            self._lake.spark.streams.removeListener(self)


def _save_counters(lake: Lake, job: str, progress: StreamingQueryProgress) -> None:
    dropped = sum(
        operator.numRowsDroppedByWatermark for operator in progress.stateOperators
    )
    counts = Counter({DROPPED_BY_WATERMARK: dropped})
    for metrics in progress.observedMetrics.values():
        counts.update(metrics.asDict())
    lines = [
        json.dumps({"name": name, "count": count})
        for name, count in counts.items()
        if count
    ]
    path = (
        f"{_get_counters_folder(lake, job)}/{progress.id}-{progress.batchId:010d}.json"
    )
    with _write_lock:
        if lines and not (fs := FileSystemClient(lake.spark, path)).exists(path):
            fs.write_text(path, "\n".join(lines))


def _get_counters_folder(lake: Lake, job: str) -> str:
    return lake.checkpoint(f"{job}_counters")
