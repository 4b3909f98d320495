"""Recoverable partition rewrites for non-transactional tables.

Data computed from the partitions it replaces would be lost if the job failed mid-overwrite. It is
therefore staged in the table's layout, with a manifest of what it replaces, and then moved in one
partition at a time, so each row is written once. The next job recovers any staged rewrite before
reading the table, and a commit marker prevents a completed load from being reapplied. Concurrent
writers to the same table are not supported.
"""

from __future__ import annotations

import json
from urllib.parse import quote

from pyspark.sql import DataFrame

from tallyguard.sources.files import FileSystemClient
from tallyguard.sources.scratch import Scratch
from tallyguard.sources.tables import PartitionFilter, Table


class PartitionRewrites:
    """Applies and tracks a table's partition rewrites. A full overwrite clears their history."""

    def __init__(self, table: Table) -> None:
        self._table = table
        self._files = FileSystemClient(table.spark, table.location)
        self._staged = f"{table.location}/_rewrites/staged"
        self._applied = f"{table.location}/_rewrites/applied"

    def is_applied(self, load_id: str) -> bool:
        """Recover any interrupted rewrites, then return whether this load has been applied."""
        self.finish_interrupted()
        return self._files.exists(self._receipt(load_id))

    def finish_interrupted(self) -> None:
        for name in self._files.names_in(self._staged):
            manifest_path = f"{self._staged}/{name}/note.json"
            if self._files.exists(manifest_path):
                manifest = json.loads(self._files.read_text(manifest_path))
                if not self._files.exists(self._receipt(manifest["load_id"])):
                    self._publish(**manifest)

    def apply(self, load_id: str, filters: PartitionFilter, df: DataFrame) -> int:
        """Overwrite the partitions matching ``filters``, and any others in ``df``, with ``df``.

        The data is not reshuffled, because rows read from the table already follow its layout.
        Returns the number of rows written.
        """
        table = self._table
        staging = Scratch(table.spark, "rewrite", parent=self._staged)
        path = f"{staging.path}/rows"
        row_count = table.stage(df.to(table.read().schema), path)
        emptied = sorted(
            {*table.partition_folders(filters)} - {*table.staged_partitions(path)}
        )
        manifest = {"load_id": load_id, "path": path, "emptied": emptied}
        self._files.write_text(f"{staging.path}/note.json", json.dumps(manifest))
        self._publish(**manifest)
        staging.discard()
        return row_count

    def _publish(self, load_id: str, path: str, emptied: list[str]) -> None:
        self._table.exchange_partitions(path, emptied)
        self._files.write_text(self._receipt(load_id), "")

    def _receipt(self, load_id: str) -> str:
        return f"{self._applied}/load-{quote(load_id, safe='')}"
