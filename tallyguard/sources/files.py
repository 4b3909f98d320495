"""File operations using the Hadoop FileSystem API, which supports any storage Spark can read."""

from __future__ import annotations

from typing import Any

from pyspark.sql import SparkSession


class FileSystemClient:
    """Client for the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def is_mounted(self) -> bool:
        """Whether this is a local or mounted file system (the ``file`` scheme)."""
        return self._system.getUri().getScheme() == "file"

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def absolute(self, path: str) -> str:
        """Resolve a path as Spark readers do. The catalog resolves relative paths differently."""
        fs_path = self._path(path)
        return (
            path
            if fs_path.isAbsolute()
            else self._system.makeQualified(fs_path).toString()
        )

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def names_in(self, path: str) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the directory is missing."""
        if not self.exists(path):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(path))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        statuses = self._system.globStatus(self._path(pattern))
        return [status.getPath().toString() for status in statuses]

    def count_matching(self, pattern: str) -> int:
        """Count the paths that match a glob pattern without fetching them from the JVM."""
        return len(self._system.globStatus(self._path(pattern)))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Raise rather than overwrite an existing target."""
        destination = self._path(target)
        if self._system.exists(destination):
            raise FileExistsError(target)
        self._system.mkdirs(destination.getParent())
        if not self._system.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")

    def set_modified(self, path: str, epoch_millis: int) -> None:
        self._system.setTimes(self._path(path), epoch_millis, -1)

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.draft"
        stream = self._system.create(self._path(temp_path))
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()
        self.move(temp_path, path)

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def handle(self, path: str) -> tuple[Any, Any]:
        """Return the underlying Hadoop ``FileSystem`` and ``Path`` objects."""
        return self._system, self._path(path)
