"""Scratch space on storage shared by all executors.

Intermediate results are materialized there rather than cached on executors, so jobs survive
executor loss and the lineage of iterative jobs is truncated.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tallyguard.session import is_local_mode
from tallyguard.sources.files import FileSystemClient


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session that names none gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyguard-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def generate_unique_name(prefix: str) -> str:
    """Generate a directory, database or load name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


class MaterializedResult(NamedTuple):
    """A DataFrame read back from storage, with the metrics observed while writing it."""

    rows: DataFrame
    row_count: int
    measures: dict[str, Any]
    path: str


class Scratch:
    """A temporary directory under ``parent`` or the shared folder, deleted on context exit."""

    def __init__(
        self, spark: SparkSession, prefix: str, parent: str | None = None
    ) -> None:
        self._spark = spark
        self._own_path = (
            f"{parent or get_shared_folder(spark)}/{generate_unique_name(prefix)}"
        )
        self.files = FileSystemClient(spark, self._own_path)
        self.files.make_folder(self._own_path)

    @property
    def path(self) -> str:
        return self._own_path

    def save(self, rows: DataFrame, **measures: Column) -> MaterializedResult:
        """Materialize ``rows`` and compute the aggregate ``measures`` in the same pass."""
        path = f"{self.path}/{generate_unique_name('rows')}"
        observation = Observation()
        agg_exprs = [measure.alias(name) for name, measure in measures.items()]
        rows.observe(
            observation, count("*").alias("row_count"), *agg_exprs
        ).write.parquet(path)
        metrics = observation.get
        materialized_df = self._spark.read.schema(rows.schema).parquet(path)
        return MaterializedResult(
            materialized_df, metrics.pop("row_count"), metrics, path
        )

    def read_together(self, parts: Sequence[MaterializedResult]) -> DataFrame:
        """Read materialized results that share a schema in a single scan."""
        return self._spark.read.schema(parts[0].rows.schema).parquet(
            *(part.path for part in parts)
        )

    def discard(self) -> None:
        fs, fs_path = self.files.handle(self._own_path)
        fs.delete(fs_path, True)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        self.discard()


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back, with no automatic cleanup."""
    return Scratch(rows.sparkSession, prefix).save(rows).rows
