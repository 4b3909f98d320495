"""Cluster utilities for corpus jobs: shipping code to executors and cleaning up shuffle files."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark import SparkContext, SparkFiles
from pyspark.sql import SparkSession

from tallyguard.session import is_local_mode
from tallyguard.sources.scratch import Scratch

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable by Python workers, even on nodes where it is not installed."""
    sc = spark.sparkContext
    if sc in _shipped_contexts:
        return
    package = Path(__file__).parent.parent
    if package.is_dir():
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zip_file:
            for module in package.rglob("*.py"):
                zip_file.writestr(
                    str(module.relative_to(package.parent)), module.read_bytes()
                )
        # The archive must exist for the application's lifetime, even if old results are cleaned up.
        spark_files_uri = Path(SparkFiles.getRootDirectory()).as_uri()
        scratch = Scratch(
            spark, "library", spark_files_uri if is_local_mode(spark) else None
        )
        path = f"{scratch.path}/{package.name}.zip"
        fs, target = scratch.files.handle(path)
        stream = fs.create(target)
        try:
            stream.write(archive.getvalue())
        finally:
            stream.close()
        sc.addPyFile(path)
    _shipped_contexts.add(sc)


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when each job ends instead of waiting for garbage collection.

    Intended for jobs that materialize every step, so no step reads an earlier one's shuffle output.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
