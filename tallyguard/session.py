"""Helpers for creating a SparkSession and sharing it between jobs.

Only the CLI creates a session. Library functions use the session passed to them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # One account can hold a third of the rows, so skew join optimisation is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column costs milliseconds per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Per-session class loaders would force every stream to recompile its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "tallyguard", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library defaults, overridden by ``options``."""
    spark_conf = {**SESSION_OPTIONS, **(options or {})}
    return SparkSession.builder.appName(app_name).config(map=spark_conf).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode rather than on a cluster."""
    return bool(re.fullmatch(r"local(\[.*])?", spark.sparkContext.master))


def run_writes_concurrently(
    spark: SparkSession, *writes: Callable[[], int]
) -> list[int]:
    """Run independent writes concurrently and return their row counts in argument order.

    This uses executors that a single write would leave idle. Errors are raised only after all
    writes finish, so no write is still in flight when the caller retries.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
    return [future.result() for future in futures]
