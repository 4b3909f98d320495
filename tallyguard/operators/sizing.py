"""Shuffle partition sizing for row-expanding operations and high-cardinality aggregations.

Spark sizes tasks by input bytes, which does not account for how much data a task generates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tallyguard.sources.schema import ACCOUNT_COLUMNS

# Aggregating and sorting this many windows takes a few hundred megabytes.
ROWS_PER_TASK = 1_000_000

INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Per-session stack of INITIAL_PARTITIONS values, saved on entry to each active context.
_saved_partition_settings: dict[SparkSession, list[str | None]] = {}
_conf_lock = Lock()


def repartition_by_keys(
    rows: DataFrame,
    keys: Sequence[str],
    output_row_count: int,
    in_key_ranges: bool = False,
) -> DataFrame:
    """Repartition by ``keys`` into enough partitions for ``output_row_count`` downstream rows.

    If the output would fit in one task, Spark chooses the partition count.
    """
    repartition = rows.repartitionByRange if in_key_ranges else rows.repartition
    if output_row_count <= ROWS_PER_TASK:
        return repartition(*keys)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return repartition(
        max(math.ceil(output_row_count / ROWS_PER_TASK), parallelism), *keys
    )


@contextmanager
def room_for_groups(spark: SparkSession, most_groups: int) -> Iterator[None]:
    """Temporarily ensure enough shuffle partitions to aggregate up to ``most_groups`` groups.

    AQE coalesces an aggregation's small partitions but never splits large ones, so the initial
    count must be high enough. Unlike :func:`repartition_by_keys`, this allows partial aggregation
    before the shuffle. Contexts may overlap across threads: the last one to exit restores the
    session's original setting.
    """
    required_partitions = math.ceil(most_groups / ROWS_PER_TASK)
    with _conf_lock:
        current_setting = spark.conf.get(INITIAL_PARTITIONS, None)
        if required_partitions > int(
            current_setting or spark.conf.get("spark.sql.shuffle.partitions")
        ):
            spark.conf.set(INITIAL_PARTITIONS, required_partitions)
        _saved_partition_settings.setdefault(spark, []).append(current_setting)
    try:
        yield
    finally:
        with _conf_lock:
            saved_setting = _saved_partition_settings[spark].pop()
            if not _saved_partition_settings[spark]:
                del _saved_partition_settings[spark]
                if saved_setting is None:
                    spark.conf.unset(INITIAL_PARTITIONS)
                else:
                    spark.conf.set(INITIAL_PARTITIONS, saved_setting)


def scale_partitions_for_accounts(
    transactions: DataFrame,
) -> AbstractContextManager[None]:
    """Apply :func:`room_for_groups` for the worst case: every sender and recipient is unique."""
    return room_for_groups(
        transactions.sparkSession, len(ACCOUNT_COLUMNS) * transactions.count()
    )
