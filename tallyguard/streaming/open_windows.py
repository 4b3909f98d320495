"""Velocity window state at each ingestion timestamp, tracked across micro-batches.

Computing that state requires a window's rows in order, which a streaming aggregation cannot provide
without retaining them all. Instead, each batch pre-aggregates its activity by ingestion timestamp
and computes running totals, starting from the open window state saved by the previous batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    sequence,
)

from tallyguard.functions.clock import (
    HOURS_PER_DAY,
    QUARTERS_PER_HOUR,
    quarter_hour_index,
    quarter_hour_start,
)
from tallyguard.functions.columns import integer_divide
from tallyguard.operators.cleaning import to_unmasked_silver
from tallyguard.operators.sizing import repartition_by_keys
from tallyguard.operators.velocity import (
    ACCOUNT_TYPE_KEYS,
    ADDITIVE_MEASURES,
    activity_aggs,
    activity_rollup_aggs,
    quarters_per_window,
    score_windows,
    with_transaction_type,
)
from tallyguard.settings import ALLOWED_LATENESS_HOURS
from tallyguard.sources.tables import TableSpec
from tallyguard.streaming.sinks import MicroBatch

WINDOW = (*ACCOUNT_TYPE_KEYS, "first_quarter")
_QUARTERS_PER_DAY = HOURS_PER_DAY * QUARTERS_PER_HOUR


def build_window_state_spec(name: str) -> TableSpec:
    """Build the spec for an open window state table, restricted as its account keys are unmasked.

    Batches alternate between two ``slot`` partitions, so a replayed batch finds its initial state
    intact while older state is overwritten.
    """
    return TableSpec(name, "restricted", "Activity in open windows", ("slot",))


class OpenWindowState:
    """Window state for one bronze batch. Only valid rows matching ``relevant`` are aggregated."""

    def __init__(self, batch: MicroBatch, spec: TableSpec, relevant: Column) -> None:
        self._scoring = batch.lake.settings.scoring
        self._table = batch.lake.table(spec)
        self._slot = batch.number % 2
        df = to_unmasked_silver(batch.rows)
        self._rows = df.filter(relevant)
        if batch.number == 0:
            self._carried = self._moments(df.filter("false")).drop(
                "ingestion_timestamp"
            )
        else:
            self._carried = self._table.read({"slot": [1 - self._slot]}).drop("slot")

        # The clock is the stream's high-water mark: the latest quarter-hour index seen so far.
        quarters_df = df.select(
            quarter_hour_index("ingestion_timestamp").alias("quarter")
        )
        combined_df = self._carried.select("first_quarter").unionByName(
            quarters_df, allowMissingColumns=True
        )
        stats_df = combined_df.agg(F.max("first_quarter"), F.max("quarter"), count("*"))
        previous_max, batch_max, self._row_count = stats_df.fillna(0).first()
        self._clock_before = previous_max
        self._clock = max(previous_max, batch_max)

    def states(self) -> DataFrame:
        """Return each window's scored state and ``update_no`` as of each ingestion timestamp.

        State from earlier batches has a null ``ingestion_timestamp``. Rows for an evicted window
        are ignored, since they would restart its totals from zero.

        Data is partitioned by sender, type and window start day. Activity is therefore exploded
        into windows after the shuffle, and duplicated before it only for different start days.
        """
        partition_spec = Window.partitionBy(*WINDOW, "day")
        running_spec = partition_spec.orderBy(asc_nulls_first("ingestion_timestamp"))
        running_sums = {
            name: F.sum(name).over(running_spec)
            for name in (*ADDITIVE_MEASURES, "update_no")
        }
        start = col("first_quarter")
        length = quarters_per_window(self._scoring)
        quarter = quarter_hour_index("ingestion_timestamp")
        day_start = col("day") * _QUARTERS_PER_DAY
        # A saved state row maps only to its own window.
        min_start = coalesce(start, quarter - (length - 1))
        max_start = coalesce(start, quarter)
        day_bounds = (
            integer_divide(bound, _QUARTERS_PER_DAY).cast("int")
            for bound in (min_start, max_start)
        )
        activity_df = (
            self._activity(self._rows)
            .unionByName(self._carried.filter("tx_count > 0"), allowMissingColumns=True)
            .withColumn("day", explode(sequence(*day_bounds)))
        )
        start_bounds = (
            greatest(min_start, day_start),
            least(max_start, day_start + (_QUARTERS_PER_DAY - 1)),
        )
        states_df = (
            repartition_by_keys(
                activity_df, (*ACCOUNT_TYPE_KEYS, "day"), self._row_count * length
            )
            .withColumn("first_quarter", explode(sequence(*start_bounds)))
            .filter(
                isnull("ingestion_timestamp") | self._is_open(start, self._clock_before)
            )
            .withColumns(
                running_sums | {"max_amount": F.max("max_amount").over(running_spec)}
            )
            .withColumn("window_start", quarter_hour_start(start))
            .withColumn("window_end", quarter_hour_start(start + length))
            .drop("day")
        )
        return score_windows(states_df, self._scoring)

    def keep(self) -> int:
        """Save the open window aggregates as the next batch's initial state."""
        is_recent = self._is_open(
            quarter_hour_index("ingestion_timestamp"), self._clock
        )
        aggregates_df = (
            self._moments(self._rows.filter(is_recent))
            .unionByName(self._carried, allowMissingColumns=True)
            .filter(self._is_open(col("first_quarter"), self._clock))
            .groupBy(*WINDOW)
            .agg(*activity_rollup_aggs(), F.sum("update_no").alias("update_no"))
        )
        # A sentinel row with a null account preserves the high-water mark during idle periods.
        sentinel_df = self._table.spark.range(0, 1, 1, 1).select(
            lit(self._clock).alias(WINDOW[-1])
        )
        state_df = aggregates_df.unionByName(sentinel_df, allowMissingColumns=True)
        return self._table.replace_partitions(
            state_df.withColumn("slot", lit(self._slot)), True
        )

    def _moments(self, df: DataFrame) -> DataFrame:
        """Explode the activity at each ingestion timestamp into the windows that contain it."""
        quarter = quarter_hour_index("ingestion_timestamp")
        window_starts = sequence(
            quarter - (quarters_per_window(self._scoring) - 1), quarter
        )
        return self._activity(df).withColumn("first_quarter", explode(window_starts))

    def _activity(self, df: DataFrame) -> DataFrame:
        """Aggregate activity by sender, transaction type and ingestion timestamp."""
        return (
            with_transaction_type(df)
            .groupBy(*ACCOUNT_TYPE_KEYS, "ingestion_timestamp")
            .agg(*activity_aggs(self._scoring), lit(1).cast("long").alias("update_no"))
        )

    def _is_open(self, first_quarter: Column, current_quarter: int) -> Column:
        """Check whether a window's end plus the allowed lateness is after ``current_quarter``."""
        retention = (
            quarters_per_window(self._scoring)
            + ALLOWED_LATENESS_HOURS * QUARTERS_PER_HOUR
        )
        return first_quarter > current_quarter - retention
