"""Approximate aggregations that use fixed-size sketches to avoid shuffling every account."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    unix_date,
    xxhash64,
)

from tallyguard.functions.columns import is_true
from tallyguard.functions.scores import is_fraud
from tallyguard.operators.reports import REPORT_KEYS
from tallyguard.operators.velocity import with_transaction_type
from tallyguard.sources.schema import ACCOUNT_COLUMNS

PERCENTILES = (5, 25, 50, 95, 99)
HEAVY_HITTER_MIN_SHARE = 0.005

# 2**14 registers: at most 16 KB per sketch and a standard error of 0.8 percent.
_SKETCH_BITS = 14
# A percentile's rank error is at most the group's row count divided by this value.
_PERCENTILE_ACCURACY = 5000
# Pre-merge frequency sketches into this many groups, so no task merges one sketch per input split.
_MERGE_GROUPS = 256


def estimate_daily_accounts(silver_df: DataFrame) -> DataFrame:
    """Estimate distinct senders and recipients per date and type."""
    return (
        with_transaction_type(silver_df)
        .groupBy(*REPORT_KEYS)
        .agg(
            count("*").alias("total_transactions"),
            hll_sketch_estimate(_account_sketch("nameOrig")).alias(
                "approx_originators"
            ),
            hll_sketch_estimate(_account_sketch("nameDest")).alias("approx_recipients"),
        )
    )


def build_daily_sender_sketches(silver_df: DataFrame) -> DataFrame:
    """Build one mergeable HyperLogLog (HLL) sketch of senders per date."""
    return silver_df.groupBy("transaction_date").agg(
        _account_sketch("nameOrig").alias("senders")
    )


def estimate_rolling_senders(sketches_df: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate rolling and cumulative distinct sender counts from one sketch per date."""
    date_window = Window.orderBy(unix_date("transaction_date"))
    rolling_window = date_window.rangeBetween(1 - window_days, 0)
    cumulative_window = date_window.rangeBetween(Window.unboundedPreceding, 0)
    merged_sketch = hll_union_agg("senders")
    return sketches_df.select(
        "transaction_date",
        count("*").over(rolling_window).cast("int").alias("days_covered"),
        hll_sketch_estimate(merged_sketch.over(rolling_window)).alias(
            f"originators_{window_days}d"
        ),
        hll_sketch_estimate(merged_sketch.over(cumulative_window)).alias(
            "originators_to_date"
        ),
    )


def estimate_amount_percentiles(
    silver_df: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate amount percentiles per type, separately for fraud and all other rows."""
    quantiles = [percentile / 100 for percentile in percentiles]
    amount_by_percentile = map_from_arrays(lit(list(percentiles)), "amounts")
    return (
        silver_df.groupBy("type", is_true(is_fraud()).alias("is_fraud"))
        .agg(
            count("*").alias("row_count"),
            percentile_approx("amount", quantiles, _PERCENTILE_ACCURACY).alias(
                "amounts"
            ),
        )
        .select("*", explode(amount_by_percentile).alias("percentile", "approx_amount"))
        .select("type", "is_fraud", "percentile", "row_count", "approx_amount")
    )


def find_heavy_hitters(
    df: DataFrame, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Find IDs with at least ``min_share`` of an account column, in one pass and fixed memory.

    The count error is below ``min_share / 20`` times the column's non-null count. A threshold of
    ``0.9 * min_share`` therefore returns every heavy hitter and no ID below ``0.8 * min_share``.
    """
    max_items_tracked = math.ceil(60 / min_share)
    k = math.ceil(1.25 / min_share)
    partial_sketches_df = (
        df.unpivot([], list(ACCOUNT_COLUMNS), "column_name", "account_id")
        .filter(col("account_id").isNotNull())
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("column_name", "merge_group")
        .agg(
            count("*").alias("ids"),
            expr(f"approx_top_k_accumulate(account_id, {max_items_tracked})").alias(
                "summary"
            ),
        )
    )
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(summary, {max_items_tracked}), {k})"
    )
    return (
        partial_sketches_df.groupBy("column_name")
        .agg(top_k.alias("top"), F.sum("ids").alias("total_ids"))
        .select(
            "column_name",
            inline("top").alias("account_id", "approx_count"),
            "total_ids",
        )
        .filter(col("approx_count") >= 0.9 * min_share * col("total_ids"))
    )


def _account_sketch(column: str) -> Column:
    """Build an HLL sketch of account IDs, hashed first because the sketch skips empty strings."""
    return hll_sketch_agg(xxhash64(column), _SKETCH_BITS)
