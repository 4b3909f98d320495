"""Metrics for tuning thresholds, window lengths and alert levels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    get,
    inline,
    lead,
    least,
    lit,
    log,
    posexplode,
    row_number,
    struct,
    try_divide,
    zeroifnull,
)

from tallyguard.functions.clock import quarter_hour_index
from tallyguard.functions.scores import SCORE_LEVELS, fraud_score, is_fraud
from tallyguard.operators.joins import join_summary
from tallyguard.operators.velocity import quarters_per_window
from tallyguard.settings import Scoring
from tallyguard.sources.inputs import collect_config_rows

# Amounts are binned into log-scale bands. All positive doubles fit in fewer than 400,000 bands.
_BANDS_PER_LOG_UNIT = 256


def summarize_scores(windows: DataFrame, copies: int = 1) -> DataFrame:
    """Count windows and accounts per score, plus total windows per ``is_suspicious`` class.

    Each input window is counted ``copies`` times.
    """
    score_counts = (
        windows.groupBy("fraud_score", "is_suspicious", "nameOrig")
        .count()
        .groupBy("fraud_score", "is_suspicious")
        .agg(
            (F.sum("count") * copies).alias("window_count"),
            count("*").alias("account_count"),
        )
    )
    return score_counts.select(
        "fraud_score",
        row_number().over(Window.orderBy("fraud_score")).alias("sort_rank"),
        "is_suspicious",
        "window_count",
        "account_count",
        F.sum("window_count")
        .over(Window.partitionBy("is_suspicious"))
        .alias("class_window_count"),
    ).orderBy("sort_rank")


def backtest(windows: DataFrame) -> DataFrame:
    """Compute the confusion matrix, precision and recall of the label-free score at each cutoff."""
    score = fraud_score("high_value_count")
    has_fraud = col("fraud_count") > 0
    labelled_scores = windows.select(
        score.alias("score"), has_fraud.alias("fraudulent")
    )
    confusion_matrix_exprs = [
        f"""struct(
            {cutoff}D AS cutoff,
            count_if(score >= {cutoff}D AND fraudulent) AS true_positives,
            count_if(score >= {cutoff}D AND NOT fraudulent) AS false_positives,
            count_if(score < {cutoff}D AND fraudulent) AS false_negatives,
            count_if(score < {cutoff}D AND NOT fraudulent) AS true_negatives)"""
        for cutoff in SCORE_LEVELS
    ]
    return (
        labelled_scores.agg(array(*map(expr, confusion_matrix_exprs)).alias("matrices"))
        .select(inline("matrices"))
        .selectExpr(
            "*",
            "try_divide(true_positives, true_positives + false_positives) AS alert_precision",
            "try_divide(true_positives, true_positives + false_negatives) AS alert_recall",
        )
    )


def compute_calibration(predictions: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compare predicted and observed fraud rates of labelled rows per ``fraud_probability`` bin.

    Precision and recall use the bin's lower bound as the alert cutoff.
    """
    bin_index = least(floor(col("fraud_probability") * num_bins), lit(num_bins - 1))
    bin_stats = (
        predictions.filter("isFraud IN (0, 1)")
        .groupBy((bin_index / num_bins).alias("cutoff"))
        .agg(
            count("*").alias("row_count"),
            count_if(is_fraud()).alias("fraud_count"),
            avg("fraud_probability").alias("predicted_rate"),
        )
    )
    running_window = Window.orderBy(desc("cutoff"))
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    fraud_sum = F.sum("fraud_count")
    return bin_stats.withColumns(
        {
            "observed_rate": col("fraud_count") / col("row_count"),
            "alert_precision": fraud_sum.over(running_window)
            / F.sum("row_count").over(running_window),
            "alert_recall": try_divide(
                fraud_sum.over(running_window), fraud_sum.over(full_window)
            ),
        }
    )


def read_scoring_configs(config_df: DataFrame) -> dict[str, Scoring]:
    """Return the scoring config for each environment, using defaults for null values."""
    return {
        row.environment: Scoring.or_defaults(
            high_value_threshold=row.high_value_threshold,
            velocity_window_hours=row.velocity_window_hours,
            fraud_score_threshold=row.fraud_score_threshold,
        )
        for row in collect_config_rows(config_df)
    }


def compute_alert_volume(rows: DataFrame, configs: Mapping[str, Scoring]) -> DataFrame:
    """Count sliding windows, keyed by sender and type, for each environment and score.

    A sweep line avoids materializing the windows. Each 15-minute bucket enters the sliding window
    at one edge and exits at another, and all windows between consecutive edges have the same
    aggregates. This takes one pass over the input and two rows per bucket and environment,
    regardless of window length.
    """
    keys = ["nameOrig", "type"]
    environment_aggs = [
        struct(
            lit(quarters_per_window(scoring)),
            count("*"),
            count_if(is_fraud() & lit(scoring.use_labels)),
            count_if(col("amount") >= scoring.high_value_threshold),
        )
        for scoring in configs.values()
    ]
    counts_schema = (
        "array<struct<length: int, tx: bigint, fraud: bigint, high: bigint>>"
    )
    edges = (
        rows.groupBy(*keys, quarter_hour_index("ingestion_timestamp").alias("quarter"))
        .agg(array(*environment_aggs).cast(counts_schema).alias("counts"))
        .repartition(*keys)
        .select(*keys, "quarter", posexplode("counts").alias("number", "own"))
        .withColumn("sign", explode(lit([1, -1])))
        .withColumn("edge", expr("quarter + 1 - IF(sign > 0, own.length, 0)"))
    )
    edge_window = Window.partitionBy(*keys, "number").orderBy("edge")
    running_window = edge_window.rowsBetween(Window.unboundedPreceding, 0)
    intervals = edges.select(
        "number",
        (lead("edge").over(edge_window) - col("edge")).alias("windows"),
        *[
            F.sum(col(f"own.{measure}") * col("sign"))
            .over(running_window)
            .alias(measure)
            for measure in ("tx", "fraud", "high")
        ],
    )
    environments = lit(list(configs)).cast("array<string>")
    thresholds = lit(
        [float(scoring.fraud_score_threshold) for scoring in configs.values()]
    )
    return (
        intervals.filter("tx > 0 AND windows > 0")
        .groupBy("number", fraud_score("high", "fraud").alias("fraud_score"))
        .agg(F.sum("windows").alias("window_count"))
        .select(
            get(environments, "number").alias("environment"),
            "fraud_score",
            "window_count",
            (col("fraud_score") >= get(thresholds, "number")).alias("is_suspicious"),
        )
    )


def compute_threshold_curve(rows: DataFrame) -> DataFrame:
    """Compute the precision-recall curve of the high-value threshold over labelled rows.

    Each positive amount is a candidate threshold. Running totals are computed in parallel within
    narrow amount bands, then offset by the totals of all higher bands. Only the band totals, which
    are bounded in number, are moved to a single partition.
    """
    amount_counts = (
        rows.filter("isFraud IN (0, 1) AND amount > 0")
        .groupBy(col("amount").alias("threshold"))
        .agg(count("*").alias("marked"), count_if(is_fraud()).alias("caught"))
        .withColumn("band", floor(log("threshold") * _BANDS_PER_LOG_UNIT))
    )
    descending_window = Window.orderBy(desc("band"))
    higher_bands_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    band_offsets = (
        amount_counts.groupBy("band")
        .agg(F.sum("marked").alias("marked"), F.sum("caught").alias("caught"))
        .select(
            "band",
            zeroifnull(F.sum("marked").over(higher_bands_window)).alias("marked_above"),
            zeroifnull(F.sum("caught").over(higher_bands_window)).alias("caught_above"),
            F.sum("caught").over(full_window).alias("all_fraud"),
        )
    )
    within_band_window = (
        Window.partitionBy("band")
        .orderBy(desc("threshold"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = join_summary(amount_counts, broadcast(band_offsets), ["band"]).select(
        "threshold",
        (col("marked_above") + F.sum("marked").over(within_band_window)).alias(
            "marked_rows"
        ),
        (col("caught_above") + F.sum("caught").over(within_band_window)).alias(
            "caught_rows"
        ),
        "all_fraud",
    )
    metrics = {
        "mark_precision": try_divide("caught_rows", "marked_rows"),
        "mark_recall": try_divide("caught_rows", "all_fraud"),
    }
    return totals.withColumns(metrics).drop("all_fraud")
