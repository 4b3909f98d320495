"""Feed monitoring: ingestion gaps, distribution drift and late-arriving revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    floor,
    lag,
    lit,
    log10,
    struct,
    trunc,
    try_divide,
)

from tallyguard.functions.clock import quarter_hour_index, to_micros
from tallyguard.functions.columns import sum_if
from tallyguard.functions.scores import is_fraud
from tallyguard.operators.cleaning import with_event_date
from tallyguard.operators.velocity import with_transaction_type
from tallyguard.sources.schema import BUSINESS_KEY

# Files are expected every ten minutes, so this is three consecutive missed files.
MAX_GAP_MINUTES = 30

_MINUTES_PER_QUARTER = 15
_MICROS_PER_MINUTE = 60_000_000
_BANDS_PER_DECADE = 4


def find_ingestion_gaps(
    bronze: DataFrame, max_silent_minutes: int = MAX_GAP_MINUTES
) -> DataFrame:
    """Return ingestion gaps longer than ``max_silent_minutes``.

    Such a gap cannot fit inside a 15-minute bucket, so each bucket is reduced to its first and
    last timestamp, leaving at most 96 rows per day to sort.
    """
    if max_silent_minutes < _MINUTES_PER_QUARTER:
        raise ValueError(f"max_silent_minutes must be at least {_MINUTES_PER_QUARTER}")
    time_col = "ingestion_timestamp"
    buckets = bronze.groupBy(quarter_hour_index(time_col).alias("quarter")).agg(
        F.min(time_col).alias("silent_until"),
        F.max(time_col).alias("last_moment"),
        count("*").alias("rows_on_resuming"),
    )
    gap_minutes = (
        to_micros("silent_until") - to_micros("silent_from")
    ) / _MICROS_PER_MINUTE
    return (
        buckets.withColumn(
            "silent_from", lag("last_moment").over(Window.orderBy("quarter"))
        )
        .select(
            "silent_from",
            "silent_until",
            gap_minutes.alias("minutes"),
            "rows_on_resuming",
        )
        .filter(col("minutes") > max_silent_minutes)
    )


def amount_drift(silver: DataFrame) -> DataFrame:
    """Measure week-over-week drift in the amount distribution for each transaction type.

    Amounts are binned into four bands per power of ten. ``shifted_share`` is the total variation
    distance between the two weeks: the share of rows that would have to change band for the
    distributions to match. It is null if the prior week has no rows.
    """
    group_cols = ["week_start", "transaction_type"]
    band = floor(log10("amount") * _BANDS_PER_DECADE).alias("band")
    is_prior = col("days_later") > 0
    band_counts = (
        with_transaction_type(silver)
        .groupBy(
            trunc("transaction_date", "week").alias("own_week"),
            "transaction_type",
            band,
        )
        .agg(count("*").alias("rows"), count_if("is_high_value").alias("high"))
        .withColumn("days_later", explode(lit([0, 7])))
        .withColumn("week_start", date_add("own_week", "days_later"))
        .groupBy(*group_cols, "band")
        .agg(
            sum_if(~is_prior, "rows").alias("now"),
            sum_if(is_prior, "rows").alias("prior"),
            sum_if(~is_prior, "high").alias("high_now"),
            sum_if(is_prior, "high").alias("high_prior"),
        )
    )
    week_window = Window.partitionBy(*group_cols)
    current_share, prior_share = (
        try_divide(c, F.sum(c).over(week_window)) for c in ("now", "prior")
    )
    growing_share, prior_growing_share = (
        try_divide(sum_if("grew", c), F.sum(c)) for c in ("now", "prior")
    )
    return (
        band_counts.withColumn("grew", current_share > prior_share)
        .groupBy(*group_cols)
        .agg(
            F.sum("now").alias("row_count"),
            F.sum("prior").alias("prior_row_count"),
            try_divide(F.sum("high_now"), F.sum("now")).alias("high_value_share"),
            try_divide(F.sum("high_prior"), F.sum("prior")).alias(
                "prior_high_value_share"
            ),
            (growing_share - prior_growing_share).alias("shifted_share"),
        )
        .filter("row_count > 0")
    )


def report_revisions(all_rows: DataFrame, current_rows: DataFrame) -> DataFrame:
    """Compare each event date's end-of-day transaction and fraud counts with its current counts.

    ``all_rows`` is every row ever delivered; ``current_rows`` excludes those replaced by a
    restatement. Each business key counts once, using its most recently ingested label. Ties are
    broken by the highest label.
    """
    version = struct("ingestion_timestamp", "isFraud")
    rows_at_close = with_event_date(all_rows).filter(
        "date(ingestion_timestamp) <= event_date"
    )
    versions = rows_at_close.select(
        *BUSINESS_KEY, version.alias("at_close")
    ).unionByName(
        current_rows.select(*BUSINESS_KEY, version.alias("now")),
        allowMissingColumns=True,
    )
    latest = versions.groupBy(*BUSINESS_KEY).agg(
        F.max("at_close").alias("at_close"), F.max("now").alias("now")
    )
    exists_at_close = col("at_close").isNotNull()
    exists_now = col("now").isNotNull()
    label_changed = ~col("at_close.isFraud").eqNullSafe(col("now.isFraud"))
    return (
        with_event_date(latest)
        .groupBy("event_date")
        .agg(
            count_if(exists_at_close).alias("transactions_at_close"),
            count_if(exists_now).alias("transactions_now"),
            count_if(is_fraud("at_close.isFraud")).alias("fraud_at_close"),
            count_if(is_fraud("now.isFraud")).alias("fraud_now"),
            count_if(exists_at_close & exists_now & label_changed).alias(
                "relabelled_since"
            ),
            count_if(exists_at_close & ~exists_now).alias("withdrawn_since"),
        )
    )
