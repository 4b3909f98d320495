"""K-means segmentation of sender accounts into peer groups."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, count_if, lit, log, stddev_pop

from tallyguard.sources.schema import TRANSACTION_TYPES
from tallyguard.sources.scratch import Scratch

NUM_SEGMENTS = 6
# K-means can converge to a poor local optimum. If within-cluster variance exceeds this fraction
# of total variance, retry with a different seed and keep the best model.
LOOSE_SHARE = 0.45
NUM_ATTEMPTS = 4
# A feature with a standard deviation below this is constant up to rounding error.
_MIN_STDDEV = 1e-12


def segment_accounts(
    df: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Cluster senders into ``num_segments`` groups by transaction frequency, amount and type.

    Runs k-means on standardized features: log transaction count, mean log amount, and the share
    of each transaction type. Labels are not used.
    """
    tx_count = count("*")
    features = {
        "log_count": log(tx_count),
        "log_amount": avg(log("amount")),
        **{
            name.lower(): count_if(col("type") == name) / tx_count
            for name in TRANSACTION_TYPES
        },
    }
    accounts = Scratch(df.sparkSession, "account_features").save(
        df.groupBy("nameOrig").agg(
            tx_count.alias("tx_count"),
            *[feature.alias(name) for name, feature in features.items()],
        ),
        **{name: array(avg(name), stddev_pop(name)) for name in features},
    )
    if not accounts.row_count:
        return accounts.rows.select("nameOrig", "tx_count", lit(0).alias("segment"))

    scaled_cols = [_standardize(name, *accounts.measures[name]) for name in features]
    features_df = accounts.rows.withColumn(
        "features", array_to_vector(array(*scaled_cols))
    )
    num_nonconstant = sum(
        stddev > _MIN_STDDEV for _, stddev in accounts.measures.values()
    )
    estimator = KMeans(k=num_segments, predictionCol="segment", tol=0.01, maxIter=100)
    models = []
    for attempt in range(NUM_ATTEMPTS):
        models.append(estimator.setSeed(seed + attempt).fit(features_df))
        if (
            models[-1].summary.trainingCost
            <= LOOSE_SHARE * num_nonconstant * accounts.row_count
        ):
            break
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).select("nameOrig", "tx_count", "segment")


def _standardize(col_name: str, mean: float, stddev: float) -> Column:
    return (col(col_name) - mean) / stddev if stddev > _MIN_STDDEV else lit(0.0)
