"""Unsupervised anomaly scoring of transactions against each sender's profile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    greatest,
    lit,
    log,
    log1p,
    struct,
    zeroifnull,
)

from tallyguard.functions.clock import hour_of_day
from tallyguard.functions.columns import integer_divide
from tallyguard.operators.joins import join_salted
from tallyguard.sources.schema import TRANSACTION_TYPES
from tallyguard.sources.scratch import Scratch

# Weight of the global prior in each account's profile, as a pseudo-count of transactions.
PRIOR_WEIGHT = 5.0
# Keeps the variance positive when all amounts are equal.
_MIN_VARIANCE = 0.01
_DEGREES_OF_FREEDOM = 4


def anomaly_scores(df: DataFrame, prior_weight: float = PRIOR_WEIGHT) -> DataFrame:
    """Add ``anomaly_score``, its five components and ``main_reason`` to cleaned transactions.

    Each component is a surprisal in nats under the sender's profile: amount, type, time of day,
    amount relative to the balance, and whether the recipient account is active. Profiles use
    leave-one-out statistics so that an outlier cannot mask itself, and are smoothed toward the
    global prior, which dominates for accounts with little history.
    """
    features = _categorical_features()
    features_df = df.withColumns(
        {
            "_size": log("amount"),
            **{f"_{name}": value for name, (value, _) in features.items()},
        }
    )
    aggs = {
        "seen": count("*"),
        "size_sum": F.sum("_size"),
        "size_squares": F.sum(expr("_size * _size")),
        **{
            f"{name}_{index}": count_if(col(f"_{name}") == index)
            for name, (_, cardinality) in features.items()
            for index in range(cardinality)
        },
    }
    profiles = Scratch(df.sparkSession, "account_habits").save(
        features_df.groupBy("nameOrig").agg(
            *[value.alias(name) for name, value in aggs.items()]
        ),
        **{name: zeroifnull(F.sum(name)) for name in aggs},
    )
    row_count = profiles.measures["seen"]
    priors = {
        name: value / max(row_count, 1) for name, value in profiles.measures.items()
    }
    total_weight = col("seen") - 1 + prior_weight

    log_amount = col("_size")
    mean = (
        col("size_sum") - log_amount + prior_weight * priors["size_sum"]
    ) / total_weight
    mean_square = (
        col("size_squares")
        - log_amount * log_amount
        + prior_weight * priors["size_squares"]
    ) / total_weight
    surprisals = {
        "amount": _student_t_surprisal(log_amount - mean, mean_square - mean * mean)
    }
    for name, (_, cardinality) in features.items():
        count_cols = [f"{name}_{index}" for index in range(cardinality)]
        category = col(f"_{name}")
        prior_prob = get(lit([priors[count_col] for count_col in count_cols]), category)
        smoothed_count = (
            get(array(*count_cols), category) - 1 + prior_weight * prior_prob
        )
        surprisals[name] = log(total_weight / smoothed_count)

    scores = {name: col(f"{name}_surprise") for name in surprisals}
    top_component = greatest(
        *[
            struct(score.alias("nats"), lit(name).alias("name"))
            for name, score in scores.items()
        ]
    )
    surprisal_cols = [
        nats.alias(f"{name}_surprise") for name, nats in surprisals.items()
    ]
    return (
        join_salted(features_df, profiles.rows, "nameOrig", "seen", row_count)
        .select(*df.columns, *surprisal_cols)
        .withColumns(
            {
                "anomaly_score": sum(scores.values()),
                "main_reason": top_component["name"],
            }
        )
    )


def _categorical_features() -> dict[str, tuple[Column, int]]:
    """Map each categorical feature to its zero-based category index and its cardinality."""
    type_index = array_position(lit(list(TRANSACTION_TYPES)), col("type")) - 1
    quarter_of_day = coalesce(integer_divide(hour_of_day(), 6), lit(4))
    balance_usage = expr(
        """CASE WHEN type = 'CASH_IN' OR (oldbalanceOrg > 0) IS NOT TRUE THEN 0
                WHEN amount < oldbalanceOrg THEN 0
                WHEN amount = oldbalanceOrg THEN 1
                ELSE 2 END"""
    )
    recipient_status = expr("""CASE WHEN type NOT IN ('TRANSFER', 'CASH_OUT') THEN 0
                WHEN oldbalanceDest = 0 AND newbalanceDest = 0 THEN 1
                WHEN oldbalanceDest = 0 THEN 2
                ELSE 0 END""")
    return {
        "type": (type_index.cast("int"), len(TRANSACTION_TYPES)),
        "time": (quarter_of_day.cast("int"), 5),
        "balance": (balance_usage, 3),
        "recipient": (recipient_status, 3),
    }


def _student_t_surprisal(deviation: Column, variance: Column) -> Column:
    """Return the Student's t negative log-likelihood of a deviation, relative to zero deviation."""
    scaled_variance = _DEGREES_OF_FREEDOM * greatest(variance, lit(_MIN_VARIANCE))
    return (
        (_DEGREES_OF_FREEDOM + 1) / 2 * log1p(deviation * deviation / scaled_variance)
    )
