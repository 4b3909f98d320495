"""Estimate how strongly each velocity feature predicts fraud."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_set, inline, lit, struct

from tallyguard.functions.clock import has_event_time
from tallyguard.operators.velocity import activity_aggs
from tallyguard.settings import Scoring
from tallyguard.sources.scratch import Scratch

L2_PENALTY = 0.0005
FEATURES = {
    "log_tx_count": "ln(tx_count)",
    "log_total_amount": "log1p(cents / 100)",
    "high_value_count": "least(high_value_count, 3)",
}
_RESULT_SCHEMA = (
    "array<struct<term: string, weight: double, examples: bigint, objective: double>>"
)


def fit_velocity_weights(
    df: DataFrame, scoring: Scoring = Scoring(), l2_penalty: float = L2_PENALTY
) -> DataFrame:
    """Fit a logistic regression on unscaled velocity features, one example per sender and hour.

    The objective is the mean log loss plus ``l2_penalty`` times the sum of squared feature weights.
    Returns one row per term, or no rows unless both classes are present. Identical examples are
    deduplicated and weighted by count, since the optimizer makes many passes over them.
    """
    spark = df.sparkSession
    hourly_df = (
        df.filter(has_event_time())
        .groupBy("nameOrig", "step")
        .agg(*activity_aggs(scoring))
    )
    feature_exprs = [f"{sql_expr} AS {name}" for name, sql_expr in FEATURES.items()]
    examples = hourly_df.selectExpr(*feature_exprs, "int(fraud_count > 0) AS label")
    terms = []
    with Scratch(spark, "weights_work") as scratch:
        example_counts = scratch.save(
            examples.groupBy(examples.columns).count(),
            examples=F.sum("count"),
            labels=collect_set("label"),
        )
        if len(example_counts.measures["labels"]) == 2:
            weights, objective = _fit_logistic_weights(example_counts.rows, l2_penalty)
            terms = [
                struct(
                    *map(
                        lit,
                        (term, weight, example_counts.measures["examples"], objective),
                    )
                )
                for term, weight in weights.items()
            ]
    return spark.range(0, 1, 1, 1).select(inline(array(*terms).cast(_RESULT_SCHEMA)))


def _fit_logistic_weights(
    counts_df: DataFrame, l2_penalty: float
) -> tuple[dict[str, float], float]:
    """Return the fitted weight of each term and the final objective value."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    # Spark scales the L2 term by 1/2, so double the penalty to compensate.
    estimator = LogisticRegression(
        weightCol="count", regParam=2 * l2_penalty, standardization=False, tol=1e-9
    )
    model = estimator.fit(assembler.transform(counts_df))
    weights = dict(zip(FEATURES, map(float, model.coefficients)))
    return {"intercept": model.intercept, **weights}, model.summary.objectiveHistory[-1]
