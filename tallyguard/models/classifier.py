"""Per-transaction fraud classifier trained on labeled historical data.

All features are derived from the transaction itself, so streaming inference is immediate and
stateless, and a row's score does not depend on other rows or on labels.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import exp, expr, lit

from tallyguard.sources.files import FileSystemClient
from tallyguard.sources.scratch import Scratch

_REGULARIZATION = 1e-4

# Fraud tends to move non-round amounts, often the full balance, at night, to accounts that are new
# or show no balance change. Features are low-cardinality to keep distinct training examples few.
FEATURES = {
    "is_transfer": "type = 'TRANSFER'",
    "is_outflow": "type IN ('TRANSFER', 'CASH_OUT')",
    "size": "rint(4 * ln(amount / 10000)) / 4",
    "cash_out_size": "IF(type = 'CASH_OUT', rint(4 * ln(amount / 10000)) / 4, 0)",
    "is_even_sum": "amount % 100 = 0",
    "at_night": "step > 0 AND (step - 1) % 24 < 6",
    "share_taken": "IF(oldbalanceOrg > 0, rint(10 * least(amount / oldbalanceOrg, 1)) / 10, 0)",
    "takes_whole_balance": "amount = oldbalanceOrg",
    "empties_sender": "oldbalanceOrg > 0 AND newbalanceOrig = 0",
    "sender_untracked": "oldbalanceOrg = 0",
    "sender_overdrawn": "newbalanceOrig < 0",
    "recipient_was_empty": "oldbalanceDest = 0",
    "recipient_unchanged": "oldbalanceDest = newbalanceDest",
}


@dataclass(frozen=True)
class FraudModel:
    """A logistic regression model that stores the SQL definitions of its features.

    A saved model is therefore unaffected by later changes to ``FEATURES``, and scoring is a
    single generated expression.
    """

    features: dict[str, str]
    weights: dict[str, float]
    intercept: float

    @classmethod
    def train(cls, train_df: DataFrame) -> FraudModel:
        """Fit the model to the rows labeled 0 or 1.

        The input is scanned once and aggregated into distinct examples weighted by count. The
        optimizer then iterates over this aggregate, whose size barely grows with the input.
        One all-zero example per class is added as a prior, so the weights stay finite even if
        the training data contains no fraud.
        """
        spark = train_df.sparkSession
        feature_cols = [
            _feature_value(sql_expr).alias(name) for name, sql_expr in FEATURES.items()
        ]
        counts_df = (
            train_df.filter("isFraud IN (0, 1)")
            .groupBy(*feature_cols, "isFraud")
            .count()
        )
        prior_df = spark.range(0, 2, 1, 1).select(
            *[lit(0.0) for _ in feature_cols], "id", lit(1)
        )
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        estimator = LogisticRegression(
            labelCol="isFraud", weightCol="count", regParam=_REGULARIZATION, tol=1e-4
        )
        with Scratch(spark, "training_work") as scratch:
            model = estimator.fit(
                assembler.transform(scratch.save(counts_df.union(prior_df)).rows)
            )
        return cls(
            FEATURES,
            dict(zip(FEATURES, map(float, model.coefficients))),
            model.intercept,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FraudModel:
        return cls(**json.loads(FileSystemClient(spark, path).read_text(path)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        FileSystemClient(spark, path).write_text(
            path, json.dumps(asdict(self), indent=2)
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``fraud_probability`` to a batch or streaming DataFrame."""
        terms = (
            weight * _feature_value(self.features[name])
            for name, weight in self.weights.items()
        )
        return df.withColumn(
            "fraud_probability", 1 / (1 + exp(-sum(terms, self.intercept)))
        )


def _feature_value(sql_expr: str) -> Column:
    """Cast a feature's SQL expression to double, replacing null with 0."""
    return expr(f"coalesce(double({sql_expr}), 0D)")
