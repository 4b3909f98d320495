"""Rule-based fraud scoring for a window of activity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import get, least, lit, when

from tallyguard.functions.columns import ColumnOrName, as_column

# Scores for 0, 1, 2, and 3 or more high-value transactions.
SCORE_LEVELS = (0.1, 0.4, 0.7, 0.9)


def is_fraud(label: ColumnOrName = "isFraud") -> Column:
    """Check whether a row is labelled as fraud; null if the label is null."""
    return as_column(label) == 1


def fraud_score(
    high_value_count: ColumnOrName, fraud_count: ColumnOrName | None = None
) -> Column:
    """Map ``high_value_count`` to a score. A positive ``fraud_count`` forces the maximum score."""
    level = least(as_column(high_value_count), lit(len(SCORE_LEVELS) - 1)).cast("int")
    score = get(lit(list(SCORE_LEVELS)), level)
    if fraud_count is None:
        return score
    return when(as_column(fraud_count) > 0, SCORE_LEVELS[-1]).otherwise(score)
