"""Streaming inference on incoming transactions with a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyguard.models.classifier import FraudModel
from tallyguard.operators.cleaning import VALID_ROW_CONDITION
from tallyguard.sources.lake import Lake
from tallyguard.sources.tables import TableSpec
from tallyguard.streaming.sinks import append_to_table

SCORED_TRANSACTIONS = TableSpec(
    "transactions_scored", "restricted", "Clean rows with a fraud probability"
)


def start_model_scoring(
    lake: Lake, bronze: DataFrame, model_path: str
) -> StreamingQuery:
    """Append each valid row with the fraud probability predicted by the model at ``model_path``."""
    scored_df = FraudModel.load(lake.spark, model_path).score(
        bronze.filter(VALID_ROW_CONDITION)
    )
    return append_to_table(lake, scored_df, SCORED_TRANSACTIONS)
