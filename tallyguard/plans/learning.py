"""Machine learning queries for fraud scoring, anomaly detection and account segmentation."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyguard.functions.clock import has_event_time
from tallyguard.models.anomalies import anomaly_scores
from tallyguard.models.classifier import FraudModel
from tallyguard.models.segments import segment_accounts
from tallyguard.models.weights import fit_velocity_weights
from tallyguard.operators.cleaning import clean, to_unmasked_silver
from tallyguard.operators.masking import mask_accounts
from tallyguard.operators.tuning import compute_calibration
from tallyguard.sources.inputs import read_bronze
from tallyguard.sources.lake import Lake
from tallyguard.sources.schema import BALANCE_COLUMNS, CORE_FIELDS

log = logging.getLogger(__name__)

# Three weeks of hourly steps.
LAST_TRAINING_STEP = 504


def fraud_classifier(
    spark: SparkSession,
    data_dir: str,
    last_training_step: int = LAST_TRAINING_STEP,
    model_path: str | None = None,
) -> DataFrame:
    """Train a fraud model on steps through ``last_training_step``, save it, and score later steps.

    A time-based split mirrors production use and prevents leakage from later labels. Returns one
    row per valid holdout transaction, with its fraud probability. ``model_path`` must be a new file
    and can be read with ``FraudModel.load``; if omitted, a path is generated and logged.
    """
    clean_df = clean(read_bronze(spark, data_dir)).filter(has_event_time())
    is_training_row = col("step") <= last_training_step
    model = FraudModel.train(clean_df.filter(is_training_row))
    if not model_path:
        model_path = Lake.fresh(spark, "classifier").model("fraud")
        log.warning("no model_path was given; the model is saved as %s", model_path)
    model.save(spark, model_path)
    return model.score(clean_df.filter(~is_training_row)).select(
        *CORE_FIELDS, "fraud_probability"
    )


def fraud_model_calibration(
    spark: SparkSession, data_dir: str, last_training_step: int = LAST_TRAINING_STEP
) -> DataFrame:
    """Compare predicted probabilities with observed fraud rates over the holdout period.

    Use this to choose an alert threshold and decide when to retrain. Returns one row per
    probability bin (width 0.1) that contains labelled rows.
    """
    return compute_calibration(fraud_classifier(spark, data_dir, last_training_step))


def velocity_score_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each velocity feature's weight in the fraud score from labelled data.

    This validates the hand-tuned score against the data. Returns one row per term of a logistic
    regression on hourly sender activity.
    """
    return fit_velocity_weights(clean(read_bronze(spark, data_dir)))


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster senders into six behavioural segments.

    Activity that is unusual for a household is routine for an agent, so thresholds are best set per
    segment. Returns one row per sender.
    """
    return segment_accounts(clean(read_bronze(spark, data_dir)))


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score for each silver transaction, relative to its sender.

    A supervised model detects only known fraud patterns; this can surface new ones. Returns one row
    per transaction, with its score, the score components and the largest component.
    """
    silver_df = to_unmasked_silver(read_bronze(spark, data_dir))
    scored_df = anomaly_scores(
        silver_df.select(*CORE_FIELDS, *BALANCE_COLUMNS, "ingestion_timestamp")
    )
    return mask_accounts(scored_df.drop(*BALANCE_COLUMNS))
