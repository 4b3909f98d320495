import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc, lit

from tallyguard.models.anomalies import anomaly_scores
from tallyguard.models.classifier import FraudModel
from tallyguard.models.segments import segment_accounts
from tallyguard.models.weights import fit_velocity_weights
from tallyguard.operators.cleaning import clean
from tallyguard.operators.tuning import compute_calibration
from tallyguard.plans import learning, streams
from tallyguard.sources.inputs import read_bronze
from tests.support import bag, bronze, tx


def compute_roc_auc(scored_df, score_col):
    pdf = scored_df.where(
        "type IN ('TRANSFER', 'CASH_OUT') AND isFraud IN (0, 1)"
    ).toPandas()
    is_fraud = pdf.isFraud == 1
    return (pdf[score_col].rank()[is_fraud].mean() - (is_fraud.sum() + 1) / 2) / (
        ~is_fraud
    ).sum()


def test_classifier_detects_fraud_in_holdout_period(spark, month_dir):
    scored_df = learning.fraud_classifier(spark, month_dir)
    holdout_df = clean(read_bronze(spark, month_dir)).where("step BETWEEN 505 AND 743")
    assert scored_df.count() == holdout_df.count()
    assert compute_roc_auc(scored_df, "fraud_probability") > 0.92


def test_stream_scoring_detects_fraud_in_incoming_transactions(spark, month_dir):
    scored_df = streams.stream_model_scoring(spark, month_dir)
    assert (
        scored_df.count()
        == clean(read_bronze(spark, month_dir, "transactions_incoming")).count()
    )
    assert compute_roc_auc(scored_df, "fraud_probability") > 0.9


def test_calibration_computes_per_bin_and_cumulative_metrics(spark):
    rows = [(1.0, 1), (0.9, 0), (0.5, 1), (0.0, 0), (0.0, 0), (0.05, 1), (0.7, None)]
    bins = compute_calibration(
        spark.createDataFrame(rows, "fraud_probability double, isFraud int")
    )
    assert sorted(bag(bins)) == [
        pytest.approx((0.0, 3, 1, 0.05 / 3, 1 / 3, 1 / 2, 1.0)),
        pytest.approx((0.5, 1, 1, 0.5, 1.0, 2 / 3, 2 / 3)),
        pytest.approx((0.9, 2, 1, 0.95, 0.5, 1 / 2, 1 / 3)),
    ]


def test_predicted_fraud_count_matches_training_data(spark, month_dir):
    train_df = clean(read_bronze(spark, month_dir))
    bins = compute_calibration(FraudModel.train(train_df).score(train_df)).collect()
    predicted_count = sum(row.row_count * row.predicted_rate for row in bins)
    assert train_df.where("isFraud = 1").count() == pytest.approx(
        predicted_count, rel=0.01
    )


def test_calibration_covers_all_labelled_holdout_rows(spark, month_dir):
    bins = (
        learning.fraud_model_calibration(spark, month_dir).orderBy("cutoff").collect()
    )
    holdout_df = clean(read_bronze(spark, month_dir)).where("step BETWEEN 505 AND 743")
    assert (
        sum(row.row_count for row in bins)
        == holdout_df.where("isFraud IN (0, 1)").count()
    )
    assert bins[0].alert_recall == 1.0


def test_reloaded_model_gives_same_scores_and_ignores_labels(
    spark, awkward_dir, tmp_path
):
    df = clean(read_bronze(spark, awkward_dir))
    path = str(tmp_path / "model.json")
    model = FraudModel.train(df)
    model.save(spark, path)
    relabelled_df = FraudModel.load(spark, path).score(df.withColumn("isFraud", lit(1)))
    assert bag(relabelled_df.drop("isFraud")) == bag(model.score(df).drop("isFraud"))
    assert all(0 <= value <= 1 for (value,) in bag(relabelled_df, "fraud_probability"))
    with pytest.raises(FileExistsError):
        model.save(spark, path)


@pytest.mark.parametrize("history", [[], [tx()] * 50], ids=["no history", "no fraud"])
def test_empty_or_single_class_training_data_gives_valid_probabilities(spark, history):
    scored_df = FraudModel.train(bronze(spark, history)).score(
        bronze(spark, [tx(oldbalanceOrg=None)])
    )
    assert 0 < scored_df.first().fraud_probability < 1


@pytest.mark.parametrize("tables", ["month_dir", "sample_dir", "awkward_dir"])
def test_velocity_weights_match_newtons_method(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    pdf = clean(read_bronze(spark, data_dir)).where("step BETWEEN 1 AND 743").toPandas()
    account_hours = pdf.assign(fraud=pdf.isFraud == 1).groupby(["nameOrig", "step"])
    labels = account_hours.fraud.max().to_numpy(float)
    features = np.c_[
        np.ones(len(labels)),
        np.log(account_hours.size()),
        np.log1p(account_hours.amount.sum()),
        account_hours.is_high_value.sum().clip(upper=3),
    ]
    penalty = np.diag([0, 1, 1, 1]) * 0.0005
    weights = np.zeros(4)
    for _ in range(50):
        probs = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (probs - labels) / len(labels) + 2 * penalty @ weights
        hessian = (features.T * probs * (1 - probs)) @ features / len(
            labels
        ) + 2 * penalty
        weights -= np.linalg.solve(hessian, gradient)
    logits = features @ weights
    objective = (
        np.mean(np.logaddexp(0, logits) - labels * logits) + weights @ penalty @ weights
    )

    fitted = learning.velocity_score_weights(spark, data_dir).collect()
    assert [row.weight for row in fitted] == pytest.approx(weights, abs=0.002)
    assert (fitted[0].examples, fitted[0].objective) == (
        len(labels),
        pytest.approx(objective),
    )


def test_velocity_weights_are_empty_for_single_class_data(spark):
    assert fit_velocity_weights(bronze(spark, [tx(), tx(step=2)])).isEmpty()


@pytest.mark.parametrize("tables", ["month_dir", "sample_dir"])
def test_segments_are_non_empty_with_low_within_cluster_variance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    pdf = clean(read_bronze(spark, data_dir)).toPandas()
    tx_features = pd.get_dummies(pdf.type, dtype=float).assign(size=np.log(pdf.amount))
    accounts = tx_features.groupby(pdf.nameOrig)
    features = accounts.mean().assign(count=np.log(accounts.size()))
    features = (features - features.mean()) / features.std(ddof=0)

    segments = (
        learning.account_segments(spark, data_dir).toPandas().set_index("nameOrig")
    )
    assignments = segments.segment.loc[features.index]
    centroids = features.groupby(assignments).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == list(range(6))
    assert (squared_distances.argmin(axis=1) == assignments).mean() >= 0.98
    assert np.choose(assignments, squared_distances.T).sum() <= 0.5 * features.size


def test_identical_accounts_share_one_segment(spark):
    df = bronze(spark, [tx(nameOrig=f"C{n}") for n in range(10)])
    assert len(bag(segment_accounts(df), "segment")) == 1


def test_anomaly_scores_are_relative_to_account_baseline(spark):
    small_txs = [
        tx(nameOrig="small", amount=10.0 + n, step=12 + 24 * n) for n in range(30)
    ]
    large_txs = [
        tx(nameOrig="large", amount=400.0 + n, step=12 + 24 * n) for n in range(30)
    ]
    candidate_txs = [
        tx(nameOrig="large", amount=410.0, step=12, nameDest="usual"),
        tx(nameOrig="small", amount=410.0, step=12, nameDest="amount"),
        tx(nameOrig="large", amount=410.0, step=3, nameDest="time"),
        tx(nameOrig="large", amount=410.0, step=12, type="DEBIT", nameDest="type"),
        tx(
            nameOrig="large",
            amount=410.0,
            step=12,
            oldbalanceOrg=410.0,
            nameDest="balance",
        ),
        tx(
            nameOrig="large",
            amount=410.0,
            step=12,
            oldbalanceDest=0.0,
            nameDest="recipient",
        ),
    ]
    scored_df = anomaly_scores(bronze(spark, small_txs + large_txs + candidate_txs))
    top_rows = scored_df.orderBy(desc("anomaly_score")).take(5)
    assert {row.nameDest for row in top_rows} == {
        "amount",
        "time",
        "type",
        "balance",
        "recipient",
    }
    assert all(row.main_reason == row.nameDest for row in top_rows)


def test_unsupervised_anomaly_scores_detect_fraud(spark, month_dir):
    scored_df = learning.transaction_anomaly_scores(spark, month_dir)
    assert compute_roc_auc(scored_df, "anomaly_score") > 0.75


def test_every_clean_row_gets_a_finite_anomaly_score(spark, awkward_dir):
    scores = (
        learning.transaction_anomaly_scores(spark, awkward_dir).toPandas().anomaly_score
    )
    assert len(scores) == clean(read_bronze(spark, awkward_dir)).count()
    assert np.isfinite(scores).all() and (scores >= 0).all()


@pytest.mark.parametrize(
    "query",
    [
        learning.fraud_classifier,
        learning.fraud_model_calibration,
        learning.velocity_score_weights,
        learning.account_segments,
        learning.transaction_anomaly_scores,
        streams.stream_model_scoring,
    ],
)
def test_model_queries_return_no_rows_for_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_model_saved_to_custom_path_can_be_loaded_in_new_session(
    spark, sample_dir, tmp_path
):
    scored_df = learning.fraud_classifier(
        spark, sample_dir, model_path=f"{tmp_path}/fraud.json"
    )
    new_session = spark.newSession()
    holdout_df = clean(read_bronze(new_session, sample_dir)).where(
        "step BETWEEN 505 AND 743"
    )
    rescored_df = FraudModel.load(new_session, f"{tmp_path}/fraud.json").score(
        holdout_df
    )
    assert bag(rescored_df, *scored_df.columns) == bag(scored_df)
