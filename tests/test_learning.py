"""Tests for the ML models: holdout accuracy, feature leakage and model persistence."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array

from tallylake.fraud import classifiers, features, novelty
from tallylake.models.segments import assign_segments
from tallylake.plans import detection, live, modelling
from tallylake.plans.extract import Extract
from tallylake.tables import ANOMALY_TYPES, SENDER_HASH_COLUMN
from tests.rows import BOB, after, hashed, make_payment, payments
from tests.support import collect_records, values

ANOMALY_LABELS = {"is_anomaly": True, "anomaly_type": "amount_spike"}


def area_under_roc(scored_pdf: pd.DataFrame) -> float:
    """Compute ROC AUC as the fraction of (anomalous, normal) pairs ranked correctly, counting ties as half."""
    margins = np.subtract.outer(
        *(
            scored_pdf.fraud_score[scored_pdf.is_anomaly == label].to_numpy()
            for label in (True, False)
        )
    )
    return (np.sign(margins).mean() + 1) / 2


def collect_feature_vectors(features_df) -> dict[str, list[float]]:
    return dict(
        values(features_df.select("transaction_id", vector_to_array("features")))
    )


def make_payment_burst(**overrides) -> list[dict]:
    return [
        make_payment(f"t{i}", after(5 * i), amount_thb=10.0**i, **overrides)
        for i in range(5)
    ]


def test_fraud_classifier_meets_holdout_auc_and_scores_match_after_reload(
    spark, sample, warehouse
):
    scored_pdf = pd.DataFrame(
        collect_records(
            detection.fraud_classifier(spark, sample, output=str(warehouse.root))
        )
    )
    assert len(scored_pdf) >= 1000 and scored_pdf.fraud_score.between(0, 1).all()
    assert area_under_roc(scored_pdf) >= 0.85

    [metrics] = collect_records(warehouse[classifiers.DETECTOR_METRICS].read())
    assert metrics["area_under_roc"] == pytest.approx(
        area_under_roc(scored_pdf), abs=0.001
    )
    assert metrics["precision_rate"] == pytest.approx(
        scored_pdf.is_anomaly[scored_pdf.predicted_anomaly].mean()
    )
    assert metrics["recall_rate"] == pytest.approx(
        scored_pdf.predicted_anomaly[scored_pdf.is_anomaly].mean()
    )

    model = classifiers.Forest.load(warehouse.model_path("fraud_detector"))
    rescored_df = classifiers.with_fraud_score(
        model, features.with_historical_features(Extract(spark, sample).payments())
    )
    scores = dict(values(rescored_df.select("transaction_id", "fraud_score")))
    assert list(scored_pdf.transaction_id.map(scores)) == list(scored_pdf.fraud_score)


def test_anomaly_type_classifier_meets_holdout_recall(spark, sample, warehouse):
    predictions_pdf = pd.DataFrame(
        collect_records(
            detection.anomaly_type_classifier(spark, sample, output=str(warehouse.root))
        )
    )
    recalls = [
        (
            predictions_pdf.predicted_type[predictions_pdf.anomaly_type == name] == name
        ).mean()
        for name in ANOMALY_TYPES
    ]
    assert np.mean(recalls) >= 0.8 and predictions_pdf.confidence.between(0, 1).all()
    assert sum(
        values(warehouse[classifiers.PATTERN_CONFUSION].read(), "payments")
    ) == len(predictions_pdf)


def test_streaming_fraud_scoring_meets_auc_threshold(spark, sample):
    assert (
        area_under_roc(
            pd.DataFrame(collect_records(live.stream_fraud_scoring(spark, sample)))
        )
        >= 0.8
    )


def test_historical_features_ignore_labels_later_payments_and_other_senders():
    baseline = collect_feature_vectors(
        features.with_historical_features(payments(*make_payment_burst()[:3]))
    )
    extended = collect_feature_vectors(
        features.with_historical_features(
            payments(
                *make_payment_burst(**ANOMALY_LABELS), make_payment("other", sender=BOB)
            )
        )
    )
    assert baseline == {
        transaction_id: extended[transaction_id] for transaction_id in baseline
    }


def test_delivery_features_ignore_labels_and_later_deliveries():
    sender_profiles_df = features.sender_habits(payments(make_payment("stored")))
    baseline, extended = (
        collect_feature_vectors(
            features.with_delivery_features(
                features.with_delivery_gaps(payments(*rows), ["transaction_id"]),
                sender_profiles_df,
            )
        )
        for rows in (make_payment_burst()[:3], make_payment_burst(**ANOMALY_LABELS))
    )
    assert baseline == {
        transaction_id: extended[transaction_id] for transaction_id in baseline
    }


def test_lookahead_features_ignore_labels():
    baseline_df, relabelled_df = (
        features.with_lookahead_features(payments(*rows))
        for rows in (make_payment_burst(), make_payment_burst(**ANOMALY_LABELS))
    )
    assert collect_feature_vectors(baseline_df) == collect_feature_vectors(
        relabelled_df
    )


def test_segments_have_low_within_cluster_variance_and_match_after_reload(
    spark, sample, warehouse
):
    segmented_df = modelling.customer_segments(
        spark, sample, output=str(warehouse.root)
    )
    customers_pdf = pd.DataFrame(collect_records(segmented_df))
    log_features = np.log(customers_pdf[["transaction_count", "avg_amount_thb"]])
    scaled_features = (log_features - log_features.mean()) / log_features.std()
    residuals = scaled_features - scaled_features.groupby(
        customers_pdf.segment
    ).transform("mean")
    assert set(customers_pdf.segment) == set(range(5))
    assert (residuals**2).to_numpy().sum() <= 0.45 * (
        scaled_features**2
    ).to_numpy().sum()
    model = PipelineModel.load(warehouse.model_path("customer_segments"))
    assert values(assign_segments(model, segmented_df.drop("segment"))) == values(
        segmented_df
    )


def test_novelty_score_ranks_outlier_sender_first():
    normal_payments = [
        make_payment(
            f"{sender}-{day}",
            after(days=day),
            str(sender),
            amount_thb=90.5 + (sender * day) % 23,
        )
        for sender in range(40)
        for day in range(20 + sender % 5)
    ]
    night_payments = [
        make_payment(f"night-{day}", after(7 * 3600, day), BOB, amount_thb=90.5 + day)
        for day in range(22)
    ]
    ranked = values(
        novelty.score_sender_novelty(payments(*normal_payments, *night_payments)),
        "novelty_rank",
        SENDER_HASH_COLUMN,
        "leading_trait",
    )
    assert ranked[0] == (1, hashed(BOB), "night_share")
    assert [rank for rank, *_ in ranked] == list(range(1, 42))


def test_delivery_gaps_are_invariant_to_time_shifts():
    def compute_gaps(start):
        burst_df = payments(
            *(make_payment(f"t{i}", after(start + 5 * i)) for i in range(9))
        )
        return values(
            features.with_delivery_gaps(burst_df, ["transaction_id"]).drop(
                *burst_df.columns[1:]
            )
        )

    assert compute_gaps(100)[-1] == ("t8", 5, 10, 15, 25, 40)
    assert (
        compute_gaps(100) == compute_gaps(-38) == compute_gaps(-1) == compute_gaps(280)
    )


def test_auc_distinguishes_nearly_equal_scores(spark):
    rows = [
        (0.5, False),
        (0.5 + 1e-12, True),
        (0.5 + 1e-12, False),
        (0.5 + 2e-12, True),
    ]
    scored_df = spark.createDataFrame(rows, "fraud_score double, is_anomaly boolean")
    metrics_df = classifiers.compute_detector_metrics(
        scored_df.withColumn("predicted_anomaly", scored_df["fraud_score"] >= 0.5)
    )
    assert metrics_df.first().area_under_roc == 3.5 / 4
