"""Jobs that detect, group, trace and predict fraud in stored payments."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallylake.fraud import classifiers, features, network, novelty, review
from tallylake.fraud.rules import (
    AMOUNT_SPIKE,
    DORMANT_SPIKE,
    VELOCITY_BURST,
    AmountSpike,
    DormantSpike,
    VelocityBurst,
)
from tallylake.ingest.feeds import PAYMENT_FEED
from tallylake.plans.extract import DEMO_SALT, Extract
from tallylake.sources.scratch import materialize

_TRAINING_CUTOFF = datetime(2026, 4, 13, tzinfo=UTC)

log = logging.getLogger(__name__)


def velocity_bursts(
    spark: SparkSession, data_dir: str, *, rule: VelocityBurst = VELOCITY_BURST
) -> DataFrame:
    """Flag payments whose sender paid eight or more distinct receivers in the trailing 90 seconds."""
    return rule.find(Extract(spark, data_dir).payments())


def amount_spikes(
    spark: SparkSession, data_dir: str, *, rule: AmountSpike = AMOUNT_SPIKE
) -> DataFrame:
    """Flag payments of at least 40 times the sender's historical mean amount."""
    return rule.find(Extract(spark, data_dir).payments())


def dormant_spikes(
    spark: SparkSession, data_dir: str, *, rule: DormantSpike = DORMANT_SPIKE
) -> DataFrame:
    """Flag senders who make 15 or more payments in a 30-second bucket after at most two earlier that day."""
    return rule.find(Extract(spark, data_dir).payments())


def fraud_rule_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the three fraud rules, individually and combined, against the labels."""
    return review.evaluate_rules(Extract(spark, data_dir).payments())


def spike_factor_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every amount-spike factor from 2 to 80 against the labels, and flag the best one."""
    return review.tune_spike_factor(Extract(spark, data_dir).payments())


def fraud_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group anomalous payments into cases per sender and anomaly type, so that analysts review each burst once."""
    return review.group_into_cases(Extract(spark, data_dir).payments())


def clipped_amount_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sender's baseline amount by iteratively removing high outliers until none remain."""
    return review.compute_baseline_amounts(Extract(spark, data_dir).payments())


def anomaly_account_rings(
    spark: SparkSession, data_dir: str, *, salt: str = DEMO_SALT
) -> DataFrame:
    """Group accounts linked by anomalous payments into rings (connected components)."""
    return network.find_account_rings(
        PAYMENT_FEED.valid(Extract(spark, data_dir).messages("payment_messages")), salt
    )


def trace_spike_funds(
    spark: SparkSession, data_dir: str, *, salt: str = DEMO_SALT
) -> DataFrame:
    """Trace funds from amount spikes, hop by hop, through the payments that receivers make within 72 hours."""
    return network.trace_spikes(
        PAYMENT_FEED.valid(Extract(spark, data_dir).messages("payment_messages")), salt
    )


def collecting_accounts(
    spark: SparkSession, data_dir: str, *, salt: str = DEMO_SALT
) -> DataFrame:
    """Find accounts that receive anomalous payments from three or more distinct senders."""
    return network.collecting_accounts(
        PAYMENT_FEED.valid(Extract(spark, data_dir).messages("payment_messages")), salt
    )


def fraud_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    training_ends: datetime = _TRAINING_CUTOFF
) -> DataFrame:
    """Train a fraud detector on payments before the cutoff and score the rest; save the model and its metrics."""
    extract = Extract(spark, data_dir, output)
    features_df = features.with_historical_features(extract.payments_in_place())
    train_df, test_df = _train_test_split(features_df, training_ends, "is_anomaly")
    model = classifiers.train_detector(train_df)
    extract.warehouse.save_model("fraud_detector", model)
    scored_df = classifiers.with_fraud_score(model, test_df)
    result_df = materialize(
        scored_df.select(
            "transaction_id", "fraud_score", "predicted_anomaly", "is_anomaly"
        )
    )
    metrics_table = extract.warehouse[classifiers.DETECTOR_METRICS]
    metrics_table.replace(classifiers.compute_detector_metrics(result_df))
    log.info(
        "fraud detector on the held-out payments: %s",
        metrics_table.read().first().asDict(),
    )
    return result_df


def anomaly_type_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    training_ends: datetime = _TRAINING_CUTOFF
) -> DataFrame:
    """Train an anomaly type classifier and classify the held-out anomalies; save the model and its confusion matrix."""
    extract = Extract(spark, data_dir, output)
    features_df = features.with_lookahead_features(extract.payments()).filter(
        "is_anomaly"
    )
    train_df, test_df = _train_test_split(
        features_df, training_ends, "is_anomaly", "anomaly_type"
    )
    model = classifiers.train_pattern_classifier(train_df)
    extract.warehouse.save_model("fraud_pattern_namer", model)
    predictions_df = classifiers.with_predicted_type(model, test_df)
    result_df = materialize(
        predictions_df.select(
            "transaction_id", "predicted_type", "confidence", "anomaly_type"
        )
    )
    extract.warehouse[classifiers.PATTERN_CONFUSION].replace(
        classifiers.compute_confusion_matrix(result_df)
    )
    return result_df


def novel_fraud_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all senders by an unsupervised novelty score, and report each sender's most unusual feature."""
    return novelty.score_sender_novelty(Extract(spark, data_dir).payments())


def _train_test_split(
    features_df: DataFrame, training_ends: datetime, *label_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Split the features by time, materializing them first because training makes several passes over them."""
    is_training = col("event_timestamp") < training_ends
    test_id = when(~is_training, col("transaction_id")).alias("transaction_id")
    materialized_df = materialize(
        features_df.select(test_id, "event_timestamp", "features", *label_cols)
    )
    return materialized_df.filter(is_training), materialized_df.filter(~is_training)
