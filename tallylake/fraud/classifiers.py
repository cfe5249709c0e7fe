"""Random forest classifiers that detect anomalous payments and predict their anomaly type."""

import logging

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_repeat,
    col,
    count,
    count_if,
    floor,
    lit,
    try_divide,
    zeroifnull,
)

from tallylake.operators.running import RunningMeasure, with_running_aggregates
from tallylake.sources.table import TableSpec
from tallylake.tables import ANOMALY_TYPES

Forest = RandomForestClassificationModel

DETECTOR_METRICS = TableSpec(
    "ops.fraud_detector_metrics",
    "scored_payments bigint not null, area_under_roc double, precision_rate double, recall_rate double",
)
PATTERN_CONFUSION = TableSpec(
    "ops.fraud_pattern_confusion",
    "anomaly_type string, predicted_type string not null, payments bigint not null",
)

DECISION_THRESHOLD = 0.5
_SCORE_BUCKETS = 10_000

log = logging.getLogger(__name__)


def train_detector(described: DataFrame) -> Forest:
    """Train a binary ``is_anomaly`` classifier on payments with a ``features`` column."""
    return _fit_random_forest(described, col("is_anomaly"), classes=2, weight=lit(1.0))


def with_fraud_score(model: Forest, described: DataFrame) -> DataFrame:
    """Add ``fraud_score`` (0 to 1) and the thresholded ``predicted_anomaly`` flag."""
    score = vector_to_array("probability")[1]
    scored = model.transform(described).select(
        *described.drop("features").columns, score.alias("fraud_score")
    )
    return scored.withColumn(
        "predicted_anomaly", col("fraud_score") >= DECISION_THRESHOLD
    )


def compute_detector_metrics(scored: DataFrame) -> DataFrame:
    """Return one row with ROC AUC, precision and recall. Tied scores get half credit in the AUC."""
    actual = col("is_anomaly")
    predicted = col("predicted_anomaly")
    score_counts = scored.groupBy("fraud_score").agg(
        count_if(actual).alias("positives"),
        count_if(~actual).alias("negatives"),
        count_if(predicted).alias("flagged"),
        count_if(predicted & actual).alias("hits"),
    )
    score_bucket = floor(col("fraud_score") * _SCORE_BUCKETS)
    score_counts = with_running_aggregates(
        score_counts,
        [],
        ["fraud_score"],
        score_bucket,
        {"not_above": RunningMeasure(F.sum, "negatives")},
    )
    negatives_below = col("not_above") - col("negatives") / 2
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    return score_counts.withColumn("wins", col("positives") * negatives_below).agg(
        zeroifnull(positives + negatives).alias("scored_payments"),
        try_divide(F.sum("wins"), positives.cast("double") * negatives).alias(
            "area_under_roc"
        ),
        try_divide(F.sum("hits"), F.sum("flagged")).alias("precision_rate"),
        try_divide(F.sum("hits"), positives).alias("recall_rate"),
    )


def train_pattern_classifier(described: DataFrame) -> Forest:
    """Train an ``anomaly_type`` classifier on anomalies of a known type, using balanced class weights."""
    labelled = described.filter(
        col("is_anomaly") & col("anomaly_type").isin(*ANOMALY_TYPES)
    )
    class_counts = dict(labelled.groupBy("anomaly_type").count().collect())
    label = (
        array_position(lit(list(ANOMALY_TYPES)), col("anomaly_type")).cast("int") - 1
    )
    class_weights = [
        sum(class_counts.values()) / class_counts.get(name, 1) for name in ANOMALY_TYPES
    ]
    return _fit_random_forest(
        labelled, label, classes=len(ANOMALY_TYPES), weight=lit(class_weights)[label]
    )


def with_predicted_type(model: Forest, described: DataFrame) -> DataFrame:
    """Add ``predicted_type`` and its class probability as ``confidence``."""
    return model.transform(described).select(
        *described.drop("features").columns,
        lit(list(ANOMALY_TYPES))[col("prediction").cast("int")].alias("predicted_type"),
        array_max(vector_to_array("probability")).alias("confidence"),
    )


def compute_confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count payments by actual and predicted anomaly type."""
    return predictions.groupBy("anomaly_type", "predicted_type").agg(
        count("*").alias("payments")
    )


def _fit_random_forest(
    described: DataFrame, label: Column, classes: int, weight: Column
) -> Forest:
    classifier = RandomForestClassifier(
        numTrees=16, maxDepth=7, maxBins=64, minInstancesPerNode=3, seed=7
    )
    train_df = described.select(
        "features", label.cast("double").alias("label"), weight.alias("weight")
    )
    if train_df.isEmpty():
        log.warning(
            "there are no labelled payments to learn from, so the model holds all classes equally likely"
        )
        classifier = classifier.setBootstrap(False)
        train_df = _placeholder_rows_per_class(train_df, classes)
    # Declare the class count so the model outputs every class even if one is missing from the training data.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": classes}}
    return classifier.setWeightCol("weight").fit(
        train_df.withMetadata("label", label_metadata)
    )


def _placeholder_rows_per_class(train_df: DataFrame, classes: int) -> DataFrame:
    num_features = train_df.schema["features"].metadata["ml_attr"]["num_attrs"]
    zero_vector = array_to_vector(array_repeat(lit(0.0), num_features))
    placeholders = train_df.sparkSession.range(classes).select(
        zero_vector, col("id").cast("double"), lit(1.0)
    )
    return placeholders.toDF(*train_df.columns)
