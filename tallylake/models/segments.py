"""K-means customer segmentation by transaction count and average amount."""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, log, zeroifnull

from tallylake.functions.measures import finite_or_null


def fit_segment_model(customers: DataFrame, num_segments: int = 5) -> PipelineModel:
    """Fit a scaler and a k-means model on the customers' ``transaction_count`` and ``avg_amount_thb``."""
    features = _with_features(customers)
    scaler_model = StandardScaler(
        inputCol="figures", outputCol="point", withMean=True, withStd=True
    ).fit(features)
    # When most customers share a few feature vectors, too few initialization steps can leave a cluster empty.
    for init_steps in (2, 2 * num_segments, 8 * num_segments):
        kmeans = KMeans(
            k=num_segments,
            featuresCol="point",
            predictionCol="segment",
            tol=0.01,
            seed=init_steps,
        )
        kmeans_model = kmeans.setInitSteps(init_steps).fit(
            scaler_model.transform(features)
        )
        if sum(size > 0 for size in kmeans_model.summary.clusterSizes) == num_segments:
            break
    return PipelineModel([scaler_model, kmeans_model])


def assign_segments(model: PipelineModel, customers: DataFrame) -> DataFrame:
    """Add the ``segment`` with the nearest centroid, including for customers not seen during training."""
    return model.transform(_with_features(customers)).select(
        *customers.columns, "segment"
    )


def _with_features(customers: DataFrame) -> DataFrame:
    # Both features span several orders of magnitude, so log-transform them before computing distances.
    log_features = (
        zeroifnull(finite_or_null(log(name)))
        for name in ("transaction_count", "avg_amount_thb")
    )
    return customers.withColumn("figures", array_to_vector(array(*log_features)))
