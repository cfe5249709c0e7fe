"""Unsupervised outlier ranking of senders, used to surface unknown fraud patterns.

Each sender is represented by a few behavioural features. The score is the Mahalanobis distance from the
population mean, so it is high for both extreme feature values and rare combinations of values.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    asinh,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    floor,
    greatest,
    lit,
    log,
    sqrt,
    struct,
    var_pop,
    zeroifnull,
)

from tallylake.functions.clock import seconds_between, utc_date, utc_hour
from tallylake.functions.measures import finite_or_null
from tallylake.operators.ranks import with_row_number
from tallylake.sources.scratch import materialize
from tallylake.tables import (
    CHANNELS,
    LATE_AFTER_SECONDS,
    MERCHANT_CATEGORIES,
    SENDER_HASH_COLUMN,
)

# 00:00 to 04:59 Bangkok time.
_NIGHT_HOURS_UTC = (17, 21)
# Pseudo-count for smoothing each sender's features toward the population mean.
_PRIOR_PAYMENTS = 20
# Added to the diagonal of the correlation matrix so that nearly collinear features cannot dominate the score.
_RIDGE_PENALTY = 0.05


def score_sender_novelty(payments: DataFrame) -> DataFrame:
    """Return each sender's ``novelty_score``, 1-based rank, top contributing feature and all feature values."""
    features = compute_sender_features(payments)
    feature_cols = features.columns[2:]
    contributions = _mahalanobis_contributions(features, feature_cols)
    top_feature = array_max(
        array(
            *(
                struct(contribution, lit(name).alias("name"))
                for name, contribution in contributions.items()
            )
        )
    )
    score = sqrt(greatest(sum(contributions.values()), lit(0.0)))
    scored = features.withColumns(
        {"novelty_score": score, "leading_trait": top_feature["name"]}
    )
    negated_score = -col("novelty_score")
    ranked = with_row_number(
        scored,
        "novelty_rank",
        [negated_score, SENDER_HASH_COLUMN],
        floor(asinh(negated_score) * 1000),
    )
    return ranked.select(
        SENDER_HASH_COLUMN,
        "novelty_rank",
        "novelty_score",
        "leading_trait",
        "payment_count",
        *feature_cols,
    )


def compute_sender_features(payments: DataFrame) -> DataFrame:
    """Compute ``payment_count`` and features per sender, smoothing low-volume senders toward the population mean."""
    payments = materialize(
        payments.select(
            SENDER_HASH_COLUMN,
            "receiver_account_masked",
            utc_date("event_timestamp").alias("day"),
            zeroifnull(finite_or_null(log("amount_thb"))).alias("log_amount"),
            *(
                condition.alias(name)
                for name, condition in _indicator_conditions().items()
            ),
        )
    )
    totals = payments.groupBy(SENDER_HASH_COLUMN).agg(
        count("*").alias("payment_count"),
        F.sum("log_amount").alias("mean_log_amount"),
        (var_pop("log_amount") * count("*")).alias("log_amount_variance"),
        *(count_if(name).alias(name) for name in _indicator_conditions()),
    )
    for name, group_col in [
        ("top_receiver_share", "receiver_account_masked"),
        ("busiest_day_share", "day"),
    ]:
        max_repeats = (
            payments.groupBy(SENDER_HASH_COLUMN, group_col)
            .count()
            .groupBy(SENDER_HASH_COLUMN)
            .agg((F.max("count") - 1).alias(name))
        )
        totals = totals.join(max_repeats, SENDER_HASH_COLUMN)
    totals = materialize(totals)
    feature_cols = totals.columns[2:]
    payment_count = col("payment_count")
    prior_means = totals.agg(
        *(
            zeroifnull(avg(col(name) / payment_count)).alias(name)
            for name in feature_cols
        )
    ).first()
    smoothed = {
        name: (col(name) + _PRIOR_PAYMENTS * prior_means[name])
        / (payment_count + _PRIOR_PAYMENTS)
        for name in feature_cols
    }
    return totals.withColumns({**smoothed, "log_payment_count": log(payment_count)})


def _indicator_conditions() -> dict[str, Column]:
    """Return the per-payment predicates whose match rate per sender is used as a feature."""
    has_accepted_values = col("channel").isin(*CHANNELS) & col(
        "merchant_category"
    ).isin(*MERCHANT_CATEGORIES)
    return {
        "night_share": utc_hour("event_timestamp").between(*_NIGHT_HOURS_UTC),
        "round_amount_share": col("amount_thb") % 100 == 0,
        "own_account_share": col("receiver_account_masked")
        == col("sender_account_masked"),
        "atm_share": col("channel") == "atm",
        "unknown_value_share": ~has_accepted_values,
        "late_share": seconds_between("event_timestamp", "ingestion_timestamp")
        > LATE_AFTER_SECONDS,
    }


def _mahalanobis_contributions(
    features: DataFrame, feature_cols: list[str]
) -> dict[str, Column]:
    """Return each feature's term in the squared distance. Spark computes the moments; the driver inverts the small matrix."""
    moments = features.agg(
        array(*(avg(name) for name in feature_cols)),
        array(
            *(
                array(*(covar_pop(*sorted([row, column])) for column in feature_cols))
                for row in feature_cols
            )
        ),
    ).first()
    means, covariance = (
        np.nan_to_num(np.array(values, dtype=float)) for values in moments
    )
    stddevs = np.sqrt(np.diag(covariance))
    inverse_stddevs = np.divide(
        1, stddevs, out=np.zeros_like(stddevs), where=stddevs > 1e-9
    )
    scaling = np.outer(inverse_stddevs, inverse_stddevs)
    precision_matrix = (
        np.linalg.inv(covariance * scaling + _RIDGE_PENALTY * np.eye(len(feature_cols)))
        * scaling
    )
    deviations = [col(name) - float(mean) for name, mean in zip(feature_cols, means)]
    return {
        name: deviation
        * sum(other * float(weight) for other, weight in zip(deviations, row))
        for name, deviation, row in zip(feature_cols, deviations, precision_matrix)
    }
