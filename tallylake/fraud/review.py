"""Tools for fraud analysts: rule evaluation, per-sender baselines and case grouping."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    row_number,
    sequence,
    struct,
    try_divide,
    zeroifnull,
)

from tallylake.fraud.rules import (
    AMOUNT_SPIKE,
    DORMANT_SPIKE,
    VELOCITY_BURST,
    AmountSpike,
    DormantSpike,
    VelocityBurst,
)
from tallylake.functions.measures import settled, sum_if
from tallylake.operators.clipping import clip_high_outliers
from tallylake.operators.sessions import with_session_start
from tallylake.sources.scratch import materialize
from tallylake.tables import SENDER_HASH_COLUMN

_EVIDENCE_COLUMNS = (
    SENDER_HASH_COLUMN,
    "event_timestamp",
    "receiver_account_masked",
    "amount_thb",
    "is_anomaly",
    "anomaly_type",
)


def has_anomaly_label(anomaly_type: str) -> Column:
    """Return whether a payment is labelled as an anomaly of the given type."""
    return col("is_anomaly") & col("anomaly_type").eqNullSafe(anomaly_type)


def evaluate_rules(
    payments: DataFrame,
    velocity_rule: VelocityBurst = VELOCITY_BURST,
    amount_rule: AmountSpike = AMOUNT_SPIKE,
    dormant_rule: DormantSpike = DORMANT_SPIKE,
) -> DataFrame:
    """Compute precision and recall for each rule against its own label, and for their union against ``is_anomaly``."""
    payments = materialize(payments.select(*_EVIDENCE_COLUMNS))
    dormant_spikes = dormant_rule.find(payments).select(
        SENDER_HASH_COLUMN, "bucket_start", lit(True).alias("in_spike")
    )
    enriched = velocity_rule.measure(amount_rule.measure(payments)).select(
        "*", dormant_rule.bucket_start()
    )
    flags = {
        "velocity_burst": velocity_rule.fires(),
        "amount_spike": amount_rule.fires(),
        "dormant_spike": col("in_spike").isNotNull(),
    }
    flagged = enriched.join(
        dormant_spikes, [SENDER_HASH_COLUMN, "bucket_start"], "left"
    ).withColumns(flags)
    prediction_label_pairs = {
        name: (col(name), has_anomaly_label(name)) for name in flags
    }
    prediction_label_pairs["any_rule"] = (greatest(*flags), col("is_anomaly"))
    rule_counts = [
        struct(lit(name).alias("rule_name"), *_confusion_aggregates(*pair, lit(1)))
        for name, pair in prediction_label_pairs.items()
    ]
    true_positives = col("true_positives")
    return (
        flagged.agg(array(*rule_counts).alias("lines"))
        .select(inline("lines"))
        .withColumn(
            "precision_rate",
            try_divide(true_positives, true_positives + col("false_positives")),
        )
        .withColumn(
            "recall_rate",
            try_divide(true_positives, true_positives + col("false_negatives")),
        )
    )


def tune_spike_factor(
    payments: DataFrame, min_factor: int = 2, max_factor: int = 80
) -> DataFrame:
    """Compute the F1 score for each integer spike factor and flag the best. Ties go to the larger factor.

    Payments are pre-aggregated by the highest factor they reach, so all factors are evaluated in one pass.
    """
    highest_factor = floor(
        least(zeroifnull(settled("spike_ratio")), lit(max_factor))
    ).alias("reached")
    amounts = materialize(
        payments.select(
            SENDER_HASH_COLUMN,
            "event_timestamp",
            "amount_thb",
            "is_anomaly",
            "anomaly_type",
        )
    )
    histogram = (
        AMOUNT_SPIKE.measure(amounts)
        .groupBy(highest_factor, has_anomaly_label("amount_spike").alias("positive"))
        .count()
    )
    factors = payments.sparkSession.range(
        min_factor, max_factor + 1, numPartitions=1
    ).select(col("id").cast("int"))
    confusion_counts = (
        histogram.withColumn(
            "factor", explode(sequence(lit(min_factor), lit(max_factor)))
        )
        .unionByName(factors.toDF("factor"), allowMissingColumns=True)
        .groupBy("factor")
        .agg(
            *_confusion_aggregates(
                col("reached") >= col("factor"), col("positive"), col("count")
            )
        )
    )
    f1_numerator = 2 * col("true_positives")
    f1 = zeroifnull(
        try_divide(
            f1_numerator, f1_numerator + col("false_positives") + col("false_negatives")
        )
    )
    rank = row_number().over(Window.orderBy(desc("f1_score"), desc("factor")))
    return confusion_counts.withColumn("f1_score", f1).withColumn("is_best", rank == 1)


def group_into_cases(payments: DataFrame, gap_seconds: int = 90) -> DataFrame:
    """Sessionize anomalous payments into cases by sender and anomaly type, with an inactivity gap of ``gap_seconds``."""
    key_cols = [SENDER_HASH_COLUMN, "anomaly_type"]
    anomalies = materialize(
        payments.filter("is_anomaly")
        .select(*_EVIDENCE_COLUMNS)
        .fillna({"anomaly_type": "unknown"})
    )
    return (
        with_session_start(
            anomalies, key_cols, "event_timestamp", gap_seconds, "case_start"
        )
        .groupBy(*key_cols, "case_start")
        .agg(
            F.max("event_timestamp").alias("case_end"),
            count("*").alias("payment_count"),
            count_distinct("receiver_account_masked").alias("receiver_count"),
            F.sum("amount_thb").alias("total_amount_thb"),
        )
    )


def compute_baseline_amounts(payments: DataFrame, sigmas: float = 3) -> DataFrame:
    """Compute each sender's mean amount excluding high outliers, so that past spikes cannot mask new ones."""
    clipped = clip_high_outliers(payments, SENDER_HASH_COLUMN, "amount_thb", sigmas)
    return clipped.toDF(
        SENDER_HASH_COLUMN,
        "payment_count",
        "kept_count",
        "typical_amount_thb",
        "max_kept_thb",
        "rounds",
    )


def _confusion_aggregates(
    predicted: Column, actual: Column, weight: Column
) -> list[Column]:
    return [
        sum_if(predicted & actual, weight).alias("true_positives"),
        sum_if(predicted & ~actual, weight).alias("false_positives"),
        sum_if(~predicted & actual, weight).alias("false_negatives"),
    ]
