"""Mergeable partial aggregates for updating customer profiles incrementally."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallylake.functions.risk import RiskThresholds
from tallylake.tables import SENDER_HASH_COLUMN

PROFILE_COLUMNS = """
    customer_hash string not null, transaction_count bigint not null, total_amount_thb double not null,
    avg_amount_thb double not null, first_seen timestamp not null, last_seen timestamp not null,
    risk_tier string not null"""


def to_partial_totals(payments: DataFrame, *extra_columns: Column) -> DataFrame:
    """Convert each payment to a single-transaction partial aggregate for its customer."""
    return payments.select(
        col(SENDER_HASH_COLUMN).alias("customer_hash"),
        lit(1).cast("bigint").alias("transaction_count"),
        col("amount_thb").alias("total_amount_thb"),
        col("event_timestamp").alias("first_seen"),
        col("event_timestamp").alias("last_seen"),
        *extra_columns,
    )


def aggregate_profiles(
    partial_totals: DataFrame,
    thresholds: RiskThresholds,
    *extra_aggregates: Column,
    per: Sequence[Column] = ()
) -> DataFrame:
    """Merge partial totals of disjoint sets of payments into one profile and tier per customer and any ``per`` keys."""
    return (
        partial_totals.groupBy("customer_hash", *per)
        .agg(
            F.sum("transaction_count").alias("transaction_count"),
            F.sum("total_amount_thb").alias("total_amount_thb"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            *extra_aggregates,
        )
        .withColumn(
            "avg_amount_thb", col("total_amount_thb") / col("transaction_count")
        )
        .withColumn("risk_tier", thresholds.tier())
    )
