"""Detection rules for the three known fraud patterns. None of them uses the label columns."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when, zeroifnull

from tallylake.functions.clock import time_bucket_start, utc_date
from tallylake.functions.measures import finite_or_null, settled
from tallylake.operators.nearby import RangeMeasure, with_range_aggregates
from tallylake.operators.running import RunningMeasure, with_running_aggregates_by_time
from tallylake.tables import SENDER_HASH_COLUMN

_IDENTITY_COLUMNS = ("transaction_id", SENDER_HASH_COLUMN, "event_timestamp")


@dataclass(frozen=True)
class VelocityBurst:
    """Detects a sender paying many distinct receivers within a short time window."""

    seconds: int = 90
    at_least: int = 8

    def measure(self, payments: DataFrame) -> DataFrame:
        """Add the payment count, distinct receiver count and total amount over the sender's trailing window."""
        measures = {
            "window_payments": RangeMeasure(lit(1), self.seconds),
            "window_receivers": RangeMeasure(
                "receiver_account_masked", self.seconds, distinct=True
            ),
            "window_amount_thb": RangeMeasure(
                finite_or_null("amount_thb"), self.seconds
            ),
        }
        return with_range_aggregates(
            payments, [SENDER_HASH_COLUMN], "event_timestamp", measures
        )

    def fires(self) -> Column:
        return col("window_receivers") >= self.at_least

    def find(self, payments: DataFrame) -> DataFrame:
        """Return the payments whose window meets the threshold. Earlier payments are not flagged retroactively."""
        flagged_df = self.measure(payments).filter(self.fires())
        return flagged_df.select(
            *_IDENTITY_COLUMNS,
            "window_payments",
            "window_receivers",
            "window_amount_thb"
        )


@dataclass(frozen=True)
class AmountSpike:
    """Detects a payment that is many times the sender's historical average."""

    factor: float = 40

    def measure(self, payments: DataFrame) -> DataFrame:
        """Add the count and mean of the sender's strictly earlier payments, and the amount's ratio to that mean."""
        measures = {
            "prior_count": RunningMeasure(F.sum, lit(1)),
            "prior_total": RunningMeasure(F.sum, "amount_thb"),
        }
        return (
            with_running_aggregates_by_time(
                payments,
                [SENDER_HASH_COLUMN],
                "event_timestamp",
                measures,
                strictly_before=True,
            )
            .withColumn("prior_avg_thb", col("prior_total") / col("prior_count"))
            .withColumn("spike_ratio", self.ratio_to("prior_avg_thb"))
            .drop("prior_total")
        )

    @staticmethod
    def ratio_to(baseline_column: str) -> Column:
        """Return the ratio of the amount to the baseline, or null unless the baseline is positive."""
        return when(col(baseline_column) > 0, col("amount_thb") / col(baseline_column))

    def fires(self) -> Column:
        return coalesce(settled("spike_ratio") >= self.factor, lit(False))

    def find(self, payments: DataFrame) -> DataFrame:
        """Return the payments that are at least ``factor`` times the mean of the sender's earlier payments."""
        flagged_df = self.measure(payments).filter(self.fires())
        return flagged_df.select(
            *_IDENTITY_COLUMNS,
            "amount_thb",
            "prior_count",
            "prior_avg_thb",
            "spike_ratio"
        )


@dataclass(frozen=True)
class DormantSpike:
    """Detects many payments in one time bucket from a sender with little earlier activity that UTC day."""

    bucket_seconds: int = 30
    at_least: int = 15
    quiet_up_to: int = 2

    def bucket_start(self) -> Column:
        return time_bucket_start("event_timestamp", self.bucket_seconds).alias(
            "bucket_start"
        )

    @staticmethod
    def with_prior_count(buckets: DataFrame) -> DataFrame:
        """Add the sender's payment count in earlier buckets of the same UTC day.

        A day has a fixed number of buckets, which bounds the size of each window partition.
        """
        prior_buckets_window = (
            Window.partitionBy(SENDER_HASH_COLUMN, utc_date("bucket_start"))
            .orderBy("bucket_start")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return buckets.withColumn(
            "prior_count", zeroifnull(F.sum("payment_count").over(prior_buckets_window))
        )

    def fires(self) -> Column:
        return (col("payment_count") >= self.at_least) & (
            col("prior_count") <= self.quiet_up_to
        )

    def find(self, payments: DataFrame) -> DataFrame:
        """Return one row per sender and time bucket that triggers the rule."""
        buckets = payments.groupBy(SENDER_HASH_COLUMN, self.bucket_start()).agg(
            count("*").alias("payment_count"),
            F.sum("amount_thb").alias("total_amount_thb"),
        )
        flagged_df = self.with_prior_count(buckets).filter(self.fires())
        return flagged_df.select(
            SENDER_HASH_COLUMN,
            "bucket_start",
            "payment_count",
            "prior_count",
            "total_amount_thb",
        )


VELOCITY_BURST = VelocityBurst()
AMOUNT_SPIKE = AmountSpike()
DORMANT_SPIKE = DormantSpike()
