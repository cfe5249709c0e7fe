"""Jobs that replay a message log through a streaming query and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.models.refresh import ModelRefresher
from tallylake.plans.extract import DEMO_SALT, Extract
from tallylake.streaming import (
    alerts,
    corrections,
    dedup,
    lateness,
    metrics,
    profiles,
    scoring,
)
from tallylake.streaming.runner import AVAILABLE_NOW, await_all


def stream_dedup_payments(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    salt: str = DEMO_SALT
) -> DataFrame:
    """Deduplicate payments, keeping each transaction's first valid message however late a duplicate arrives."""
    extract = Extract(spark, data_dir, output)
    await_all(
        dedup.start_deduplication(
            extract.warehouse, extract.stream("payment_messages"), salt, AVAILABLE_NOW
        )
    )
    return extract.warehouse[dedup.FIRST_DELIVERIES].read()


def stream_dedup_within_watermark(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    salt: str = DEMO_SALT,
    batches: int = 1
) -> DataFrame:
    """Deduplicate with state bounded by a ten-minute watermark, dropping payments older than the watermark."""
    extract = Extract(spark, data_dir, output)
    messages = extract.stream("payment_messages", batches)
    await_all(
        dedup.start_bounded_deduplication(
            extract.warehouse, messages, salt, AVAILABLE_NOW
        )
    )
    return extract.warehouse[dedup.TIMELY_DELIVERIES].read()


def stream_late_routing(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    salt: str = DEMO_SALT
) -> DataFrame:
    """Route payments over ten minutes behind the maximum event time seen to a late-data table; return them."""
    extract = Extract(spark, data_dir, output)
    await_all(
        lateness.start_late_routing(
            extract.warehouse, extract.stream("payment_messages"), salt, AVAILABLE_NOW
        )
    )
    late_df = extract.warehouse[lateness.LATE_PAYMENTS].read()
    return late_df.select(
        "message_id",
        "transaction_id",
        "event_timestamp",
        "high_water",
        "seconds_behind",
    )


def stream_window_totals(
    spark: SparkSession, data_dir: str, *, output: str | None = None, batches: int = 1
) -> DataFrame:
    """Aggregate on-time payments per channel in ten-minute tumbling event-time windows."""
    extract = Extract(spark, data_dir, output)
    messages = extract.stream("payment_messages", batches)
    await_all(metrics.start_window_totals(extract.warehouse, messages, AVAILABLE_NOW))
    return extract.warehouse[metrics.WINDOW_TOTALS].read()


def stream_feed_health(
    spark: SparkSession, data_dir: str, *, output: str | None = None, batches: int = 1
) -> DataFrame:
    """Track hourly counts of total, rejected and late messages, and the maximum delay, for both feeds."""
    extract = Extract(spark, data_dir, output)
    payments, prices = (
        extract.stream(log_name, batches)
        for log_name in ("payment_messages", "price_messages")
    )
    await_all(
        metrics.start_feed_health(extract.warehouse, payments, prices, AVAILABLE_NOW)
    )
    return extract.warehouse[metrics.FEED_HEALTH].read()


def stream_velocity_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    salt: str = DEMO_SALT
) -> DataFrame:
    """Alert when one sender makes eight or more payments within a sliding 90-second window."""
    extract = Extract(spark, data_dir, output)
    await_all(
        alerts.start_velocity_alerts(
            extract.warehouse, extract.stream("payment_messages"), salt, AVAILABLE_NOW
        )
    )
    return extract.warehouse[alerts.VELOCITY_ALERTS].read()


def stream_dormant_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    salt: str = DEMO_SALT
) -> DataFrame:
    """Alert when a sender with at most two earlier payments that day makes 15 or more in a 30-second window."""
    extract = Extract(spark, data_dir, output)
    await_all(
        alerts.start_dormant_alerts(
            extract.warehouse, extract.stream("payment_messages"), salt, AVAILABLE_NOW
        )
    )
    return extract.warehouse[alerts.DORMANT_ALERTS].read()


def stream_amount_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    salt: str = DEMO_SALT
) -> DataFrame:
    """Alert on each incoming payment of at least 40 times the mean amount in its sender's stored profile."""
    extract = Extract(spark, data_dir, output)
    customers = (
        ModelRefresher(extract.warehouse).silver_customers(extract.payments()).read()
    )
    messages = extract.stream("payment_messages")
    await_all(
        alerts.start_amount_alerts(
            extract.warehouse, messages, customers, salt, AVAILABLE_NOW
        )
    )
    return extract.warehouse[alerts.AMOUNT_ALERTS].read()


def stream_customer_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    salt: str = DEMO_SALT
) -> DataFrame:
    """Maintain each customer's profile and risk tier using only the payment stream."""
    extract = Extract(spark, data_dir, output)
    messages = extract.stream("payment_messages")
    await_all(
        profiles.start_customer_profiles(
            extract.warehouse, messages, salt, AVAILABLE_NOW
        )
    )
    return extract.warehouse[profiles.LIVE_PROFILES].read().drop("total_amount_thb")


def stream_correction_audit(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Maintain an audit trail of price corrections, each with the closing price it overwrites."""
    extract = Extract(spark, data_dir, output)
    messages = extract.stream("price_messages")
    bronze_prices = extract.read("bronze_prices")
    await_all(
        corrections.start_correction_audit(
            extract.warehouse, messages, bronze_prices, AVAILABLE_NOW
        )
    )
    return extract.warehouse[corrections.CORRECTION_TRAIL].read()


def stream_fraud_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    salt: str = DEMO_SALT,
    batches: int = 1
) -> DataFrame:
    """Train a fraud model on the stored payments and use it to score every incoming message."""
    extract = Extract(spark, data_dir, output)
    scoring.train_live_detector(extract.warehouse, extract.payments_in_place())
    messages = extract.stream("payment_messages", batches)
    await_all(
        scoring.start_fraud_scoring(extract.warehouse, messages, salt, AVAILABLE_NOW)
    )
    scores = extract.warehouse[scoring.FRAUD_SCORES].read()
    return scores.select("message_id", "transaction_id", "fraud_score", "is_anomaly")
