"""Data quality, monitoring and audit jobs for the feeds and warehouse tables."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallylake.ingest.feeds import PAYMENT_FEED, PRICE_FEED
from tallylake.models import silver
from tallylake.plans.extract import DEMO_SALT, Extract
from tallylake.quality import (
    audit,
    constraints,
    estimates,
    feeds,
    freshness,
    gate,
    prices,
    volume,
)

_DEFAULT_MONITOR = volume.VolumeMonitor()


def quality_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    enforce: bool = False,
) -> DataFrame:
    """Run the five quality rules on Bronze payments; alert on critical failures, or raise if `enforce` is set."""
    extract = Extract(spark, data_dir, output)
    gate_result = gate.run_gate(extract.warehouse, extract.read("bronze_payments"))
    if enforce:
        gate_result.enforce()
    return gate_result.report.drop("checked_rows")


def feed_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily quality rule results for raw payment messages, before validation filters out any."""
    return feeds.daily_gate(Extract(spark, data_dir).messages("payment_messages"))


def table_constraint_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declared uniqueness, not-null, accepted-value and relationship tests on the stored tables."""
    extract = Extract(spark, data_dir)
    table_names = ("bronze_payments", "bronze_prices", "tickers", "risk_versions")
    return constraints.build_constraint_report(
        {name: extract.read(name) for name in table_names}
    )


def freshness_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    now: datetime = datetime(2026, 5, 11, 0, 15, tzinfo=UTC),
    limit_minutes: float = freshness.PAYMENT_LIMIT_MINUTES,
) -> DataFrame:
    """Report the time since the last payment was ingested, and alert if ingestion has stalled."""
    extract = Extract(spark, data_dir, output)
    return freshness.monitor_freshness(
        extract.warehouse, extract.read("bronze_payments"), now, limit_minutes
    )


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = datetime(2026, 5, 11, 0, 5, tzinfo=UTC),
    payment_limit_minutes: float = freshness.PAYMENT_LIMIT_MINUTES,
    price_limit_minutes: float = freshness.PRICE_LIMIT_MINUTES,
) -> DataFrame:
    """Check freshness per channel and per listed ticker to detect individual stale sources."""
    extract = Extract(spark, data_dir)
    source_dfs = map(extract.read, ("bronze_payments", "bronze_prices", "tickers"))
    return freshness.check_freshness_by_source(
        *source_dfs, now, payment_limit_minutes, price_limit_minutes
    )


def ingestion_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List historical gaps in payment ingestion longer than ten minutes."""
    return freshness.find_outages(Extract(spark, data_dir).read("bronze_payments"))


def late_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List payments first ingested into Bronze more than ten minutes after their event time."""
    return freshness.find_late_arrivals(
        Extract(spark, data_dir).read("bronze_payments")
    )


def watermark_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the payment count, amount and anomalies dropped at watermark delays from one minute to one day."""
    return freshness.watermark_losses(Extract(spark, data_dir).read("bronze_payments"))


def volume_anomaly_check(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    monitor: volume.VolumeMonitor = _DEFAULT_MONITOR,
) -> DataFrame:
    """Compare each weekday's latest row count with its baseline, and alert beyond two standard deviations."""
    extract = Extract(spark, data_dir, output)
    return monitor.check(extract.warehouse, extract.payments())


def volume_anomaly_history(
    spark: SparkSession,
    data_dir: str,
    *,
    monitor: volume.VolumeMonitor = _DEFAULT_MONITOR,
) -> DataFrame:
    """Backtest the volume check by scoring every day against its own same-weekday baseline."""
    return monitor.history(Extract(spark, data_dir).payments())


def volume_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    monitor: volume.VolumeMonitor = _DEFAULT_MONITOR,
) -> DataFrame:
    """Build an alert record for each anomalous day, with its expected range, deviation and recent counts."""
    return monitor.alerts(Extract(spark, data_dir).payments())


def silent_days(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = date(2026, 1, 5),
    last: date = date(2026, 5, 10),
) -> DataFrame:
    """List zero-volume days, which the volume check skips, with the average payment count for that weekday."""
    return _DEFAULT_MONITOR.silent_days(
        Extract(spark, data_dir).payments(), first, last
    )


def weekday_baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly seasonality and compare alert counts for non-seasonal and same-weekday baselines."""
    return _DEFAULT_MONITOR.compare_baselines(Extract(spark, data_dir).payments())


def segment_metric_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the daily count and total amount per category and channel against their same-weekday baselines."""
    return _DEFAULT_MONITOR.by_segment(Extract(spark, data_dir).payments())


def volume_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = date(2026, 4, 27),
    days: int = 14,
) -> DataFrame:
    """Forecast daily payment counts per channel from weekly seasonality and trend, alongside the actual counts."""
    return volume.forecast_daily_counts(
        Extract(spark, data_dir).payments(), first, days
    )


def feed_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the daily null rate of every required field in both feeds, and flag anomalous days."""
    extract = Extract(spark, data_dir)
    payment_rates_df = feeds.compute_null_rates(
        PAYMENT_FEED, extract.messages("payment_messages")
    )
    return payment_rates_df.unionByName(
        feeds.compute_null_rates(PRICE_FEED, extract.messages("price_messages"))
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field and JSON type observed in either feed to detect new fields and type changes."""
    extract = Extract(spark, data_dir)
    payment_drift_df = feeds.profile_schema_drift(
        PAYMENT_FEED, extract.messages("payment_messages")
    )
    return payment_drift_df.unionByName(
        feeds.profile_schema_drift(PRICE_FEED, extract.messages("price_messages"))
    )


def quarantine_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected records per day, topic and reason, distinguishing new records from retry duplicates."""
    return feeds.compute_reject_trends(
        Extract(spark, data_dir).read("bronze_quarantine")
    )


def price_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invalid Silver price bars, with one row per violated rule."""
    return prices.find_invalid_bars(
        silver.prices(Extract(spark, data_dir).read("bronze_prices"))
    )


def stray_price_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List Silver closes at least 5x above or below both adjacent closes; each outlier distorts four returns."""
    return prices.find_outlier_closes(
        silver.prices(Extract(spark, data_dir).read("bronze_prices"))
    )


def missing_price_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing trading days for each listed ticker; these gaps silently extend its return windows."""
    extract = Extract(spark, data_dir)
    return prices.find_missing_days(
        extract.read("bronze_prices"), extract.read("tickers")
    )


def price_feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the latency from the scheduled fetch to price ingestion for each trading day."""
    return prices.compute_fetch_latency(Extract(spark, data_dir).read("bronze_prices"))


def masking_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Bronze rows with unmasked PII per ingestion run, including rows incorrectly flagged as masked."""
    return audit.audit_masking_by_run(Extract(spark, data_dir).read("bronze_payments"))


def payment_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each Gold payment to its source run and batch, and to its first ingestion."""
    return audit.lineage(Extract(spark, data_dir).read("bronze_payments"))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile Bronze and Silver row counts and amounts per event date, counting superseded and unmasked rows."""
    return audit.reconcile_bronze_to_silver(
        Extract(spark, data_dir).read("bronze_payments")
    )


def silver_snapshot_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    old: datetime = datetime(2026, 3, 1, tzinfo=UTC),
    new: datetime = datetime(2026, 4, 1, tzinfo=UTC),
) -> DataFrame:
    """List Silver payments added, removed or changed between two point-in-time snapshots."""
    return audit.diff_silver_snapshots(
        Extract(spark, data_dir).read("bronze_payments"), old, new
    )


def approx_active_senders(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Store daily sender sketches and use them to estimate distinct senders over 1-, 7- and 30-day windows."""
    extract = Extract(spark, data_dir, output)
    sketch_table = extract.warehouse[estimates.SENDER_SKETCHES]
    sketch_table.replace(
        estimates.build_daily_sender_sketches(extract.read("bronze_payments"))
    )
    return estimates.estimate_active_senders(sketch_table.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per category and channel, as a basis for limits and thresholds."""
    return estimates.estimate_amount_quantiles(Extract(spark, data_dir).payments())


def approx_ingestion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of Bronze ingestion lag to assess how much data a watermark would drop."""
    return estimates.estimate_ingestion_lag(
        Extract(spark, data_dir).read("bronze_payments")
    )


def approx_hot_senders(
    spark: SparkSession, data_dir: str, *, salt: str = DEMO_SALT
) -> DataFrame:
    """Find senders that account for at least 1% of the payment topic (hot keys), without counting every sender."""
    return estimates.find_hot_keys(
        Extract(spark, data_dir).read("payment_messages"), salt
    )
