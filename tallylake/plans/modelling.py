"""Jobs that build and update the Silver and Gold tables, and report on them."""

from collections.abc import Collection, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tallylake.functions.risk import DEFAULT_THRESHOLDS, RiskThresholds
from tallylake.ingest.run import Run
from tallylake.models import gold, incremental, reports, risk_history, segments, silver
from tallylake.models.refresh import LAYERS, ModelRefresher
from tallylake.plans.extract import DEMO_SALT, Extract
from tallylake.sources.scratch import materialize
from tallylake.streaming.ingestion import start_payment_ingestion, start_price_ingestion
from tallylake.streaming.runner import AVAILABLE_NOW, await_all
from tallylake.tables import (
    DIM_RISK_HISTORY,
    FCT_PAYMENTS,
    SENDER_HASH_COLUMN,
    SILVER_PAYMENTS,
)

_APRIL_START = datetime(2026, 4, 1, tzinfo=UTC)
_MAY_START = datetime(2026, 5, 1, tzinfo=UTC)


def silver_payments(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build Silver payments: the latest record for each transaction, provided its PII is masked."""
    extract = Extract(spark, data_dir, output)
    return (
        ModelRefresher(extract.warehouse)
        .silver_payments(extract.read("bronze_payments"))
        .read()
    )


def silver_customers(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build Silver customers: each sender's mean amount, payment count, and first and last payment times."""
    extract = Extract(spark, data_dir, output)
    return ModelRefresher(extract.warehouse).silver_customers(extract.payments()).read()


def silver_prices(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build Silver prices: the latest bar per ticker and trade date, unless that bar is a correction."""
    extract = Extract(spark, data_dir, output)
    return (
        ModelRefresher(extract.warehouse)
        .silver_prices(extract.read("bronze_prices"))
        .read()
    )


def dim_customer_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    thresholds: RiskThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Build the customer dimension: one open-ended risk tier per customer, based on all their payments."""
    extract = Extract(spark, data_dir, output)
    return (
        ModelRefresher(extract.warehouse, thresholds)
        .dim_customer_risk(silver.aggregate_customers(extract.payments()))
        .read()
    )


def dim_ticker(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build the ticker dimension from the manually maintained company list."""
    extract = Extract(spark, data_dir, output)
    return ModelRefresher(extract.warehouse).dim_ticker(extract.read("tickers")).read()


def fct_payments(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    thresholds: RiskThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Build the payment fact table (Silver payments with the sender's risk tier) and its upstream tables."""
    extract = Extract(spark, data_dir, output)
    return (
        ModelRefresher(extract.warehouse, thresholds)
        .payments_to_gold(extract.read("bronze_payments"))
        .read()
    )


def fct_daily_returns(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build the returns fact table (listed tickers' closes with 7- and 30-bar returns) and its upstream tables."""
    extract = Extract(spark, data_dir, output)
    return (
        ModelRefresher(extract.warehouse)
        .prices_to_gold(extract.read("bronze_prices"), extract.read("tickers"))
        .read()
    )


def hourly_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    layers: Collection[str] = LAYERS,
) -> DataFrame:
    """Rebuild Silver, then Gold, then run the quality gate; return each step's row count and pass/fail status."""
    extract = Extract(spark, data_dir, output)
    refresher = ModelRefresher(extract.warehouse)
    refresher.run(
        extract.read("bronze_payments"),
        extract.read("bronze_prices"),
        extract.read("tickers"),
        layers,
    )
    return refresher.summary()


def payment_feed_to_gold(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    salt: str = DEMO_SALT,
) -> DataFrame:
    """Stream the payment log into existing Bronze and rebuild the fact table, flagging the rows from this run."""
    extract = Extract(spark, data_dir, output)
    bronze = extract.stored("bronze_payments")
    run = Run.after(bronze.read())
    await_all(
        start_payment_ingestion(
            extract.warehouse,
            extract.stream("payment_messages"),
            salt,
            run,
            AVAILABLE_NOW,
        )
    )
    fact_df = (
        ModelRefresher(extract.warehouse)
        .payments_to_gold(bronze.read(lineage=True), by_date=True)
        .read()
    )
    from_feed = (col("run_id") == run.id).alias("from_feed")
    return fact_df.select(
        "transaction_id",
        SENDER_HASH_COLUMN,
        "amount_thb",
        "event_timestamp",
        from_feed,
        "risk_tier",
    )


def price_feed_to_gold(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Stream the price log into existing Bronze and rebuild the returns fact table."""
    extract = Extract(spark, data_dir, output)
    bronze = extract.stored("bronze_prices")
    await_all(
        start_price_ingestion(
            extract.warehouse, extract.stream("price_messages"), Run(), AVAILABLE_NOW
        )
    )
    return (
        ModelRefresher(extract.warehouse)
        .prices_to_gold(bronze.read(), extract.read("tickers"))
        .read()
    )


def incremental_silver_payments(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    cuts: Sequence[datetime] = (_APRIL_START, _MAY_START),
) -> DataFrame:
    """Build Silver payments by merging Bronze incrementally, split at the ingestion-time cutoffs in ``cuts``."""
    extract = Extract(spark, data_dir, output)
    updater = incremental.IncrementalSilver(extract.warehouse)
    for cutoff in (*cuts, None):
        updater.advance(extract.read("bronze_payments"), cutoff)
    return extract.warehouse[SILVER_PAYMENTS].read()


def incremental_customer_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    cut: datetime = _APRIL_START,
) -> DataFrame:
    """Build customer profiles up to ``cut``, merge in the later rows, and return previous and current risk tiers."""
    extract = Extract(spark, data_dir, output)
    updater = incremental.IncrementalSilver(extract.warehouse, keep_profiles=True)
    profiles = extract.warehouse[incremental.CUSTOMER_PROFILES]
    updater.advance(extract.read("bronze_payments"), cut)
    previous_tiers = materialize(
        profiles.read().select(
            "customer_hash", col("risk_tier").alias("previous_risk_tier")
        )
    )
    updater.advance(extract.read("bronze_payments"))
    return (
        profiles.read()
        .drop("total_amount_thb", "ingested_through")
        .join(previous_tiers, "customer_hash", "left")
    )


def backfill_fct_payments(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    built_at: datetime = _APRIL_START,
    first: date = date(2026, 3, 1),
    last: date = date(2026, 3, 31),
) -> DataFrame:
    """Backfill a range of event dates in the payment fact table, first building it as of ``built_at`` if empty."""
    extract = Extract(spark, data_dir, output)
    bronze_df = extract.read("bronze_payments")
    fact_table = extract.warehouse[FCT_PAYMENTS]
    if not fact_table.partitions():
        fact_table.replace(
            incremental.build_payment_fact_from_bronze(
                bronze_df.filter(col("ingestion_timestamp") < built_at)
            )
        )
    incremental.backfill_payment_fact(extract.warehouse, bronze_df, first, last)
    return fact_table.read().select(
        "transaction_id",
        "event_date",
        SENDER_HASH_COLUMN,
        "amount_thb",
        "ingestion_timestamp",
        "risk_tier",
    )


def risk_tier_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 dimension of each customer's risk tiers and their validity intervals."""
    extract = Extract(spark, data_dir, output)
    table = extract.warehouse[DIM_RISK_HISTORY]
    table.replace(risk_history.build_tier_history(extract.payments()))
    return table.read()


def risk_tier_migration(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Count monthly transitions between risk tiers, to reveal drift and thresholds that cause tier flapping."""
    return risk_history.summarize_tier_migration(
        risk_tier_history(spark, data_dir, output=output)
    )


def merge_risk_versions(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    at: datetime = datetime(2026, 5, 11, tzinfo=UTC),
) -> DataFrame:
    """Merge current tiers into the stored risk history; new versions are returned with a null ``stored_version_id``."""
    extract = Extract(spark, data_dir, output)
    table = extract.stored("risk_versions")
    current_tiers = gold.build_customer_risk(
        silver.aggregate_customers(extract.payments())
    )
    first_new_id = risk_history.merge_current_tiers(
        extract.warehouse, current_tiers, at
    )
    stored_id = when(col("version_id") < first_new_id, col("version_id"))
    return table.read().select(stored_id.alias("stored_version_id"), *table.columns[1:])


def payments_point_in_time_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each payment to its sender's risk tier as of the payment's event time."""
    extract = Extract(spark, data_dir)
    payments = extract.payments().select(
        "transaction_id", SENDER_HASH_COLUMN, "event_timestamp"
    )
    return risk_history.join_tier_as_of_payment(payments, extract.read("risk_versions"))


def risk_versions_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose stored risk history would duplicate or drop fact rows in a point-in-time join."""
    return risk_history.find_invalid_histories(
        Extract(spark, data_dir).read("risk_versions")
    )


def daily_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise payments, senders, amounts and anomalies by day, risk tier, category and channel."""
    return reports.daily_risk_summary(Extract(spark, data_dir).payments())


def sector_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean returns and the top-performing ticker per trading day, sector and size tier."""
    extract = Extract(spark, data_dir)
    bars = silver.prices(extract.read("bronze_prices"))
    return reports.sector_returns(
        gold.build_daily_returns(bars, extract.read("tickers"))
    )


def corrected_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare returns that include corrected bars with the standard returns, which exclude them."""
    extract = Extract(spark, data_dir)
    return reports.returns_with_corrections(
        extract.read("bronze_prices"), extract.read("tickers")
    )


def customer_segments(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Cluster customers into five segments by payment count and mean amount; save the model and return assignments."""
    extract = Extract(spark, data_dir, output)
    profiles = silver.aggregate_customers(extract.payments()).withColumnRenamed(
        SENDER_HASH_COLUMN, "customer_hash"
    )
    customers = materialize(
        profiles.select("customer_hash", "transaction_count", "avg_amount_thb")
    )
    if customers.isEmpty():
        return customers.withColumn("segment", lit(None).cast("int"))
    model = segments.fit_segment_model(customers)
    extract.warehouse.save_model("customer_segments", model)
    return segments.assign_segments(model, customers)
