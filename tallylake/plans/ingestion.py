"""Jobs that ingest messages into Bronze, quarantine invalid records, and republish stored rows to a topic."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, from_json, lit

from tallylake.ingest import payments, prices, publish
from tallylake.ingest.feeds import PAYMENT_FEED, PRICE_FEED, Feed
from tallylake.ingest.quarantine import quarantine_records, quarantine_rejects
from tallylake.ingest.run import Run
from tallylake.plans.extract import DEMO_SALT, Extract
from tallylake.quality.gate import AMOUNT_RANGE, CATEGORY
from tallylake.sources.scratch import cached
from tallylake.sources.sinks import FolderSink
from tallylake.streaming.ingestion import (
    ingest_feeds,
    start_payment_ingestion,
    start_price_ingestion,
)
from tallylake.streaming.runner import AVAILABLE_NOW, await_all
from tallylake.tables import (
    BRONZE_PAYMENTS,
    BRONZE_PRICES,
    QUARANTINE,
    SENDER_HASH_COLUMN,
)


def ingest_payments_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    salt: str = DEMO_SALT,
) -> DataFrame:
    """Validate, mask and stream the payment log into Bronze, quarantining invalid messages; return Bronze."""
    extract = Extract(spark, data_dir, output)
    messages = extract.stream("payment_messages")
    await_all(
        start_payment_ingestion(extract.warehouse, messages, salt, Run(), AVAILABLE_NOW)
    )
    return extract.warehouse[BRONZE_PAYMENTS].read()


def ingest_prices_stream(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Stream the price log into Bronze, upserting the latest message for each bar; return the table."""
    extract = Extract(spark, data_dir, output)
    table = extract.stored("bronze_prices")
    await_all(
        start_price_ingestion(
            extract.warehouse, extract.stream("price_messages"), Run(), AVAILABLE_NOW
        )
    )
    return table.read()


def ingest_prices_overwrite(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load the price log as one batch, overwriting whole trading days and then applying corrections."""
    extract = Extract(spark, data_dir, output)
    table = extract.stored("bronze_prices")
    with cached(PRICE_FEED.triage(extract.messages("price_messages"))) as validated_df:
        prices.reload_trading_days(
            extract.warehouse, validated_df, Run(), extract.whole_log("price_messages")
        )
    return table.read()


def ingest_both_feeds(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    salt: str = DEMO_SALT,
) -> DataFrame:
    """Run the payment and price streams concurrently and return row counts per table and topic."""
    extract = Extract(spark, data_dir, output)
    warehouse = extract.warehouse
    ingest_feeds(
        warehouse,
        extract.stream("payment_messages"),
        extract.stream("price_messages"),
        salt,
        AVAILABLE_NOW,
    )

    def count_rows(df: DataFrame, table_name: str, feed: Feed) -> DataFrame:
        labels = lit(table_name).alias("table_name"), lit(feed.topic).alias(
            "source_topic"
        )
        return df.agg(*labels, count("*").alias("row_count"))

    counts = count_rows(
        warehouse[BRONZE_PAYMENTS].read(), "bronze_payments", PAYMENT_FEED
    )
    counts = counts.union(
        count_rows(warehouse[BRONZE_PRICES].read(), "bronze_prices", PRICE_FEED)
    )
    for feed in (PAYMENT_FEED, PRICE_FEED):
        rejected_df = (
            warehouse[QUARANTINE].read().filter(col("source_topic") == feed.topic)
        )
        counts = counts.union(count_rows(rejected_df, "bronze_quarantine", feed))
    return counts


def payment_quarantine(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Quarantine each invalid payment message with its raw payload and the first validation rule it fails."""
    return _read_quarantined(
        Extract(spark, data_dir, output), PAYMENT_FEED, "payment_messages"
    )


def price_quarantine(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Quarantine each invalid price message with its raw payload and the first validation rule it fails."""
    return _read_quarantined(
        Extract(spark, data_dir, output), PRICE_FEED, "price_messages"
    )


def quarantine_failed_records(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Copy Bronze rows that fail a soft data quality rule to quarantine, as JSON with the rejection reason."""
    extract = Extract(spark, data_dir, output)
    run = Run()
    for rule in (AMOUNT_RANGE, CATEGORY):
        failed_df = extract.read("bronze_payments").filter(rule.condition)
        quarantine_records(
            extract.warehouse, failed_df, rule.phrase, run, PAYMENT_FEED.topic
        )
    transaction_id = from_json("original_record", "transaction_id string")[
        "transaction_id"
    ]
    return (
        extract.warehouse[QUARANTINE]
        .read()
        .select(transaction_id.alias("transaction_id"), "*")
    )


def quarantine_replay(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    salt: str = DEMO_SALT,
) -> DataFrame:
    """Replay quarantined payments that are valid and missing from Bronze; return the recovered rows."""
    extract = Extract(spark, data_dir, output)
    extract.stored("bronze_payments")
    extract.stored("bronze_quarantine")
    return payments.replay_quarantine(extract.warehouse, salt, Run()).select(
        "transaction_id",
        SENDER_HASH_COLUMN,
        "sender_account_masked",
        "receiver_account_masked",
        "amount_thb",
        "event_timestamp",
        "rejected_at",
    )


def mask_payment_pii(
    spark: SparkSession, data_dir: str, *, salt: str = DEMO_SALT
) -> DataFrame:
    """Return the hashed national ID and masked account numbers of every payment message, valid or not."""
    pii_fields = dict.fromkeys(
        ["sender_national_id", "sender_account", "receiver_account"], "string"
    )
    parsed_df = replace(PAYMENT_FEED, fields=pii_fields).read(
        Extract(spark, data_dir).messages("payment_messages")
    )
    masked_df = payments.mask_personal_data(parsed_df, salt)
    return masked_df.select(
        "message_id",
        SENDER_HASH_COLUMN,
        "sender_account_masked",
        "receiver_account_masked",
    )


def merge_price_corrections(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert the price log's corrections into Bronze, ignoring regular bars; return the table."""
    extract = Extract(spark, data_dir, output)
    table = extract.stored("bronze_prices")
    prices.merge_corrections(
        extract.warehouse, PRICE_FEED.valid(extract.messages("price_messages"))
    )
    return table.read()


def price_merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bars with multiple corrections in the price log, and whether those corrections conflict."""
    extract = Extract(spark, data_dir)
    bars = PRICE_FEED.valid(extract.messages("price_messages"))
    return prices.find_conflicting_corrections(bars, extract.read("bronze_prices"))


def publish_payment_messages(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish Silver payments as JSON messages keyed and ordered by sender, then read them back from the sink."""
    extract = Extract(spark, data_dir, output)
    sink = _create_sink(extract, PAYMENT_FEED)
    publish.publish_payments(extract.payments(), sink)
    return publish.read_published_payments(sink.read_in_key_order(spark)).select(
        "transaction_id",
        "message_key",
        "key_position",
        "payload",
        "amount_thb",
        "merchant_category",
        "event_timestamp",
        "anomaly_type",
    )


def publish_price_messages(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish Bronze prices in the price feed's message format, then read them back from the sink."""
    extract = Extract(spark, data_dir, output)
    sink = _create_sink(extract, PRICE_FEED)
    publish.publish_prices(extract.read("bronze_prices"), sink)
    return PRICE_FEED.validate(sink.read(spark)).select(*PRICE_FEED.fields, "payload")


def _read_quarantined(extract: Extract, feed: Feed, log_name: str) -> DataFrame:
    quarantine_rejects(
        extract.warehouse,
        feed,
        feed.validate(extract.messages(log_name)),
        Run(),
        extract.whole_log(log_name),
    )
    table = extract.warehouse[QUARANTINE]
    return (
        table.read(lineage=True)
        .filter(col("source_topic") == feed.topic)
        .select("message_id", *table.columns)
    )


def _create_sink(extract: Extract, feed: Feed) -> FolderSink:
    return FolderSink(f"{extract.warehouse.root}/topics/{feed.topic}/{Run().id}")
