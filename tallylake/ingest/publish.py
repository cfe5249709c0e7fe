"""Publishing of stored rows to a topic, for downstream consumers or ingestion replay."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json
from pyspark.sql.types import StructType

from tallylake.functions import payload
from tallylake.ingest.feeds import PRICE_FEED
from tallylake.sources.sinks import MessageSink
from tallylake.tables import SENDER_HASH_COLUMN, SILVER_PAYMENTS

PUBLISHED_PAYMENT_FIELDS = (
    "transaction_id",
    SENDER_HASH_COLUMN,
    "sender_account_masked",
    "receiver_account_masked",
    "amount_thb",
    "merchant_category",
    "channel",
    "event_timestamp",
    "is_anomaly",
    "anomaly_type",
)


def publish_payments(payments: DataFrame, sink: MessageSink) -> None:
    """Publish masked payments keyed by sender, so each sender's payments share a partition in event-time order."""
    sink.send(
        payments,
        payload.encode(*PUBLISHED_PAYMENT_FIELDS),
        SENDER_HASH_COLUMN,
        ["event_timestamp", "transaction_id"],
    )


def publish_prices(bars: DataFrame, sink: MessageSink) -> None:
    """Publish bars and corrections without a message key, in the format that price ingestion expects."""
    sink.send(bars, payload.encode(*PRICE_FEED.fields))


def read_published_payments(messages: DataFrame) -> DataFrame:
    """Parse each ``payload`` written by :func:`publish_payments` and add its fields as columns."""
    silver_schema = SILVER_PAYMENTS.schema
    fields = from_json(
        "payload",
        StructType([silver_schema[name] for name in PUBLISHED_PAYMENT_FIELDS]),
    )
    return messages.withColumn("fields", fields).select(*messages.columns, "fields.*")
