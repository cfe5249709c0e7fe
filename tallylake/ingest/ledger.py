"""Offset reconciliation for partitioned topics: tracks the outcome of every consumed message."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tallylake.functions.masking import salted_hash
from tallylake.ingest.feeds import PAYMENT_FEED, PRICE_FEED, Feed
from tallylake.sources.table import (
    Batch,
    Table,
    TableSpec,
    by_date_of,
    run_with_retries,
)
from tallylake.sources.warehouse import Warehouse
from tallylake.tables import (
    BRONZE_PAYMENTS,
    BRONZE_PRICES,
    DELIVERY_METADATA_SCHEMA,
    QUARANTINE,
)

_OFFSET_COLUMNS = """source_topic string not null, partition_id int not null, message_offset bigint not null,
    arrived_at timestamp not null, key_hash string"""

OFFSETS_READ = TableSpec(
    "state.offsets_read",
    f"{_OFFSET_COLUMNS}, is_valid boolean not null",
    by_date_of("arrived_at"),
    DELIVERY_METADATA_SCHEMA,
)
LEDGER = TableSpec(
    "ops.feed_ledger",
    f"{_OFFSET_COLUMNS}, outcome string not null",
    by_date_of("arrived_at"),
)


def log_offsets(
    warehouse: Warehouse,
    feed: Feed,
    validated_df: DataFrame,
    batch: Batch,
    salt: str | None = None,
) -> None:
    """Record each message's partition and offset if the topic is partitioned. Keys are hashed, or null without a salt."""
    if "partition_id" not in validated_df.columns:
        return
    metadata_columns = {
        "source_topic": lit(feed.topic),
        "key_hash": salted_hash("message_key", salt) if salt else lit(None),
        "is_valid": col("rejection_reason").isNull(),
    }
    warehouse[OFFSETS_READ].append_once(
        validated_df.withColumns(metadata_columns),
        batch,
        ["source_topic", "message_id"],
    )


def rebuild_ledger(warehouse: Warehouse) -> Table:
    """Rebuild the ledger by reconciling every consumed offset against the current Bronze and quarantine tables.

    ``outcome`` is one of stored, quarantined, superseded (a price bar replaced by a later one) or missing.
    Messages should only be missing after an erasure or a quarantine replay.
    """
    join_keys = ["source_topic", "source_id", "message_id"]

    def read_outcomes(spec: TableSpec, topic: str | None, outcome: str) -> DataFrame:
        df = warehouse[spec].settled(lineage=True).dropna(subset="message_id")
        df = df.withColumn("source_topic", lit(topic)) if topic else df
        return df.select(*join_keys, lit(outcome).alias("outcome"))

    def rebuild() -> None:
        outcomes_df = (
            read_outcomes(BRONZE_PAYMENTS, PAYMENT_FEED.topic, "stored")
            .union(read_outcomes(BRONZE_PRICES, PRICE_FEED.topic, "stored"))
            .union(read_outcomes(QUARANTINE, None, "quarantined"))
        )
        is_valid_bar = col("is_valid") & (col("source_topic") == PRICE_FEED.topic)
        outcome = coalesce(
            "outcome", when(is_valid_bar, "superseded").otherwise("missing")
        )
        offsets_df = warehouse[OFFSETS_READ].settled(lineage=True)
        warehouse[LEDGER].replace(
            offsets_df.join(outcomes_df, join_keys, "left").withColumn(
                "outcome", outcome
            )
        )

    run_with_retries(rebuild)
    return warehouse[LEDGER]
