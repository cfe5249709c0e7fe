"""Streaming window totals and feed health metrics. Each micro-batch merges its aggregates into a table.

Windows are never closed, so a message is counted no matter how far its topic partition lags behind the others.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from tallylake.functions.clock import MINUTE, seconds_between, time_bucket_start
from tallylake.ingest.feeds import PAYMENT_FEED, PRICE_FEED, Feed
from tallylake.sources.table import Batch, Table, TableSpec, by_date_of
from tallylake.sources.warehouse import Warehouse
from tallylake.streaming.lateness import filter_on_time_payments
from tallylake.streaming.runner import EVERY_30_SECONDS, Trigger, start_stream
from tallylake.tables import LATE_AFTER_SECONDS

WINDOW_TOTALS = TableSpec(
    "live.window_totals",
    """window_start timestamp not null, channel string not null, payment_count bigint not null,
    total_amount_thb double not null, anomaly_count bigint not null""",
    by_date_of("window_start"),
    lineage="last_batch string",
)
FEED_HEALTH = TableSpec(
    "live.feed_health",
    """source_topic string not null, hour_start timestamp not null, message_count bigint not null,
    rejected_count bigint not null, late_count bigint not null, max_delay_seconds double""",
    by_date_of("hour_start"),
    lineage="last_batch string",
)


def start_window_totals(
    warehouse: Warehouse,
    messages: DataFrame,
    trigger: Trigger = EVERY_30_SECONDS,
    window_seconds: int = 10 * MINUTE,
) -> StreamingQuery:
    """Maintain the count, total amount and anomaly count of on-time payments per channel and event-time window."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        _accumulate_idempotently(
            warehouse[WINDOW_TOTALS], batch_df, batch, ["window_start", "channel"]
        )

    metrics_df = filter_on_time_payments(messages).select(
        time_bucket_start("event_timestamp", window_seconds).alias("window_start"),
        "channel",
        lit(1).alias("payment_count"),
        col("amount_thb").alias("total_amount_thb"),
        col("is_anomaly").cast("int").alias("anomaly_count"),
    )
    return start_stream(warehouse, "window_totals", metrics_df, process_batch, trigger)


def start_feed_health(
    warehouse: Warehouse,
    payment_messages: DataFrame,
    price_messages: DataFrame,
    trigger: Trigger = EVERY_30_SECONDS,
) -> StreamingQuery:
    """Maintain total, rejected and late message counts and the maximum delay per topic and arrival hour."""

    def get_message_metrics(feed: Feed, messages: DataFrame) -> DataFrame:
        is_valid = col("rejection_reason").isNull()
        delay = when(is_valid, seconds_between(feed.produced_at, "arrived_at"))
        return feed.validate(messages).select(
            lit(feed.topic).alias("source_topic"),
            time_bucket_start("arrived_at", 60 * MINUTE).alias("hour_start"),
            lit(1).alias("message_count"),
            (~is_valid).cast("int").alias("rejected_count"),
            when(delay > LATE_AFTER_SECONDS, 1).otherwise(0).alias("late_count"),
            delay.alias("max_delay_seconds"),
        )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        _accumulate_idempotently(
            warehouse[FEED_HEALTH],
            batch_df,
            batch,
            ["source_topic", "hour_start"],
            ["max_delay_seconds"],
        )

    metrics_df = get_message_metrics(PAYMENT_FEED, payment_messages).unionByName(
        get_message_metrics(PRICE_FEED, price_messages)
    )
    return start_stream(warehouse, "feed_health", metrics_df, process_batch, trigger)


def _accumulate_idempotently(
    table: Table,
    metrics_df: DataFrame,
    batch: Batch,
    keys: Sequence[str],
    max_columns: Sequence[str] = (),
) -> None:
    """Merge metrics into the stored aggregates by key. Rows record their last batch, so a retry doesn't double count."""
    batch_tag = lit(f"{batch.source}/{batch.number}")
    agg_exprs = [
        (F.max if name in max_columns else F.sum)(name).alias(name)
        for name in table.columns
        if name not in keys
    ]

    def merge_metrics(existing_df: DataFrame) -> DataFrame:
        batch_agg_df = metrics_df.groupBy(*keys).agg(
            *agg_exprs, lit(True).alias("is_new")
        )
        is_included = bool_or(col("last_batch").eqNullSafe(batch_tag)).over(
            Window.partitionBy(*keys)
        )
        return (
            existing_df.unionByName(batch_agg_df, allowMissingColumns=True)
            .withColumn("is_included", is_included)
            .filter("is_new IS NULL OR NOT is_included")
            .groupBy(*keys)
            .agg(*agg_exprs, batch_tag.alias("last_batch"))
        )

    table.rewrite(table.partitions_of(metrics_df), merge_metrics)
