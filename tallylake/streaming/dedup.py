"""Streaming deduplication of redelivered payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    greatest,
    inline,
    least,
    lit,
    struct,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tallylake.functions.clock import seconds_between
from tallylake.ingest.feeds import PAYMENT_FEED
from tallylake.ingest.payments import mask_personal_data
from tallylake.operators.joins import aggregate_for_skew_join
from tallylake.operators.running import RunningMeasure, with_running_aggregates
from tallylake.sources.scratch import cached
from tallylake.sources.table import Batch, TableSpec, by_date_of
from tallylake.sources.topics import with_log_position
from tallylake.sources.warehouse import Warehouse
from tallylake.streaming.lateness import HIGH_WATER_MARKS, HighWaterMarkTracker
from tallylake.streaming.runner import EVERY_30_SECONDS, Trigger, start_stream
from tallylake.tables import LATE_AFTER_SECONDS, SENDER_HASH_COLUMN

_DELIVERY_COLUMNS = """transaction_id string not null, message_id bigint not null, sender_national_id_hash string not null,
    amount_thb double not null, event_timestamp timestamp not null"""

FIRST_DELIVERIES = TableSpec(
    "live.first_deliveries",
    _DELIVERY_COLUMNS,
    by_date_of("event_timestamp"),
    "batch_id bigint",
)
TIMELY_DELIVERIES = TableSpec(
    "live.timely_deliveries",
    _DELIVERY_COLUMNS,
    by_date_of("event_timestamp"),
    "batch_id bigint",
)
TIMELY_HIGH_WATER_MARKS = TableSpec("state.timely_high_water", HIGH_WATER_MARKS.columns)
OPEN_TRANSACTIONS = TableSpec(
    "state.open_transactions",
    "transaction_id string not null, event_timestamp timestamp not null, batch_id bigint not null",
)


def deduplicate_stream(payments: DataFrame, *columns: str) -> DataFrame:
    """Keep each transaction's first message, however late its duplicates arrive. Use with update output mode.

    ``dropDuplicates`` would keep an arbitrary duplicate within a micro-batch and shuffle all duplicates to
    one task. An aggregation picks the first in log order and combines duplicates before the shuffle. It emits
    a transaction in every batch that contains it, so the output is filtered to the first such batch.
    """
    order_cols = [
        name for name in ("log_position", "message_id") if name in payments.columns
    ]
    return (
        payments.withColumn("batch_time", current_timestamp())
        .groupBy("transaction_id")
        .agg(
            F.min(struct(*order_cols, *columns)).alias("first"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .filter("is_new")
        .select("transaction_id", inline(array("first")))
    )


def start_deduplication(
    warehouse: Warehouse,
    messages: DataFrame,
    salt: str,
    trigger: Trigger = EVERY_30_SECONDS,
) -> StreamingQuery:
    """Write only the first valid delivery of each transaction. State grows by one entry per transaction."""
    masked_df = mask_personal_data(PAYMENT_FEED.valid(messages), salt)

    def process_batch(payments: DataFrame, batch: Batch) -> None:
        warehouse[FIRST_DELIVERIES].append_once(payments, batch, ["transaction_id"])

    deduplicated_df = deduplicate_stream(
        masked_df, SENDER_HASH_COLUMN, "amount_thb", "event_timestamp"
    )
    return start_stream(
        warehouse, "deduplication", deduplicated_df, process_batch, trigger, "update"
    )


def start_bounded_deduplication(
    warehouse: Warehouse,
    messages: DataFrame,
    salt: str,
    trigger: Trigger = EVERY_30_SECONDS,
    watermark_seconds: int = LATE_AFTER_SECONDS,
) -> StreamingQuery:
    """Deduplicate payments with state bounded to ``watermark_seconds`` of event time.

    The trade-off is completeness. A payment that lags earlier messages by more than the watermark delay is dropped,
    and an id that reappears with a new event time after its earlier occurrences have expired is treated as new.
    Both checks are made per message, so the result does not depend on batch boundaries. Event time is capped at
    arrival time when advancing the high-water mark, so one future-dated payment cannot make all others look late.
    """
    output_table = warehouse[TIMELY_DELIVERIES]
    state_table = warehouse[OPEN_TRANSACTIONS]
    tracker = HighWaterMarkTracker(
        warehouse[TIMELY_HIGH_WATER_MARKS], least("event_timestamp", "arrived_at")
    )
    measures = {"last_seen": RunningMeasure(F.max, "event_timestamp")}

    def process_batch(payments: DataFrame, batch: Batch) -> None:
        state_df = state_table.read().filter(col("batch_id") < batch.number)
        seen_df = aggregate_for_skew_join(
            state_df, ["transaction_id"], F.max("event_timestamp").alias("remembered")
        )
        lateness_df, old_high_water, new_high_water = tracker.advance(payments, batch)
        with cached(
            lateness_df.filter(zeroifnull("seconds_behind") <= watermark_seconds)
        ) as on_time_df:
            deliveries_df = with_running_aggregates(
                on_time_df,
                ["transaction_id"],
                ["log_position"],
                "slice",
                measures,
                strictly_before=True,
            )
            age = seconds_between(greatest("last_seen", "remembered"), "high_water")
            new_df = deliveries_df.join(seen_df, "transaction_id", "left").filter(
                age.isNull() | (age > watermark_seconds)
            )
            output_table.append_once(new_df, batch, ["message_id"])
            # Retain state that was unexpired before this batch until the next one, in case this batch is replayed.
            retained_df = state_df.filter(
                seconds_between("event_timestamp", old_high_water) <= watermark_seconds
            )
            new_state_df = on_time_df.filter(
                seconds_between("event_timestamp", new_high_water) <= watermark_seconds
            )
            new_state_df = new_state_df.groupBy("transaction_id").agg(
                F.max("event_timestamp"), lit(batch.number)
            )
            state_table.replace(retained_df.union(new_state_df))

    masked_df = mask_personal_data(
        PAYMENT_FEED.valid(with_log_position(messages)), salt
    )
    stream_df = masked_df.select(*output_table.columns, "log_position", "arrived_at")
    return start_stream(
        warehouse, "timely_deliveries", stream_df, process_batch, trigger
    )
