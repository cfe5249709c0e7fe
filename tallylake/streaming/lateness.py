"""Late data handling for the payment stream: on-time filtering, high-water mark tracking and late payment routing."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from tallylake.functions.clock import seconds_between
from tallylake.ingest.feeds import PAYMENT_FEED
from tallylake.ingest.payments import mask_personal_data
from tallylake.operators.running import (
    RunningMeasure,
    with_running_aggregates,
    with_quantile_slices,
)
from tallylake.sources.scratch import cached
from tallylake.sources.table import Batch, Table, TableSpec, by_date_of
from tallylake.sources.topics import with_log_position
from tallylake.sources.warehouse import Warehouse
from tallylake.streaming.runner import EVERY_30_SECONDS, Trigger, start_stream
from tallylake.tables import LATE_AFTER_SECONDS, MASKED_PAYMENT_SCHEMA

_ROUTED_COLUMNS = f"message_id bigint not null, {MASKED_PAYMENT_SCHEMA}, high_water timestamp, seconds_behind double"

ON_TIME_PAYMENTS = TableSpec(
    "live.on_time_payments",
    _ROUTED_COLUMNS,
    by_date_of("event_timestamp"),
    "batch_id bigint",
)
LATE_PAYMENTS = TableSpec(
    "live.late_payments",
    _ROUTED_COLUMNS,
    by_date_of("event_timestamp"),
    "batch_id bigint",
)
HIGH_WATER_MARKS = TableSpec(
    "state.high_water", "batch_id bigint not null, micros bigint not null"
)


def filter_on_time_payments(
    messages: DataFrame, limit_seconds: int = LATE_AFTER_SECONDS
) -> DataFrame:
    """Return the valid payment messages that reached the topic within ``limit_seconds`` of their event time."""
    return PAYMENT_FEED.valid(messages).filter(
        seconds_between("event_timestamp", "arrived_at") <= limit_seconds
    )


@dataclass(frozen=True)
class HighWaterMarkTracker:
    """Tracks the maximum ``time`` seen before each message, persisting it across batches in the ``marks`` table."""

    marks: Table
    time: Column

    def advance(
        self, payments: DataFrame, batch: Batch
    ) -> tuple[DataFrame, Column, Column]:
        """Persist the batch's high-water mark. Return its payments and the marks before and after the batch.

        Adds the columns ``high_water``, ``seconds_behind`` (lag behind the mark) and ``slice`` (quantile in the batch).
        """
        prev_marks_df = self.marks.read().filter(col("batch_id") < batch.number)
        prev_batch_id, prev_micros = prev_marks_df.agg(
            F.max("batch_id"), F.max("micros")
        ).first()
        prev_mark = timestamp_micros(lit(prev_micros).cast("bigint"))
        new_micros = payments.agg(
            unix_micros(greatest(F.max(self.time), prev_mark))
        ).first()[0]
        # Keep the previous mark too, in case this batch is retried.
        marks = [
            mark
            for mark in ((prev_batch_id, prev_micros), (batch.number, new_micros))
            if None not in mark
        ]
        self.marks.replace(
            self.marks.spark.sql(f"VALUES {', '.join(map(str, marks))}").toDF(
                *self.marks.columns
            )
        )
        sliced_df = with_quantile_slices(payments, "log_position", "slice")
        marked_df = (
            with_running_aggregates(
                sliced_df,
                [],
                ["log_position"],
                "slice",
                {"mark": RunningMeasure(F.max, self.time)},
                strictly_before=True,
            )
            .withColumn("high_water", greatest("mark", prev_mark))
            .withColumn(
                "seconds_behind", seconds_between("event_timestamp", "high_water")
            )
        )
        return marked_df.drop("mark"), prev_mark, timestamp_micros(lit(new_micros))


def start_late_routing(
    warehouse: Warehouse,
    messages: DataFrame,
    salt: str,
    trigger: Trigger = EVERY_30_SECONDS,
    limit_seconds: int = LATE_AFTER_SECONDS,
) -> StreamingQuery:
    """Mask valid payments and route those more than ``limit_seconds`` behind the high-water mark to the late table.

    All others go to the on-time table. Unlike a watermark, which advances only between micro-batches, the
    high-water mark advances with every message, so routing is independent of batch boundaries.
    """
    tracker = HighWaterMarkTracker(warehouse[HIGH_WATER_MARKS], col("event_timestamp"))

    def process_batch(payments: DataFrame, batch: Batch) -> None:
        with cached(tracker.advance(payments, batch)[0]) as marked_df:
            is_late = coalesce(col("seconds_behind") > limit_seconds, lit(False))
            warehouse[LATE_PAYMENTS].append_once(
                marked_df.filter(is_late), batch, ["message_id"]
            )
            warehouse[ON_TIME_PAYMENTS].append_once(
                marked_df.filter(~is_late), batch, ["message_id"]
            )

    masked_df = mask_personal_data(
        PAYMENT_FEED.valid(with_log_position(messages)), salt
    )
    return start_stream(warehouse, "late_routing", masked_df, process_batch, trigger)
