"""Streaming alerts for the three fraud rules.

The velocity and dormancy rules store their state in tables partitioned by day. Each micro-batch
reads only the state for its own time ranges and senders, and updates their alerts immediately,
without waiting for a window to close.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bool_or,
    col,
    count_if,
    explode,
    expr,
    getbit,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    timestamp_seconds,
    unhex,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallylake.fraud.rules import (
    AMOUNT_SPIKE,
    DORMANT_SPIKE,
    VELOCITY_BURST,
    AmountSpike,
    DormantSpike,
    VelocityBurst,
)
from tallylake.functions.clock import floor_div, time_bucket_start, utc_date
from tallylake.functions.masking import salted_hash
from tallylake.ingest.feeds import PAYMENT_FEED
from tallylake.ingest.payments import mask_personal_data
from tallylake.operators.joins import aggregate_for_skew_join
from tallylake.sources.scratch import cached
from tallylake.sources.table import Batch, TableSpec, by_date_of
from tallylake.sources.warehouse import Warehouse
from tallylake.streaming.dedup import deduplicate_stream
from tallylake.streaming.lateness import filter_on_time_payments
from tallylake.streaming.runner import EVERY_30_SECONDS, Trigger, start_stream
from tallylake.tables import SENDER_HASH_COLUMN
from tallylake.upkeep.compaction import compact

AMOUNT_ALERTS = TableSpec(
    "live.amount_alerts",
    """message_id bigint not null, transaction_id string not null, sender_national_id_hash string not null,
    amount_thb double not null, avg_amount_thb double not null, transaction_count bigint not null,
    spike_ratio double not null""",
    by_date_of("arrived_at"),
    lineage="arrived_at timestamp, batch_id bigint",
)
VELOCITY_ALERTS = TableSpec(
    "live.velocity_alerts",
    """sender_national_id_hash string not null, window_start timestamp not null, payment_count bigint not null,
    receiver_count bigint not null""",
    by_date_of("window_start"),
)
DORMANT_ALERTS = TableSpec(
    "live.dormant_alerts",
    """sender_national_id_hash string not null, bucket_start timestamp not null, payment_count bigint not null,
    prior_count bigint not null""",
    by_date_of("bucket_start"),
)
RECENT_PAYMENTS = TableSpec(
    "state.recent_payments",
    """sender_national_id_hash string not null, step_start timestamp not null, transaction_id string not null,
    receiver_hash binary not null""",
    by_date_of("step_start"),
    lineage="batch_id bigint",
)
OPENING_BUCKETS = TableSpec(
    "state.opening_buckets",
    "sender_national_id_hash string not null, bucket_start timestamp not null, payment_count bigint not null",
    by_date_of("bucket_start"),
    lineage="batch_id bigint",
)

# Number of consecutive windows packed into one long bitmask, one bit per window.
_WINDOWS_PER_MASK = 62


def start_amount_alerts(
    warehouse: Warehouse,
    messages: DataFrame,
    customers: DataFrame,
    salt: str,
    trigger: Trigger = EVERY_30_SECONDS,
    rule: AmountSpike = AMOUNT_SPIKE,
) -> StreamingQuery:
    """Alert on each valid payment whose amount far exceeds the sender's average in the stored ``customers`` table."""

    def process_batch(payments: DataFrame, batch: Batch) -> None:
        enriched_df = payments.join(customers, SENDER_HASH_COLUMN).withColumn(
            "spike_ratio", rule.ratio_to("avg_amount_thb")
        )
        warehouse[AMOUNT_ALERTS].append_once(
            enriched_df.filter(rule.fires()), batch, ["message_id"]
        )

    masked_df = mask_personal_data(PAYMENT_FEED.valid(messages), salt)
    stream_df = masked_df.select(
        "message_id", "transaction_id", SENDER_HASH_COLUMN, "amount_thb", "arrived_at"
    )
    return start_stream(warehouse, "amount_alerts", stream_df, process_batch, trigger)


def start_velocity_alerts(
    warehouse: Warehouse,
    messages: DataFrame,
    salt: str,
    trigger: Trigger = EVERY_30_SECONDS,
    rule: VelocityBurst = VELOCITY_BURST,
    step_seconds: int = 10,
    compact_every: int = 120,
) -> StreamingQuery:
    """Alert on each sender and sliding window with too many distinct on-time transactions.

    State is never evicted, because a lagging partition may still add payments to any window. Instead, the state
    table's small files are compacted every ``compact_every`` batches.
    """
    if rule.seconds % step_seconds:
        raise ValueError("the step must divide the window")
    state_table = warehouse[RECENT_PAYMENTS]

    def process_batch(payments: DataFrame, batch: Batch) -> None:
        new_df = payments.distinct()
        state_df = state_table.written_around(
            batch, payments, "step_start", rule.seconds - step_seconds
        )
        state_df = state_df.join(
            aggregate_for_skew_join(payments, [SENDER_HASH_COLUMN]),
            SENDER_HASH_COLUMN,
            "left_semi",
        )
        combined_df = new_df.withColumn("is_new", lit(True)).unionByName(
            state_df.withColumn("is_new", lit(False))
        )
        with cached(
            _find_high_velocity_windows(combined_df, rule, step_seconds)
        ) as alerts_df:
            warehouse[VELOCITY_ALERTS].upsert(
                alerts_df, [SENDER_HASH_COLUMN, "window_start"]
            )
        state_table.append_once(new_df, batch, state_table.columns)
        if (batch.number + 1) % compact_every == 0:
            compact(warehouse, RECENT_PAYMENTS)

    stream_df = filter_on_time_payments(messages).select(
        salted_hash("sender_national_id", salt).alias(SENDER_HASH_COLUMN),
        time_bucket_start("event_timestamp", step_seconds).alias("step_start"),
        "transaction_id",
        unhex(salted_hash("receiver_account", salt)).alias("receiver_hash"),
    )
    return start_stream(warehouse, "velocity_alerts", stream_df, process_batch, trigger)


def start_dormant_alerts(
    warehouse: Warehouse,
    messages: DataFrame,
    salt: str,
    trigger: Trigger = EVERY_30_SECONDS,
    rule: DormantSpike = DORMANT_SPIKE,
) -> StreamingQuery:
    """Alert on a payment burst from a sender with little prior activity that day.

    An alert is retracted if earlier payments arrive out of order and invalidate it. Only a sender's first time
    buckets of the day can qualify, so only those are kept in state.
    """
    state_table = warehouse[OPENING_BUCKETS]
    alerts_table = warehouse[DORMANT_ALERTS]
    bucket_key = [SENDER_HASH_COLUMN, "bucket_start"]
    day_key = [SENDER_HASH_COLUMN, "day"]
    day = utc_date("bucket_start")

    def process_batch(payments: DataFrame, batch: Batch) -> None:
        affected_df = payments.select(SENDER_HASH_COLUMN, day.alias("day")).distinct()
        state_df = (
            state_table.written_before(batch, payments)
            .withColumn("day", day)
            .join(affected_df, day_key, "left_semi")
        )
        new_df = payments.select(
            *bucket_key, lit(1).alias("payment_count"), lit(1).alias("added")
        )
        totals_df = (
            new_df.unionByName(state_df, allowMissingColumns=True)
            .groupBy(bucket_key)
            .agg(
                F.sum("payment_count").alias("payment_count"),
                F.sum("added").alias("added"),
            )
        )
        with cached(
            rule.with_prior_count(totals_df).filter(
                col("prior_count") <= rule.quiet_up_to
            )
        ) as candidates_df:
            alerts_df = candidates_df.filter(rule.fires()).select(alerts_table.columns)
            alerts_table.rewrite(
                alerts_table.partitions_of(payments),
                lambda df: df.join(affected_df, day_key, "left_anti")
                .select(alerts_table.columns)
                .union(alerts_df),
            )
            increments_df = candidates_df.dropna(subset="added").select(
                *bucket_key, col("added").alias("payment_count")
            )
            state_table.append_once(increments_df, batch, bucket_key)

    masked_df = mask_personal_data(filter_on_time_payments(messages), salt).select(
        "*", rule.bucket_start()
    )
    return start_stream(
        warehouse,
        "dormant_alerts",
        deduplicate_stream(masked_df, *bucket_key),
        process_batch,
        trigger,
        "update",
    )


def _find_high_velocity_windows(
    payments: DataFrame, rule: VelocityBurst, step_seconds: int
) -> DataFrame:
    """Return the sliding windows that contain a new payment and reach the distinct transaction threshold.

    Each of a sender's transactions and receivers gets a bitmask of the windows it occurs in, and the set bits are
    then counted per window. Both steps use partial aggregation before the shuffle, so a hot sender is spread
    across all tasks even if all of its payments fall in the same second.
    """
    last_window = floor_div(unix_seconds("step_start"), step_seconds)
    first_window = last_window - (rule.seconds // step_seconds - 1)
    mask_bases = sequence(
        first_window - pmod(first_window, _WINDOWS_PER_MASK),
        last_window,
        lit(_WINDOWS_PER_MASK),
    )
    base = col("base")
    mask = expr("shiftleft(2L, int(high)) - shiftleft(1L, int(low))")
    count_cols = {
        "payment_count": col("transaction_id").cast("binary"),
        "receiver_count": col("receiver_hash"),
    }
    bitmasks_df = (
        payments.withColumn("base", explode(mask_bases))
        .withColumn("low", greatest(first_window - base, lit(0)))
        .withColumn("high", least(last_window - base, lit(_WINDOWS_PER_MASK - 1)))
        .select("*", posexplode(array(*count_cols.values())).alias("kind", "value"))
        .groupBy(SENDER_HASH_COLUMN, base, "kind", "value")
        .agg(
            bit_or(mask).alias("windows"),
            bit_or(when(col("is_new"), mask)).alias("new_windows"),
            sequence(F.min("low"), F.max("high")).alias("bits"),
        )
    )
    return (
        bitmasks_df.withColumn("bit", explode(col("bits").cast("array<int>")))
        .filter(getbit("windows", "bit") == 1)
        .groupBy(
            SENDER_HASH_COLUMN,
            timestamp_seconds((base + col("bit")) * step_seconds).alias("window_start"),
        )
        .agg(
            *(
                count_if(col("kind") == kind).alias(name)
                for kind, name in enumerate(count_cols)
            ),
            bool_or(getbit("new_windows", "bit") == 1).alias("changed"),
        )
        .filter(col("changed") & (col("payment_count") >= rule.at_least))
        .drop("changed")
    )
