"""Data freshness checks and historical analysis of ingestion outages and late arrivals."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from tallylake.functions.clock import (
    MINUTE,
    minutes_between,
    seconds_between,
    time_bucket_index,
    utc_date,
)
from tallylake.functions.measures import sum_if, whole_number_text
from tallylake.ingest.feeds import PAYMENT_FEED, PRICE_FEED
from tallylake.ingest.payments import get_last_ingestion_time
from tallylake.operators.running import RunningMeasure, with_running_aggregates_by_time
from tallylake.operators.versions import get_earliest_records
from tallylake.quality.alerts import record_alerts
from tallylake.sources.scratch import materialize
from tallylake.sources.warehouse import Warehouse
from tallylake.tables import BRONZE_PAYMENTS, LATE_AFTER_SECONDS

PAYMENT_LIMIT_MINUTES = 10
# Prices arrive once per trading day, so a weekend gap must not count as stale.
PRICE_LIMIT_MINUTES = 3 * 24 * 60


def check_freshness(
    bronze: DataFrame, now: datetime, limit_minutes: float = PAYMENT_LIMIT_MINUTES
) -> DataFrame:
    """Return one row with the last payment ingestion time and whether the data is stale."""
    status = _judged(
        bronze.agg(F.max("ingestion_timestamp").alias("last_ingestion")),
        now,
        limit_minutes,
    )
    minutes_text = whole_number_text("minutes_since")
    alert_text = concat(
        lit("ALERT: Bronze ingestion inactive for "), minutes_text, lit(" minutes")
    )
    return status.withColumn("alert_text", when(col("is_stale"), alert_text))


def monitor_freshness(
    warehouse: Warehouse,
    bronze: DataFrame,
    now: datetime,
    limit_minutes: float = PAYMENT_LIMIT_MINUTES,
) -> DataFrame:
    """Return the result of :func:`check_freshness` and record an alert if the data is stale."""
    status = materialize(check_freshness(bronze, now, limit_minutes))
    record_alerts(warehouse, "freshness", status.filter("is_stale"))
    return status


def monitor_warehouse(
    warehouse: Warehouse, now: datetime, limit_minutes: float = PAYMENT_LIMIT_MINUTES
) -> DataFrame:
    """Run :func:`monitor_freshness` on the last recorded ingestion time, scanning Bronze only if there is none."""
    if last_ingestion_time := get_last_ingestion_time(warehouse):
        last_ingestion = warehouse.spark.range(1).select(
            lit(last_ingestion_time).alias("ingestion_timestamp")
        )
        return monitor_freshness(warehouse, last_ingestion, now, limit_minutes)
    return warehouse[BRONZE_PAYMENTS].inspect(
        lambda bronze: monitor_freshness(warehouse, bronze, now, limit_minutes)
    )


def check_freshness_by_source(
    payments: DataFrame,
    prices: DataFrame,
    tickers: DataFrame,
    now: datetime,
    payment_limit_minutes: float = PAYMENT_LIMIT_MINUTES,
    price_limit_minutes: float = PRICE_LIMIT_MINUTES,
) -> DataFrame:
    """Check freshness per payment channel and per listed ticker. A ticker with no prices is stale."""
    by_channel = payments.groupBy("channel").agg(F.max("ingestion_timestamp"))
    by_ticker = tickers.select("ticker").join(
        prices.groupBy("ticker").agg(F.max("ingested_at")), "ticker", "left"
    )

    def check_source(
        last_ingestions: DataFrame, topic: str, limit_minutes: float
    ) -> DataFrame:
        labeled = last_ingestions.toDF("source_key", "last_ingestion").select(
            lit(topic).alias("source_topic"), "*"
        )
        return _judged(labeled, now, limit_minutes)

    return check_source(
        by_channel, PAYMENT_FEED.topic, payment_limit_minutes
    ).unionByName(check_source(by_ticker, PRICE_FEED.topic, price_limit_minutes))


def find_outages(
    bronze: DataFrame, limit_minutes: int = PAYMENT_LIMIT_MINUTES
) -> DataFrame:
    """Find gaps between ingestions that exceed the limit, with the size of the catch-up batch that ended each.

    Such a gap cannot fit inside a time bucket as wide as the limit, so only each bucket's first and last
    timestamps are sorted: at most 52,560 buckets a year at the default limit, regardless of row count.
    """
    limit_seconds = limit_minutes * MINUTE
    ingested_at = col("ingestion_timestamp")
    run_buckets = materialize(
        bronze.groupBy(ingested_at, "run_id")
        .count()
        .groupBy(time_bucket_index(ingested_at, limit_seconds).alias("slot"), "run_id")
        .agg(
            F.min(ingested_at).alias("first"),
            F.max(ingested_at).alias("last"),
            min_by("count", ingested_at).alias("first_rows"),
        )
    )
    gaps = (
        run_buckets.groupBy("slot")
        .agg(F.min("first").alias("gap_end"), F.max("last").alias("last"))
        .select(
            F.lag("last").over(Window.orderBy("slot")).alias("gap_start"), "gap_end"
        )
        .filter(seconds_between("gap_start", "gap_end") > limit_seconds)
    )
    first_batches = run_buckets.select(
        col("first").alias("gap_end"), "run_id", "first_rows"
    )
    last_batches = run_buckets.select(
        col("last").alias("gap_start"), "run_id", lit(True).alias("at_both_ends")
    )
    return (
        gaps.join(first_batches, "gap_end")
        .join(last_batches, ["gap_start", "run_id"], "left")
        .groupBy("gap_start", "gap_end")
        .agg(
            minutes_between("gap_start", "gap_end").alias("gap_minutes"),
            F.sum("first_rows").alias("catch_up_rows"),
            (count("at_both_ends") == 0).alias("run_changed"),
        )
    )


def find_late_arrivals(
    bronze: DataFrame, limit_seconds: float = LATE_AFTER_SECONDS
) -> DataFrame:
    """Find payments first ingested more than ``limit_seconds`` after their event time. Redeliveries are ignored."""
    return (
        get_earliest_records(bronze, ["transaction_id"], "ingestion_timestamp")
        .select(
            "transaction_id",
            "channel",
            "event_timestamp",
            "ingestion_timestamp",
            "run_id",
            seconds_between("event_timestamp", "ingestion_timestamp").alias(
                "lag_seconds"
            ),
            (utc_date("event_timestamp") != utc_date("ingestion_timestamp")).alias(
                "crossed_day"
            ),
        )
        .filter(col("lag_seconds") > limit_seconds)
    )


def watermark_losses(
    bronze: DataFrame, delays_in_minutes: Sequence[int] = (1, 5, 10, 30, 60, 360, 1440)
) -> DataFrame:
    """Compute the payments, total amount and anomalies that each candidate watermark delay would drop.

    A payment is dropped if the event time of its first delivery trails the maximum event time of all earlier
    batches by more than the delay. A catch-up after an outage drops nothing as long as it arrives in order.
    """
    lag = seconds_between("event_timestamp", "high_water")

    def build_loss_metrics(delay_minutes: int) -> Column:
        is_dropped = lag > delay_minutes * MINUTE
        return struct(
            lit(delay_minutes).alias("delay_minutes"),
            count_if(is_dropped).alias("lost_payments"),
            try_divide(count_if(is_dropped), count("*")).alias("lost_share"),
            sum_if(is_dropped, "amount_thb").alias("lost_amount_thb"),
            count_if(is_dropped & col("is_anomaly")).alias("lost_anomalies"),
        )

    batch_key = "ingestion_timestamp"
    batches = materialize(
        bronze.groupBy(batch_key).agg(F.max("event_timestamp").alias("reached"))
    )
    high_water_marks = with_running_aggregates_by_time(
        batches,
        [],
        batch_key,
        {"high_water": RunningMeasure(F.max, "reached")},
        strictly_before=True,
    )
    first_deliveries = get_earliest_records(bronze, ["transaction_id"], batch_key).join(
        high_water_marks, batch_key
    )
    return first_deliveries.agg(
        array(*map(build_loss_metrics, delays_in_minutes)).alias("lines")
    ).select(inline("lines"))


def _judged(
    last_ingestions: DataFrame, now: datetime, limit_minutes: float
) -> DataFrame:
    minutes = minutes_between("last_ingestion", lit(now))
    return last_ingestions.withColumns(
        {
            "minutes_since": minutes,
            "is_stale": coalesce(minutes > limit_minutes, lit(True)),
        }
    )
