"""Approximate distinct counts, quantiles and heavy hitters, computed from mergeable sketches of bounded size."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from tallylake.functions.clock import seconds_between, utc_date
from tallylake.functions.masking import salted_hash
from tallylake.sources.table import TableSpec
from tallylake.tables import LATE_AFTER_SECONDS, SENDER_HASH_COLUMN

SENDER_SKETCHES = TableSpec(
    "gold.sender_sketches",
    "event_date date not null, row_count bigint not null, senders binary not null",
)

# 2**15 registers take 32 kB and have a standard error of 0.6%.
_HLL_PRECISION = 15
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000
# This many counters keep the error in a key's count below 0.1% of all messages.
_FREQUENT_KEY_COUNTERS = 4_096


def build_daily_sender_sketches(bronze: DataFrame) -> DataFrame:
    """Return the count of masked rows and a HyperLogLog sketch of their senders for each event date."""
    # Hash first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64(SENDER_HASH_COLUMN), _HLL_PRECISION)
    masked = bronze.filter("is_pii_masked")
    return masked.groupBy("event_date").agg(
        count("*").alias("row_count"), sketch.alias("senders")
    )


def estimate_active_senders(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct senders over trailing windows of calendar days, ending on each date that has a sketch."""
    age = col("age")
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(max(window_days) - 1))))
        .groupBy(date_add("event_date", age).alias("event_date"))
        .agg(
            F.max(when(age == 0, col("row_count"))).alias("row_count"),
            *(
                _estimate_distinct(when(age < days, col("senders"))).alias(
                    f"senders_{days}d"
                )
                for days in window_days
            ),
        )
        .filter(col("row_count").isNotNull())
    )


def estimate_senders_between(sketches: DataFrame, first: date, last: date) -> DataFrame:
    """Merge the sketches in an inclusive date range and return one row with the estimated distinct ``senders``."""
    return sketches.filter(col("event_date").between(first, last)).agg(
        _estimate_distinct(col("senders")).alias("senders")
    )


def estimate_amount_quantiles(
    payments: DataFrame, percentiles: Sequence[int] = (1, 50, 95, 99)
) -> DataFrame:
    """Return the exact count, min and max, and approximate quantiles of payment amounts per category and channel."""
    amount_stats = payments.groupBy("merchant_category", "channel").agg(
        count("*").alias("payment_count"),
        F.min("amount_thb").alias("min_amount_thb"),
        F.max("amount_thb").alias("max_amount_thb"),
        _approx_quantiles(col("amount_thb"), percentiles),
    )
    return _expand_quantile_columns(amount_stats, percentiles, "thb")


def estimate_ingestion_lag(
    bronze: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Return the exact late row count and approximate quantiles of event-to-ingestion lag per ingestion date."""
    lag = seconds_between("event_timestamp", "ingestion_timestamp")
    daily_stats = bronze.groupBy(
        utc_date("ingestion_timestamp").alias("ingestion_date")
    ).agg(
        count("*").alias("row_count"),
        count_if(lag > LATE_AFTER_SECONDS).alias("late_count"),
        _approx_quantiles(lag, percentiles),
    )
    return _expand_quantile_columns(daily_stats, percentiles, "seconds")


def find_hot_keys(messages: DataFrame, salt: str, min_share: float = 0.01) -> DataFrame:
    """Return the hashed keys with at least ``min_share`` of a topic's messages. Keys just below it may be included."""
    # The margin exceeds the sketch's error, so no key above min_share is missed.
    threshold = 0.75 * min_share
    num_counters = max(_FREQUENT_KEY_COUNTERS, int(40 / min_share))
    top_keys = call_function(
        "approx_top_k", col("message_key"), lit(int(2 / min_share)), lit(num_counters)
    )
    return (
        messages.filter(col("message_key").isNotNull())
        .agg(top_keys.alias("frequent"), count("*").alias("total_messages"))
        .select(inline("frequent"), "total_messages")
        .filter(col("count") >= threshold * col("total_messages"))
        .select(
            salted_hash("item", salt).alias("sender_hash"), "count", "total_messages"
        )
        .withColumnRenamed("count", "estimated_messages")
    )


def _estimate_distinct(sketch: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch))


def _approx_quantiles(value: Column, percentiles: Sequence[int]) -> Column:
    return percentile_approx(
        value, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    ).alias("quantiles")


def _expand_quantile_columns(
    df: DataFrame, percentiles: Sequence[int], unit: str
) -> DataFrame:
    columns = {
        f"p{percentile:02d}_{unit}": col("quantiles")[index]
        for index, percentile in enumerate(percentiles)
    }
    return df.withColumns(columns).drop("quantiles")
