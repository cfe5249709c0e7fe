"""Feature engineering for the fraud models. No feature is derived from a label column."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    log,
    make_dt_interval,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tallylake.functions import ColumnOrName, as_column
from tallylake.functions.clock import (
    DAY,
    floor_div,
    seconds_between,
    time_bucket_index,
    utc_hour,
)
from tallylake.functions.measures import finite_or_null
from tallylake.operators.nearby import RangeMeasure, with_range_aggregates
from tallylake.operators.running import (
    SLICE_SECONDS,
    RunningMeasure,
    with_running_aggregates_by_time,
)
from tallylake.tables import MERCHANT_CATEGORIES, SENDER_HASH_COLUMN

# Trees split on thresholds, so a sentinel below all real values can represent a missing feature.
_MISSING_VALUE = -1e6
_WINDOW_SIZES_SECONDS = (2, 10, 30, 90)
_DELIVERY_GAP_LAGS = {f"to_delivery_{lag}": lag for lag in (1, 2, 3, 5, 8)}
_PAYMENTS_PER_SHARE = 20_000
_SLICES_PER_BLOCK = 6

# Payments further apart than this in event time are treated as unrelated.
MAX_GAP_SECONDS = SLICE_SECONDS // 2


def with_historical_features(payments: DataFrame) -> DataFrame:
    """Add point-in-time ``features`` computed from the sender's payments up to each payment's event time."""
    window_counts = {
        f"in_{seconds}s": RangeMeasure(lit(1), seconds)
        for seconds in _WINDOW_SIZES_SECONDS
    }
    enriched = with_range_aggregates(
        _with_running_sender_stats(payments),
        [SENDER_HASH_COLUMN],
        "event_timestamp",
        window_counts,
    )
    gap_seconds = seconds_between("last_seen", "event_timestamp")
    return enriched.select(
        *payments.columns,
        _assemble_features(
            *_sender_baseline_features(),
            *window_counts,
            gap_seconds,
            gap_seconds * _daily_rate(),
        ),
    )


def with_lookahead_features(payments: DataFrame) -> DataFrame:
    """Add ``features`` from centered time windows, so the first payment of a burst resembles the rest."""
    window_counts = {
        f"around_{seconds}s": RangeMeasure(lit(1), seconds, seconds)
        for seconds in _WINDOW_SIZES_SECONDS
    }
    max_window = _WINDOW_SIZES_SECONDS[-1]
    log_amount = log("amount_thb")
    moments = {
        "logs": RangeMeasure(log_amount, max_window, max_window),
        "squares": RangeMeasure(log_amount**2, max_window, max_window),
    }
    enriched = with_range_aggregates(
        payments, [SENDER_HASH_COLUMN], "event_timestamp", window_counts | moments
    )
    mean, mean_square = (col(name) / col(f"around_{max_window}s") for name in moments)
    return enriched.select(
        *payments.columns,
        _assemble_features(
            log_amount, _category_index(), *window_counts, mean, mean_square - mean**2
        ),
    )


def sender_habits(payments: DataFrame) -> DataFrame:
    """Aggregate the per-sender statistics that :func:`with_delivery_features` uses as a baseline."""
    return payments.groupBy(SENDER_HASH_COLUMN).agg(
        *(
            measure.combine(measure.value).alias(name)
            for name, measure in _sender_stats_aggregates().items()
        )
    )


def delivery_time_slices() -> Column:
    """Return the two event-time slices that cover ``MAX_GAP_SECONDS`` on either side of a payment."""
    max_gap = make_dt_interval(secs=lit(MAX_GAP_SECONDS))
    return array(
        *(
            time_bucket_index(col("event_timestamp") + offset, SLICE_SECONDS)
            for offset in (-max_gap, max_gap)
        )
    )


def with_delivery_gaps(
    payments: DataFrame, order_by: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Add event-time gaps to earlier deliveries at fixed lags in ``order_by`` order. Input must be deduplicated.

    Partitioning by event-time slice avoids skew from high-volume senders and stops a late payment from hiding a burst.
    Rows within ``MAX_GAP_SECONDS`` of a slice are replicated into it, so bursts that cross a boundary are not missed.
    For long histories, ``num_partitions`` repartitions by blocks of slices, duplicating shuffled rows only at block edges.
    """
    slices = delivery_time_slices()
    partition_cols = ["_slice"]
    if num_partitions:
        blocks = array_distinct(transform(slices, _block_index))
        payments = payments.withColumn("_block", explode(blocks)).repartition(
            num_partitions, SENDER_HASH_COLUMN, "_block"
        )
        slices = F.filter(
            slices, lambda slice_number: _block_index(slice_number) == col("_block")
        )
        partition_cols = ["_block", "_slice"]
    delivery_window = Window.partitionBy(SENDER_HASH_COLUMN, *partition_cols).orderBy(
        *order_by
    )

    def gap_at_lag(lag: int) -> Column:
        seconds = F.abs(
            seconds_between(
                F.lag("event_timestamp", lag).over(delivery_window), "event_timestamp"
            )
        )
        return when(seconds <= MAX_GAP_SECONDS, seconds)

    return (
        payments.withColumn("_slice", explode(slices))
        .withColumns(
            {name: gap_at_lag(lag) for name, lag in _DELIVERY_GAP_LAGS.items()}
        )
        .filter(col("_slice") == time_bucket_index("event_timestamp", SLICE_SECONDS))
        .drop(*partition_cols)
    )


def with_delivery_features(
    payments: DataFrame, sender_stats: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Add ``features`` to the output of :func:`with_delivery_gaps`, using only those gaps and stored sender stats as history.

    The join is salted to avoid skew: a high-volume sender's payments are split into salt buckets, each joined to
    its own copy of the stats. If ``num_partitions`` is set, payments are repartitioned by the salted key first.
    """
    normalized_gap = col("to_delivery_1") * _daily_rate()
    feature_vector = _assemble_features(
        *_sender_baseline_features(), *_DELIVERY_GAP_LAGS, normalized_gap
    )
    num_salt_buckets = ceil(col("payments") / _PAYMENTS_PER_SHARE)
    skewed_senders = sender_stats.filter(num_salt_buckets > 1).select(
        SENDER_HASH_COLUMN, num_salt_buckets.alias("_shares")
    )
    salt_bucket = zeroifnull(pmod(xxhash64("event_timestamp", "amount_thb"), "_shares"))
    salted = payments.join(
        broadcast(skewed_senders), SENDER_HASH_COLUMN, "left"
    ).withColumn("_share", salt_bucket)
    replicated_stats = sender_stats.withColumn(
        "_share", explode(sequence(lit(0), num_salt_buckets - 1))
    )
    repartitioned = (
        salted.repartition(num_partitions, SENDER_HASH_COLUMN, "_share")
        if num_partitions
        else salted
    )
    return repartitioned.join(
        replicated_stats, [SENDER_HASH_COLUMN, "_share"], "left"
    ).select(*payments.columns, feature_vector)


def _block_index(slice_number: Column) -> Column:
    return floor_div(slice_number, _SLICES_PER_BLOCK)


def _sender_stats_aggregates() -> dict[str, RunningMeasure]:
    return {
        "payments": RunningMeasure(F.sum, lit(1)),
        "log_amounts": RunningMeasure(F.sum, log("amount_thb")),
        "first_seen": RunningMeasure(F.min, "event_timestamp"),
        "last_seen": RunningMeasure(F.max, "event_timestamp"),
    }


def _with_running_sender_stats(payments: DataFrame) -> DataFrame:
    return with_running_aggregates_by_time(
        payments,
        [SENDER_HASH_COLUMN],
        "event_timestamp",
        _sender_stats_aggregates(),
        strictly_before=True,
    )


def _sender_baseline_features() -> list[Column]:
    log_amount = log("amount_thb")
    deviation_from_mean = log_amount - col("log_amounts") / col("payments")
    return [
        log_amount,
        deviation_from_mean,
        _daily_rate(),
        _category_index(),
        utc_hour("event_timestamp"),
    ]


def _daily_rate() -> Column:
    return col("payments") / (seconds_between("first_seen", "last_seen") / DAY + 1)


def _category_index() -> Column:
    """Return the category's 1-based index in ``MERCHANT_CATEGORIES``, or 0 if it is not listed."""
    return array_position(lit(list(MERCHANT_CATEGORIES)), col("merchant_category"))


def _assemble_features(*values: ColumnOrName) -> Column:
    imputed = (
        coalesce(finite_or_null(as_column(value).cast("double")), lit(_MISSING_VALUE))
        for value in values
    )
    return array_to_vector(array(*imputed)).alias(
        "features", metadata={"ml_attr": {"num_attrs": len(values)}}
    )
