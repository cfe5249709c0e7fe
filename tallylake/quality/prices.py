"""Data quality checks for the price feed: invalid bars, outlier closes, missing days and fetch latency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    row_number,
    when,
)

from tallylake.functions.clock import seconds_between, make_utc_timestamp
from tallylake.models import silver
from tallylake.operators.ranks import exact_median
from tallylake.tables import PRICE_BAR_KEY, LATE_AFTER_SECONDS

# The daily fetch is scheduled for 18:00 Bangkok time.
FETCH_HOUR_UTC = 11

# SQL predicates that identify an invalid bar, keyed by rule name.
INVALID_BAR_RULES = {
    "non_positive_price": "least(open, high, low, close) <= 0",
    "high_below_low": "high < low",
    "outside_range": "least(open, close) < low OR greatest(open, close) > high",
    "negative_volume": "volume < 0",
}


def find_invalid_bars(bars_df: DataFrame) -> DataFrame:
    """Return one row per bar and violated rule."""
    violations = array_compact(
        array(
            *(
                when(expr(condition), name)
                for name, condition in INVALID_BAR_RULES.items()
            )
        )
    )
    return bars_df.select(
        *PRICE_BAR_KEY,
        explode(violations).alias("rule_name"),
        "open",
        "high",
        "low",
        "close",
        "volume",
    )


def find_outlier_closes(bars_df: DataFrame, factor: float = 5) -> DataFrame:
    """Return closes at least ``factor`` times above or below both adjacent closes, e.g. from a misplaced decimal.

    A level shift, such as a stock split, differs from only one adjacent close and is not flagged. ``ratio`` is
    relative to the adjacent close nearer in value. Non-positive closes are handled by :func:`find_invalid_bars`.
    """
    ticker_window = Window.partitionBy("ticker").orderBy("trade_date")
    adjacent_closes = {
        "previous_close": lag("close").over(ticker_window),
        "next_close": lead("close").over(ticker_window),
    }
    close = col("close")
    max_adjacent = greatest(*adjacent_closes)
    min_adjacent = least(*adjacent_closes)
    ratio = when(close >= factor * max_adjacent, close / max_adjacent).when(
        close * factor <= min_adjacent, close / min_adjacent
    )
    return (
        bars_df.filter(close > 0)
        .select(*PRICE_BAR_KEY, close)
        .withColumns(adjacent_closes)
        .withColumn("ratio", ratio)
        .dropna()
    )


def find_missing_days(bronze_df: DataFrame, tickers_df: DataFrame) -> DataFrame:
    """Return the trading-day gaps between consecutive Silver bars for each ticker in ``tickers_df``.

    A trading day is any date on which at least one ticker has a row. ``corrected_days`` counts the days that
    are missing only because their latest version is a correction.
    """
    date_window = Window.orderBy("trade_date")
    calendar_df = (
        bronze_df.select("trade_date")
        .distinct()
        .withColumns(
            {
                "day_number": row_number().over(date_window),
                "day_before": lag("trade_date").over(date_window),
                "day_after": lead("trade_date").over(date_window),
            }
        )
    )
    ticker_window = date_window.partitionBy("ticker")
    # The calendar has one row per date, so the broadcast size is independent of the number of tickers.
    bars_df = (
        silver.deduplicate_bars(bronze_df)
        .join(tickers_df.select("ticker"), "ticker")
        .join(broadcast(calendar_df), "trade_date")
        .withColumn("bar_number", row_number().over(ticker_window))
        .filter(~col("is_correction"))
    )
    gap_lengths = {
        name: (col(index_col) - lag(index_col).over(ticker_window) - 1).cast("bigint")
        for name, index_col in [
            ("missing_days", "day_number"),
            ("corrected_days", "bar_number"),
        ]
    }
    return bars_df.select(
        "ticker",
        lag("day_after").over(ticker_window).alias("first_missing_date"),
        col("day_before").alias("last_missing_date"),
        *(gap_length.alias(name) for name, gap_length in gap_lengths.items()),
    ).filter(col("missing_days") > 0)


def compute_fetch_latency(
    bronze_df: DataFrame,
    scheduled_hour: int = FETCH_HOUR_UTC,
    late_after_seconds: float = LATE_AFTER_SECONDS,
) -> DataFrame:
    """Summarize, per trading day, the latency from the scheduled fetch to each ticker's first non-correction bar."""
    latencies_df = (
        bronze_df.filter(~col("is_correction"))
        .groupBy(*PRICE_BAR_KEY)
        .agg(F.min("ingested_at").alias("first_fetch"))
        .select(
            "trade_date",
            seconds_between(
                make_utc_timestamp("trade_date", scheduled_hour), "first_fetch"
            ).alias("latency"),
        )
    )
    daily_stats_df = latencies_df.groupBy("trade_date").agg(
        count("*").alias("ticker_count"),
        F.max("latency").alias("max_latency_seconds"),
        count_if(col("latency") > late_after_seconds).alias("late_tickers"),
    )
    medians_df = exact_median(
        latencies_df, ["trade_date"], "latency", "median_latency_seconds"
    )
    return daily_stats_df.join(medians_df, "trade_date").select(
        "trade_date",
        "ticker_count",
        "median_latency_seconds",
        "max_latency_seconds",
        "late_tickers",
    )
