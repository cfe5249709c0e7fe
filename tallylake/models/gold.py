"""Gold layer: the fact and dimension tables that analysts query."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lag, lit, when

from tallylake.functions.clock import make_utc_timestamp
from tallylake.functions.measures import relative_change
from tallylake.functions.risk import RISK_TIERS, DEFAULT_THRESHOLDS, RiskThresholds
from tallylake.operators.sieves import with_label
from tallylake.tables import DIM_TICKER, SENDER_HASH_COLUMN

OPEN_END_DATE = date(9999, 12, 31)
RETURN_PERIODS = (7, 30)
MAX_BROADCAST_CUSTOMERS = 250_000


def build_customer_risk(
    customers: DataFrame, thresholds: RiskThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Build one open-ended dimension row per customer, with a risk tier derived from all their payments."""
    return customers.select(
        col(SENDER_HASH_COLUMN).alias("customer_hash"),
        thresholds.tier().alias("risk_tier"),
        col("first_seen").alias("valid_from"),
        lit(OPEN_END_DATE).alias("valid_to"),
        lit(True).alias("is_current"),
    )


def build_ticker_dimension(companies: DataFrame) -> DataFrame:
    """Select the ticker dimension's columns from the manually maintained company list."""
    return companies.select(DIM_TICKER.schema.fieldNames())


def build_payment_fact(payments: DataFrame, risk_dim: DataFrame) -> DataFrame:
    """Join each payment to the risk tier valid at its event time, with both validity bounds inclusive.

    Pass the dimension as a materialized table. If it is too large to broadcast, Spark can then split the
    skewed join partition of a high-volume sender.
    """
    in_range = col("event_timestamp").between(
        col("valid_from"), make_utc_timestamp("valid_to")
    )
    joined = payments.join(
        risk_dim, (col(SENDER_HASH_COLUMN) == col("customer_hash")) & in_range
    )
    return joined.select(*payments.columns, "risk_tier")


def build_partitioned_payment_fact(
    payments: DataFrame,
    risk_dim: DataFrame,
    broadcast_customers: int = MAX_BROADCAST_CUSTOMERS,
) -> DataFrame:
    """Like :func:`build_payment_fact`, but preserve date partitioning so the result can be written without a shuffle.

    A dimension of up to ``broadcast_customers`` rows is broadcast. A larger one is joined to the distinct senders
    instead, and payments look up their tier in bounded-size membership filters. Only the payments that the filters
    cannot resolve are shuffled. Both inputs are read several times and must be deterministic.
    """
    if risk_dim.count() <= broadcast_customers:
        return build_payment_fact(payments, broadcast(risk_dim))
    timestamped = payments.filter(col("event_timestamp").isNotNull())
    labelled = with_label(
        timestamped,
        _resolve_single_tiers(timestamped, risk_dim),
        SENDER_HASH_COLUMN,
        "risk_tier",
        RISK_TIERS,
    )
    is_unresolved = col("risk_tier").isNull()
    joined = build_payment_fact(
        labelled.filter(is_unresolved).drop("risk_tier"), risk_dim
    )
    return labelled.filter(~is_unresolved).unionByName(
        joined.hint("rebalance", "event_date")
    )


def _resolve_single_tiers(payments: DataFrame, risk_dim: DataFrame) -> DataFrame:
    """Return every sender, with ``risk_tier`` set only if their sole dimension row covers all their payments."""
    event_time = col("event_timestamp")
    time_ranges = payments.groupBy(SENDER_HASH_COLUMN).agg(
        F.min(event_time).alias("first"), F.max(event_time).alias("last")
    )
    in_range = (col("first") >= col("valid_from")) & (
        col("last") <= make_utc_timestamp("valid_to")
    )
    tier = when(count("*") == 1, F.max(when(in_range, col("risk_tier"))))
    joined = time_ranges.join(
        risk_dim, col(SENDER_HASH_COLUMN) == col("customer_hash"), "left"
    )
    return joined.groupBy(SENDER_HASH_COLUMN).agg(tier.alias("risk_tier"))


def build_daily_returns(prices: DataFrame, tickers: DataFrame) -> DataFrame:
    """Build each listed ticker's closing prices with trailing 7- and 30-bar returns, as fractions."""
    return get_listed_closes(prices, tickers).withColumns(trailing_returns("ticker"))


def get_listed_closes(
    bars: DataFrame, tickers: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return closing prices for the tickers in the dimension, with their sector and market cap tier."""
    joined = bars.join(tickers, "ticker")
    return joined.select(
        "ticker", "trade_date", "close", "sector", "market_cap_tier", *extra_columns
    )


def trailing_returns(*partition_columns: str) -> dict[str, Column]:
    """Build the ``return_7d`` and ``return_30d`` columns, whose periods count bars rather than calendar days.

    A series has at most one bar per day, so each window partition's size is bounded by its date range.
    """
    window = Window.partitionBy(*partition_columns).orderBy("trade_date")
    lagged_closes = {
        period: lag("close", period).over(window) for period in RETURN_PERIODS
    }
    return {
        f"return_{period}d": relative_change("close", lagged)
        for period, lagged in lagged_closes.items()
    }
