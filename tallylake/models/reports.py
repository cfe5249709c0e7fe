"""Reports on the payment and returns facts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, struct, when

from tallylake.functions.measures import sum_if
from tallylake.functions.risk import DEFAULT_THRESHOLDS, RiskThresholds
from tallylake.models import gold, silver
from tallylake.sources.scratch import materialize
from tallylake.tables import SENDER_HASH_COLUMN


def daily_risk_summary(
    payments: DataFrame, thresholds: RiskThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Aggregate payment counts, sender counts, amounts and anomalies by day, risk tier, category and channel.

    Payments are pre-aggregated by sender, day, category and channel. This reduces skew from high-volume
    senders before the join with the tiers, and turns the distinct count of senders into a plain count.
    """
    sender_totals = materialize(
        payments.groupBy(
            SENDER_HASH_COLUMN, "event_date", "merchant_category", "channel"
        ).agg(
            count("*").alias("payment_count"),
            F.sum("amount_thb").alias("total_amount_thb"),
            count_if("is_anomaly").alias("anomaly_count"),
            sum_if("is_anomaly", "amount_thb").alias("anomaly_amount_thb"),
        )
    )
    payment_count = F.sum("payment_count")
    tiers = materialize(
        sender_totals.groupBy(SENDER_HASH_COLUMN).agg(
            thresholds.tier(
                F.sum("total_amount_thb") / payment_count, payment_count
            ).alias("risk_tier")
        )
    )
    return (
        sender_totals.join(tiers, SENDER_HASH_COLUMN)
        .groupBy("event_date", "risk_tier", "merchant_category", "channel")
        .agg(
            payment_count.alias("payment_count"),
            count("*").alias("sender_count"),
            *(
                F.sum(name).alias(name)
                for name in ("total_amount_thb", "anomaly_count", "anomaly_amount_thb")
            ),
        )
    )


def sector_returns(returns: DataFrame) -> DataFrame:
    """Compute mean returns and the best ticker per trading day, sector and market cap tier. Ties break alphabetically."""
    sort_key = when(col("return_7d").isNotNull(), struct(-col("return_7d"), "ticker"))
    return returns.groupBy("trade_date", "sector", "market_cap_tier").agg(
        count("*").alias("ticker_count"),
        avg("return_7d").alias("avg_return_7d"),
        avg("return_30d").alias("avg_return_30d"),
        F.min(sort_key)["ticker"].alias("best_ticker"),
        F.max("return_7d").alias("best_return_7d"),
    )


def returns_with_corrections(bronze_prices: DataFrame, tickers: DataFrame) -> DataFrame:
    """Compute returns that include corrected bars, alongside the standard returns that exclude them."""
    closes = gold.get_listed_closes(
        silver.deduplicate_bars(bronze_prices), tickers, "is_correction"
    )
    corrected_returns = gold.trailing_returns("ticker")
    standard_returns = gold.trailing_returns("ticker", "is_correction")
    return closes.withColumns(corrected_returns).select(
        *(name for name in closes.columns if name != "is_correction"),
        *corrected_returns,
        "is_correction",
        *(
            when(~col("is_correction"), value).alias(f"uncorrected_{name}")
            for name, value in standard_returns.items()
        ),
    )
