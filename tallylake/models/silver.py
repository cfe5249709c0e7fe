"""Silver layer: one clean row per payment, customer and price bar, with no business rules applied."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from tallylake.operators.sieves import DuplicateFinder, repeats
from tallylake.operators.versions import get_latest_records
from tallylake.sources.scratch import materialize
from tallylake.tables import (
    PRICE_BAR_KEY,
    SENDER_HASH_COLUMN,
    SILVER_PAYMENTS,
    SILVER_PRICES,
)


def deduplicate_payments(bronze: DataFrame) -> DataFrame:
    """Return the most recently ingested Bronze row for each transaction, whether or not it is masked.

    Rows in a micro-batch share an ingestion timestamp. If Bronze is read with lineage, the highest ``message_id`` breaks ties.
    """
    order_columns = [
        name for name in ("ingestion_timestamp", "message_id") if name in bronze.columns
    ]
    return get_latest_records(bronze, ["transaction_id"], *order_columns)


def split_and_deduplicate_payments(
    bronze: DataFrame, find_repeats: DuplicateFinder = repeats
) -> tuple[DataFrame, DataFrame]:
    """Return :func:`deduplicate_payments` in two parts: rows known to be unique, which skip the shuffle, and the rest.

    Bronze is scanned eagerly and again for each part, and must return the same rows each time.
    """
    duplicate_filter = find_repeats(bronze, "transaction_id")
    return duplicate_filter.clear(bronze), deduplicate_payments(
        duplicate_filter.suspect(bronze)
    )


def deduplicate_payments_cached(bronze: DataFrame) -> DataFrame:
    """Union both parts of :func:`split_and_deduplicate_payments` for repeated use.

    Each pass scans Bronze for the unique rows and a scratch table for the deduplicated rest.
    """
    unique, deduplicated = split_and_deduplicate_payments(bronze)
    return unique.unionByName(materialize(deduplicated.hint("rebalance", "event_date")))


def payments(bronze: DataFrame) -> DataFrame:
    """Return the latest record for each transaction, dropping the transaction if that record is unmasked."""
    return select_masked_payments(deduplicate_payments(bronze))


def select_masked_payments(deduplicated: DataFrame) -> DataFrame:
    """Filter deduplicated payments to PII-masked rows and select the Silver columns."""
    return deduplicated.filter("is_pii_masked").select(
        SILVER_PAYMENTS.schema.fieldNames()
    )


def aggregate_customers(silver_payments: DataFrame) -> DataFrame:
    """Compute each sender's mean amount, payment count, and first and last payment time."""
    return silver_payments.groupBy(SENDER_HASH_COLUMN).agg(
        avg("amount_thb").alias("avg_amount_thb"),
        count("*").alias("transaction_count"),
        F.min("event_timestamp").alias("first_seen"),
        F.max("event_timestamp").alias("last_seen"),
    )


def deduplicate_bars(bronze: DataFrame) -> DataFrame:
    """Return the most recently ingested bar for each ticker and day, including corrections."""
    return get_latest_records(bronze, PRICE_BAR_KEY, "ingested_at")


def prices(bronze: DataFrame, keep_corrections: bool = False) -> DataFrame:
    """Return the latest version of each bar, dropping the bar if that is a correction unless ``keep_corrections`` is set."""
    bars = deduplicate_bars(bronze)
    filtered_bars = bars if keep_corrections else bars.filter(~col("is_correction"))
    return filtered_bars.select(SILVER_PRICES.schema.fieldNames())
