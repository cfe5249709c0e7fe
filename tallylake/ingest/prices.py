"""Ingestion of daily price bars and corrections into Bronze. Only the affected partitions are rewritten."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, max_by

from tallylake.ingest.feeds import PRICE_FEED, filter_valid
from tallylake.ingest.quarantine import quarantine_rejects
from tallylake.ingest.run import Run
from tallylake.operators.merge import merge_rows, upsert_rows
from tallylake.operators.versions import get_latest_records
from tallylake.sources.scratch import cached
from tallylake.sources.table import Batch
from tallylake.sources.topics import with_log_position
from tallylake.sources.warehouse import Warehouse
from tallylake.tables import PRICE_BAR_KEY, BRONZE_PRICES


def get_latest_bars(bars: DataFrame) -> DataFrame:
    """Return the latest bar by log position for each ticker and trade date, with its message ID and position."""
    latest_df = get_latest_records(
        with_log_position(bars), PRICE_BAR_KEY, "log_position"
    )
    return latest_df.select(*PRICE_FEED.fields, "message_id", "log_position")


def upsert_prices(
    warehouse: Warehouse, checked: DataFrame, run: Run, batch: Batch
) -> None:
    """Upsert the latest valid bar for each ticker and trade date, and quarantine invalid messages.

    Each bar is stored with its log position, so an older message from a lagging partition cannot overwrite it.
    """
    quarantine_rejects(warehouse, PRICE_FEED, checked, run, batch)
    table = warehouse[BRONZE_PRICES]
    with cached(
        get_latest_bars(filter_valid(checked)).withColumn(
            "source_id", lit(batch.source).cast("string")
        )
    ) as bars:

        def apply_upsert(existing_df: DataFrame) -> DataFrame:
            same_source_df = existing_df.filter(
                col("source_id").eqNullSafe(batch.source)
                & col("log_position").isNotNull()
            )
            latest_df = (
                get_latest_records(
                    bars.unionByName(same_source_df), PRICE_BAR_KEY, "log_position"
                )
                if batch.number
                else bars
            )
            return upsert_rows(existing_df, latest_df, PRICE_BAR_KEY)

        table.rewrite(table.partitions_of(bars), apply_upsert)


def reload_trading_days(
    warehouse: Warehouse, checked: DataFrame, run: Run, batch: Batch
) -> None:
    """Overwrite whole trading days with a batch's non-correction bars, then merge in its corrections.

    Intended for sources that always send complete days: a stored ticker missing from the batch is deleted
    for that day. Both steps share one write, so readers never see a reloaded day without its corrections.
    """
    quarantine_rejects(warehouse, PRICE_FEED, checked, run, batch)
    table = warehouse[BRONZE_PRICES]
    bars = filter_valid(checked)
    regular_bars = bars.filter(~col("is_correction")).select(*PRICE_FEED.fields)
    with cached(get_latest_bars(bars.filter("is_correction"))) as corrections:

        def apply_reload(existing_df: DataFrame) -> DataFrame:
            other_days_df = existing_df.join(
                regular_bars.select("trade_date").distinct(), "trade_date", "left_anti"
            )
            return merge_rows(
                other_days_df.unionByName(regular_bars, allowMissingColumns=True),
                corrections,
                PRICE_BAR_KEY,
            )

        table.rewrite(table.partitions_of(bars), apply_reload)


def merge_corrections(warehouse: Warehouse, bars: DataFrame) -> None:
    """Merge the latest correction for each ticker and trade date into Bronze. Expects valid messages."""
    table = warehouse[BRONZE_PRICES]
    with cached(get_latest_bars(bars.filter("is_correction"))) as corrections:
        table.rewrite(
            table.partitions_of(corrections),
            lambda existing_df: merge_rows(existing_df, corrections, PRICE_BAR_KEY),
        )


def find_conflicting_corrections(bars: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the bar keys with multiple valid corrections, which a plain merge must reject as ambiguous.

    ``distinct_bars`` is 1 when the corrections agree, and ``stored_rows`` is the number of target rows they match.
    """
    conflicts_df = (
        bars.filter("is_correction")
        .groupBy(*PRICE_BAR_KEY)
        .agg(
            count("*").alias("correction_count"),
            count_distinct("open", "high", "low", "close", "volume").alias(
                "distinct_bars"
            ),
            F.min("message_id").alias("first_message_id"),
            F.max("message_id").alias("last_message_id"),
            max_by("close", "message_id").alias("last_close"),
        )
        .filter(col("correction_count") > 1)
    )
    existing_counts_df = existing_df.groupBy(*PRICE_BAR_KEY).agg(
        count("*").alias("stored_rows")
    )
    return conflicts_df.join(existing_counts_df, list(PRICE_BAR_KEY), "left").fillna(
        {"stored_rows": 0}
    )
