"""An audit trail of price corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from tallylake.functions.measures import relative_change
from tallylake.ingest.feeds import PRICE_FEED
from tallylake.operators.running import (
    RunningMeasure,
    with_running_aggregates,
    with_quantile_slices,
)
from tallylake.operators.versions import get_latest_records
from tallylake.sources.table import Batch, TableSpec, by_date
from tallylake.sources.topics import LOG_POSITION, with_log_position
from tallylake.sources.warehouse import Warehouse
from tallylake.streaming.runner import EVERY_30_SECONDS, Trigger, start_stream
from tallylake.tables import PRICE_BAR_KEY

CORRECTION_TRAIL = TableSpec(
    "live.correction_trail",
    """message_id bigint not null, ticker string not null, trade_date date not null, replaced_source string not null,
    old_close double, new_close double not null, relative_change double""",
    by_date("trade_date"),
    lineage="batch_id bigint",
)
DELIVERED_CLOSES = TableSpec(
    "state.delivered_closes",
    "message_id bigint not null, ticker string not null, trade_date date not null, close double not null",
    by_date("trade_date"),
    lineage=f"batch_id bigint, {LOG_POSITION}",
)


def start_correction_audit(
    warehouse: Warehouse,
    messages: DataFrame,
    bronze_df: DataFrame,
    trigger: Trigger = EVERY_30_SECONDS,
) -> StreamingQuery:
    """Record each price correction together with the close price it overwrites.

    The old close comes from the bar's previous message, falling back to its latest row in ``bronze_df``,
    a snapshot of the Bronze prices from before the first message.
    """
    state_table = warehouse[DELIVERED_CLOSES]
    key = list(PRICE_BAR_KEY)

    def process_batch(bars: DataFrame, batch: Batch) -> None:
        corrections_df = bars.filter("is_correction")
        corrected_dates = [
            lit(day).cast("date") for day in state_table.partitions_of(corrections_df)
        ]
        state_df = _get_latest_close(
            state_table.written_before(batch, corrections_df),
            "log_position",
            "earlier_close",
        )
        baseline_df = _get_latest_close(
            bronze_df.filter(col("trade_date").isin(corrected_dates)),
            "ingested_at",
            "stored_close",
        )
        feed_close = coalesce("previous.close", "earlier_close")
        old_close = coalesce(feed_close, "stored_close")
        audit_df = (
            _with_previous_message(bars)
            .filter("is_correction")
            .join(state_df, key, "left")
            .join(baseline_df, key, "left")
            .select(
                "message_id",
                *key,
                when(feed_close.isNotNull(), "feed")
                .when(old_close.isNotNull(), "stored")
                .otherwise("none")
                .alias("replaced_source"),
                old_close.alias("old_close"),
                col("close").alias("new_close"),
                relative_change("close", old_close).alias("relative_change"),
            )
        )
        warehouse[CORRECTION_TRAIL].append_once(
            audit_df, batch, ["trade_date", "message_id"]
        )
        state_table.append_once(
            get_latest_records(bars, key, "log_position"), batch, key
        )

    stream_df = PRICE_FEED.valid(with_log_position(messages)).select(
        *state_table.columns, "log_position", "is_correction"
    )
    return start_stream(
        warehouse, "correction_audit", stream_df, process_batch, trigger
    )


def _with_previous_message(bars: DataFrame) -> DataFrame:
    sliced_df = with_quantile_slices(bars, "log_position", "slice")
    measures = {"previous": RunningMeasure(F.max, struct("log_position", "close"))}
    return with_running_aggregates(
        sliced_df,
        PRICE_BAR_KEY,
        ["log_position"],
        "slice",
        measures,
        strictly_before=True,
    )


def _get_latest_close(bars: DataFrame, order_col: str, output_col: str) -> DataFrame:
    return bars.groupBy(*PRICE_BAR_KEY).agg(
        max_by("close", order_col).alias(output_col)
    )
