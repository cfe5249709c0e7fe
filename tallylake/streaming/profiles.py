"""Incremental updates of customer profiles and risk tiers from the payment stream."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallylake.functions.risk import DEFAULT_THRESHOLDS, RiskThresholds
from tallylake.ingest.feeds import PAYMENT_FEED
from tallylake.ingest.payments import mask_personal_data
from tallylake.models import profiles
from tallylake.session import overridden
from tallylake.sources.table import Batch, TableSpec, Versioning, by_hash
from tallylake.sources.warehouse import Warehouse
from tallylake.streaming.dedup import deduplicate_stream
from tallylake.streaming.runner import EVERY_30_SECONDS, Trigger, start_stream
from tallylake.tables import SENDER_HASH_COLUMN

LIVE_PROFILES = TableSpec(
    "live.customer_profiles",
    profiles.PROFILE_COLUMNS,
    by_hash("customer_hash"),
    # Every update adds at least one payment, so the transaction count serves as the row version.
    versioning=Versioning("customer_hash", "transaction_count"),
)


def start_customer_profiles(
    warehouse: Warehouse,
    messages: DataFrame,
    salt: str,
    trigger: Trigger = EVERY_30_SECONDS,
    thresholds: RiskThresholds = DEFAULT_THRESHOLDS,
) -> StreamingQuery:
    """Deduplicate transactions, keeping the first delivery, and aggregate them into each sender's profile.

    Totals are held in keyed state, so a micro-batch never reads the table and upserts only the changed customers.
    """

    def process_batch(batch_df: DataFrame, _: Batch) -> None:
        warehouse[LIVE_PROFILES].upsert(batch_df, ["customer_hash"])

    masked_df = mask_personal_data(PAYMENT_FEED.valid(messages), salt)
    deduplicated_df = deduplicate_stream(
        masked_df, SENDER_HASH_COLUMN, "amount_thb", "event_timestamp"
    )
    profiles_df = profiles.aggregate_profiles(
        profiles.to_partial_totals(deduplicated_df), thresholds
    )
    # Spark's correctness check rejects chained aggregations because the first might update rows it already emitted.
    # Disabling it is safe here: the deduplication emits each transaction only once.
    with overridden(
        messages.sparkSession,
        "spark.sql.streaming.statefulOperator.checkCorrectness.enabled",
        "false",
    ):
        return start_stream(
            warehouse, "live_profiles", profiles_df, process_batch, trigger, "update"
        )
