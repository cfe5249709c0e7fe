"""Ingestion of payment messages into Bronze. PII is masked before payments are written."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, sha2, when

from tallylake.functions.clock import utc_date
from tallylake.functions.masking import mask_account, salted_hash
from tallylake.ingest.feeds import PAYMENT_FEED, filter_valid
from tallylake.ingest.quarantine import quarantine_rejects
from tallylake.ingest.run import Run
from tallylake.operators.versions import get_latest_records
from tallylake.sources.scratch import materialize
from tallylake.sources.table import Batch
from tallylake.sources.warehouse import Warehouse
from tallylake.tables import BRONZE_PAYMENTS, QUARANTINE, SENDER_HASH_COLUMN

_LAST_INGESTION_KEY = "last_payment_ingestion"
_PII_COLUMNS = (
    "sender_national_id",
    "sender_account",
    "receiver_account",
    "message_key",
    "payload",
    "original_record",
)


def mask_personal_data(payments: DataFrame, salt: str) -> DataFrame:
    """Hash the national ID, mask the account numbers and drop the raw PII columns."""
    return payments.withColumns(
        {
            SENDER_HASH_COLUMN: salted_hash("sender_national_id", salt),
            "sender_account_masked": mask_account("sender_account"),
            "receiver_account_masked": mask_account("receiver_account"),
        }
    ).drop(*_PII_COLUMNS)


def bronze_rows(masked_df: DataFrame, run: Run, write_time: datetime) -> DataFrame:
    """Add the audit and partition columns that the Bronze schema requires to masked payments.

    Obtain ``write_time`` while holding a lock that blocks other appends to Bronze, so that rows become
    visible in ingestion timestamp order. Incremental builds rely on this.
    """
    audit_columns = run.stamps("ingestion_timestamp", write_time)
    return masked_df.withColumns(
        {
            "is_pii_masked": lit(True),
            "event_date": utc_date("event_timestamp"),
            **audit_columns,
        }
    )


def get_last_ingestion_time(warehouse: Warehouse) -> datetime | None:
    """Return the last ingestion timestamp recorded by the payment writer, or None. Does not scan any table."""
    return warehouse.noted_time(_LAST_INGESTION_KEY)


def store_payments(
    warehouse: Warehouse, checked: DataFrame, salt: str, run: Run, batch: Batch
) -> None:
    """Write valid messages to Bronze and invalid ones to quarantine, exactly once even if the batch is retried."""
    quarantine_rejects(warehouse, PAYMENT_FEED, checked, run, batch)
    bronze = warehouse[BRONZE_PAYMENTS]
    masked_df = mask_personal_data(filter_valid(checked), salt)
    if partitions := bronze.partitions_of(
        masked_df.select(utc_date("event_timestamp").alias("event_date"))
    ):
        with bronze.appending(partitions):
            now = run.next_write()
            bronze.append_once(
                bronze_rows(masked_df, run, now),
                batch,
                ["event_date", "message_id"],
                partitions,
            )
            warehouse.note_time(_LAST_INGESTION_KEY, now)


def replay_quarantine(warehouse: Warehouse, salt: str, run: Run) -> DataFrame:
    """Move quarantined payments that are valid and not yet stored into Bronze, and return the masked rows.

    Valid records are deduplicated by transaction, keeping the most recently rejected one, and the duplicates are
    also removed from quarantine. Bronze is written first, so a failure between the two writes loses no data.
    """
    bronze = warehouse[BRONZE_PAYMENTS]
    quarantine = warehouse[QUARANTINE]
    is_payment = col("source_topic") == PAYMENT_FEED.topic
    fingerprint = when(is_payment, sha2("original_record", 256))
    quarantined_df = (
        quarantine.read().filter(is_payment).withColumn("fingerprint", fingerprint)
    )
    valid_df = PAYMENT_FEED.valid(
        quarantined_df.select("original_record", "rejected_at", "fingerprint"),
        "original_record",
    )
    latest_df = get_latest_records(
        valid_df, ["transaction_id"], "rejected_at", "original_record"
    )
    candidates_df = materialize(mask_personal_data(latest_df, salt).drop("fingerprint"))
    with bronze.exclusive():
        existing_ids_df = (
            bronze.read()
            .select("transaction_id")
            .join(candidates_df, "transaction_id", "left_semi")
            .distinct()
        )
        now = run.next_write()
        recovered_df = materialize(
            bronze_rows(
                candidates_df.join(existing_ids_df, "transaction_id", "left_anti"),
                run,
                now,
            )
        )
        bronze.append(recovered_df)
        if not recovered_df.isEmpty():
            warehouse.note_time(_LAST_INGESTION_KEY, now)
    delete_keys_df = materialize(
        valid_df.join(recovered_df, "transaction_id", "left_semi")
        .select("fingerprint", "rejected_at")
        .distinct()
    )
    quarantine.rewrite(
        quarantine.partitions_of(delete_keys_df),
        lambda existing_df: existing_df.withColumn("fingerprint", fingerprint).join(
            delete_keys_df, delete_keys_df.columns, "left_anti"
        ),
    )
    return recovered_df
