"""Audit reports derived from Bronze: PII masking, lineage, reconciliation and point-in-time snapshots."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, struct, when, zeroifnull

from tallylake.functions.masking import is_sha256_hex, looks_masked
from tallylake.functions.measures import sum_if
from tallylake.models import silver
from tallylake.tables import BRONZE_PAYMENTS, MASKED_ACCOUNT_COLUMNS, SENDER_HASH_COLUMN


def has_unmasked_pii() -> Column:
    """Check whether a Bronze row's national ID or either account is not in masked format, ignoring its flag."""
    is_sender_masked, is_receiver_masked = map(looks_masked, MASKED_ACCOUNT_COLUMNS)
    return ~(is_sha256_hex(SENDER_HASH_COLUMN) & is_sender_masked & is_receiver_masked)


def audit_masking_by_run(bronze: DataFrame) -> DataFrame:
    """Count, per ingestion run, the rows flagged as unmasked and the rows incorrectly flagged as masked."""
    is_flagged_masked = col("is_pii_masked")
    is_exposed = has_unmasked_pii()
    return (
        bronze.groupBy("run_id")
        .agg(
            count("*").alias("row_count"),
            count_if(~is_flagged_masked).alias("flagged_unmasked"),
            count_if(is_flagged_masked & is_exposed).alias("wrongly_flagged"),
            F.min(
                when(~is_flagged_masked | is_exposed, col("ingestion_timestamp"))
            ).alias("first_exposed_at"),
        )
        .withColumn(
            "is_compliant", col("flagged_unmasked") + col("wrongly_flagged") == 0
        )
    )


def lineage(bronze: DataFrame) -> DataFrame:
    """Return the source run, source batch and delivery history of each payment that reaches Gold."""
    ingested_at = col("ingestion_timestamp")
    deliveries = bronze.groupBy("transaction_id", ingested_at).agg(
        count("*").alias("rows"),
        F.max(struct(ingested_at, "run_id", "is_pii_masked")).alias("source"),
        F.min(struct(ingested_at, "run_id")).alias("first"),
        F.min(_content_struct()).alias("least"),
        F.max(_content_struct()).alias("greatest"),
    )
    payment_lineage = deliveries.groupBy("transaction_id").agg(
        F.sum("rows").alias("bronze_rows"),
        count("*").alias("batch_count"),
        F.max("source").alias("source"),
        F.min("first").alias("first"),
        (F.min("least") != F.max("greatest")).alias("was_restated"),
    )
    return payment_lineage.filter("source.is_pii_masked").select(
        "transaction_id",
        col("source.run_id").alias("source_run_id"),
        col("source.ingestion_timestamp").alias("source_ingested_at"),
        col("first.run_id").alias("first_run_id"),
        col("first.ingestion_timestamp").alias("first_ingested_at"),
        "bronze_rows",
        "batch_count",
        "was_restated",
    )


def reconcile_bronze_to_silver(bronze: DataFrame) -> DataFrame:
    """Reconcile row counts and amounts per event date: rows are loaded to Silver, superseded or dropped as unmasked."""
    bronze_totals = bronze.groupBy("event_date").agg(
        count("*").alias("bronze_rows"), F.sum("amount_thb").alias("bronze_amount_thb")
    )
    deduped_totals = (
        silver.deduplicate_payments(bronze)
        .groupBy("event_date")
        .agg(
            count_if(~col("is_pii_masked")).alias("unmasked_rows"),
            count_if("is_pii_masked").alias("silver_rows"),
            sum_if("is_pii_masked", "amount_thb").alias("silver_amount_thb"),
        )
    )
    daily_totals = bronze_totals.join(deduped_totals, "event_date", "left")
    return daily_totals.withColumns(
        {name: zeroifnull(name) for name in deduped_totals.columns[1:]}
    ).select(
        "event_date",
        "bronze_rows",
        (col("bronze_rows") - col("unmasked_rows") - col("silver_rows")).alias(
            "superseded_rows"
        ),
        "unmasked_rows",
        "silver_rows",
        "bronze_amount_thb",
        "silver_amount_thb",
    )


def silver_as_of(bronze: DataFrame, as_of: datetime) -> DataFrame:
    """Rebuild Silver payments from the Bronze rows ingested at or before ``as_of``."""
    return silver.payments(bronze.filter(col("ingestion_timestamp") <= as_of))


def diff_silver_snapshots(
    bronze: DataFrame, old_as_of: datetime, new_as_of: datetime
) -> DataFrame:
    """Return the Silver payments that were added, removed or changed between two points in time.

    Both versions are computed in a single aggregation to avoid joining two full snapshots.
    """
    if new_as_of < old_as_of:
        raise ValueError("the new moment lies before the old one")
    ingested_at = col("ingestion_timestamp")
    versions = (
        bronze.filter(ingested_at <= new_as_of)
        .groupBy("transaction_id")
        .agg(
            max_by(
                _content_struct(), when(ingested_at <= old_as_of, ingested_at)
            ).alias("old"),
            max_by(_content_struct(), when(ingested_at > old_as_of, ingested_at)).alias(
                "new"
            ),
        )
        .filter(col("new").isNotNull())
    )
    old, new = (
        when(col(version)["is_pii_masked"], col(version)) for version in ("old", "new")
    )
    return versions.filter(~old.eqNullSafe(new)).select(
        "transaction_id",
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("changed")
        .alias("change_type"),
        old["amount_thb"].alias("old_amount_thb"),
        new["amount_thb"].alias("new_amount_thb"),
        old["event_timestamp"].alias("old_event_timestamp"),
        new["event_timestamp"].alias("new_event_timestamp"),
    )


def _content_struct() -> Column:
    """Return a struct of a Bronze row's payment attributes, excluding the key and ingestion metadata."""
    excluded_columns = {"transaction_id", "ingestion_timestamp", "run_id"}
    return struct(
        *(
            name
            for name in BRONZE_PAYMENTS.schema.fieldNames()
            if name not in excluded_columns
        )
    )
