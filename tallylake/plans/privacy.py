"""Jobs that process right-to-erasure requests and remediate exposed PII."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.ingest.run import Run
from tallylake.plans.extract import DEMO_SALT, Extract
from tallylake.streaming.ingestion import screening_report, start_payment_ingestion
from tallylake.streaming.runner import AVAILABLE_NOW, await_all
from tallylake.upkeep import erasure, redaction, remasking


def erase_customer_payments(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    salt: str = DEMO_SALT
) -> DataFrame:
    """Delete all stored payments of customers who requested erasure and return the remaining Bronze rows."""
    extract = Extract(spark, data_dir, output)
    bronze_table = extract.stored("bronze_payments")
    erasure.erase(extract.warehouse, extract.read("erasure_requests"), salt)
    return bronze_table.read()


def erase_across_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    salt: str = DEMO_SALT
) -> DataFrame:
    """Apply erasure requests to payments, risk history and quarantine, and return one receipt per request."""
    extract = Extract(spark, data_dir, output)
    for table_name in ("bronze_payments", "risk_versions", "bronze_quarantine"):
        extract.stored(table_name)
    return erasure.erase_with_receipts(
        extract.warehouse, extract.read("erasure_requests"), salt
    )


def stream_erasure_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    salt: str = DEMO_SALT
) -> DataFrame:
    """Ingest payments, filtering out erased customers, and report daily counts of stored and suppressed messages."""
    extract = Extract(spark, data_dir, output)
    messages = extract.stream("payment_messages")
    await_all(
        start_payment_ingestion(
            extract.warehouse,
            messages,
            salt,
            Run(),
            AVAILABLE_NOW,
            lambda: extract.read("erasure_requests"),
        )
    )
    return screening_report(extract.warehouse)


def remask_exposed_payments(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    salt: str = DEMO_SALT
) -> DataFrame:
    """Mask plaintext national IDs and accounts in Bronze so the masking audit passes, and return Bronze."""
    extract = Extract(spark, data_dir, output)
    bronze_table = extract.stored("bronze_payments")
    remasking.remask_bronze(extract.warehouse, salt)
    return bronze_table.read()


def redact_quarantine(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    salt: str = DEMO_SALT
) -> DataFrame:
    """Build a redacted quarantine table for operators, with the national IDs and accounts in each record masked."""
    extract = Extract(spark, data_dir, output)
    return redaction.rebuild_redacted_quarantine(
        extract.warehouse, extract.read("bronze_quarantine"), salt
    ).read()
