"""Audit tables derived solely from a warehouse's Bronze data and written back to the same warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tallylake.functions.risk import DEFAULT_THRESHOLDS, RiskThresholds
from tallylake.models import silver
from tallylake.models.risk_history import build_tier_history
from tallylake.operators.intervals import join_covering_versions
from tallylake.quality import audit
from tallylake.sources.scratch import materialize
from tallylake.sources.table import Table, TableSpec, by_date_of
from tallylake.sources.warehouse import Warehouse
from tallylake.tables import (
    BRONZE_PAYMENTS,
    DIM_RISK_HISTORY,
    SENDER_HASH_COLUMN,
    SILVER_PAYMENTS,
)

MASKING_AUDIT = TableSpec(
    "audit.masking",
    """run_id string not null, row_count bigint not null, flagged_unmasked bigint not null,
    wrongly_flagged bigint not null, first_exposed_at timestamp, is_compliant boolean not null""",
)
PAYMENT_LINEAGE = TableSpec(
    "audit.payment_lineage",
    """transaction_id string not null, source_run_id string not null, source_ingested_at timestamp not null,
    first_run_id string not null, first_ingested_at timestamp not null, bronze_rows bigint not null,
    batch_count bigint not null, was_restated boolean not null""",
)
AUDIT_TRAIL = TableSpec(
    "audit.trail",
    """transaction_id string not null, source_message_id bigint, bronze_rows bigint not null,
    customer_hash string not null, event_timestamp timestamp not null, amount_thb double not null,
    version_number int not null, valid_from timestamp not null, risk_tier string not null,
    current_risk_tier string not null""",
    by_date_of("event_timestamp"),
)


def rebuild_audit_trail(
    warehouse: Warehouse, now: datetime, thresholds: RiskThresholds = DEFAULT_THRESHOLDS
) -> Table:
    """Rebuild and return the audit trail: each payment with its source message and sender's point-in-time risk tier.

    Also rebuilds the Silver payments, risk history, masking audit and lineage tables, all from the same
    Bronze snapshot. ``now`` is recorded in the warehouse as the last audit time.
    """

    def process_bronze(bronze_df: DataFrame) -> DataFrame:
        warehouse[MASKING_AUDIT].replace(audit.audit_masking_by_run(bronze_df))
        warehouse[PAYMENT_LINEAGE].replace(audit.lineage(bronze_df))
        return materialize(
            silver.deduplicate_payments(bronze_df).filter("is_pii_masked")
        )

    payments_df = warehouse[BRONZE_PAYMENTS].inspect(process_bronze, lineage=True)
    warehouse[SILVER_PAYMENTS].replace(payments_df)
    warehouse[DIM_RISK_HISTORY].replace(build_tier_history(payments_df, thresholds))
    history_df = warehouse[DIM_RISK_HISTORY].read()
    current_tiers_df = history_df.filter("is_current").selectExpr(
        "customer_hash", "risk_tier AS current_risk_tier"
    )
    versions_df = history_df.join(current_tiers_df, "customer_hash").select(
        col("customer_hash").alias("key"),
        "valid_from",
        "valid_to",
        struct("valid_from", "version_number", "risk_tier", "current_risk_tier").alias(
            "version"
        ),
    )
    facts_df = payments_df.select(
        "transaction_id",
        "message_id",
        SENDER_HASH_COLUMN,
        "event_timestamp",
        "amount_thb",
    )
    warehouse[AUDIT_TRAIL].replace(
        join_covering_versions(
            facts_df, SENDER_HASH_COLUMN, "event_timestamp", versions_df
        )
        .select(*facts_df.columns, "version.*")
        .withColumnsRenamed(
            {"message_id": "source_message_id", SENDER_HASH_COLUMN: "customer_hash"}
        )
        .join(warehouse[PAYMENT_LINEAGE].read(), "transaction_id")
    )
    warehouse.note_time("last_audit", now)
    return warehouse[AUDIT_TRAIL]
