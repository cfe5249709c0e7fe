"""Registry of every table written by any job, for tools that operate on the whole warehouse."""

from tallylake.fraud.classifiers import DETECTOR_METRICS, PATTERN_CONFUSION
from tallylake.ingest.ledger import LEDGER, OFFSETS_READ
from tallylake.models.incremental import (
    CUSTOMER_PROFILES,
    SENDER_DATES,
    SILVER_PROGRESS,
    TRANSACTION_DATES,
)
from tallylake.quality.alerts import ALERTS
from tallylake.quality.estimates import SENDER_SKETCHES
from tallylake.quality.gate import GATE_REPORTS
from tallylake.quality.scheduled import DAILY_CHECKS
from tallylake.quality.trail import AUDIT_TRAIL, MASKING_AUDIT, PAYMENT_LINEAGE
from tallylake.streaming import (
    alerts,
    corrections,
    dedup,
    ingestion,
    lateness,
    metrics,
    profiles,
    scoring,
)
from tallylake.tables import BRONZE_TABLES, GOLD_TABLES, SILVER_TABLES
from tallylake.upkeep.erasure import PENDING_RECEIPTS, RECEIPTS
from tallylake.upkeep.redaction import REDACTED_QUARANTINE

ALL_TABLES = (
    *BRONZE_TABLES,
    *SILVER_TABLES,
    SILVER_PROGRESS,
    TRANSACTION_DATES,
    SENDER_DATES,
    *GOLD_TABLES,
    CUSTOMER_PROFILES,
    SENDER_SKETCHES,
    scoring.SENDER_PROFILES,
    scoring.FRAUD_SCORES,
    alerts.AMOUNT_ALERTS,
    alerts.DORMANT_ALERTS,
    alerts.VELOCITY_ALERTS,
    alerts.OPENING_BUCKETS,
    alerts.RECENT_PAYMENTS,
    corrections.CORRECTION_TRAIL,
    corrections.DELIVERED_CLOSES,
    dedup.FIRST_DELIVERIES,
    dedup.TIMELY_DELIVERIES,
    dedup.TIMELY_HIGH_WATER_MARKS,
    dedup.OPEN_TRANSACTIONS,
    lateness.ON_TIME_PAYMENTS,
    lateness.LATE_PAYMENTS,
    lateness.HIGH_WATER_MARKS,
    metrics.FEED_HEALTH,
    metrics.WINDOW_TOTALS,
    profiles.LIVE_PROFILES,
    ingestion.SCREENING_LOG,
    ALERTS,
    GATE_REPORTS,
    DAILY_CHECKS,
    OFFSETS_READ,
    LEDGER,
    REDACTED_QUARANTINE,
    MASKING_AUDIT,
    PAYMENT_LINEAGE,
    AUDIT_TRAIL,
    RECEIPTS,
    PENDING_RECEIPTS,
    DETECTOR_METRICS,
    PATTERN_CONFUSION,
)
