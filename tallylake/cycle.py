"""Run one end-to-end pipeline cycle against a persistent warehouse."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallylake.ingest.run import utc_now
from tallylake.inventory import ALL_TABLES
from tallylake.models.refresh import ModelRefresher
from tallylake.quality.gate import GATE_REPORTS, GateResult
from tallylake.sources.warehouse import Warehouse
from tallylake.streaming.ingestion import ingest_feeds
from tallylake.streaming.runner import AVAILABLE_NOW
from tallylake.tables import (
    BRONZE_PAYMENTS,
    BRONZE_PRICES,
    BRONZE_TABLES,
    DIM_CUSTOMER_RISK,
    FCT_PAYMENTS,
    SILVER_CUSTOMERS,
    SILVER_PAYMENTS,
)
from tallylake.upkeep.compaction import compact
from tallylake.upkeep.erasure import erase_with_receipts, get_derived_targets

# Erasure skips these tables because the refresh rebuilds them from Bronze afterwards.
_REBUILT_TABLES = (SILVER_PAYMENTS, SILVER_CUSTOMERS, DIM_CUSTOMER_RISK, FCT_PAYMENTS)


def run_cycle(
    warehouse: Warehouse,
    payment_messages: DataFrame,
    price_messages: DataFrame,
    erasure_requests: DataFrame | None,
    companies: DataFrame,
    salt: str,
    clock: Callable[[], datetime] = utc_now,
) -> GateResult:
    """Ingest pending messages, apply erasure requests, refresh Silver and Gold, and compact Bronze.

    Upserts the quality gate report keyed by the cycle's start time and returns the gate result. A failed
    gate does not abort the cycle. Every step is idempotent, so an interrupted cycle can simply be rerun.
    """
    started_at = clock()
    warehouse.create(*BRONZE_TABLES)
    ingest_feeds(
        warehouse, payment_messages, price_messages, salt, AVAILABLE_NOW, clock=clock
    )
    if erasure_requests is not None:
        derived_targets = get_derived_targets(
            spec for spec in ALL_TABLES if spec not in _REBUILT_TABLES
        )
        erase_with_receipts(warehouse, erasure_requests, salt, derived_targets)
    gate_result = ModelRefresher(warehouse).run(
        warehouse[BRONZE_PAYMENTS], warehouse[BRONZE_PRICES], companies
    )
    warehouse[GATE_REPORTS].upsert(
        gate_result.report.withColumn("cycle_at", lit(started_at)),
        ["cycle_at", "rule_name"],
    )
    compact(warehouse, BRONZE_PAYMENTS)
    return gate_result
