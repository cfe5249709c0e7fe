"""Tests for scheduled data quality checks: partitions scanned, results persisted and simulated outages."""

from datetime import date
from unittest.mock import patch

import pytest

from tallylake.ingest.feeds import PAYMENT_FEED
from tallylake.ingest.payments import store_payments
from tallylake.ingest.run import Run
from tallylake.models.incremental import build_payment_fact_from_bronze
from tallylake.quality.alerts import ALERTS
from tallylake.quality.freshness import monitor_warehouse, watermark_losses
from tallylake.quality.gate import QualityGateError
from tallylake.quality.scheduled import DAILY_CHECKS, check_dates
from tallylake.quality.volume import VolumeMonitor
from tallylake.sources.table import Batch
from tallylake.tables import BRONZE_PAYMENTS, FCT_PAYMENTS
from tests.rows import (
    NOON,
    SALT,
    after,
    make_df,
    make_message_log,
    make_payment,
    payments,
    make_payment_payload,
)
from tests.support import values

MONDAY = date(2026, 3, 2)
TUESDAY = date(2026, 3, 3)


def test_check_dates_scans_only_target_and_baseline_partitions_and_alerts_once(
    warehouse,
):
    history = [
        make_payment(f"{week}/{i}", after(days=-7 * week))
        for week in range(1, 20)
        for i in range(1 + week % 2)
    ]
    monday_payments = [make_payment(f"t{i % 9}") for i in range(10)]
    bronze = warehouse[BRONZE_PAYMENTS]
    fact = warehouse[FCT_PAYMENTS]
    bronze.append(
        payments(*history, *monday_payments, make_payment("sunday", after(days=-1)))
    )
    fact.replace(build_payment_fact_from_bronze(bronze.read()))
    fact.replace(fact.read([]), ["2026-02-23"])
    with (
        patch.object(bronze, "_scan", wraps=bronze._scan) as bronze_scan,
        patch.object(fact, "_scan", wraps=fact._scan) as fact_scan,
    ):
        result = check_dates(warehouse, MONDAY, MONDAY)
    scanned_partitions = [
        sorted(day for call in spy.call_args_list for day in call.args[0])
        for spy in (bronze_scan, fact_scan)
    ]
    assert scanned_partitions == [
        [str(MONDAY)],
        [str(after(days=-7 * week).date()) for week in range(14, -1, -1)],
    ]
    with pytest.raises(QualityGateError, match=str(MONDAY)):
        result.enforce()
    check_dates(warehouse, MONDAY, TUESDAY)
    check_dates(warehouse, TUESDAY, TUESDAY).enforce()
    stored_checks = values(
        warehouse[DAILY_CHECKS].read(),
        "event_date",
        "payment_count",
        "gate_passed",
        "is_anomalous",
    )
    assert stored_checks == [(MONDAY, 9, False, True), (TUESDAY, 0, True, False)]
    assert values(warehouse[ALERTS].read(), "check_name") == [
        "daily_gate",
        "daily_volume",
    ]


def test_freshness_check_skips_scan_once_ingestion_time_is_recorded(warehouse):
    warehouse[BRONZE_PAYMENTS].append(payments(make_payment("old", after(days=-1))))
    assert monitor_warehouse(warehouse, after(60)).first().is_stale
    for batch_id, (payload, ingested_at) in enumerate(
        [(make_payment_payload("new"), NOON), ("only a reject", after(3600))]
    ):
        validated = PAYMENT_FEED.triage(
            make_df("payment_messages", make_message_log(payload))
        )
        store_payments(
            warehouse,
            validated,
            SALT,
            Run(clock=lambda now=ingested_at: now),
            Batch(batch_id),
        )
    with patch.object(warehouse[BRONZE_PAYMENTS], "_scan", side_effect=AssertionError):
        assert [
            monitor_warehouse(warehouse, after(delay)).first().is_stale
            for delay in (60, 3660)
        ] == [False, True]


def test_in_order_backlog_has_no_watermark_losses():
    backlog = [
        make_payment(
            f"t{i}", after(600 * i), ingestion_timestamp=after(7200 + 30 * (i // 3))
        )
        for i in range(1, 10)
    ]
    assert (
        values(
            watermark_losses(payments(make_payment("before"), *backlog)),
            "lost_payments",
        )
        == [0] * 7
    )
    late_payment = make_payment(
        "straggler", after(4200), ingestion_timestamp=after(7400)
    )
    losses_df = watermark_losses(payments(*backlog, late_payment), [10, 20])
    assert values(losses_df, "delay_minutes", "lost_payments") == [(10, 1), (20, 0)]


def test_days_without_payments_are_reported_only_through_range_end():
    payments_df = payments(
        make_payment("a"),
        make_payment("b", after(days=2)),
        make_payment("next century", after(days=36_500)),
    )
    missing_days_df = VolumeMonitor().silent_days(
        payments_df, date(2026, 1, 1), date(2026, 3, 6)
    )
    expected = [(TUESDAY, 1), (date(2026, 3, 5), 1), (date(2026, 3, 6), 2)]
    assert values(missing_days_df, "event_date", "days_since_payment") == expected
