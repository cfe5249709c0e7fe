"""Tests for data quality checks, their alerts and the accuracy of approximate aggregates."""

import json
import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tallylake.plans import monitoring
from tallylake.plans.shared_sql import PAYMENTS
from tallylake.quality.alerts import ALERTS
from tallylake.quality.audit import lineage, silver_as_of
from tallylake.quality.estimates import (
    SENDER_SKETCHES,
    find_hot_keys,
    estimate_senders_between,
)
from tallylake.quality.freshness import monitor_freshness
from tallylake.quality.gate import QualityGateError, run_gate
from tallylake.quality.volume import VolumeMonitor
from tests.rows import NOON, SALT, after, make_df, hashed, make_payment, payments
from tests.support import collect_records, run_duckdb_sql, values


def alerts(warehouse) -> list[dict]:
    return [
        json.loads(details) for details in values(warehouse[ALERTS].read(), "details")
    ]


def assert_near_quantiles(
    estimates: dict[float, float], population: list[float]
) -> None:
    """Assert that each quantile estimate has a rank error within 0.2% of the population size."""
    sorted_values = sorted(population)
    size = len(population)
    for quantile, estimate in estimates.items():
        min_rank = math.floor((quantile - 0.002) * size)
        max_rank = math.ceil((quantile + 0.002) * size) + 1
        assert (
            sorted_values[max(min_rank, 1) - 1]
            <= estimate
            <= sorted_values[min(max_rank, size) - 1]
        )


def test_soft_failures_only_warn(warehouse, caplog):
    boundary_payments = [
        make_payment("least", amount_thb=1.0),
        make_payment("greatest", amount_thb=999999.0),
    ]
    gate_result = run_gate(
        warehouse,
        payments(
            *boundary_payments,
            make_payment("odd", amount_thb=0.99, merchant_category="Food"),
        ),
    )
    gate_result.enforce()
    assert len(gate_result.soft_failures) == 2
    assert "1 records have amount outside 1.0-999999.0" in caplog.text
    assert alerts(warehouse) == []


def test_critical_failures_raise_one_alert_and_fail_enforced_gate(warehouse):
    gate_result = run_gate(
        warehouse,
        payments(
            make_payment(None),
            make_payment(None),
            make_payment("a", is_pii_masked=False),
        ),
    )
    with pytest.raises(QualityGateError, match="2 records have null transaction_id"):
        gate_result.enforce()
    [alert] = alerts(warehouse)
    assert sorted(alert["critical_failures"]) == [
        "1 records have duplicate transaction_id",
        "1 records have is_pii_masked = False",
        "2 records have null transaction_id",
    ]


def test_freshness_alerts_only_above_threshold(warehouse):
    bronze_df = payments(make_payment("a", ingestion_timestamp=NOON))
    for seconds in (600, 630):
        monitor_freshness(warehouse, bronze_df, after(seconds))
    assert [alert["alert_text"] for alert in alerts(warehouse)] == [
        "ALERT: Bronze ingestion inactive for 10 minutes"
    ]


def test_volume_anomaly_alert_uses_same_weekday_baseline(warehouse):
    daily_counts = {0: 9, 1: 50, 7: 10, 8: 50, 14: 11, 15: 50, 21: 50}
    rows = (
        make_payment(f"{day}-{i}", after(days=day))
        for day, count in daily_counts.items()
        for i in range(count)
    )
    VolumeMonitor().check(warehouse, payments(*rows))
    [alert] = alerts(warehouse)
    assert (
        alert["expected_range"],
        alert["deviation_sigma"],
        alert["last_7_days"],
    ) == ("8-12", 40, [50, 11, 10, 9])


def test_lineage_counts_conflicting_duplicates_in_same_batch_as_one_delivery():
    lineage_df = lineage(payments(make_payment("a"), make_payment("a", amount_thb=5.0)))
    assert values(lineage_df, "bronze_rows", "batch_count", "was_restated") == [
        (2, 1, True)
    ]


def test_silver_as_of_returns_latest_version_ingested_by_cutoff():
    versions = (
        make_payment("a", amount_thb=1.0 + step, ingestion_timestamp=after(step))
        for step in range(3)
    )
    assert values(silver_as_of(payments(*versions), after(1)), "amount_thb") == [2.0]


def test_approx_active_senders_are_within_five_percent_for_any_date_range(
    spark, sample, warehouse
):
    estimated = collect_records(
        monitoring.approx_active_senders(spark, sample, output=str(warehouse.root))
    )
    query = "SELECT event_date, sender_national_id_hash FROM bronze_payments WHERE is_pii_masked"
    senders_by_day = defaultdict(list)
    for day, sender in values(run_duckdb_sql(sample, query)):
        senders_by_day[day].append(sender)

    def expected_sender_count(end_date, days):
        exact = len(
            {
                sender
                for offset in range(days)
                for sender in senders_by_day.get(end_date - timedelta(offset), [])
            }
        )
        return pytest.approx(exact, rel=0.05, abs=2)

    assert {row["event_date"]: row["row_count"] for row in estimated} == {
        day: len(senders_by_day[day]) for day in senders_by_day
    }
    for row in estimated:
        assert all(
            row[f"senders_{days}d"] == expected_sender_count(row["event_date"], days)
            for days in (1, 7, 30)
        )
    latest_date = max(senders_by_day)
    custom_range_df = estimate_senders_between(
        warehouse[SENDER_SKETCHES].read(), latest_date - timedelta(59), latest_date
    )
    assert custom_range_df.first().senders == expected_sender_count(latest_date, 60)


def test_amount_quantiles_are_within_rank_tolerance(spark, sample):
    query = f"WITH {PAYMENTS} SELECT merchant_category, channel, list(amount_thb) FROM payments GROUP BY ALL"
    exact = values(run_duckdb_sql(sample, query))
    estimated = values(monitoring.approx_amount_quantiles(spark, sample))
    for (*group, amounts), row in zip(exact, estimated, strict=True):
        assert row[:5] == (*group, len(amounts), min(amounts), max(amounts))
        assert_near_quantiles(
            dict(zip([0.01, 0.5, 0.95, 0.99], row[5:], strict=True)), amounts
        )


def test_ingestion_lag_quantiles_are_within_rank_tolerance(spark, sample):
    query = """SELECT ingestion_timestamp::DATE, list(epoch_us(ingestion_timestamp - event_timestamp) / 1e6)
        FROM bronze_payments GROUP BY ALL"""
    exact = values(run_duckdb_sql(sample, query))
    estimated = values(monitoring.approx_ingestion_lag(spark, sample))
    for (day, lags), row in zip(exact, estimated, strict=True):
        assert row[:3] == (day, len(lags), sum(lag > 600 for lag in lags))
        assert_near_quantiles(dict(zip([0.5, 0.95, 0.99], row[3:], strict=True)), lags)


def test_hot_keys_are_detected_when_cardinality_exceeds_sketch_capacity():
    key_counts = Counter(
        {
            "hot": 20_000,
            "": 600,
            "below": 299,
            **dict.fromkeys(map(str, range(39_101)), 1),
        }
    )
    messages_df = make_df(
        "payment_messages",
        [{"message_key": key} for key in [None, *key_counts.elements()]],
    )
    actual = {
        sender: (estimate, total)
        for sender, estimate, total in values(find_hot_keys(messages_df, SALT))
    }
    assert actual == {
        hashed(key): (pytest.approx(key_counts[key], abs=300), 60_000)
        for key in ("hot", "")
    }
