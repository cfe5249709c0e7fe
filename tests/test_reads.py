"""Tests that jobs limit repeated scans without changing their results. All payments are synthetic."""

from unittest.mock import patch

import pytest

from tallylake.models import silver
from tallylake.models.incremental import CUSTOMER_PROFILES, IncrementalSilver
from tallylake.models.refresh import ModelRefresher
from tallylake.operators import sieves
from tallylake.plans.extract import Extract
from tallylake.quality.gate import build_quality_report
from tallylake.tables import BRONZE_PAYMENTS, SENDER_HASH_COLUMN, SILVER_PAYMENTS
from tests.rows import after, make_df, make_payment, payments, write_extract
from tests.support import measure_rows_read, values

NUM_ROWS = 6_000


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write an extract of payments from 20 senders on one day each in March, April and May, with 1% restated in June."""
    rows = [
        make_payment(
            f"t{n}", after(n, days=n % 3 * 35), str(n % 20), amount_thb=n + 1.0
        )
        for n in range(NUM_ROWS)
    ]
    restated_rows = [
        row | {"amount_thb": 5.0, "ingestion_timestamp": after(days=100)}
        for row in rows[::100]
    ]
    return write_extract(
        tmp_path_factory.mktemp("reads"), bronze_payments=rows + restated_rows
    )


@pytest.fixture
def extract(spark, folder, tmp_path) -> Extract:
    return Extract(spark, folder, str(tmp_path / "warehouse"))


@pytest.fixture
def passes(spark):
    """Return a function that measures the rows an action reads, as a multiple of NUM_ROWS."""
    return lambda action: measure_rows_read(spark, action) / NUM_ROWS


@pytest.fixture
def no_prices():
    return make_df("bronze_prices", []), make_df("tickers", [])


def assert_silver_matches(warehouse, expected_df):
    """Assert that silver holds exactly the expected payments and that the profiles match a full rebuild from them."""
    metric_columns = "transaction_count", "avg_amount_thb", "first_seen", "last_seen"
    assert values(warehouse[SILVER_PAYMENTS].read()) == values(expected_df)
    profiles = values(
        warehouse[CUSTOMER_PROFILES].read(), "customer_hash", *metric_columns
    )
    assert profiles == values(
        silver.aggregate_customers(expected_df), SENDER_HASH_COLUMN, *metric_columns
    )


def test_silver_and_quality_gate_share_one_duplicate_scan(extract, passes, no_prices):
    bronze_table = extract.stored("bronze_payments")
    refresher = ModelRefresher(extract.warehouse)
    assert (
        passes(lambda: refresher.run(bronze_table, *no_prices, ["silver", "check"]))
        < 5.5
    )
    assert refresher.verdict.critical_failures == [
        f"{NUM_ROWS // 100} records have duplicate transaction_id"
    ]


def test_quality_gate_detects_duplicate_appended_after_silver_build(
    warehouse, no_prices
):
    bronze_table = warehouse[BRONZE_PAYMENTS]
    refresher = ModelRefresher(warehouse)
    bronze_table.append(payments(make_payment("a")))
    with patch.object(
        refresher,
        "silver_prices",
        lambda _: bronze_table.append(payments(make_payment("a"))),
    ):
        gate_result = refresher.run(bronze_table, *no_prices, ["silver", "check"])
    assert gate_result.critical_failures == ["1 records have duplicate transaction_id"]


def test_quality_gate_counts_null_empty_and_duplicate_ids_excluded_from_silver(
    spark, tmp_path, warehouse, no_prices
):
    rows = [
        make_payment("a"),
        *(make_payment(txn_id, is_pii_masked=False) for txn_id in (None, "", "hidden")),
    ] * 2
    bronze_df = Extract(
        spark, write_extract(tmp_path / "odd", bronze_payments=rows)
    ).read("bronze_payments")
    gate_result = ModelRefresher(warehouse).run(
        bronze_df, *no_prices, ["silver", "check"]
    )
    assert values(gate_result.report) == values(build_quality_report(bronze_df))
    assert values(warehouse[SILVER_PAYMENTS].read(), "transaction_id") == ["a"]


def test_incremental_load_does_not_rescan_input_per_metric(extract, passes):
    updater = IncrementalSilver(extract.warehouse, keep_profiles=True)
    bronze_df = extract.read("bronze_payments")
    assert passes(lambda: updater.advance(bronze_df, after(days=50))) < 7.5
    assert passes(lambda: updater.advance(bronze_df)) < 13
    assert_silver_matches(extract.warehouse, extract.payments())


def test_profile_recompute_counts_each_payment_once_despite_invalid_rows_and_false_positives(
    warehouse,
):
    initial_rows = [
        *(make_payment(f"t{n}", after(days=n % 3), str(n % 2)) for n in range(300)),
        make_payment("", sender="leaves"),
    ]
    ingested_later = {"ingestion_timestamp": after(days=9)}
    restated_rows = [
        make_payment(f"t{n}", after(days=1), amount_thb=8.0, **ingested_later)
        for n in range(0, 240, 3)
    ]
    unmasked_rows = [
        make_payment(
            txn_id,
            is_pii_masked=False,
            event_date=None,
            **{SENDER_HASH_COLUMN: None},
            **ingested_later,
        )
        for txn_id in ("", None)
    ]
    bronze_df = payments(
        *initial_rows,
        *restated_rows,
        *restated_rows,
        *unmasked_rows,
        make_payment("t1", is_pii_masked=None, **ingested_later),
    )
    with patch.object(sieves, "_WORDS", 1):
        for cutoff in (after(days=-1), after(days=9), None):
            IncrementalSilver(warehouse, keep_profiles=True).advance(bronze_df, cutoff)
    assert_silver_matches(warehouse, silver.payments(bronze_df))


@pytest.mark.parametrize("indexed", [False, True])
def test_incremental_load_replaces_rows_written_by_full_refresh(warehouse, indexed):
    rows = [make_payment("a"), make_payment("b", after(days=1))]
    updater = IncrementalSilver(warehouse)
    restated_rows = [make_payment("a", after(days=2)), make_payment("b", after(days=3))]
    if indexed:
        updater.apply(payments(rows[0]))
    warehouse[SILVER_PAYMENTS].replace(silver.payments(payments(*rows)))
    updater.apply(payments(rows[1], *restated_rows))
    assert values(warehouse[SILVER_PAYMENTS].read()) == values(
        silver.payments(payments(*restated_rows))
    )
