"""Tests for full refreshes, incremental updates and backfills of the Silver and Gold layers."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from unittest.mock import patch

import pytest

from tallylake.models import gold, silver
from tallylake.models.companies import default_companies, read_companies
from tallylake.models.incremental import (
    CUSTOMER_PROFILES,
    SILVER_PROGRESS,
    IncrementalSilver,
    backfill_payment_fact,
)
from tallylake.models.refresh import ModelRefresher
from tallylake.models.risk_history import merge_current_tiers
from tallylake.tables import (
    BRONZE_PAYMENTS,
    BRONZE_PRICES,
    FCT_DAILY_RETURNS,
    FCT_PAYMENTS,
    RISK_VERSIONS,
    SILVER_PAYMENTS,
    SILVER_PRICES,
)
from tests.rows import (
    ANN,
    BOB,
    NOON,
    after,
    make_price_bar,
    make_company,
    make_df,
    hashed,
    make_payment,
    payments,
    make_risk_version,
)
from tests.support import crashing, list_data_files, get_unchanged_partitions, values


@pytest.fixture
def inputs():
    bars = [
        make_price_bar("AAA"),
        make_price_bar("AAA", date(2026, 3, 3), is_correction=True),
        make_price_bar("UNLISTED"),
    ]
    return (
        payments(make_payment("a"), make_payment("a")),
        make_df("bronze_prices", bars),
        make_df("tickers", [make_company("AAA")]),
    )


def test_layers_refresh_separately_and_failed_quality_gate_does_not_roll_back(
    warehouse, inputs
):
    assert (
        ModelRefresher(warehouse, keep_corrections=True).run(*inputs, ["silver"])
        is None
    )
    assert list_data_files(warehouse, FCT_PAYMENTS) == {}
    gate_result = ModelRefresher(warehouse).run(*inputs, ["gold", "check"])
    assert gate_result.critical_failures == ["1 records have duplicate transaction_id"]
    assert values(warehouse[FCT_PAYMENTS].read(), "transaction_id", "risk_tier") == [
        ("a", "LOW")
    ]
    assert values(warehouse[FCT_DAILY_RETURNS].read(), "ticker") == ["AAA", "AAA"]


def test_model_failure_stops_refresh_and_retry_adds_no_duplicates(warehouse, inputs):
    refresher = ModelRefresher(warehouse)
    with crashing(warehouse[SILVER_PRICES], "replace"):
        refresher.run(*inputs)
    assert (list(refresher.built), refresher.verdict) == (
        ["silver_payments", "silver_customers"],
        None,
    )
    refresher.run(*inputs, ["silver", "gold"])
    row_counts = dict(values(refresher.summary(), "step_name", "row_count"))
    assert (row_counts.pop("silver_prices"), list(row_counts.values())) == (2, [1] * 6)


def test_input_overwrite_retries_only_affected_model_without_blocking_writers(
    warehouse, inputs
):
    payments_table = warehouse[BRONZE_PAYMENTS]
    prices_table = warehouse[BRONZE_PRICES]
    refresher = ModelRefresher(warehouse)
    files_per_attempt = []
    payments_table.append(inputs[0])
    prices_table.append(inputs[1])
    original_build = refresher.silver_prices

    def build_with_concurrent_writes(source):
        files_per_attempt.append(list_data_files(warehouse, SILVER_PAYMENTS))
        write = (
            prices_table.append if len(files_per_attempt) > 1 else prices_table.replace
        )
        ThreadPoolExecutor().submit(
            write, make_df("bronze_prices", [make_price_bar("NEW")])
        ).result(timeout=60)
        ThreadPoolExecutor().submit(payments_table.append, inputs[0]).result(timeout=60)
        return original_build(source)

    with patch.object(refresher, "silver_prices", build_with_concurrent_writes):
        refresher.run(payments_table, prices_table, inputs[2], ["silver"])
    assert files_per_attempt == [list_data_files(warehouse, SILVER_PAYMENTS)] * 2
    assert values(warehouse[SILVER_PRICES].read(), "ticker") == ["NEW"]


def test_incremental_update_scans_and_rewrites_only_affected_partitions(warehouse):
    history = [
        make_payment(f"t{day}", after(days=day), sender=f"sender {day % 15}")
        for day in range(20)
    ]
    restated = history[3] | {"amount_thb": 300.0, "ingestion_timestamp": after(days=30)}
    updater = IncrementalSilver(warehouse, keep_profiles=True)
    table = warehouse[SILVER_PAYMENTS]
    updater.apply(payments(*history))
    files_before = {
        spec: list_data_files(warehouse, spec)
        for spec in (SILVER_PAYMENTS, CUSTOMER_PROFILES)
    }
    with patch.object(table, "_scan", wraps=table._scan) as scan_spy:
        updater.apply(payments(restated))
    assert {day for call in scan_spy.call_args_list for day in call.args[0]} == {
        "2026-03-05",
        "2026-03-20",
    }
    assert [
        len(files) - len(get_unchanged_partitions(files, warehouse, spec))
        for spec, files in files_before.items()
    ] == [1, 1]
    assert values(warehouse[CUSTOMER_PROFILES].read(), "avg_amount_thb") == [
        100.0
    ] * 14 + [200.0]


def test_payment_fact_is_identical_with_and_without_broadcast_join(warehouse):
    bronze_df = payments(
        make_payment("a"),
        make_payment("b", after(days=1)),
        make_payment("c", sender=BOB, amount_thb=2000.0),
    )
    for broadcast_threshold in (1, 2):
        fact_df = (
            ModelRefresher(warehouse, broadcast_customers=broadcast_threshold)
            .payments_to_gold(bronze_df)
            .read()
        )
        assert values(fact_df, "transaction_id", "risk_tier") == [
            ("a", "LOW"),
            ("b", "LOW"),
            ("c", "MEDIUM"),
        ]
        assert [
            len(files) for files in list_data_files(warehouse, FCT_PAYMENTS).values()
        ] == [1, 1]


def test_unknown_layer_raises_value_error(warehouse, inputs):
    with pytest.raises(ValueError, match="platinum"):
        ModelRefresher(warehouse).run(*inputs, ["platinum"])


def test_returns_lag_by_bars_not_calendar_days():
    bars = [
        make_price_bar("AAA", after(days=3 * i).date(), float(i)) for i in range(32)
    ]
    returns_df = gold.build_daily_returns(
        make_df("bronze_prices", bars), make_df("tickers", [make_company("AAA")])
    )
    actual = values(returns_df, "close", "return_7d", "return_30d")
    assert actual[6:9] == [(6, None, None), (7, None, None), (8, 7, None)]
    assert actual[31] == (31, 7 / 24, 30)


def test_incremental_updates_move_delete_and_reinsert_payment(warehouse):
    version_overrides = [
        {},
        {"when": after(days=1)},
        {"is_pii_masked": False},
        {"when": after(days=2)},
    ]
    bronze_df = payments(
        *(
            make_payment("a", ingestion_timestamp=after(step), **overrides)
            for step, overrides in enumerate(version_overrides)
        )
    )
    for step, expected_days in enumerate([[2], [3], [], [4]]):
        IncrementalSilver(warehouse).advance(bronze_df, before=after(step + 1))
        assert values(warehouse[SILVER_PAYMENTS].read(), "event_date") == [
            date(2026, 3, day) for day in expected_days
        ]
    files_before = list_data_files(warehouse, SILVER_PAYMENTS)
    IncrementalSilver(warehouse).advance(bronze_df)
    assert list_data_files(warehouse, SILVER_PAYMENTS) == files_before


@pytest.mark.parametrize(
    ("spec", "write"), [(SILVER_PAYMENTS, "rewrite"), (SILVER_PROGRESS, "replace")]
)
def test_incremental_update_recovers_from_crash_without_double_counting(
    warehouse, spec, write
):
    next_day_ingestion = {"ingestion_timestamp": after(days=1)}
    first_batch = [
        make_payment("a"),
        make_payment("moves", sender="only once"),
        make_payment("b", sender=BOB),
    ]
    bronze_df = payments(
        *first_batch,
        make_payment("new", amount_thb=7900.0, **next_day_ingestion),
        make_payment("moves", sender=BOB, **next_day_ingestion),
    )
    updater = IncrementalSilver(warehouse, keep_profiles=True)
    updater.advance(bronze_df, before=after(days=1))
    with crashing(warehouse[spec], write):
        updater.advance(bronze_df)
    updater.advance(bronze_df)
    profiles = values(
        warehouse[CUSTOMER_PROFILES].read(),
        "risk_tier",
        "customer_hash",
        "transaction_count",
    )
    assert profiles == [("LOW", hashed(BOB), 2), ("MEDIUM", hashed(ANN), 2)]
    assert values(warehouse[SILVER_PAYMENTS].read()) == values(
        silver.payments(bronze_df)
    )
    assert updater.ingested_through() == after(days=1)


def test_backfill_overwrites_only_its_date_range_and_clears_stale_partitions(warehouse):
    existing = [make_payment("outside"), make_payment("moves", after(days=1))]
    amended = make_payment("moves", after(days=2), amount_thb=9000.0)
    backfill_payment_fact(
        warehouse, payments(*existing), date(2026, 3, 1), date(2026, 3, 31)
    )
    files_before = list_data_files(warehouse, FCT_PAYMENTS)
    for _ in range(2):
        backfill_payment_fact(
            warehouse, payments(*existing, amended), date(2026, 3, 3), date(2026, 3, 4)
        )
        fact_rows = values(warehouse[FCT_PAYMENTS].read(), "event_date", "risk_tier")
        assert fact_rows == [(date(2026, 3, 2), "LOW"), (date(2026, 3, 4), "MEDIUM")]
    assert get_unchanged_partitions(files_before, warehouse, FCT_PAYMENTS) == [
        "2026-03-02"
    ]


def test_scd2_tier_merge_closes_and_opens_versions_idempotently(warehouse):
    history_table = warehouse[RISK_VERSIONS]
    history_table.append(
        make_df(
            "risk_versions",
            [
                make_risk_version(5, ANN, "LOW", NOON),
                make_risk_version(8, ANN, "HIGH", NOON),
            ],
        )
    )
    tiers_df = gold.build_customer_risk(
        silver.aggregate_customers(
            payments(make_payment("a"), make_payment("b", after(60), BOB))
        )
    )
    for review_time in (after(days=1), after(days=2)):
        merge_current_tiers(warehouse, tiers_df, review_time)
    assert values(history_table.read(), "version_id") == [5, 8, 9, 10]
    assert values(
        history_table.read(), "valid_from", "valid_to", "is_current", "customer_hash"
    ) == [
        *[(NOON, after(days=1), False, hashed(ANN))] * 2,
        (after(60), None, True, hashed(BOB)),
        (after(days=1), None, True, hashed(ANN)),
    ]


def test_companies_load_from_defaults_or_csv(spark, tmp_path):
    assert len(set(values(default_companies(spark), "ticker"))) == 20
    csv_path = tmp_path / "companies.csv"
    csv_path.write_text(
        'ticker,company_name,sector,market_cap_tier\nA,"Café ""A"", Ltd.",Food,MID\n',
        "utf-8",
    )
    assert values(read_companies(spark, str(csv_path))) == [
        ("A", 'Café "A", Ltd.', "Food", "MID")
    ]
