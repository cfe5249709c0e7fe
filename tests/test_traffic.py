"""Tests for shuffle volume and for the correctness of shuffle optimizations. All payments are synthetic."""

from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, spark_partition_id, substring

from tallylake.fraud import features
from tallylake.models import gold, silver
from tallylake.models.incremental import (
    CUSTOMER_PROFILES,
    IncrementalSilver,
    backfill_payment_fact,
)
from tallylake.models.refresh import ModelRefresher
from tallylake.operators import sieves
from tallylake.plans import detection, modelling, operations
from tallylake.plans.extract import Extract
from tallylake.quality.gate import build_quality_report, run_gate
from tallylake.session import apply_defaults
from tallylake.streaming import scoring
from tallylake.tables import (
    BRONZE_PAYMENTS,
    DIM_CUSTOMER_RISK,
    FCT_PAYMENTS,
    SENDER_HASH_COLUMN,
    SILVER_PAYMENTS,
)
from tallylake.upkeep.erasure import erase
from tests.rows import SALT, after, hashed, make_payment, payments, write_extract
from tests.support import measure_shuffle_bytes, values

NUM_ROWS = 12_000


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with automatic broadcast joins disabled, to simulate large tables."""
    session = apply_defaults(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write payments from 50 senders on one day each in March, April and May, with 1% restated in June."""
    rows = [
        make_payment(
            hashed(f"t{n}"), after(n, days=n % 3 * 35), str(n % 50), amount_thb=n + 1.0
        )
        for n in range(NUM_ROWS)
    ]
    restated_rows = [
        row | {"amount_thb": 5.0, "ingestion_timestamp": after(days=100)}
        for row in rows[::100]
    ]
    return write_extract(
        tmp_path_factory.mktemp("traffic"), bronze_payments=rows + restated_rows
    )


@pytest.fixture
def extract(session, folder, tmp_path) -> Extract:
    return Extract(session, folder, str(tmp_path / "warehouse"))


@pytest.fixture(scope="module")
def shuffles(session, folder):
    """Return a function that measures an action's shuffle bytes relative to one full shuffle of Bronze payments."""
    writer = (
        Extract(session, folder)
        .read("bronze_payments")
        .repartition("transaction_id")
        .write
    )
    baseline_bytes = measure_shuffle_bytes(
        session, writer.format("noop").mode("append").save
    )
    return lambda action: measure_shuffle_bytes(session, action) / baseline_bytes


def count_rows_per_partition(df: DataFrame) -> list[int]:
    return (
        df.withColumn("task", spark_partition_id())
        .toArrow()["task"]
        .value_counts()
        .field("counts")
        .to_pylist()
    )


def joined_fact(silver_df: DataFrame) -> DataFrame:
    return gold.build_payment_fact(
        silver_df, gold.build_customer_risk(silver.aggregate_customers(silver_df))
    )


def test_silver_refresh_from_stored_bronze_does_not_shuffle_unique_rows(
    extract, shuffles
):
    inputs = (
        extract.stored("bronze_payments"),
        extract.read("bronze_prices"),
        extract.read("tickers"),
    )
    assert (
        shuffles(lambda: ModelRefresher(extract.warehouse).run(*inputs, ["silver"]))
        < 0.3
    )
    assert values(extract.warehouse[SILVER_PAYMENTS].read()) == values(
        extract.payments()
    )


def test_erasure_does_not_shuffle_retained_payments(extract, shuffles):
    bronze_table = extract.stored("bronze_payments")
    request_df = extract.spark.sql(
        "SELECT 1L AS request_id, '7' AS national_id, now() AS requested_at"
    )
    assert shuffles(lambda: erase(extract.warehouse, request_df, SALT)) < 0.3
    assert values(bronze_table.read()) == values(
        extract.read("bronze_payments").filter(col(SENDER_HASH_COLUMN) != hashed("7"))
    )


def test_tables_are_compressed_with_zstandard(extract):
    extract.stored("bronze_payments")
    files = Path(str(extract.warehouse.folder_of(BRONZE_PAYMENTS))).glob("*/*.parquet")
    assert {file.suffixes[-2] for file in files} == {".zstd"}


@pytest.mark.parametrize("words", [1, 8, 2**19])
def test_deduplication_is_independent_of_bloom_filter_size(words):
    initial_rows = [
        make_payment(transaction_id) for transaction_id in [None, *map(str, range(300))]
    ]
    bronze_df = payments(
        *initial_rows,
        *initial_rows[::5],
        *(
            make_payment(row["transaction_id"], after(days=1))
            for row in initial_rows[::3]
        ),
    )
    with patch.object(sieves, "_WORDS", words):
        unique_df, deduplicated_df = silver.split_and_deduplicate_payments(bronze_df)
    assert values(unique_df.union(deduplicated_df)) == values(
        silver.deduplicate_payments(bronze_df)
    )


def test_payment_feed_to_gold_does_not_shuffle_stored_history(
    extract, folder, shuffles
):
    extract.stored("bronze_payments")
    output_path = str(extract.warehouse.root)
    assert (
        shuffles(
            lambda: modelling.payment_feed_to_gold(
                extract.spark, folder, output=output_path
            )
        )
        < 0.3
    )
    assert values(extract.warehouse[SILVER_PAYMENTS].read()) == values(
        extract.payments()
    )


def test_incremental_load_shuffles_written_payments_only_once(extract, shuffles):
    updater = IncrementalSilver(extract.warehouse)
    bronze_df = extract.read("bronze_payments")
    assert shuffles(lambda: updater.advance(bronze_df, after(days=100))) < 1.8
    assert shuffles(lambda: updater.advance(bronze_df)) < 1.8
    assert values(extract.warehouse[SILVER_PAYMENTS].read()) == values(
        extract.payments()
    )


def test_incremental_load_keeps_bloom_filter_false_positives(warehouse):
    initial_rows = [make_payment(str(i)) for i in range(300)]
    bronze_df = payments(
        *initial_rows,
        *(
            make_payment(str(n), after(days=1), is_pii_masked=n % 4 > 0)
            for n in range(0, 400, 2)
        ),
    )
    with patch.object(sieves, "_WORDS", 1):
        for cutoff in (after(days=1), None):
            IncrementalSilver(warehouse).advance(bronze_df, cutoff)
    assert values(warehouse[SILVER_PAYMENTS].read()) == values(
        silver.payments(bronze_df)
    )


def test_profiles_are_updated_from_aggregates_without_shuffling_payments(
    extract, shuffles
):
    updater = IncrementalSilver(extract.warehouse, keep_profiles=True)
    bronze_df = extract.read("bronze_payments")
    original_update = IncrementalSilver._update_profiles
    shuffle_ratios = []
    with patch.object(
        IncrementalSilver,
        "_update_profiles",
        lambda *args: shuffle_ratios.append(shuffles(lambda: original_update(*args))),
    ):
        for cutoff in (after(days=50), None):
            updater.advance(bronze_df, cutoff)
    assert len(shuffle_ratios) == 2 and max(shuffle_ratios) < 0.2
    metric_columns = "transaction_count", "avg_amount_thb", "first_seen", "last_seen"
    expected = values(
        silver.aggregate_customers(extract.payments()),
        SENDER_HASH_COLUMN,
        *metric_columns,
    )
    assert (
        values(
            extract.warehouse[CUSTOMER_PROFILES].read(),
            "customer_hash",
            *metric_columns,
        )
        == expected
    )


def test_fact_build_does_not_shuffle_payments_when_dimension_is_too_large_to_broadcast(
    extract, shuffles
):
    refresher = ModelRefresher(extract.warehouse, broadcast_customers=10)
    silver_df = refresher.silver_payments(extract.read("bronze_payments")).read()
    risk_df = refresher.dim_customer_risk(silver.aggregate_customers(silver_df)).read()
    assert shuffles(lambda: refresher.fct_payments(silver_df, risk_df)) < 0.1
    assert values(extract.warehouse[FCT_PAYMENTS].read()) == values(
        joined_fact(extract.payments())
    )


@pytest.mark.parametrize("words", [1, 4, 2**19])
def test_bloom_filter_tier_lookup_matches_join_for_any_dimension(spark, words):
    rows = [
        make_payment(f"{sender} {day}", after(days=day), str(sender))
        for sender in range(240)
        for day in (0, 2)
    ]
    payments_df = payments(
        *rows,
        make_payment("untimed", sender="0", event_timestamp=None),
        make_payment("nobody", **{SENDER_HASH_COLUMN: None}),
    )
    tier_histories = [
        *([(tier, 0, 9)] for tier in ("LOW", "MEDIUM", "HIGH", "UNHEARD OF")),
        [("LOW", 1, 9)],
        [("HIGH", 0, 1)],
        [("LOW", 0, 9), ("HIGH", 1, 9)],
        [],
    ]
    risk_versions = [
        (hashed(str(sender)), tier, after(days=start), after(days=end).date(), True)
        for sender in range(240)
        for tier, start, end in tier_histories[sender % len(tier_histories)]
    ]
    risk_df = spark.createDataFrame(risk_versions, DIM_CUSTOMER_RISK.schema)
    with patch.object(sieves, "_WORDS", words):
        assert values(
            gold.build_partitioned_payment_fact(payments_df, risk_df, 0)
        ) == values(gold.build_payment_fact(payments_df, risk_df))


def test_live_detector_training_bounds_partition_size_for_skewed_sender(extract):
    history_df = extract.payments().withColumn(
        SENDER_HASH_COLUMN, length(SENDER_HASH_COLUMN).cast("string")
    )
    original_train = scoring.train_detector
    partition_sizes = []

    def record_sizes_and_train(training_df: DataFrame):
        partition_sizes.append(
            count_rows_per_partition(training_df.select("is_anomaly"))
        )
        return original_train(training_df)

    with (
        patch.object(scoring, "_PAYMENTS_PER_TASK", 1000),
        patch.object(features, "_PAYMENTS_PER_SHARE", 50),
        patch.object(
            scoring, "materialize", wraps=scoring.materialize
        ) as materialize_spy,
        patch.object(scoring, "train_detector", record_sizes_and_train),
    ):
        scoring.train_live_detector(extract.warehouse, history_df)
    partition_sizes.append(
        count_rows_per_partition(
            materialize_spy.call_args.args[0].select(F.hash("features"))
        )
    )
    assert (
        list(map(sum, partition_sizes)) == [NUM_ROWS, NUM_ROWS]
        and max(map(max, partition_sizes)) < 2000
    )


def test_delivery_features_are_unchanged_by_skew_handling(extract):
    history_df = extract.payments().withColumn(
        SENDER_HASH_COLUMN, substring(SENDER_HASH_COLUMN, 1, 1)
    )

    def collect_features(num_tasks: int | None) -> list:
        gaps_df = features.with_delivery_gaps(history_df, ["transaction_id"], num_tasks)
        features_df = features.with_delivery_features(
            gaps_df,
            features.sender_habits(history_df.filter(col(SENDER_HASH_COLUMN) > "3")),
            num_tasks,
        )
        return values(
            features_df.select("transaction_id", col("features").cast("string"))
        )

    expected = collect_features(None)
    with patch.object(features, "_PAYMENTS_PER_SHARE", 50):
        assert collect_features(5) == expected


def test_full_refresh_shuffles_payments_only_to_partition_by_date(extract, shuffles):
    refresher = ModelRefresher(extract.warehouse, broadcast_customers=10)
    inputs = map(extract.read, ("bronze_payments", "bronze_prices", "tickers"))
    assert shuffles(lambda: refresher.run(*inputs)) < 1.6
    assert refresher.verdict.critical_failures == [
        f"{NUM_ROWS // 100} records have duplicate transaction_id"
    ]
    assert values(extract.warehouse[FCT_PAYMENTS].read()) == values(
        joined_fact(extract.payments())
    )


@pytest.mark.parametrize(("words", "null_ids"), [(1, 1), (2**19, 1), (2**19, 3)])
def test_quality_gate_duplicate_count_is_independent_of_bloom_filter_size(
    warehouse, words, null_ids
):
    rows = [make_payment(str(i)) for i in range(300)]
    bronze_df = payments(
        *rows, *rows[::3], *rows[::5], *[make_payment(None)] * null_ids
    )
    with patch.object(sieves, "_WORDS", words):
        assert values(run_gate(warehouse, bronze_df).report) == values(
            build_quality_report(bronze_df)
        )


def test_backfill_shuffles_only_payments_in_date_range(extract, shuffles):
    bronze_df = extract.read("bronze_payments")
    backfill_date = after().date()
    assert (
        shuffles(
            lambda: backfill_payment_fact(
                extract.warehouse, bronze_df, backfill_date, backfill_date
            )
        )
        < 0.7
    )
    expected_df = joined_fact(extract.payments()).filter(
        col("event_date") == backfill_date
    )
    assert values(extract.warehouse[FCT_PAYMENTS].read()) == values(expected_df)


def test_scheduled_checks_build_fact_without_shuffling_stored_bronze(
    extract, folder, shuffles
):
    extract.stored("bronze_payments")
    settings = {
        "output": str(extract.warehouse.root),
        "first": after().date(),
        "last": after().date(),
    }
    assert (
        shuffles(lambda: operations.scheduled_checks(extract.spark, folder, **settings))
        < 0.6
    )
    assert values(extract.warehouse[FCT_PAYMENTS].read()) == values(
        joined_fact(extract.payments())
    )


def test_fraud_classifier_shuffles_unique_rows_only_to_compute_features(
    session, folder, shuffles
):
    with patch("tallylake.plans.extract._SIFTED_FROM_BYTES", 0):
        assert shuffles(lambda: detection.fraud_classifier(session, folder)) < 3.2
