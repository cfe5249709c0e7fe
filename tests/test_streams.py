"""Tests for streaming queries across multiple micro-batches, including crash recovery."""

import os
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import assert_true, col

from tallylake.ingest.run import Run
from tallylake.models import silver
from tallylake.plans import drills, ingestion_sql, live, live_sql, privacy_sql
from tallylake.plans.extract import DEMO_SALT, Extract
from tallylake.sources.topics import read_folder_topic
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
from tallylake.streaming.runner import AVAILABLE_NOW, await_all
from tallylake.tables import BRONZE_PAYMENTS, BRONZE_PRICES, BRONZE_TABLES, QUARANTINE
from tests.awkward import generate_edge_case_tables
from tests.rows import (
    ANN,
    BOB,
    after,
    make_price_bar,
    make_erasure_request,
    make_message_log,
    message,
    make_payment_payload,
    write_extract,
)
from tests.support import (
    assert_matches_sql,
    list_data_files,
    remove_last_checkpoint_commit,
    run_concurrently,
    get_selected_cases,
    values,
)


class FileBackedTopics:
    """Replays an extract's message logs as file streams, split into parts of one micro-batch each."""

    def __init__(self, spark, data_dir: str, folder: Path, parts: int):
        self.extract = Extract(spark, data_dir, str(folder / "warehouse"))
        self.warehouse = self.extract.warehouse
        self._data_dir = data_dir
        self._folder = folder
        self._parts = parts
        self.payments, self.prices = map(
            self._follow, ("payment_messages", "price_messages")
        )

    def deliver(self, *parts: int) -> None:
        for topic_name in ("payment_messages", "price_messages"):
            log = pq.read_table(f"{self._data_dir}/{topic_name}.parquet").sort_by(
                "message_id"
            )
            for part in parts:
                path = self._folder / topic_name / f"{part}.parquet"
                pq.write_table(
                    log[
                        len(log)
                        * part
                        // self._parts : len(log)
                        * (part + 1)
                        // self._parts
                    ],
                    path,
                )
                os.utime(path, (part + 1, part + 1))

    def _follow(self, topic_name: str):
        (self._folder / topic_name).mkdir()
        return read_folder_topic(
            self.extract.spark, str(self._folder / topic_name), files_per_batch=1
        )


def payment_stream_starter(start_query, **options):
    return lambda topics: start_query(
        topics.warehouse,
        topics.payments,
        salt=DEMO_SALT,
        trigger=AVAILABLE_NOW,
        **options,
    )


def ingest_payments(topics, requests=None):
    args = topics.warehouse, topics.payments, DEMO_SALT, Run(), AVAILABLE_NOW, requests
    return ingestion.start_payment_ingestion(*args)


def screen_payments(topics):
    return ingest_payments(topics, lambda: topics.extract.read("erasure_requests"))


def ingest_prices(topics):
    return ingestion.start_price_ingestion(
        topics.warehouse, topics.prices, Run(), AVAILABLE_NOW
    )


def total_windows(topics):
    return metrics.start_window_totals(topics.warehouse, topics.payments, AVAILABLE_NOW)


def watch_health(topics):
    return metrics.start_feed_health(
        topics.warehouse, topics.payments, topics.prices, AVAILABLE_NOW
    )


def alert_on_amounts(topics):
    return payment_stream_starter(
        alerts.start_amount_alerts,
        customers=silver.aggregate_customers(topics.extract.payments()),
    )(topics)


def audit_corrections(topics):
    stored_prices_df = topics.extract.read("bronze_prices")
    return corrections.start_correction_audit(
        topics.warehouse, topics.prices, stored_prices_df, AVAILABLE_NOW
    )


# Stream name -> (start function, output table or function returning the output, SQL for the expected result).
STREAMS = {
    "payments": (ingest_payments, BRONZE_PAYMENTS, ingestion_sql.INGESTED_PAYMENTS),
    "rejects": (
        ingest_payments,
        QUARANTINE,
        f"SELECT * EXCLUDE (message_id) FROM ({ingestion_sql.REJECTED_PAYMENTS})",
    ),
    "prices": (ingest_prices, BRONZE_PRICES, ingestion_sql.UPSERTED_PRICES),
    "screening": (
        screen_payments,
        ingestion.screening_report,
        privacy_sql.DAILY_SCREENING,
    ),
    "dedup": (
        payment_stream_starter(dedup.start_deduplication),
        dedup.FIRST_DELIVERIES,
        live_sql.FIRST_DELIVERIES,
    ),
    "bounded": (
        payment_stream_starter(dedup.start_bounded_deduplication),
        dedup.TIMELY_DELIVERIES,
        live_sql.TIMELY_DELIVERIES,
    ),
    "lateness": (
        payment_stream_starter(lateness.start_late_routing),
        lateness.LATE_PAYMENTS,
        live_sql.OUT_OF_ORDER_PAYMENTS,
    ),
    "totals": (total_windows, metrics.WINDOW_TOTALS, live_sql.WINDOW_TOTALS),
    "health": (watch_health, metrics.FEED_HEALTH, live_sql.FEED_HEALTH),
    "velocity": (
        payment_stream_starter(alerts.start_velocity_alerts, compact_every=2),
        alerts.VELOCITY_ALERTS,
        live_sql.VELOCITY_ALERTS,
    ),
    "dormancy": (
        payment_stream_starter(alerts.start_dormant_alerts),
        alerts.DORMANT_ALERTS,
        live_sql.DORMANT_ALERTS,
    ),
    "amounts": (alert_on_amounts, alerts.AMOUNT_ALERTS, live_sql.AMOUNT_ALERTS),
    "corrections": (
        audit_corrections,
        corrections.CORRECTION_TRAIL,
        live_sql.CORRECTION_TRAIL,
    ),
    "profiles": (
        payment_stream_starter(profiles.start_customer_profiles),
        profiles.LIVE_PROFILES,
        live_sql.LIVE_PROFILES,
    ),
}


def run_with_crash_recovery(start_query, topics: FileBackedTopics) -> None:
    """Run four micro-batches, removing the second one's checkpoint commit so that it is replayed on restart."""
    topics.deliver(0, 1)
    await_all(start_query(topics))
    remove_last_checkpoint_commit(topics.warehouse)
    topics.deliver(2, 3)
    await_all(start_query(topics))


@pytest.fixture(scope="module")
def recovered(request, spark, awkward, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def run_stream(stream):
        (root / stream).mkdir()
        topics = FileBackedTopics(spark.newSession(), awkward, root / stream, parts=4)
        if stream == "prices":
            topics.extract.stored("bronze_prices")
        run_with_crash_recovery(STREAMS[stream][0], topics)
        return topics.warehouse

    return run_concurrently(run_stream, get_selected_cases(request, "stream"))


@pytest.fixture
def topics_of(spark, tmp_path):
    def make_topics(parts: int = 1, **tables) -> FileBackedTopics:
        return FileBackedTopics(
            spark, write_extract(tmp_path / "extract", **tables), tmp_path, parts
        )

    return make_topics


@pytest.mark.parametrize("stream", STREAMS)
def test_batch_boundaries_and_crash_recovery_do_not_change_result(
    stream, awkward, recovered
):
    warehouse, (_, output, expected_sql) = recovered[stream,].result(), STREAMS[stream]
    assert_matches_sql(
        output(warehouse) if callable(output) else warehouse[output].read(),
        awkward,
        expected_sql,
    )


@pytest.mark.parametrize("stream", STREAMS)
def test_pii_is_not_written_outside_quarantine(stream, recovered):
    files = Path(str(recovered[stream,].result().root)).rglob("*.parquet")
    contents = str(
        [
            pq.ParquetFile(file).read().to_pylist()
            for file in files
            if "quarantine" not in file.parts
        ]
    )
    assert ANN not in contents and f"TH{ANN[-10:]}" not in contents


def test_scoring_is_exactly_once_and_independent_of_batch_boundaries(
    spark, awkward, tmp_path
):
    topics = FileBackedTopics(spark, awkward, tmp_path, parts=4)
    full_extract = Extract(spark, awkward)
    for warehouse in (topics.warehouse, full_extract.warehouse):
        scoring.train_live_detector(warehouse, full_extract.payments())
    run_with_crash_recovery(payment_stream_starter(scoring.start_fraud_scoring), topics)
    await_all(
        scoring.start_fraud_scoring(
            full_extract.warehouse,
            full_extract.stream("payment_messages"),
            DEMO_SALT,
            AVAILABLE_NOW,
        )
    )
    multi_batch_df, single_batch_df = (
        wh[scoring.FRAUD_SCORES].read()
        for wh in (topics.warehouse, full_extract.warehouse)
    )
    assert values(multi_batch_df) == values(single_batch_df)
    assert_matches_sql(
        multi_batch_df,
        awkward,
        f"SELECT transaction_id, is_anomaly FROM ({ingestion_sql.INGESTED_PAYMENTS})",
    )


def test_results_are_independent_of_batch_count(spark, tmp_path):
    # A single burst spans all batches. It includes redeliveries, out-of-order events and messages read three days late.
    def make_message(n):
        event_time = after(
            n - 20 - (900 if n % 11 == 5 else 0), days=-3 if n % 13 == 7 else 0
        )
        return message(
            3 * n,
            make_payment_payload(f"t{n % 36}", event_time),
            after(5, start=event_time),
        )

    tables = {
        "payment_messages": list(map(make_message, range(42))),
        "price_messages": make_message_log(make_price_bar("AAA"), None),
    }
    data_dir = write_extract(tmp_path, **generate_edge_case_tables() | tables)
    expected_sql_by_job = {
        live.stream_fraud_scoring: f"SELECT transaction_id FROM ({ingestion_sql.INGESTED_PAYMENTS})",
        live.stream_dedup_within_watermark: live_sql.TIMELY_DELIVERIES,
        live.stream_window_totals: live_sql.WINDOW_TOTALS,
        live.stream_feed_health: live_sql.FEED_HEALTH,
    }
    cases = [
        (job, num_batches) for num_batches in (42, 4, 1) for job in expected_sql_by_job
    ]
    futures = run_concurrently(
        lambda job, num_batches: job(
            spark.newSession(), data_dir, batches=num_batches
        ).toArrow(),
        cases,
    )
    for job, num_batches in cases:
        assert_matches_sql(
            futures[job, num_batches].result(), data_dir, expected_sql_by_job[job]
        )
        assert values(futures[job, num_batches].result()) == values(
            futures[job, 1].result()
        )


def test_profile_batch_writes_only_updated_customers_without_scanning_table(topics_of):
    payloads = [
        make_payment_payload(f"t{n}", sender=sender)
        for n, sender in enumerate("012345333333")
    ]
    topics = topics_of(2, payment_messages=make_message_log(*payloads))
    table = topics.warehouse[profiles.LIVE_PROFILES]
    topics.deliver(0, 1)
    with patch.object(table, "_scan", side_effect=AssertionError):
        await_all(payment_stream_starter(profiles.start_customer_profiles)(topics))
    assert values(table.read(), "transaction_count") == [1, 1, 1, 1, 1, 7]
    assert table.read(lineage=True).count() == 7


def test_recovery_drill_fails_if_crash_is_not_triggered(spark, tmp_path):
    with pytest.raises(drills.NoCrash):
        drills.ingest_payments_restart(
            spark,
            write_extract(
                tmp_path, payment_messages=make_message_log(make_payment_payload("t"))
            ),
        )


def test_feeds_share_run_id_and_restart_is_idempotent(topics_of):
    topics = topics_of(
        payment_messages=make_message_log(make_payment_payload("t"), None),
        price_messages=make_message_log(make_price_bar("AAA"), "{"),
    )
    topics.deliver(0)
    warehouse = topics.warehouse
    args = (topics.payments, topics.prices, DEMO_SALT, AVAILABLE_NOW)
    run = ingestion.ingest_feeds(warehouse, *args)
    files_before = [list_data_files(warehouse, spec) for spec in BRONZE_TABLES]
    ingestion.ingest_feeds(warehouse, *args)
    assert [list_data_files(warehouse, spec) for spec in BRONZE_TABLES] == files_before
    assert values(warehouse[BRONZE_PAYMENTS].read(), "run_id") == [run.id]
    quarantined_rows = values(
        warehouse[QUARANTINE].read(), "source_topic", "original_record", "run_id"
    )
    assert quarantined_rows == [("payments", "", run.id), ("prices", "{", run.id)]


def test_ingestion_requires_salt(topics_of):
    topics = topics_of()
    with pytest.raises(ValueError, match="salt"):
        ingestion.ingest_feeds(topics.warehouse, topics.payments, topics.prices, "")
    assert not topics.warehouse.root.exists()


def test_failure_of_one_feed_stops_the_other(spark, topics_of):
    topics = topics_of(price_messages=make_message_log(make_price_bar("AAA")))
    topics.deliver(0)
    failing_stream = topics.prices.filter(
        assert_true(col("message_id") < 0, "broker lost").isNull()
    )
    with pytest.raises(StreamingQueryException, match="broker lost"):
        ingestion.ingest_feeds(
            topics.warehouse, topics.payments, failing_stream, DEMO_SALT
        )
    assert not spark.streams.active


def test_empty_batch_writes_no_files(topics_of):
    topics = topics_of()
    topics.deliver(0)
    await_all(ingest_payments(topics), ingest_prices(topics))
    assert [list_data_files(topics.warehouse, spec) for spec in BRONZE_TABLES] == [
        {},
        {},
        {},
    ]


def test_payments_are_suppressed_at_or_after_erasure_request_time(topics_of):
    messages = [
        message(n, make_payment_payload(f"t{n}"), after(delay))
        for n, delay in enumerate([-0.000001, 0, 60])
    ]
    other_sender_message = message(9, make_payment_payload("other", sender=BOB))
    topics = topics_of(
        payment_messages=[*messages, other_sender_message],
        erasure_requests=[make_erasure_request(1, ANN)],
    )
    topics.deliver(0)
    await_all(screen_payments(topics))
    assert values(topics.warehouse[BRONZE_PAYMENTS].read(), "transaction_id") == [
        "other",
        "t0",
    ]
    assert topics.warehouse[QUARANTINE].read().isEmpty()


def test_invalid_message_from_erased_sender_is_quarantined_without_payload(topics_of):
    messages = make_message_log(
        make_payment_payload("t", amount_thb=0), make_payment_payload(None, sender=BOB)
    )
    topics = topics_of(
        payment_messages=messages, erasure_requests=[make_erasure_request(1, ANN)]
    )
    topics.deliver(0)
    await_all(screen_payments(topics))
    assert values(topics.warehouse[QUARANTINE].read(), "original_record") == [
        "",
        messages[1]["payload"],
    ]
    assert values(
        ingestion.screening_report(topics.warehouse),
        "rejected_count",
        "suppressed_senders",
    ) == [(2, 0)]


def test_each_valid_payment_is_routed_to_either_on_time_or_late_table(topics_of):
    offsets = {
        "first": 0,
        "at the limit": -600,
        "beyond": -600.000001,
        "ahead": 100,
        "now beyond": -600,
    }
    payloads = [
        make_payment_payload(txn_id, after(offset))
        for txn_id, offset in offsets.items()
    ]
    topics = topics_of(
        2,
        payment_messages=make_message_log(
            make_payment_payload(None, after(9999)), *payloads
        ),
    )
    topics.deliver(0, 1)
    await_all(payment_stream_starter(lateness.start_late_routing)(topics))
    late_df, on_time_df = (
        topics.warehouse[spec].read()
        for spec in (lateness.LATE_PAYMENTS, lateness.ON_TIME_PAYMENTS)
    )
    assert values(late_df, "transaction_id") == ["beyond", "now beyond"]
    assert values(on_time_df, "transaction_id") == ["ahead", "at the limit", "first"]


def test_dormancy_alert_is_retracted_when_earlier_payments_arrive_late(topics_of):
    burst_payloads = [make_payment_payload(f"burst-{n}") for n in range(15)]
    earlier_payloads = [
        make_payment_payload(f"earlier-{n}", after(-60 * n)) for n in (1, 2, 3)
    ]
    topics = topics_of(
        2, payment_messages=make_message_log(*burst_payloads, *earlier_payloads * 5)
    )
    for part, expected in enumerate([[(15, 0)], []]):
        topics.deliver(part)
        await_all(payment_stream_starter(alerts.start_dormant_alerts)(topics))
        assert (
            values(
                topics.warehouse[alerts.DORMANT_ALERTS].read(),
                "payment_count",
                "prior_count",
            )
            == expected
        )


def test_bounded_deduplication_drops_late_payments_and_tolerates_far_future_timestamps(
    topics_of,
):
    batches = [
        [("a", 0), ("next year", 365 * 86400)],
        [("a", 0), ("b", 3600)],
        [("b", 3600), ("c", 3601)],
        [("slightly late", 3100), ("too late", 60)],
    ]
    messages = [
        message(
            2 * batch_index + position,
            make_payment_payload(txn_id, after(offset)),
            after(3601 if batch_index else 0),
        )
        for batch_index, batch in enumerate(batches)
        for position, (txn_id, offset) in enumerate(batch)
    ]
    topics = topics_of(4, payment_messages=messages)
    run_with_crash_recovery(
        payment_stream_starter(dedup.start_bounded_deduplication), topics
    )
    deduplicated_ids = values(
        topics.warehouse[dedup.TIMELY_DELIVERIES].read(), "transaction_id"
    )
    assert deduplicated_ids == ["a", "b", "c", "next year", "slightly late"]
