"""Tests for message sources and sinks, price loads and the quarantine table."""

import json
from datetime import date

import pytest

from tallylake.ingest.feeds import PRICE_FEED
from tallylake.ingest.payments import replay_quarantine
from tallylake.ingest.prices import (
    merge_corrections,
    reload_trading_days,
    upsert_prices,
)
from tallylake.ingest.publish import PUBLISHED_PAYMENT_FIELDS, publish_payments
from tallylake.ingest.quarantine import quarantine_records
from tallylake.ingest.run import Run
from tallylake.plans import ingestion
from tallylake.plans.extract import Extract
from tallylake.session import overridden
from tallylake.sources.sinks import FolderSink, KafkaSink
from tallylake.sources.table import Batch
from tallylake.sources.topics import from_kafka_records
from tallylake.streaming.runner import AVAILABLE_NOW, await_all, start_stream
from tallylake.tables import (
    BRONZE_PAYMENTS,
    BRONZE_PRICES,
    QUARANTINE,
    SENDER_HASH_COLUMN,
)
from tests.rows import (
    ANN,
    NOON,
    SALT,
    after,
    as_json,
    make_price_bar,
    make_df,
    hashed,
    make_message_log,
    message,
    make_payment,
    payments,
    reject,
    make_payment_payload,
    write_extract,
)
from tests.support import list_data_files, get_unchanged_partitions, values


def correct_only(warehouse, checked, *_):
    merge_corrections(warehouse, checked.filter("rejection_reason IS NULL"))


@pytest.mark.parametrize(
    ("load", "closes", "rejects"),
    [
        (upsert_prices, [3, 4, 5, 6], 1),
        (reload_trading_days, [4, 5, 6], 1),
        (correct_only, [3, 4, 5, 5], 0),
    ],
)
def test_price_load_is_idempotent_and_rewrites_only_affected_partitions(
    warehouse, load, closes, rejects
):
    existing_bars = [
        make_price_bar("AAA", close=1.0),
        make_price_bar("AAA", close=2.0),
        make_price_bar("BBB", close=3.0),
        make_price_bar("AAA", date(2026, 3, 3), 4.0),
    ]
    warehouse[BRONZE_PRICES].append(make_df("bronze_prices", existing_bars))
    files_before = list_data_files(warehouse, BRONZE_PRICES)
    messages = make_message_log(
        make_price_bar("AAA", close=5.0, is_correction=True),
        make_price_bar("CCC", close=6.0),
        None,
    )
    for _ in range(2):
        load(
            warehouse,
            PRICE_FEED.validate(make_df("price_messages", messages)),
            Run(),
            Batch(0),
        )
    assert values(warehouse[BRONZE_PRICES].read(), "close") == closes
    assert get_unchanged_partitions(files_before, warehouse, BRONZE_PRICES) == [
        "2026-03-03"
    ]
    assert warehouse[QUARANTINE].read().count() == rejects


def test_records_can_be_quarantined_manually(warehouse):
    run_context = Run("by hand", clock=lambda: NOON)
    quarantine_records(warehouse, [], "nothing", Run(), "payments")
    assert list_data_files(warehouse, QUARANTINE) == {}
    quarantine_records(
        warehouse, [{"id": "ก", "note": None}], "suspect", run_context, "payments"
    )
    [(record, *metadata)] = values(warehouse[QUARANTINE].read())
    assert (json.loads(record), metadata) == (
        {"id": "ก", "note": None},
        ["suspect", NOON, "by hand", "payments"],
    )


def test_replay_recovers_payment_once_and_leaves_other_records_quarantined(warehouse):
    new_payload, duplicate_payload, invalid_payload = map(
        as_json,
        [
            make_payment_payload("new"),
            make_payment_payload("known"),
            make_payment_payload("x", amount_thb=0),
        ],
    )
    records = [
        reject(new_payload),
        reject(new_payload, after(days=1)),
        reject(new_payload, topic="prices"),
        reject(duplicate_payload),
        reject(invalid_payload),
    ]
    warehouse[QUARANTINE].append(make_df("bronze_quarantine", records))
    warehouse[BRONZE_PAYMENTS].append(payments(make_payment("known")))
    assert values(
        replay_quarantine(warehouse, SALT, Run()), "transaction_id", SENDER_HASH_COLUMN
    ) == [("new", hashed(ANN))]
    assert replay_quarantine(warehouse, SALT, Run()).isEmpty()
    assert values(warehouse[BRONZE_PAYMENTS].read(), "transaction_id") == [
        "known",
        "new",
    ]
    remaining = values(warehouse[QUARANTINE].read(), "source_topic", "original_record")
    assert remaining == [
        ("payments", duplicate_payload),
        ("payments", invalid_payload),
        ("prices", new_payload),
    ]


def test_run_timestamps_increase_when_clock_goes_backwards(spark):
    run_context = Run(clock=iter([NOON, after(-60)]).__next__)
    first, second = (
        run_context.stamps(name)[name].alias(name) for name in ("first", "second")
    )
    assert values(spark.range(1).select(first, second)) == [(NOON, after(0.000001))]


def make_kafka_records_df(spark, *records):
    schema = (
        "partition int, offset bigint, value binary, timestamp timestamp, key binary"
    )
    return spark.createDataFrame(
        [(*record, ANN.encode()) for record in records], schema
    )


@pytest.mark.parametrize("batches", [[[0, 1]], [[0], [1]], [[1], [0]]])
def test_latest_correction_is_kept_regardless_of_kafka_partition_lag(
    spark, warehouse, batches
):
    events = [
        (0, 900, make_price_bar("AAA"), NOON),
        (1, 5, make_price_bar("AAA", close=11.0, is_correction=True), after(0.000001)),
    ]
    records = (
        (*partition_offset, as_json(fields).encode(), timestamp)
        for *partition_offset, fields, timestamp in events
    )
    messages_df = from_kafka_records(make_kafka_records_df(spark, *records))
    assert values(messages_df, "message_key") == [ANN, ANN]
    for batch_id, partitions in enumerate(batches):
        batch_df = messages_df.filter(messages_df["partition_id"].isin(partitions))
        upsert_prices(warehouse, PRICE_FEED.validate(batch_df), Run(), Batch(batch_id))
    assert values(warehouse[BRONZE_PRICES].read(), "close") == [11.0]


@pytest.mark.parametrize(
    "job", [ingestion.payment_quarantine, ingestion.ingest_payments_stream]
)
def test_logs_with_colliding_message_ids_are_each_quarantined_once(
    spark, warehouse, tmp_path, job
):
    extracts = [
        write_extract(tmp_path / payload, payment_messages=make_message_log(payload))
        for payload in ("one", "other")
    ]
    for extract in (*extracts, extracts[0]):
        job(spark, extract, output=str(warehouse.root))
    assert values(warehouse[QUARANTINE].read(), "original_record") == ["one", "other"]


def test_kafka_sink_splits_hot_key_into_ordered_batches(spark):
    df = spark.range(300).selectExpr(
        "if(id % 10 = 0, 'quiet', 'busy') AS sender", "id * 7 % 300 AS time"
    )
    batches = [
        batch_df.collect()
        for batch_df in KafkaSink("unused", "unused", 100).waves(df, "sender", ["time"])
    ]
    hot_key_times = [
        row.time for batch in batches for row in batch if row.sender == "busy"
    ]
    assert (len(batches), len(hot_key_times), hot_key_times) == (
        3,
        270,
        sorted(hot_key_times),
    )
    assert max(map(len, batches)) < 130


def test_kafka_records_convert_to_messages_with_unique_increasing_ids(spark):
    # The second value is deliberately invalid UTF-8.
    records_df = make_kafka_records_df(
        spark, (0, 7, b"{}", NOON), (1, 7, b"\xff", NOON), (0, 8, None, NOON)
    )
    ids, payloads = zip(
        *values(from_kafka_records(records_df), "message_id", "payload")
    )
    assert (len(set(ids)), payloads) == (3, ("{}", "\N{REPLACEMENT CHARACTER}", None))


@pytest.mark.parametrize("parts", [1, 3])
def test_multi_file_log_is_replayed_completely_and_in_order(spark, tmp_path, parts):
    shuffled_df = make_df(
        "payment_messages", [message(i * 37 % 100, None) for i in range(100)]
    )
    shuffled_df.repartition(2).write.parquet(str(tmp_path / "payment_messages.parquet"))
    extract = Extract(spark, str(tmp_path))
    batches = []

    def collect_batch(batch_df, _):
        batches.append(values(batch_df, "message_id"))

    messages_df = extract.stream("payment_messages", batches=parts)
    await_all(
        start_stream(
            extract.warehouse, "replayed", messages_df, collect_batch, AVAILABLE_NOW
        )
    )
    assert (len(batches), sum(batches, [])) == (parts, list(range(100)))
    assert (
        extract.warehouse.checkpoints.size() < 10_000
        and not extract.warehouse.checkpoints.names("replay/*/*/*")
    )


def test_hot_key_is_published_in_order_across_multiple_files(spark, tmp_path):
    sink = FolderSink(str(tmp_path / "topic"))
    with overridden(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        publish_payments(
            payments(*(make_payment(str(i), after(i)) for i in range(60, 0, -1))), sink
        )
    assert len(list(tmp_path.glob("topic/*.parquet"))) > 1
    published = [
        (position, json.loads(payload))
        for position, payload in values(
            sink.read_in_key_order(spark).drop("message_key")
        )
    ]
    assert [(position, fields["transaction_id"]) for position, fields in published] == [
        (n, str(n)) for n in range(1, 61)
    ]
    assert {tuple(fields) for _, fields in published} == {PUBLISHED_PAYMENT_FIELDS}
