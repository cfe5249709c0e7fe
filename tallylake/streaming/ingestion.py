"""Streaming ingestion of the payment and price feeds into Bronze."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, when
from pyspark.sql.streaming import StreamingQuery

from tallylake.functions.clock import utc_date
from tallylake.functions.masking import require_salt
from tallylake.functions.measures import sum_if
from tallylake.ingest.feeds import PAYMENT_FEED, PRICE_FEED
from tallylake.ingest.ledger import log_offsets
from tallylake.ingest.payments import store_payments
from tallylake.ingest.prices import upsert_prices
from tallylake.ingest.run import Run, utc_now
from tallylake.sources.scratch import cached
from tallylake.sources.table import Batch, TableSpec, by_date
from tallylake.sources.warehouse import Warehouse
from tallylake.streaming.runner import (
    EVERY_30_SECONDS,
    Trigger,
    await_all,
    start_stream,
)
from tallylake.tables import BRONZE_PAYMENTS, BRONZE_PRICES, QUARANTINE
from tallylake.upkeep.erasure import get_data_subjects

SCREENING_LOG = TableSpec(
    "ops.erasure_screening",
    "arrival_date date not null, outcome string not null, person bigint, messages bigint not null",
    by_date("arrival_date"),
    lineage="batch_id bigint",
)


def ingest_feeds(
    warehouse: Warehouse,
    payment_messages: DataFrame,
    price_messages: DataFrame,
    salt: str,
    trigger: Trigger = EVERY_30_SECONDS,
    erasure_requests: Callable[[], DataFrame] | None = None,
    clock: Callable[[], datetime] = utc_now,
) -> Run:
    """Run both ingestion streams concurrently under one run ID until they terminate. Raise if either fails."""
    require_salt(salt)
    run = warehouse[BRONZE_PAYMENTS].inspect(
        lambda bronze_df: Run.after(bronze_df, clock)
    )
    payment_query = start_payment_ingestion(
        warehouse, payment_messages, salt, run, trigger, erasure_requests
    )
    try:
        await_all(
            payment_query,
            start_price_ingestion(warehouse, price_messages, run, trigger),
        )
    finally:
        payment_query.stop()
    return run


def start_payment_ingestion(
    warehouse: Warehouse,
    messages: DataFrame,
    salt: str,
    run: Run,
    trigger: Trigger = EVERY_30_SECONDS,
    erasure_requests: Callable[[], DataFrame] | None = None,
    after_batch: Callable[[Batch], None] | None = None,
) -> StreamingQuery:
    """Append valid messages to Bronze with PII masked, and quarantine invalid ones.

    Duplicate and late payments are kept for Silver to handle. ``erasure_requests`` is called for every
    micro-batch, and payments that arrive after their sender has requested erasure are not stored anywhere.
    ``after_batch`` is called after a batch is written but before it is committed to the checkpoint.
    """
    require_salt(salt)
    warehouse.create(BRONZE_PAYMENTS, QUARANTINE)

    def process_batch(validated_df: DataFrame, batch: Batch) -> None:
        if erasure_requests:
            with cached(
                _screen_for_erasure(validated_df, erasure_requests())
            ) as screened_df:
                store_payments(
                    warehouse,
                    screened_df.filter(col("outcome") != "suppressed"),
                    salt,
                    run,
                    batch,
                )
                _log_screening(warehouse, screened_df, batch)
        else:
            store_payments(warehouse, validated_df, salt, run, batch)
        log_offsets(warehouse, PAYMENT_FEED, validated_df, batch, salt)
        if after_batch:
            after_batch(batch)

    return start_stream(
        warehouse, "payments", PAYMENT_FEED.triage(messages), process_batch, trigger
    )


def start_price_ingestion(
    warehouse: Warehouse,
    messages: DataFrame,
    run: Run,
    trigger: Trigger = EVERY_30_SECONDS,
    write_prices: Callable[[Warehouse, DataFrame, Run, Batch], None] = upsert_prices,
) -> StreamingQuery:
    """Write valid price bars and corrections to Bronze, and quarantine invalid messages.

    ``write_prices`` is ``upsert_prices``, or ``reload_trading_days`` for a source that sends whole days at once.
    """
    warehouse.create(BRONZE_PRICES, QUARANTINE)

    def process_batch(validated_df: DataFrame, batch: Batch) -> None:
        write_prices(warehouse, validated_df, run, batch)
        log_offsets(warehouse, PRICE_FEED, validated_df, batch)

    return start_stream(
        warehouse, "prices", PRICE_FEED.triage(messages), process_batch, trigger
    )


def screening_report(warehouse: Warehouse) -> DataFrame:
    """Count stored, erasure-suppressed and rejected messages per arrival date."""
    outcomes = ("stored", "suppressed", "rejected")
    counts = (
        sum_if(col("outcome") == outcome, "messages").alias(f"{outcome}_count")
        for outcome in outcomes
    )
    log_df = warehouse[SCREENING_LOG].read()
    return log_df.groupBy("arrival_date").agg(
        *counts, count_distinct("person").alias("suppressed_senders")
    )


def _log_screening(warehouse: Warehouse, screened_df: DataFrame, batch: Batch) -> None:
    keys = ["arrival_date", "outcome", "person"]
    warehouse[SCREENING_LOG].append_once(
        screened_df.groupBy(keys).agg(count("*").alias("messages")), batch, keys
    )


def _screen_for_erasure(validated_df: DataFrame, requests: DataFrame) -> DataFrame:
    """Add each message's ``outcome`` and, for suppressed messages, the matching data subject as ``person``.

    An invalid message that matches an erasure request is still rejected, but its payload is set to null.
    """
    is_valid = col("rejection_reason").isNull()
    is_erased = col("person").isNotNull()
    condition = (col("sender_national_id") == col("national_id")) & (
        col("requested_at") <= col("arrived_at")
    )
    joined_df = validated_df.join(
        get_data_subjects(requests), condition, "left"
    ).select(*validated_df.columns, "person")
    return joined_df.withColumns(
        {
            "outcome": when(~is_valid, "rejected")
            .when(is_erased, "suppressed")
            .otherwise("stored"),
            "person": when(is_valid, col("person")),
            "payload": when(~is_erased, col("payload")),
            "arrival_date": utc_date("arrived_at"),
        }
    )
