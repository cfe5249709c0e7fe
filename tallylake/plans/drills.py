"""Rehearsals of operations on a copy of Bronze: nightly compaction, compaction under load, and crash recovery."""

from concurrent.futures import ThreadPoolExecutor, wait

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_distinct

from tallylake.ingest.run import Run
from tallylake.plans.extract import DEMO_SALT, Extract
from tallylake.session import overridden
from tallylake.sources.scratch import materialize
from tallylake.sources.table import Batch, Table
from tallylake.streaming.ingestion import start_payment_ingestion
from tallylake.streaming.runner import AVAILABLE_NOW, await_all
from tallylake.tables import BRONZE_PAYMENTS
from tallylake.upkeep.compaction import TARGET_FILE_BYTES, compact, get_file_inventory

# Half a minute of a feed that brings 10,000 payments a minute.
_ROWS_PER_MICRO_BATCH = 5_000


class PlannedCrash(RuntimeError):
    """Ends a stream on purpose, to rehearse its recovery."""


class NoCrash(RuntimeError):
    """A stream ended before the batch in which it was to crash, so no recovery was rehearsed."""


class TornReadError(RuntimeError):
    """A reader saw a state of a table that was neither the one before a write nor the one after it."""


def compact_bronze_payments(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Pack Bronze's micro-batch files into files of the target size; report each date's rows and files."""
    extract = Extract(spark, data_dir, output)
    bronze = _load_fragmented_bronze(extract)
    before = materialize(_count_files_per_date(extract, "before"))
    compact(extract.warehouse, BRONZE_PAYMENTS, target_bytes)
    after = _count_files_per_date(extract, "after").drop("bytes_after")
    return (
        _compute_daily_totals(bronze)
        .join(before, "event_date")
        .join(after, "event_date")
    )


def compact_during_ingestion(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    salt: str = DEMO_SALT,
) -> DataFrame:
    """Compact Bronze while the payment stream appends to it and a check keeps reading it; report each date.

    :raises TornRead: if the check ever sees only part of the stored history or of a micro-batch.
    """
    extract = Extract(spark, data_dir, output)
    bronze = _load_fragmented_bronze(extract)
    messages = extract.stream("payment_messages", batches=3)

    def checked(previous: dict[int | None, int]) -> dict[int | None, int]:
        reading = bronze.inspect(_rows_per_batch, lineage=True)
        if not previous.items() <= reading.items():
            raise TornReadError(
                f"a check counted {previous} rows per batch, and the next one {reading}"
            )
        return reading

    counts = checked({})
    stream = start_payment_ingestion(
        extract.warehouse, messages, salt, Run(), AVAILABLE_NOW
    )
    with ThreadPoolExecutor() as pool:
        writers = [
            pool.submit(await_all, stream),
            pool.submit(compact, extract.warehouse, BRONZE_PAYMENTS),
        ]
        while wait(writers, timeout=1).not_done:
            counts = checked(counts)
    for writer in writers:
        writer.result()
    checked(counts)
    return _compute_daily_totals(bronze)


def ingest_payments_restart(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    salt: str = DEMO_SALT,
    crash_in_batch: int = 1,
) -> DataFrame:
    """Crash payment ingestion after a batch is written but before it is recorded, resume, and report each date.

    :raises NoCrash: if there were messages, but too few to reach that batch.
    """
    extract = Extract(spark, data_dir, output)
    bronze = extract.stored("bronze_payments")
    messages = extract.stream("payment_messages", batches=3)
    written = []

    def crash(batch: Batch) -> None:
        written.append(batch.number)
        if batch.number == crash_in_batch:
            raise PlannedCrash(
                f"stopping with batch {batch.number} written but not recorded"
            )

    try:
        await_all(
            start_payment_ingestion(
                extract.warehouse,
                messages,
                salt,
                Run(),
                AVAILABLE_NOW,
                after_batch=crash,
            )
        )
    except StreamingQueryException as error:
        if PlannedCrash.__name__ not in str(error):
            raise
    else:
        if written:
            raise NoCrash(
                f"the stream ended after batch {written[-1]}, without reaching batch {crash_in_batch}"
            )
    await_all(
        start_payment_ingestion(extract.warehouse, messages, salt, Run(), AVAILABLE_NOW)
    )
    return _compute_daily_totals(bronze)


def _load_fragmented_bronze(extract: Extract) -> Table:
    """Load Bronze, unless it is there, as a stream would leave it: each date's first batch, then small files."""
    table = extract.warehouse[BRONZE_PAYMENTS]
    if not table.partitions():
        rows = extract.read("bronze_payments")
        first_batch = F.min("ingestion_timestamp").alias("ingestion_timestamp")
        # One row per date, so the calendar bounds the broadcast.
        openings = broadcast(rows.groupBy("event_date").agg(first_batch))
        with overridden(
            extract.spark,
            "spark.sql.files.maxRecordsPerFile",
            str(_ROWS_PER_MICRO_BATCH),
        ):
            table.append(rows.join(openings, openings.columns, "left_semi"))
            table.append(rows.join(openings, openings.columns, "left_anti"))
    return table


def _count_files_per_date(extract: Extract, moment: str) -> DataFrame:
    return get_file_inventory(extract.warehouse, BRONZE_PAYMENTS).select(
        col("partition").cast("date").alias("event_date"),
        col("files").alias(f"files_{moment}"),
        col("bytes").alias(f"bytes_{moment}"),
    )


def _rows_per_batch(rows: DataFrame) -> dict[int | None, int]:
    return dict(rows.groupBy("batch_id").count().collect())


def _compute_daily_totals(bronze: Table) -> DataFrame:
    return (
        bronze.read()
        .groupBy("event_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("transaction_id").alias("transaction_count"),
            F.sum("amount_thb").alias("total_amount_thb"),
        )
    )
