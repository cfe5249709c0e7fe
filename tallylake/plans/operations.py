"""Jobs that simulate scheduled warehouse runs, using the same entry points as the CLI."""

from collections.abc import Sequence
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tallylake import tables
from tallylake.cycle import run_cycle
from tallylake.ingest.run import Run, utc_now
from tallylake.models.incremental import build_payment_fact_from_bronze
from tallylake.plans.extract import DEMO_SALT, Extract
from tallylake.quality.scheduled import check_dates
from tallylake.quality.trail import rebuild_audit_trail
from tallylake.sources.scratch import materialize
from tallylake.sources.warehouse import Warehouse
from tallylake.streaming.ingestion import start_payment_ingestion
from tallylake.streaming.runner import AVAILABLE_NOW, await_all

_COUNTED_TABLES = {
    "bronze_payments": tables.BRONZE_PAYMENTS,
    "bronze_prices": tables.BRONZE_PRICES,
    "bronze_quarantine": tables.QUARANTINE,
    "silver_payments": tables.SILVER_PAYMENTS,
    "silver_customers": tables.SILVER_CUSTOMERS,
    "silver_prices": tables.SILVER_PRICES,
    "dim_customer_risk": tables.DIM_CUSTOMER_RISK,
    "dim_ticker": tables.DIM_TICKER,
    "fct_payments": tables.FCT_PAYMENTS,
    "fct_daily_returns": tables.FCT_DAILY_RETURNS,
}


def operate_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    salt: str = DEMO_SALT,
    cuts: Sequence[datetime] = (datetime(2026, 5, 25, tzinfo=UTC),),
) -> DataFrame:
    """Run a full pipeline cycle per cutoff, plus one for the remaining data; report table row counts after each."""
    extract = Extract(spark, data_dir, output)
    for name in ("bronze_payments", "bronze_prices", "bronze_quarantine"):
        extract.stored(name)
    summaries, lower_bound = [], "true"
    for cycle_number, cutoff in enumerate([*cuts, None], start=1):
        upper_bound = f"< TIMESTAMP '{cutoff.isoformat()}'" if cutoff else "IS NOT NULL"
        arrival_filter = f"{lower_bound} AND arrived_at {upper_bound}"
        streams = (
            extract.stream(source, where=arrival_filter)
            for source in ("payment_messages", "price_messages")
        )
        erasure_requests_df = extract.read("erasure_requests").filter(
            f"requested_at {upper_bound}"
        )
        run_cycle(
            extract.warehouse,
            *streams,
            erasure_requests_df,
            extract.read("tickers"),
            salt,
            lambda ts=cutoff: ts or utc_now(),
        )
        summaries.append(
            materialize(_count_table_rows(extract.warehouse, cycle_number))
        )
        lower_bound = f"NOT arrived_at {upper_bound}"
    return reduce(DataFrame.union, summaries)


def scheduled_checks(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    first: date = date(2026, 3, 1),
    last: date = date(2026, 5, 9),
    enforce: bool = False,
) -> DataFrame:
    """Run quality and volume checks for each date in a range, and persist the results and alerts.

    If `enforce` is set, raise on failure.
    """
    extract = Extract(spark, data_dir, output)
    bronze_table = extract.stored("bronze_payments")
    fact_table = extract.warehouse[tables.FCT_PAYMENTS]
    if not fact_table.partitions():
        fact_table.replace(
            build_payment_fact_from_bronze(bronze_table.read(lineage=True)),
            keep_layout=True,
        )
    check_report = check_dates(extract.warehouse, first, last)
    if enforce:
        check_report.enforce()
    return check_report.results


def warehouse_audit_trail(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    salt: str = "audit-salt",
) -> DataFrame:
    """Ingest payment messages, then rebuild each payment's lineage and point-in-time risk tier from stored tables."""
    extract = Extract(spark, data_dir, output)
    run = Run.after(extract.warehouse[tables.BRONZE_PAYMENTS].read())
    await_all(
        start_payment_ingestion(
            extract.warehouse,
            extract.stream("payment_messages"),
            salt,
            run,
            AVAILABLE_NOW,
        )
    )
    return rebuild_audit_trail(extract.warehouse, utc_now()).read()


def _count_table_rows(warehouse: Warehouse, cycle_number: int) -> DataFrame:
    def summarize_table(table_name: str) -> DataFrame:
        df = warehouse[_COUNTED_TABLES[table_name]].read()
        total_amount = (
            F.sum("amount_thb")
            if "amount_thb" in df.columns
            else lit(None).cast("double")
        )
        label_cols = lit(cycle_number).alias("cycle_number"), lit(table_name).alias(
            "table_name"
        )
        return df.agg(
            *label_cols,
            count("*").alias("row_count"),
            total_amount.alias("total_amount_thb"),
        )

    return reduce(DataFrame.union, map(summarize_table, _COUNTED_TABLES))
