"""Test data builders. All people, national IDs, accounts and companies are fictitious."""

import hashlib
import json
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallylake.plans.extract import DEMO_SALT, INPUT_COLUMNS

Row = dict[str, object]

SALT = DEMO_SALT
ANN, BOB = "1000000000001", "1000000000002"
NOON = datetime(2026, 3, 2, 12, tzinfo=UTC)


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 date and time as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def after(seconds: float = 0, days: int = 0, start: datetime = NOON) -> datetime:
    return start + timedelta(days=days, seconds=seconds)


def hashed(text: str, salt: str = SALT) -> str:
    return hashlib.sha256((salt + text).encode()).hexdigest()


def make_payment(
    transaction_id: str | None,
    when: datetime = NOON,
    sender: str = ANN,
    **overrides: object,
) -> Row:
    """Build a Bronze payment row."""
    return {
        "transaction_id": transaction_id,
        "sender_national_id_hash": hashed(sender),
        "sender_account_masked": "****0001",
        "receiver_account_masked": "****0002",
        "amount_thb": 100.0,
        "merchant_category": "food",
        "channel": "web",
        "event_timestamp": when,
        "is_anomaly": False,
        "anomaly_type": None,
        "ingestion_timestamp": after(30, start=when),
        "run_id": "earlier-run",
        "is_pii_masked": True,
        "event_date": when.date(),
    } | overrides


def make_price_bar(
    ticker: str, day: date = NOON.date(), close: float = 10.0, **overrides: object
) -> Row:
    """Build a Bronze price bar row, which also serves as a price message payload."""
    return {
        "ticker": ticker,
        "trade_date": day,
        "open": close,
        "high": close + 1,
        "low": close - 1,
        "close": close,
        "volume": 1000,
        "ingested_at": parse_utc(f"{day}T11:00"),
        "is_correction": False,
        "correction_for_date": None,
    } | overrides


def make_company(ticker: str, sector: str = "Energy", tier: str = "LARGE") -> Row:
    return {
        "ticker": ticker,
        "company_name": f"Café {ticker}, Ltd.",
        "sector": sector,
        "market_cap_tier": tier,
    }


def make_payment_payload(
    transaction_id: str | None,
    when: datetime = NOON,
    sender: str = ANN,
    **overrides: object,
) -> Row:
    """Build the payload of a payment message."""
    return {
        "transaction_id": transaction_id,
        "sender_national_id": sender,
        "sender_account": f"TH{sender[-10:]}",
        "receiver_account": "TH9000000009",
        "amount_thb": 100.0,
        "merchant_category": "food",
        "channel": "web",
        "event_timestamp": when,
        "is_anomaly": False,
        "anomaly_type": None,
    } | overrides


def as_json(fields: Mapping[str, object]) -> str:
    return json.dumps(
        fields, ensure_ascii=False, default=lambda value: value.isoformat()
    )


def message(
    message_id: int, payload: Row | str | None, arrived_at: datetime = NOON
) -> Row:
    """Build a message row, serializing a dict payload as JSON and passing any other payload through."""
    is_dict = isinstance(payload, dict)
    return {
        "message_id": message_id,
        "message_key": payload.get("sender_national_id") if is_dict else None,
        "payload": as_json(payload) if is_dict else payload,
        "arrived_at": arrived_at,
    }


def make_message_log(*payloads: Row | str | None) -> list[Row]:
    return [
        message(message_id, payload)
        for message_id, payload in enumerate(payloads, start=1)
    ]


def reject(
    record: str,
    rejected_at: datetime = NOON,
    reason: str = "set aside",
    topic: str = "payments",
) -> Row:
    return {
        "original_record": record,
        "rejection_reason": reason,
        "rejected_at": rejected_at,
        "run_id": "earlier-run",
        "source_topic": topic,
    }


def make_risk_version(
    version_id: int,
    sender: str,
    tier: str,
    start: datetime,
    end: datetime | None = None,
    **overrides,
) -> Row:
    return {
        "version_id": version_id,
        "customer_hash": hashed(sender),
        "risk_tier": tier,
        "valid_from": start,
        "valid_to": end,
        "is_current": end is None,
    } | overrides


def make_erasure_request(
    request_id: int, national_id: str | None, requested_at: datetime = NOON
) -> Row:
    return {
        "request_id": request_id,
        "national_id": national_id,
        "requested_at": requested_at,
    }


def make_arrow_table(table_name: str, rows: Sequence[Row]) -> pa.Table:
    """Build an Arrow table from rows, using the schema of the named extract table."""
    return pa.Table.from_pylist(
        list(rows),
        to_arrow_schema(StructType.fromDDL(INPUT_COLUMNS[table_name]).toNullable()),
    )


def make_df(table_name: str, rows: Sequence[Row]) -> DataFrame:
    return SparkSession.active().createDataFrame(make_arrow_table(table_name, rows))


def payments(*rows: Row) -> DataFrame:
    return make_df("bronze_payments", rows)


def write_extract(folder: Path, **tables: Sequence[Row]) -> str:
    """Write an extract as Parquet files and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table_name in INPUT_COLUMNS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)
