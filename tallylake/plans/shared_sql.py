"""Pieces of DuckDB SQL that the statements of several jobs share. Nothing here is derived from the jobs' code."""


def utc_date(instant: str) -> str:
    return f"CAST({instant} AT TIME ZONE 'UTC' AS DATE)"


def seconds(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def time_bucket_start(instant: str, length: int) -> str:
    return f"(time_bucket(INTERVAL {length} SECOND, {instant} AT TIME ZONE 'UTC') AT TIME ZONE 'UTC')"


def hashed(text: str) -> str:
    return f"sha256('demo-salt' || {text})"


def tier(mean: str, count: str) -> str:
    return f"""CASE WHEN {mean} >= 5000 AND {count} >= 100 THEN 'HIGH'
                    WHEN {mean} >= 2000 OR {count} >= 50 THEN 'MEDIUM' ELSE 'LOW' END"""


def latest_masked_payments(rows: str) -> str:
    """Silver payments of a relation of Bronze rows."""
    return f"""(
        SELECT * EXCLUDE (is_pii_masked)
        FROM (SELECT DISTINCT ON (transaction_id) * FROM {rows} ORDER BY transaction_id, ingestion_timestamp DESC)
        WHERE is_pii_masked)"""


def returns_fact(bars: str) -> str:
    """The returns fact of a relation of bars."""
    return f"""(
        SELECT ticker, trade_date, close, sector, market_cap_tier,
               (close - lag(close, 7) OVER series) / nullif(lag(close, 7) OVER series, 0) AS return_7d,
               (close - lag(close, 30) OVER series) / nullif(lag(close, 30) OVER series, 0) AS return_30d
        FROM {bars} JOIN tickers USING (ticker)
        WINDOW series AS (PARTITION BY ticker ORDER BY trade_date))"""


def with_json_doc(rows: str, text: str = "payload") -> str:
    """A relation with ``doc`` added: the text if it is a JSON object, else null."""
    return f"""(
        SELECT *, CASE WHEN json_valid({text}) THEN if(json_type({text}) = 'OBJECT', {text}, NULL) END AS doc
        FROM {rows})"""


def with_payment_fields(rows: str, text: str = "payload") -> str:
    """A relation with the fields of a payment payload as sent, the ``event_time`` and the ``rejection_reason``."""
    return f"""(
        SELECT *, {_parse_timestamp("event_timestamp")} AS event_time,
               CASE {_missing_field_cases("transaction_id", "sender_national_id", "sender_account", "receiver_account")}
                    {_missing_field_cases("amount_thb")}
                    WHEN amount_thb <= 0 THEN 'amount_thb must be positive'
                    {_missing_field_cases("merchant_category", "channel", "event_timestamp", "is_anomaly")}
                    WHEN event_time IS NULL THEN 'invalid event_timestamp' END AS rejection_reason
        FROM (
            SELECT *, {_extract_strings("transaction_id", "sender_national_id", "sender_account", "receiver_account")},
                   {_extract_strings("merchant_category", "channel", "event_timestamp", "anomaly_type")},
                   {_extract_doubles("amount_thb")}, {_extract_typed_field("is_anomaly", "BOOLEAN")}
            FROM {with_json_doc(rows, text)}))"""


def _extract_strings(*names: str) -> str:
    return ", ".join(f"(doc ->> '$.{name}') AS {name}" for name in names)


def _extract_doubles(*names: str) -> str:
    return ", ".join(
        f"""CASE WHEN json_type(doc, '$.{name}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                  AND isfinite(TRY_CAST(doc ->> '$.{name}' AS DOUBLE))
                 THEN TRY_CAST(doc ->> '$.{name}' AS DOUBLE) END AS {name}"""
        for name in names
    )


def _extract_typed_field(name: str, kind: str) -> str:
    return f"""CASE WHEN json_type(doc, '$.{name}') IN ('{kind}', 'U{kind}')
                    THEN TRY_CAST(doc ->> '$.{name}' AS {kind}) END AS {name}"""


def _missing_field_cases(*names: str) -> str:
    return " ".join(f"WHEN {name} IS NULL THEN 'missing {name}'" for name in names)


def _parse_date(text: str) -> str:
    return rf"CASE WHEN regexp_full_match({text}, '\d\d\d\d-\d\d-\d\d') THEN TRY_CAST({text} AS DATE) END"


def _parse_timestamp(text: str) -> str:
    local = r"\d\d\d\d-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
    return rf"""CASE WHEN regexp_full_match({text}, '{local}') THEN TRY_CAST({text} || 'Z' AS TIMESTAMPTZ)
                     WHEN regexp_full_match({text}, '{local}(Z|[+-]\d\d(:?\d\d)?)')
                     THEN TRY_CAST({text} AS TIMESTAMPTZ) END"""


MASKED_COLUMNS = f"""
    {hashed("sender_national_id")} AS sender_national_id_hash,
    '****' || right(sender_account, 4) AS sender_account_masked,
    '****' || right(receiver_account, 4) AS receiver_account_masked"""

SENDER_TIER = tier(
    "avg(amount_thb) OVER (PARTITION BY sender_national_id_hash)",
    "count(*) OVER (PARTITION BY sender_national_id_hash)",
)

PAYMENTS = f"payments AS {latest_masked_payments('bronze_payments')}"

BARS = """
newest_bars AS (
    SELECT DISTINCT ON (ticker, trade_date) * FROM bronze_prices ORDER BY ticker, trade_date, ingested_at DESC),
bars AS (SELECT * EXCLUDE (is_correction, correction_for_date) FROM newest_bars WHERE NOT is_correction)"""

PAYMENT_MESSAGES = f"""
payment_fields AS MATERIALIZED {with_payment_fields("payment_messages")},
valid_payments AS (
    SELECT * REPLACE (event_time AS event_timestamp), {MASKED_COLUMNS}
    FROM payment_fields WHERE rejection_reason IS NULL),
first_deliveries AS (SELECT DISTINCT ON (transaction_id) * FROM valid_payments ORDER BY transaction_id, message_id),
on_time_payments AS (SELECT * FROM valid_payments WHERE {seconds("event_timestamp", "arrived_at")} <= 600)"""

PRICE_MESSAGES = f"""
price_fields AS MATERIALIZED (
    SELECT *, {_parse_date("trade_date")} AS day, {_parse_timestamp("ingested_at")} AS fetch_time,
           CASE {_missing_field_cases("ticker", "trade_date", "open", "high", "low", "close", "volume")}
                {_missing_field_cases("ingested_at", "is_correction")}
                WHEN day IS NULL THEN 'invalid trade_date'
                WHEN fetch_time IS NULL THEN 'invalid ingested_at' END AS rejection_reason
    FROM (
        SELECT *, {_extract_strings("ticker", "trade_date", "ingested_at", "correction_for_date")},
               {_extract_doubles("open", "high", "low", "close")},
               {_extract_typed_field("volume", "BIGINT")}, {_extract_typed_field("is_correction", "BOOLEAN")}
        FROM {with_json_doc("price_messages")})),
valid_prices AS (
    SELECT message_id, ticker, day AS trade_date, open, high, low, close, volume, fetch_time AS ingested_at,
           is_correction, {_parse_date("correction_for_date")} AS correction_for_date
    FROM price_fields WHERE rejection_reason IS NULL),
last_prices AS (
    SELECT DISTINCT ON (ticker, trade_date) * EXCLUDE (message_id)
    FROM valid_prices ORDER BY ticker, trade_date, message_id DESC),
last_corrections AS (
    SELECT DISTINCT ON (ticker, trade_date) * EXCLUDE (message_id)
    FROM valid_prices WHERE is_correction ORDER BY ticker, trade_date, message_id DESC)"""
