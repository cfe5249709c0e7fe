"""The data model: Bronze, Silver and Gold table definitions and accepted column values."""

from tallylake.sources.table import TableSpec, by_date, by_date_of, by_hash
from tallylake.sources.topics import LOG_POSITION

# Accepted values for the corresponding payment columns.
MERCHANT_CATEGORIES = (
    "retail",
    "food",
    "transport",
    "utility",
    "healthcare",
    "education",
)
CHANNELS = ("mobile_app", "web", "atm")
ANOMALY_TYPES = ("velocity_burst", "amount_spike", "dormant_spike")

SENDER_HASH_COLUMN = "sender_national_id_hash"
MASKED_ACCOUNT_COLUMNS = ("sender_account_masked", "receiver_account_masked")
PRICE_BAR_KEY = ("ticker", "trade_date")

# A payment that takes longer than this to arrive is too late to act on.
LATE_AFTER_SECONDS = 600

# Lineage columns for streamed rows, which let a retried micro-batch identify the rows it already wrote.
DELIVERY_METADATA_SCHEMA = "message_id bigint, batch_id bigint, source_id string"

MASKED_PAYMENT_SCHEMA = """
    transaction_id string not null, sender_national_id_hash string not null,
    sender_account_masked string not null, receiver_account_masked string not null,
    amount_thb double not null, merchant_category string not null, channel string not null,
    event_timestamp timestamp not null, is_anomaly boolean not null, anomaly_type string"""

_PAYMENT_SCHEMA = f"{MASKED_PAYMENT_SCHEMA}, ingestion_timestamp timestamp not null, run_id string not null"

_PRICE_BAR_SCHEMA = """
    ticker string not null, trade_date date not null,
    open double not null, high double not null, low double not null, close double not null,
    volume bigint not null, ingested_at timestamp not null"""

BRONZE_PAYMENTS = TableSpec(
    "bronze.payments",
    f"{_PAYMENT_SCHEMA}, is_pii_masked boolean not null, event_date date not null",
    by_date("event_date"),
    lineage=DELIVERY_METADATA_SCHEMA,
)
BRONZE_PRICES = TableSpec(
    "bronze.prices",
    f"{_PRICE_BAR_SCHEMA}, is_correction boolean not null, correction_for_date date",
    by_date("trade_date"),
    lineage=f"message_id bigint, {LOG_POSITION}, source_id string",
)
QUARANTINE = TableSpec(
    "bronze.quarantine",
    """original_record string not null, rejection_reason string not null, rejected_at timestamp not null,
    run_id string not null, source_topic string not null""",
    by_date_of("rejected_at"),
    lineage=DELIVERY_METADATA_SCHEMA,
)

SILVER_PAYMENTS = TableSpec(
    "silver.payments",
    f"{_PAYMENT_SCHEMA}, event_date date not null",
    by_date("event_date"),
)
SILVER_CUSTOMERS = TableSpec(
    "silver.customers",
    """sender_national_id_hash string not null, avg_amount_thb double not null, transaction_count bigint not null,
    first_seen timestamp not null, last_seen timestamp not null""",
)
# Prices and returns are fully rebuilt and read as per-ticker series, so partitioning by date would only add a shuffle.
SILVER_PRICES = TableSpec("silver.prices", _PRICE_BAR_SCHEMA)

DIM_CUSTOMER_RISK = TableSpec(
    "gold.dim_customer_risk",
    """customer_hash string not null, risk_tier string not null, valid_from timestamp not null,
    valid_to date not null, is_current boolean not null""",
)
DIM_TICKER = TableSpec(
    "gold.dim_ticker",
    "ticker string not null, company_name string not null, sector string not null, market_cap_tier string not null",
)
FCT_PAYMENTS = TableSpec(
    "gold.fct_payments",
    f"{_PAYMENT_SCHEMA}, event_date date not null, risk_tier string not null",
    by_date("event_date"),
)
FCT_DAILY_RETURNS = TableSpec(
    "gold.fct_daily_returns",
    """ticker string not null, trade_date date not null, close double not null, sector string not null,
    market_cap_tier string not null, return_7d double, return_30d double""",
)
DIM_RISK_HISTORY = TableSpec(
    "gold.dim_risk_history",
    """customer_hash string not null, version_number int not null, risk_tier string not null,
    valid_from timestamp not null, valid_to timestamp, is_current boolean not null""",
)
RISK_VERSIONS = TableSpec(
    "gold.risk_versions",
    """version_id bigint not null, customer_hash string not null, risk_tier string not null,
    valid_from timestamp not null, valid_to timestamp, is_current boolean not null""",
    by_hash("customer_hash"),
)

BRONZE_TABLES = (BRONZE_PAYMENTS, BRONZE_PRICES, QUARANTINE)
SILVER_TABLES = (SILVER_PAYMENTS, SILVER_CUSTOMERS, SILVER_PRICES)
GOLD_TABLES = (
    DIM_CUSTOMER_RISK,
    DIM_TICKER,
    FCT_PAYMENTS,
    FCT_DAILY_RETURNS,
    DIM_RISK_HISTORY,
    RISK_VERSIONS,
)
