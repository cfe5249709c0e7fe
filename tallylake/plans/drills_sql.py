"""DuckDB reference queries for the expected contents of Bronze after each drill."""

from tallylake.plans.shared_sql import PAYMENT_MESSAGES, utc_date

_DAILY_TOTAL_COLUMNS = """event_date, count(*) AS row_count, count(DISTINCT transaction_id) AS transaction_count,
       sum(amount_thb) AS total_amount_thb"""

STORED_DAILY_TOTALS = (
    f"SELECT {_DAILY_TOTAL_COLUMNS} FROM bronze_payments GROUP BY event_date"
)

DAILY_TOTALS_AFTER_INGESTION = f"""
WITH {PAYMENT_MESSAGES}
SELECT {_DAILY_TOTAL_COLUMNS}
FROM (SELECT event_date, transaction_id, amount_thb FROM bronze_payments
      UNION ALL SELECT {utc_date("event_timestamp")}, transaction_id, amount_thb FROM valid_payments)
GROUP BY event_date"""
