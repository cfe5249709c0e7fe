"""DuckDB reference queries for the ingestion jobs, excluding write timestamp and run ID columns."""

from tallylake.plans.shared_sql import (
    MASKED_COLUMNS,
    PAYMENT_MESSAGES,
    PAYMENTS,
    PRICE_MESSAGES,
    with_payment_fields,
    utc_date,
)

INGESTED_PAYMENTS = f"""
WITH {PAYMENT_MESSAGES}
SELECT transaction_id, sender_national_id_hash, sender_account_masked, receiver_account_masked, amount_thb,
       merchant_category, channel, event_timestamp, is_anomaly, anomaly_type, true AS is_pii_masked,
       {utc_date("event_timestamp")} AS event_date
FROM valid_payments"""

UPSERTED_PRICES = f"""
WITH {PRICE_MESSAGES}
SELECT * FROM bronze_prices ANTI JOIN last_prices USING (ticker, trade_date)
UNION ALL SELECT * FROM last_prices"""

_MERGE_CORRECTIONS = """
SELECT * FROM target ANTI JOIN last_corrections USING (ticker, trade_date)
UNION ALL SELECT c.* FROM target t JOIN last_corrections c ON t.ticker = c.ticker AND t.trade_date = c.trade_date
UNION ALL SELECT * FROM last_corrections ANTI JOIN target USING (ticker, trade_date)"""

CORRECTED_PRICES = (
    f"WITH {PRICE_MESSAGES}, target AS (FROM bronze_prices) {_MERGE_CORRECTIONS}"
)

RELOADED_PRICES = f"""
WITH {PRICE_MESSAGES},
ordinary AS (SELECT * EXCLUDE (message_id) FROM valid_prices WHERE NOT is_correction),
target AS (SELECT * FROM bronze_prices ANTI JOIN ordinary USING (trade_date) UNION ALL SELECT * FROM ordinary)
{_MERGE_CORRECTIONS}"""

INGESTED_ROW_COUNTS = f"""
WITH {PAYMENT_MESSAGES}, {PRICE_MESSAGES}
SELECT 'bronze_payments' AS table_name, 'payments' AS source_topic, count(*) AS row_count FROM valid_payments
UNION ALL SELECT 'bronze_prices', 'prices', count(*) FROM last_prices
UNION ALL SELECT 'bronze_quarantine', 'payments', count(rejection_reason) FROM payment_fields
UNION ALL SELECT 'bronze_quarantine', 'prices', count(rejection_reason) FROM price_fields"""

REJECTED_PAYMENTS = f"""
WITH {PAYMENT_MESSAGES}
SELECT message_id, coalesce(payload, '') AS original_record, rejection_reason, 'payments' AS source_topic
FROM payment_fields WHERE rejection_reason IS NOT NULL"""

REJECTED_PRICES = f"""
WITH {PRICE_MESSAGES}
SELECT message_id, coalesce(payload, '') AS original_record, rejection_reason, 'prices' AS source_topic
FROM price_fields WHERE rejection_reason IS NOT NULL"""

SOFT_RULE_FAILURES = """
SELECT transaction_id, 'amount outside 1.0-999999.0' AS rejection_reason, 'payments' AS source_topic
FROM bronze_payments WHERE amount_thb < 1 OR amount_thb > 999999
UNION ALL
SELECT transaction_id, 'invalid merchant_category', 'payments'
FROM bronze_payments
WHERE merchant_category NOT IN ('retail', 'food', 'transport', 'utility', 'healthcare', 'education')"""

RECOVERED_PAYMENTS = f"""
WITH set_aside AS (SELECT original_record, rejected_at FROM bronze_quarantine WHERE source_topic = 'payments'),
records AS MATERIALIZED {with_payment_fields("set_aside", "original_record")}
SELECT DISTINCT ON (transaction_id)
       transaction_id, {MASKED_COLUMNS}, amount_thb, event_time AS event_timestamp, rejected_at
FROM records ANTI JOIN bronze_payments USING (transaction_id)
WHERE rejection_reason IS NULL
ORDER BY transaction_id, rejected_at DESC, original_record DESC"""

MASKED_MESSAGES = (
    f"WITH {PAYMENT_MESSAGES} SELECT message_id, {MASKED_COLUMNS} FROM payment_fields"
)

COMPETING_CORRECTIONS = f"""
WITH {PRICE_MESSAGES}
SELECT ticker, trade_date, count(*) AS correction_count,
       count(DISTINCT (open, high, low, close, volume)) AS distinct_bars,
       min(message_id) AS first_message_id, max(message_id) AS last_message_id,
       last(close ORDER BY message_id) AS last_close,
       (SELECT count(*) FROM bronze_prices s WHERE s.ticker = c.ticker AND s.trade_date = c.trade_date) AS stored_rows
FROM valid_prices c WHERE is_correction
GROUP BY ticker, trade_date HAVING count(*) > 1"""

PUBLISHED_PAYMENTS = f"""
WITH {PAYMENTS}
SELECT transaction_id, sender_national_id_hash AS message_key,
       row_number() OVER (PARTITION BY message_key ORDER BY event_timestamp, transaction_id) AS key_position,
       amount_thb, merchant_category, event_timestamp, anomaly_type
FROM payments"""

PUBLISHED_PRICES = "SELECT * FROM bronze_prices"
