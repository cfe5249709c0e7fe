"""DuckDB reference queries for the expected results of the warehouse operations jobs."""

from tallylake.plans.shared_sql import (
    BARS,
    PAYMENT_MESSAGES,
    PAYMENTS,
    PRICE_MESSAGES,
    hashed,
    tier,
)


def _row_counts_after_cycle(cycle_number: int, cutoff: str) -> str:
    arrival_filter = f"arrived_at < TIMESTAMPTZ '{cutoff}'"
    in_second_cycle = "arrived_at >= TIMESTAMPTZ '2026-05-25 00:00:00Z'"
    return f"""(
    WITH erased AS (
        SELECT national_id FROM erasure_requests WHERE requested_at < TIMESTAMPTZ '{cutoff}' AND national_id IS NOT NULL),
    bronze AS (
        SELECT * FROM (
            SELECT transaction_id, sender_national_id_hash, amount_thb, is_pii_masked,
                   [0, epoch_us(ingestion_timestamp)] AS age
            FROM bronze_payments
            UNION ALL
            SELECT transaction_id, sender_national_id_hash, amount_thb, true, [1 + ({in_second_cycle})::INT, message_id]
            FROM valid_payments WHERE {arrival_filter})
        WHERE sender_national_id_hash NOT IN (SELECT unnest([national_id, {hashed("national_id")}]) FROM erased)),
    silver AS (
        SELECT * FROM (SELECT DISTINCT ON (transaction_id) * FROM bronze ORDER BY transaction_id, age DESC)
        WHERE is_pii_masked),
    fed AS (
        SELECT DISTINCT ON (ticker, trade_date) ticker, trade_date, is_correction
        FROM valid_prices JOIN price_messages USING (message_id)
        WHERE {arrival_filter} ORDER BY ticker, trade_date, {in_second_cycle} DESC, message_id DESC),
    standing AS (
        SELECT ticker FROM bars ANTI JOIN fed USING (ticker, trade_date)
        UNION ALL SELECT ticker FROM fed WHERE NOT is_correction),
    rejects AS (
        SELECT original_record FROM bronze_quarantine
        UNION ALL SELECT coalesce(payload, '') FROM payment_fields WHERE rejection_reason IS NOT NULL AND {arrival_filter}
        UNION ALL SELECT coalesce(payload, '') FROM price_fields WHERE rejection_reason IS NOT NULL AND {arrival_filter})
    SELECT {cycle_number} AS cycle_number, * FROM (
        SELECT 'bronze_payments' AS table_name, count(*) AS row_count, sum(amount_thb) AS total_amount_thb FROM bronze
        UNION ALL
        SELECT 'bronze_prices', count(*) + (SELECT count(*) FROM fed), NULL
        FROM bronze_prices ANTI JOIN fed USING (ticker, trade_date)
        UNION ALL
        SELECT 'bronze_quarantine', count(*), NULL FROM rejects
        WHERE NOT list_has_any(
            regexp_extract_all(original_record, '[0-9]+'), (SELECT coalesce(list(national_id), []) FROM erased))
        UNION ALL SELECT unnest(['silver_payments', 'fct_payments']), count(*), sum(amount_thb) FROM silver
        UNION ALL
        SELECT unnest(['silver_customers', 'dim_customer_risk']), count(DISTINCT sender_national_id_hash), NULL
        FROM silver
        UNION ALL SELECT 'silver_prices', count(*), NULL FROM standing
        UNION ALL SELECT 'dim_ticker', count(*), NULL FROM tickers
        UNION ALL SELECT 'fct_daily_returns', count(*), NULL FROM standing JOIN tickers USING (ticker)))"""


TABLES_AFTER_EACH_CYCLE = f"""
WITH {BARS}, {PAYMENT_MESSAGES}, {PRICE_MESSAGES}
FROM {_row_counts_after_cycle(1, "2026-05-25 00:00:00Z")} UNION ALL FROM {_row_counts_after_cycle(2, "9999-01-01 00:00:00Z")}"""

DAILY_CHECKS = f"""
WITH {PAYMENTS},
counts AS (SELECT event_date, count(*) AS payments FROM payments GROUP BY ALL),
calendar AS (
    SELECT CAST(unnest(generate_series(DATE '2026-03-01', DATE '2026-05-09', INTERVAL 1 DAY)) AS DATE) AS event_date),
baselines AS (
    SELECT event_date, avg(payments) AS mean, if(min(payments) < max(payments), stddev_samp(payments), NULL) AS spread
    FROM (
        SELECT c.event_date, payments FROM calendar c
        JOIN counts e ON e.event_date < c.event_date AND isodow(e.event_date) = isodow(c.event_date)
        QUALIFY row_number() OVER (PARTITION BY c.event_date ORDER BY e.event_date DESC) <= 13)
    GROUP BY ALL),
quality AS (
    SELECT event_date, count(run_id) AS bronze_rows, bronze_rows - count(transaction_id) AS null_id_rows,
           bronze_rows - count(DISTINCT transaction_id) AS duplicate_rows,
           count(*) FILTER (NOT is_pii_masked) AS unmasked_rows,
           count(*) FILTER (amount_thb < 1 OR amount_thb > 999999) AS bad_amount_rows,
           count(*) FILTER (
               merchant_category NOT IN ('retail', 'food', 'transport', 'utility', 'healthcare', 'education'))
               AS bad_category_rows,
           null_id_rows + duplicate_rows + unmasked_rows = 0 AS gate_passed
    FROM calendar LEFT JOIN bronze_payments USING (event_date) GROUP BY event_date)
SELECT quality.*, coalesce(payments, 0) AS payment_count, (payment_count - mean) / spread AS deviation_sigma,
       coalesce(round(abs(deviation_sigma), 6) > 2, false) AS is_anomalous
FROM quality LEFT JOIN counts USING (event_date) LEFT JOIN baselines USING (event_date)"""

AUDIT_TRAIL = f"""
WITH {PAYMENT_MESSAGES},
standing AS (
    SELECT transaction_id, message_id AS source_message_id, count(*) OVER (PARTITION BY transaction_id) AS bronze_rows,
           sha256('audit-salt' || sender_national_id) AS customer_hash, event_timestamp, amount_thb
    FROM valid_payments QUALIFY message_id = max(message_id) OVER (PARTITION BY transaction_id)),
instants AS (
    SELECT DISTINCT customer_hash, event_timestamp,
           {tier("round(avg(amount_thb) OVER so_far, 6)", "count(*) OVER so_far")} AS risk_tier
    FROM standing WINDOW so_far AS (PARTITION BY customer_hash ORDER BY event_timestamp)),
marked AS (
    SELECT *, risk_tier IS DISTINCT FROM lag(risk_tier) OVER in_time AS opens
    FROM instants WINDOW in_time AS (PARTITION BY customer_hash ORDER BY event_timestamp)),
versions AS (
    SELECT customer_hash, event_timestamp, CAST(count_if(opens) OVER so_far AS INTEGER) AS version_number,
           max(if(opens, event_timestamp, NULL)) OVER so_far AS valid_from, risk_tier,
           arg_max(risk_tier, event_timestamp) OVER (PARTITION BY customer_hash) AS current_risk_tier
    FROM marked WINDOW so_far AS (PARTITION BY customer_hash ORDER BY event_timestamp))
SELECT * FROM standing JOIN versions USING (customer_hash, event_timestamp)"""
