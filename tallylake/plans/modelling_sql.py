"""DuckDB reference queries for the expected results of the Silver and Gold jobs."""

from tallylake.plans.shared_sql import (
    BARS,
    PAYMENT_MESSAGES,
    PAYMENTS,
    PRICE_MESSAGES,
    SENDER_TIER,
    latest_masked_payments,
    returns_fact,
    seconds,
    tier,
)

_TIER_EXPR = tier("avg(amount_thb)", "count(*)")
_SILVER_BEFORE_APRIL = latest_masked_payments(
    "(FROM bronze_payments WHERE ingestion_timestamp < TIMESTAMPTZ '2026-04-01 00:00:00Z')"
)

SILVER_PAYMENTS = f"WITH {PAYMENTS} SELECT * FROM payments"

SILVER_CUSTOMERS = f"""
WITH {PAYMENTS}
SELECT sender_national_id_hash, avg(amount_thb) AS avg_amount_thb, count(*) AS transaction_count,
       min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen
FROM payments GROUP BY ALL"""

SILVER_PRICES = f"WITH {BARS} SELECT * FROM bars"

CUSTOMER_DIMENSION = f"""
WITH {PAYMENTS}
SELECT sender_national_id_hash AS customer_hash, {_TIER_EXPR} AS risk_tier, min(event_timestamp) AS valid_from,
       DATE '9999-12-31' AS valid_to, true AS is_current
FROM payments GROUP BY sender_national_id_hash"""

TICKER_DIMENSION = "SELECT ticker, company_name, sector, market_cap_tier FROM tickers"

PAYMENT_FACT = f"""
WITH {PAYMENTS}
SELECT * FROM (SELECT *, {SENDER_TIER} AS risk_tier FROM payments)
WHERE event_timestamp <= TIMESTAMPTZ '9999-12-31 00:00:00Z'"""

RETURNS_FACT = f"WITH {BARS} SELECT * FROM {returns_fact('bars')}"

REFRESH_SUMMARY = f"""
WITH {PAYMENTS}, {BARS}
SELECT 'silver_payments' AS step_name, 'silver' AS layer, count(*) AS row_count, true AS passed FROM payments
UNION ALL SELECT 'silver_customers', 'silver', count(DISTINCT sender_national_id_hash), true FROM payments
UNION ALL SELECT 'silver_prices', 'silver', count(*), true FROM bars
UNION ALL SELECT 'dim_customer_risk', 'gold', count(DISTINCT sender_national_id_hash), true FROM payments
UNION ALL SELECT 'dim_ticker', 'gold', count(*), true FROM tickers
UNION ALL SELECT 'fct_payments', 'gold', count(*), true FROM payments
UNION ALL SELECT 'fct_daily_returns', 'gold', count(*), true FROM bars JOIN tickers USING (ticker)
UNION ALL
SELECT 'quality_gate', 'check', count(*),
       count(*) = count(DISTINCT transaction_id) AND count(*) FILTER (NOT is_pii_masked) = 0
FROM bronze_payments"""

PAYMENT_FACT_AFTER_FEED = f"""
WITH {PAYMENTS}, {PAYMENT_MESSAGES},
fed AS (
    SELECT DISTINCT ON (transaction_id) transaction_id, sender_national_id_hash, amount_thb, event_timestamp
    FROM valid_payments ORDER BY transaction_id, message_id DESC),
standing AS (
    SELECT *, true AS from_feed FROM fed
    UNION ALL
    SELECT transaction_id, sender_national_id_hash, amount_thb, event_timestamp, false
    FROM payments ANTI JOIN fed USING (transaction_id))
SELECT *, {SENDER_TIER} AS risk_tier FROM standing"""

RETURNS_FACT_AFTER_FEED = f"""
WITH {BARS}, {PRICE_MESSAGES},
standing AS (SELECT * FROM newest_bars ANTI JOIN last_prices USING (ticker, trade_date) UNION ALL FROM last_prices)
SELECT * FROM {returns_fact("(FROM standing WHERE NOT is_correction)")}"""

UPDATED_PROFILES = f"""
WITH {PAYMENTS},
earlier AS (SELECT sender_national_id_hash, {_TIER_EXPR} AS earlier_tier FROM {_SILVER_BEFORE_APRIL} GROUP BY ALL)
SELECT sender_national_id_hash AS customer_hash, count(*) AS transaction_count, avg(amount_thb) AS avg_amount_thb,
       min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen, {_TIER_EXPR} AS risk_tier,
       any_value(earlier_tier) AS previous_risk_tier
FROM payments LEFT JOIN earlier USING (sender_national_id_hash)
GROUP BY sender_national_id_hash"""

_FACT_COLUMNS = f"""transaction_id, event_date, sender_national_id_hash, amount_thb, ingestion_timestamp,
    {SENDER_TIER} AS risk_tier"""

BACKFILLED_FACT = f"""
WITH {PAYMENTS}
SELECT * FROM (SELECT {_FACT_COLUMNS} FROM payments) WHERE event_date BETWEEN '2026-03-01' AND '2026-03-31'
UNION ALL
SELECT * FROM (SELECT {_FACT_COLUMNS} FROM {_SILVER_BEFORE_APRIL})
WHERE event_date NOT BETWEEN '2026-03-01' AND '2026-03-31'"""

TIER_HISTORY = f"""
WITH {PAYMENTS},
instants AS (
    SELECT DISTINCT sender_national_id_hash AS customer_hash, event_timestamp AS valid_from,
           {tier("round(avg(amount_thb) OVER so_far, 6)", "count(*) OVER so_far")} AS risk_tier
    FROM payments WINDOW so_far AS (PARTITION BY sender_national_id_hash ORDER BY event_timestamp)),
starts AS (
    SELECT * FROM instants
    QUALIFY risk_tier IS DISTINCT FROM lag(risk_tier) OVER (PARTITION BY customer_hash ORDER BY valid_from))
SELECT customer_hash, CAST(row_number() OVER versions AS INTEGER) AS version_number, risk_tier, valid_from,
       lead(valid_from) OVER versions AS valid_to, lead(valid_from) OVER versions IS NULL AS is_current
FROM starts WINDOW versions AS (PARTITION BY customer_hash ORDER BY valid_from)"""

TIER_MIGRATION = f"""
SELECT CAST(date_trunc('month', valid_from AT TIME ZONE 'UTC') AS DATE) AS month, from_tier, risk_tier AS to_tier,
       count(*) AS move_count, count(DISTINCT customer_hash) AS customer_count,
       avg({seconds("held_since", "valid_from")} / 86400) AS avg_days_in_from_tier
FROM (
    SELECT *, lag(risk_tier) OVER in_order AS from_tier, lag(valid_from) OVER in_order AS held_since
    FROM ({TIER_HISTORY}) WINDOW in_order AS (PARTITION BY customer_hash ORDER BY valid_from))
WHERE from_tier IS NOT NULL GROUP BY ALL"""

MERGED_RISK_VERSIONS = f"""
WITH changed AS (
    SELECT *, TIMESTAMPTZ '2026-05-11 00:00:00Z' AS merged_at FROM ({CUSTOMER_DIMENSION}) today
    WHERE risk_tier IS DISTINCT FROM (
        SELECT arg_max(v.risk_tier, version_id) FROM risk_versions v
        WHERE v.customer_hash = today.customer_hash AND v.is_current))
SELECT version_id AS stored_version_id, customer_hash, v.risk_tier, v.valid_from,
       if(v.is_current AND merged_at IS NOT NULL, merged_at, v.valid_to) AS valid_to,
       v.is_current AND merged_at IS NULL AS is_current
FROM risk_versions v LEFT JOIN changed USING (customer_hash)
UNION ALL
SELECT NULL, customer_hash, risk_tier,
       if(customer_hash IN (SELECT customer_hash FROM risk_versions), merged_at, valid_from), NULL, true
FROM changed"""

TIERS_ON_RECORD = f"""
WITH {PAYMENTS}
SELECT transaction_id, sender_national_id_hash, event_timestamp,
       last(version_id ORDER BY valid_from, version_id) AS version_id,
       last(risk_tier ORDER BY valid_from, version_id) AS risk_tier,
       count(version_id) AS covering_versions
FROM payments LEFT JOIN risk_versions
    ON customer_hash = sender_national_id_hash AND event_timestamp BETWEEN valid_from AND coalesce(valid_to, 'infinity')
GROUP BY ALL"""

INVALID_RISK_HISTORIES = """
WITH versions AS (SELECT *, coalesce(valid_to, 'infinity') AS ends FROM risk_versions),
compared AS (
    SELECT version_id, max(ends) OVER (
        PARTITION BY customer_hash ORDER BY valid_from, version_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_to
    FROM versions WHERE ends > valid_from)
SELECT customer_hash, count(*) AS version_count, count(*) FILTER (is_current) AS current_count,
       count(*) FILTER (ends <= valid_from) AS empty_count,
       count(*) FILTER (valid_from < covered_to) AS overlap_count,
       count(*) FILTER (valid_from > covered_to) AS gap_count
FROM versions LEFT JOIN compared USING (version_id)
GROUP BY customer_hash HAVING current_count <> 1 OR empty_count > 0 OR overlap_count > 0 OR gap_count > 0"""

DAILY_RISK_SUMMARY = f"""
WITH {PAYMENTS}
SELECT event_date, risk_tier, merchant_category, channel, count(*) AS payment_count,
       count(DISTINCT sender_national_id_hash) AS sender_count, sum(amount_thb) AS total_amount_thb,
       count(*) FILTER (is_anomaly) AS anomaly_count, sum(if(is_anomaly, amount_thb, 0)) AS anomaly_amount_thb
FROM (SELECT *, {SENDER_TIER} AS risk_tier FROM payments) GROUP BY ALL"""

SECTOR_RETURNS = f"""
SELECT trade_date, sector, market_cap_tier, count(*) AS ticker_count,
       avg(return_7d) AS avg_return_7d, avg(return_30d) AS avg_return_30d,
       first(ticker ORDER BY return_7d DESC, ticker) FILTER (return_7d IS NOT NULL) AS best_ticker,
       max(return_7d) AS best_return_7d
FROM ({RETURNS_FACT}) GROUP BY ALL"""

RETURNS_WITH_CORRECTIONS = f"""
WITH {BARS}
SELECT kept.*, is_correction,
       standard.return_7d AS uncorrected_return_7d, standard.return_30d AS uncorrected_return_30d
FROM {returns_fact("newest_bars")} kept
JOIN newest_bars USING (ticker, trade_date)
LEFT JOIN {returns_fact("bars")} standard USING (ticker, trade_date)"""
