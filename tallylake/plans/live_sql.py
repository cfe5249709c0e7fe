"""DuckDB batch reference queries for the expected output of each streaming job after it consumes its full log."""

from tallylake.plans.shared_sql import (
    BARS,
    PAYMENT_MESSAGES,
    PAYMENTS,
    PRICE_MESSAGES,
    seconds,
    time_bucket_start,
    tier,
    utc_date,
)

FIRST_DELIVERIES = f"""
WITH {PAYMENT_MESSAGES}
SELECT transaction_id, message_id, sender_national_id_hash, amount_thb, event_timestamp FROM first_deliveries"""

TIMELY_DELIVERIES = f"""
WITH {PAYMENT_MESSAGES},
timely AS (
    SELECT *, max(least(event_timestamp, arrived_at))
                  OVER (ORDER BY message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              - INTERVAL 10 MINUTE AS watermark
    FROM valid_payments QUALIFY watermark IS NULL OR event_timestamp >= watermark)
SELECT transaction_id, message_id, sender_national_id_hash, amount_thb, event_timestamp FROM timely t
WHERE NOT EXISTS (
    FROM timely e
    WHERE e.transaction_id = t.transaction_id AND e.message_id < t.message_id AND e.event_timestamp >= t.watermark)"""

OUT_OF_ORDER_PAYMENTS = f"""
WITH {PAYMENT_MESSAGES}
SELECT message_id, transaction_id, event_timestamp,
       max(event_timestamp) OVER (ORDER BY message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water,
       {seconds("event_timestamp", "high_water")} AS seconds_behind
FROM valid_payments QUALIFY seconds_behind > 600"""

WINDOW_TOTALS = f"""
WITH {PAYMENT_MESSAGES}
SELECT {time_bucket_start("event_timestamp", 600)} AS window_start, channel, count(*) AS payment_count,
       sum(amount_thb) AS total_amount_thb, count(*) FILTER (is_anomaly) AS anomaly_count
FROM on_time_payments GROUP BY ALL"""

FEED_HEALTH = f"""
WITH {PAYMENT_MESSAGES}, {PRICE_MESSAGES},
deliveries AS (
    SELECT 'payments' AS source_topic, arrived_at, rejection_reason, event_time AS produced_at FROM payment_fields
    UNION ALL SELECT 'prices', arrived_at, rejection_reason, fetch_time FROM price_fields)
SELECT source_topic, {time_bucket_start("arrived_at", 3600)} AS hour_start, count(*) AS message_count,
       count(rejection_reason) AS rejected_count, count(*) FILTER (delay > 600) AS late_count,
       max(delay) AS max_delay_seconds
FROM (SELECT *, if(rejection_reason IS NULL, {seconds("produced_at", "arrived_at")}, NULL) AS delay FROM deliveries)
GROUP BY ALL"""

VELOCITY_ALERTS = f"""
WITH {PAYMENT_MESSAGES}
SELECT sender_national_id_hash, {time_bucket_start("event_timestamp", 10)} - to_seconds(earlier_by) AS window_start,
       count(DISTINCT transaction_id) AS payment_count, count(DISTINCT receiver_account) AS receiver_count
FROM (SELECT *, unnest(range(0, 90, 10)) AS earlier_by FROM on_time_payments)
GROUP BY ALL HAVING payment_count >= 8"""

DORMANT_ALERTS = f"""
WITH {PAYMENT_MESSAGES},
buckets AS (
    SELECT sender_national_id_hash, {time_bucket_start("event_timestamp", 30)} AS bucket_start, count(*) AS payment_count
    FROM (SELECT DISTINCT ON (transaction_id) * FROM on_time_payments ORDER BY transaction_id, message_id)
    GROUP BY ALL)
SELECT *, CAST(sum(payment_count) OVER (
              PARTITION BY sender_national_id_hash, {utc_date("bucket_start")} ORDER BY bucket_start
          ) - payment_count AS BIGINT) AS prior_count
FROM buckets QUALIFY payment_count >= 15 AND prior_count <= 2"""

AMOUNT_ALERTS = f"""
WITH {PAYMENTS}, {PAYMENT_MESSAGES},
profiles AS (
    SELECT sender_national_id_hash, avg(amount_thb) AS avg_amount_thb, count(*) AS transaction_count
    FROM payments GROUP BY ALL)
SELECT message_id, transaction_id, sender_national_id_hash, amount_thb, avg_amount_thb, transaction_count,
       amount_thb / avg_amount_thb AS spike_ratio
FROM valid_payments JOIN profiles USING (sender_national_id_hash)
WHERE round(spike_ratio, 6) >= 40"""

LIVE_PROFILES = f"""
WITH {PAYMENT_MESSAGES}
SELECT sender_national_id_hash AS customer_hash, count(*) AS transaction_count, avg(amount_thb) AS avg_amount_thb,
       min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen,
       {tier("avg(amount_thb)", "count(*)")} AS risk_tier
FROM first_deliveries GROUP BY sender_national_id_hash"""

CORRECTION_TRAIL = f"""
WITH {BARS}, {PRICE_MESSAGES},
sequenced AS (
    SELECT *, lag(close) OVER (PARTITION BY ticker, trade_date ORDER BY message_id) AS previous FROM valid_prices)
SELECT message_id, ticker, trade_date,
       CASE WHEN previous IS NOT NULL THEN 'feed' WHEN stored.close IS NOT NULL THEN 'stored' ELSE 'none' END
           AS replaced_source,
       coalesce(previous, stored.close) AS old_close, sequenced.close AS new_close,
       (new_close - old_close) / nullif(old_close, 0) AS relative_change
FROM sequenced LEFT JOIN newest_bars AS stored USING (ticker, trade_date)
WHERE sequenced.is_correction"""
