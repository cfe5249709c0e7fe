"""DuckDB reference queries for the expected results of the data quality, monitoring and audit jobs."""

from tallylake.plans.shared_sql import (
    BARS,
    PAYMENT_MESSAGES,
    PAYMENTS,
    PRICE_MESSAGES,
    with_json_doc,
    latest_masked_payments,
    seconds,
    utc_date,
)


def _scored(relation: str, partition_by: str, date_col: str, value_col: str) -> str:
    """Return a subquery that adds a rolling baseline of up to 13 preceding rows, a z-score and an anomaly flag."""
    return f"""(
        SELECT *, ({value_col} - baseline_mean) / nullif(baseline_stddev, 0) AS deviation_sigma,
               coalesce(round(abs(deviation_sigma), 6) > 2, false) AS is_anomalous
        FROM (
            SELECT *, CAST(count(*) OVER earlier AS INTEGER) AS baseline_days,
                   avg({value_col}) OVER earlier AS baseline_mean,
                   stddev_samp({value_col}) OVER earlier * sign(count(DISTINCT {value_col}) OVER earlier - 1) AS baseline_stddev
            FROM {relation}
            WINDOW earlier AS (PARTITION BY {partition_by} ORDER BY {date_col} ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING)))"""


_FAILURE_COUNTS = """
    count(*) FILTER (transaction_id IS NULL) AS null_id,
    count(*) - count(DISTINCT [transaction_id]) AS duplicate_id,
    count(*) FILTER (amount_thb < 1 OR amount_thb > 999999) AS amount_range,
    count(*) FILTER (
        merchant_category NOT IN ('retail', 'food', 'transport', 'utility', 'healthcare', 'education')) AS category"""

_SEVERITY_COLUMN = (
    "if(rule_name IN ('amount_range', 'category'), 'soft', 'critical') AS severity"
)

_DAILY_VOLUME_CTES = f"""{PAYMENTS},
days AS (
    SELECT day AS event_date, CAST(isodow(day) AS INTEGER) AS weekday, count(*) AS row_count
    FROM (SELECT {utc_date("event_timestamp")} AS day FROM payments) GROUP BY day),
scored_days AS {_scored("days", "weekday", "event_date", "row_count")}"""

_CONTENT_STRUCT = """row(sender_national_id_hash, sender_account_masked, receiver_account_masked, amount_thb,
    merchant_category, channel, event_timestamp, is_anomaly, anomaly_type, event_date)"""

QUALITY_REPORT = f"""
WITH counts AS (SELECT {_FAILURE_COUNTS}, count(*) FILTER (NOT is_pii_masked) AS unmasked FROM bronze_payments),
phrases(rule_name, phrase) AS (VALUES
    ('null_id', 'null transaction_id'), ('duplicate_id', 'duplicate transaction_id'),
    ('unmasked', 'is_pii_masked = False'), ('amount_range', 'amount outside 1.0-999999.0'),
    ('category', 'invalid merchant_category'))
SELECT rule_name, {_SEVERITY_COLUMN}, failed_rows,
       CASE WHEN failed_rows > 0 THEN failed_rows || ' records have ' || phrase END AS message,
       (SELECT null_id + duplicate_id + unmasked = 0 FROM counts) AS gate_passed
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME rule_name VALUE failed_rows) JOIN phrases USING (rule_name)"""

DAILY_FEED_QUALITY = f"""
WITH {PAYMENT_MESSAGES},
counts AS (
    SELECT {utc_date("arrived_at")} AS arrival_date, count(*) AS message_count, {_FAILURE_COUNTS},
           null_id + duplicate_id = 0 AS gate_passed
    FROM payment_fields GROUP BY arrival_date)
SELECT arrival_date, rule_name, {_SEVERITY_COLUMN}, failed_rows, message_count, gate_passed
FROM (UNPIVOT counts ON null_id, duplicate_id, amount_range, category INTO NAME rule_name VALUE failed_rows)"""

CONSTRAINT_FAILURES = """
SELECT *, failures = 0 AS passed FROM (
    SELECT 'payment_id_unique' AS test_name, count(*) AS failures
    FROM (SELECT 1 FROM bronze_payments GROUP BY transaction_id HAVING count(*) > 1)
    UNION ALL SELECT 'payment_channel_accepted', count(*)
    FROM bronze_payments WHERE channel NOT IN ('mobile_app', 'web', 'atm')
    UNION ALL SELECT 'payment_anomaly_type_not_null', count(*)
    FROM bronze_payments WHERE is_anomaly AND anomaly_type IS NULL
    UNION ALL SELECT 'payment_customer_known', count(*)
    FROM bronze_payments WHERE sender_national_id_hash NOT IN (SELECT customer_hash FROM risk_versions)
    UNION ALL SELECT 'price_key_unique', count(*)
    FROM (SELECT 1 FROM bronze_prices GROUP BY ticker, trade_date HAVING count(*) > 1)
    UNION ALL SELECT 'price_ticker_listed', count(*)
    FROM bronze_prices WHERE ticker NOT IN (SELECT ticker FROM tickers)
    UNION ALL SELECT 'risk_tier_accepted', count(*)
    FROM risk_versions WHERE risk_tier NOT IN ('LOW', 'MEDIUM', 'HIGH'))"""

FRESHNESS = f"""
SELECT last_ingestion, {seconds("last_ingestion", "TIMESTAMPTZ '2026-05-11 00:15:00Z'")} / 60 AS minutes_since,
       coalesce(minutes_since > 10, true) AS is_stale,
       CASE WHEN is_stale THEN
           'ALERT: Bronze ingestion inactive for ' || CAST(round_even(minutes_since, 0) AS BIGINT) || ' minutes'
       END AS alert_text
FROM (SELECT max(ingestion_timestamp) AS last_ingestion FROM bronze_payments)"""

FRESHNESS_BY_SOURCE = f"""
SELECT *, {seconds("last_ingestion", "TIMESTAMPTZ '2026-05-11 00:05:00Z'")} / 60 AS minutes_since,
       coalesce(minutes_since > if(source_topic = 'payments', 10, 4320), true) AS is_stale
FROM (
    SELECT 'payments' AS source_topic, channel AS source_key, max(ingestion_timestamp) AS last_ingestion
    FROM bronze_payments GROUP BY channel
    UNION ALL
    SELECT 'prices', ticker, max(ingested_at) FROM tickers LEFT JOIN bronze_prices USING (ticker) GROUP BY ticker)"""

OUTAGES = f"""
WITH batches AS (
    SELECT ingestion_timestamp AS gap_end, count(*) AS catch_up_rows, list(DISTINCT run_id) AS runs
    FROM bronze_payments GROUP BY ALL),
neighbours AS (
    SELECT *, lag(gap_end) OVER (ORDER BY gap_end) AS gap_start, lag(runs) OVER (ORDER BY gap_end) AS earlier_runs
    FROM batches)
SELECT gap_start, gap_end, {seconds("gap_start", "gap_end")} / 60 AS gap_minutes, catch_up_rows,
       NOT list_has_any(runs, earlier_runs) AS run_changed
FROM neighbours WHERE {seconds("gap_start", "gap_end")} > 600"""

LATE_ARRIVALS = f"""
SELECT transaction_id, channel, event_timestamp, ingestion_timestamp, run_id,
       {seconds("event_timestamp", "ingestion_timestamp")} AS lag_seconds,
       {utc_date("event_timestamp")} <> {utc_date("ingestion_timestamp")} AS crossed_day
FROM (SELECT DISTINCT ON (transaction_id) * FROM bronze_payments ORDER BY transaction_id, ingestion_timestamp)
WHERE lag_seconds > 600"""

VOLUME_HISTORY = f"WITH {_DAILY_VOLUME_CTES} SELECT * FROM scored_days"

LATEST_VOLUME = f"""
WITH {_DAILY_VOLUME_CTES}
SELECT DISTINCT ON (weekday) weekday, * EXCLUDE (weekday) FROM scored_days ORDER BY weekday, event_date DESC"""

VOLUME_ALERTS = f"""
WITH {_DAILY_VOLUME_CTES}
SELECT event_date, 'gold.fct_payments' AS table_name, 'row_count' AS metric, row_count AS current_value,
       CAST(round_even(baseline_mean - 2 * baseline_stddev, 0) AS BIGINT) || '-'
           || CAST(round_even(baseline_mean + 2 * baseline_stddev, 0) AS BIGINT) AS expected_range,
       round_even(deviation_sigma, 1) AS deviation_sigma,
       (SELECT list(d.row_count ORDER BY d.event_date DESC)[:7] FROM days d
        WHERE d.weekday = s.weekday AND d.event_date <= s.event_date) AS last_7_days,
       'Check the payment stream and the last hourly refresh' AS suggested_action,
       'https://dashboards.example.com/payment-volume' AS dashboard_url
FROM scored_days s WHERE is_anomalous"""

BASELINE_COMPARISON = f"""
WITH {_DAILY_VOLUME_CTES}
SELECT s.weekday, count(*) AS day_count, avg(s.row_count) AS avg_row_count,
       avg(s.row_count) / (SELECT avg(row_count) FROM days WHERE weekday = 6) AS ratio_to_saturday,
       count(*) FILTER (p.is_anomalous) AS plain_alerts, count(*) FILTER (s.is_anomalous) AS seasonal_alerts,
       count(*) FILTER (p.is_anomalous AND s.is_anomalous) AS shared_alerts
FROM scored_days s JOIN {_scored("days", "true", "event_date", "row_count")} p USING (event_date)
GROUP BY s.weekday"""

SEGMENT_SCORES = f"""
WITH {PAYMENTS},
metrics AS (
    SELECT merchant_category, channel, unnest(['row_count', 'amount_thb']) AS metric, day AS event_date,
           unnest([count(*), round(sum(amount_thb), 2)]) AS metric_value
    FROM (SELECT *, {utc_date("event_timestamp")} AS day FROM payments) GROUP BY merchant_category, channel, day)
SELECT * EXCLUDE (deviation_sigma)
FROM {_scored("metrics", "merchant_category, channel, metric, isodow(event_date)", "event_date", "metric_value")}"""

VOLUME_FORECAST = f"""
WITH {PAYMENTS},
counts AS (SELECT channel, {utc_date("event_timestamp")} AS day, count(*) AS y FROM payments GROUP BY ALL),
training AS (
    SELECT channel, isodow(day) AS weekday, day - DATE '2026-01-01' AS x, y,
           avg(x) OVER alike AS mean_x, avg(y) OVER alike AS mean_y, count(*) OVER alike AS alike_days
    FROM counts WHERE day < DATE '2026-04-27' WINDOW alike AS (PARTITION BY channel, isodow(day))),
slopes AS (
    SELECT channel, regr_slope(y - mean_y, x - mean_x) AS slope FROM training
    GROUP BY channel HAVING min(alike_days) >= 2 AND count(DISTINCT weekday) = 7),
horizon AS (SELECT DATE '2026-04-27' + CAST(range AS INTEGER) AS day FROM range(14))
SELECT channel, day AS forecast_date, mean_y + slope * (day - DATE '2026-01-01' - mean_x) AS predicted_count,
       coalesce(y, 0) AS actual_count
FROM slopes
JOIN (SELECT DISTINCT channel, weekday, mean_x, mean_y FROM training) USING (channel)
JOIN horizon ON isodow(day) = weekday
LEFT JOIN counts USING (channel, day)"""

NULL_RATES = f"""
WITH {PAYMENT_MESSAGES}, {PRICE_MESSAGES},
absences AS (
    SELECT 'payments' AS source_topic, arrived_at, unnest(map_entries(MAP {{
        'transaction_id': transaction_id IS NULL, 'sender_national_id': sender_national_id IS NULL,
        'sender_account': sender_account IS NULL, 'receiver_account': receiver_account IS NULL,
        'amount_thb': amount_thb IS NULL, 'merchant_category': merchant_category IS NULL, 'channel': channel IS NULL,
        'event_timestamp': event_timestamp IS NULL, 'is_anomaly': is_anomaly IS NULL}})) AS field
    FROM payment_fields
    UNION ALL
    SELECT 'prices', arrived_at, unnest(map_entries(MAP {{
        'ticker': ticker IS NULL, 'trade_date': trade_date IS NULL, 'open': open IS NULL, 'high': high IS NULL,
        'low': low IS NULL, 'close': close IS NULL, 'volume': volume IS NULL, 'ingested_at': ingested_at IS NULL,
        'is_correction': is_correction IS NULL}}))
    FROM price_fields),
rates AS (
    SELECT source_topic, {utc_date("arrived_at")} AS arrival_date, field.key AS field_name, count(*) AS message_count,
           count(*) FILTER (field.value) AS null_count, null_count / message_count AS null_rate
    FROM absences GROUP BY source_topic, arrival_date, field_name)
SELECT * EXCLUDE (baseline_days, baseline_stddev, deviation_sigma)
FROM {_scored("rates", "source_topic, field_name", "arrival_date", "null_rate")}"""

FIELD_TYPES = f"""
WITH docs AS MATERIALIZED (
    SELECT 'payments' AS source_topic, message_id, arrived_at, doc FROM {with_json_doc("payment_messages")}
    UNION ALL SELECT 'prices', message_id, arrived_at, doc FROM {with_json_doc("price_messages")}),
members AS (
    SELECT source_topic, message_id, arrived_at, entry.key AS field_name, arg_max(entry.type, entry.id) AS kind
    FROM docs, json_each(doc) entry GROUP BY ALL)
SELECT source_topic, field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS message_count, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen,
       if(source_topic = 'payments',
          field_name IN ('transaction_id', 'sender_national_id', 'sender_account', 'receiver_account', 'amount_thb',
                         'merchant_category', 'channel', 'event_timestamp', 'is_anomaly', 'anomaly_type'),
          field_name IN ('ticker', 'trade_date', 'open', 'high', 'low', 'close', 'volume', 'ingested_at',
                         'is_correction', 'correction_for_date')) AS is_declared
FROM members GROUP BY ALL"""

REJECT_TRENDS = f"""
WITH dated AS (
    SELECT *, {utc_date("rejected_at")} AS rejected_date,
           min(rejected_date) OVER (PARTITION BY source_topic, rejection_reason, original_record) AS first_date
    FROM bronze_quarantine)
SELECT rejected_date, source_topic, rejection_reason, count(*) AS row_count,
       count(DISTINCT original_record) FILTER (first_date = rejected_date) AS new_records,
       count(*) / sum(count(*)) OVER (PARTITION BY rejected_date, source_topic) AS share_of_day
FROM dated GROUP BY rejected_date, source_topic, rejection_reason"""

INVALID_BARS = f"""
WITH {BARS}
SELECT * FROM (
    SELECT ticker, trade_date, unnest([
               if(open <= 0 OR high <= 0 OR low <= 0 OR close <= 0, 'non_positive_price', NULL),
               if(high < low, 'high_below_low', NULL),
               if(open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high, 'outside_range', NULL),
               if(volume < 0, 'negative_volume', NULL)]) AS rule_name,
           open, high, low, close, volume
    FROM bars)
WHERE rule_name IS NOT NULL"""

MISSING_DAYS = f"""
WITH {BARS},
neighbours AS (
    SELECT ticker, lag(trade_date) OVER (PARTITION BY ticker ORDER BY trade_date) AS earlier, trade_date AS later
    FROM bars SEMI JOIN tickers USING (ticker))
SELECT ticker, min(trade_date) AS first_missing_date, max(trade_date) AS last_missing_date,
       count(*) AS missing_days, count(is_correction) AS corrected_days
FROM neighbours
JOIN (SELECT DISTINCT trade_date FROM bronze_prices) ON trade_date > earlier AND trade_date < later
LEFT JOIN newest_bars USING (ticker, trade_date)
GROUP BY ticker, earlier"""

FETCH_LATENCY = f"""
SELECT trade_date, count(*) AS ticker_count, median(latency) AS median_latency_seconds,
       max(latency) AS max_latency_seconds, count(*) FILTER (latency > 600) AS late_tickers
FROM (SELECT trade_date, {seconds("trade_date + INTERVAL 11 HOUR", "min(ingested_at)")} AS latency
      FROM bronze_prices WHERE NOT is_correction GROUP BY ticker, trade_date)
GROUP BY trade_date"""

MASKING_BY_RUN = r"""
SELECT run_id, count(*) AS row_count, count(*) FILTER (NOT is_pii_masked) AS flagged_unmasked,
       count(*) FILTER (is_pii_masked AND NOT looks_masked) AS wrongly_flagged,
       min(ingestion_timestamp) FILTER (NOT (is_pii_masked AND looks_masked)) AS first_exposed_at,
       bool_and(is_pii_masked AND looks_masked) AS is_compliant
FROM (
    SELECT *, regexp_full_match(sender_national_id_hash, '[0-9a-f]{64}')
              AND regexp_full_match(sender_account_masked, '(?s)\*{4}.{0,4}')
              AND regexp_full_match(receiver_account_masked, '(?s)\*{4}.{0,4}') AS looks_masked
    FROM bronze_payments)
GROUP BY run_id"""

LINEAGE = f"""
SELECT transaction_id, arg_max(run_id, ingestion_timestamp) AS source_run_id,
       max(ingestion_timestamp) AS source_ingested_at, arg_min(run_id, ingestion_timestamp) AS first_run_id,
       min(ingestion_timestamp) AS first_ingested_at, count(*) AS bronze_rows,
       count(DISTINCT ingestion_timestamp) AS batch_count,
       count(DISTINCT row(is_pii_masked, {_CONTENT_STRUCT})) > 1 AS was_restated
FROM bronze_payments GROUP BY transaction_id HAVING arg_max(is_pii_masked, ingestion_timestamp)"""

RECONCILIATION = """
SELECT event_date, count(*) AS bronze_rows, count(*) FILTER (NOT wins) AS superseded_rows,
       count(*) FILTER (wins AND NOT is_pii_masked) AS unmasked_rows,
       count(*) FILTER (wins AND is_pii_masked) AS silver_rows, sum(amount_thb) AS bronze_amount_thb,
       sum(if(wins AND is_pii_masked, amount_thb, 0)) AS silver_amount_thb
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_timestamp DESC) = 1 AS wins
      FROM bronze_payments)
GROUP BY event_date"""

SILVER_CHANGES = f"""
WITH earlier AS (
    SELECT *, {_CONTENT_STRUCT} AS content
    FROM {latest_masked_payments("(FROM bronze_payments WHERE ingestion_timestamp <= TIMESTAMPTZ '2026-03-01 00:00:00Z')")}),
later AS (
    SELECT *, {_CONTENT_STRUCT} AS content
    FROM {latest_masked_payments("(FROM bronze_payments WHERE ingestion_timestamp <= TIMESTAMPTZ '2026-04-01 00:00:00Z')")})
SELECT transaction_id,
       CASE WHEN earlier.run_id IS NULL THEN 'added' WHEN later.run_id IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type,
       earlier.amount_thb AS old_amount_thb, later.amount_thb AS new_amount_thb,
       earlier.event_timestamp AS old_event_timestamp, later.event_timestamp AS new_event_timestamp
FROM earlier FULL JOIN later USING (transaction_id)
WHERE earlier.content IS DISTINCT FROM later.content"""

WATERMARK_LOSSES = f"""
WITH marked AS (
    SELECT *, max(event_timestamp) OVER earlier AS mark FROM bronze_payments
    WINDOW earlier AS (ORDER BY epoch_us(ingestion_timestamp) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
first_copies AS (
    SELECT DISTINCT ON (transaction_id) *, {seconds("event_timestamp", "mark")} AS lag_seconds
    FROM marked ORDER BY transaction_id, ingestion_timestamp)
SELECT delay_minutes, count(transaction_id) AS lost_payments,
       count(transaction_id) / (SELECT nullif(count(*), 0) FROM first_copies) AS lost_share,
       coalesce(sum(amount_thb), 0) AS lost_amount_thb, count(*) FILTER (is_anomaly) AS lost_anomalies
FROM (SELECT unnest([1, 5, 10, 30, 60, 360, 1440]) AS delay_minutes)
LEFT JOIN first_copies ON lag_seconds > 60 * delay_minutes
GROUP BY delay_minutes"""

ZERO_VOLUME_DAYS = f"""
WITH {_DAILY_VOLUME_CTES},
calendar AS (
    SELECT CAST(unnest(generate_series(min(event_date), DATE '2026-05-10', INTERVAL 1 DAY)) AS DATE) AS event_date
    FROM days)
SELECT event_date, CAST(isodow(event_date) AS INTEGER) AS weekday,
       CAST(event_date - (SELECT max(d.event_date) FROM days d WHERE d.event_date < c.event_date) AS INTEGER)
           AS days_since_payment,
       (SELECT avg(d.row_count) FROM days d
        WHERE isodow(d.event_date) = isodow(c.event_date) AND c.event_date - d.event_date BETWEEN 7 AND 91)
           AS usual_row_count
FROM calendar c ANTI JOIN days USING (event_date) WHERE event_date >= DATE '2026-01-05'"""

OUTLIER_CLOSES = f"""
WITH {BARS},
neighboured AS (
    SELECT ticker, trade_date, close, lag(close) OVER series AS previous_close, lead(close) OVER series AS next_close
    FROM bars WHERE close > 0 WINDOW series AS (PARTITION BY ticker ORDER BY trade_date))
SELECT *, least(close / previous_close, close / next_close) AS ratio
FROM neighboured WHERE close >= 5 * previous_close AND close >= 5 * next_close
UNION ALL
SELECT *, greatest(close / previous_close, close / next_close)
FROM neighboured WHERE 5 * close <= previous_close AND 5 * close <= next_close"""
