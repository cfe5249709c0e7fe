"""DuckDB reference queries for the fraud jobs, written for clarity rather than scalability."""

from tallylake.plans.shared_sql import (
    PAYMENT_MESSAGES,
    PAYMENTS,
    hashed,
    seconds,
    time_bucket_start,
    utc_date,
)

_METRICS_CTES = f"""{PAYMENTS},
measured AS (
    SELECT *, count(*) OVER recent AS window_payments,
           count(DISTINCT receiver_account_masked) OVER recent AS window_receivers,
           sum(amount_thb) OVER recent AS window_amount_thb,
           count(*) OVER earlier AS prior_count, avg(amount_thb) OVER earlier AS prior_avg_thb,
           amount_thb / prior_avg_thb AS spike_ratio,
           count(*) OVER (PARTITION BY sender_national_id_hash, bucket_start) AS in_bucket,
           rank() OVER (
               PARTITION BY sender_national_id_hash, {utc_date("event_timestamp")} ORDER BY bucket_start
           ) - 1 AS before_bucket
    FROM (SELECT *, {time_bucket_start("event_timestamp", 30)} AS bucket_start FROM payments)
    WINDOW recent AS (PARTITION BY sender_national_id_hash ORDER BY epoch_us(event_timestamp)
                      RANGE BETWEEN 90000000 PRECEDING AND CURRENT ROW),
           earlier AS (PARTITION BY sender_national_id_hash ORDER BY epoch_us(event_timestamp)
                       RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))"""

_CONFUSION_COUNTS = """count(*) FILTER (flagged AND positive) AS true_positives,
       count(*) FILTER (flagged AND NOT positive) AS false_positives,
       count(*) FILTER (NOT flagged AND positive) AS false_negatives"""

VELOCITY_BURSTS = f"""
WITH {_METRICS_CTES}
SELECT transaction_id, sender_national_id_hash, event_timestamp, window_payments, window_receivers, window_amount_thb
FROM measured WHERE window_receivers >= 8"""

AMOUNT_SPIKES = f"""
WITH {_METRICS_CTES}
SELECT transaction_id, sender_national_id_hash, event_timestamp, amount_thb, prior_count, prior_avg_thb, spike_ratio
FROM measured WHERE round(spike_ratio, 6) >= 40"""

DORMANT_SPIKES = f"""
WITH {_METRICS_CTES}
SELECT sender_national_id_hash, bucket_start, count(*) AS payment_count, before_bucket AS prior_count,
       sum(amount_thb) AS total_amount_thb
FROM measured WHERE in_bucket >= 15 AND before_bucket <= 2 GROUP BY ALL"""

RULE_SCORECARD = f"""
WITH {_METRICS_CTES},
flags AS (
    SELECT is_anomaly, anomaly_type, window_receivers >= 8 AS velocity,
           coalesce(round(spike_ratio, 6) >= 40, false) AS amount, in_bucket >= 15 AND before_bucket <= 2 AS dormant
    FROM measured),
trials AS (
    SELECT rule_name,
           CASE rule_name WHEN 'velocity_burst' THEN velocity WHEN 'amount_spike' THEN amount
                          WHEN 'dormant_spike' THEN dormant ELSE velocity OR amount OR dormant END AS flagged,
           is_anomaly AND (rule_name = 'any_rule' OR anomaly_type IS NOT DISTINCT FROM rule_name) AS positive
    FROM (SELECT unnest(['velocity_burst', 'amount_spike', 'dormant_spike', 'any_rule']) AS rule_name)
    LEFT JOIN flags ON true)
SELECT rule_name, {_CONFUSION_COUNTS},
       true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
       true_positives / nullif(true_positives + false_negatives, 0) AS recall_rate
FROM trials GROUP BY rule_name"""

SPIKE_FACTOR_SCORES = f"""
WITH {_METRICS_CTES},
trials AS (
    SELECT CAST(range AS INTEGER) AS factor, coalesce(round(spike_ratio, 6) >= factor, false) AS flagged,
           is_anomaly AND anomaly_type IS NOT DISTINCT FROM 'amount_spike' AS positive
    FROM range(2, 81) LEFT JOIN measured ON true),
scores AS (
    SELECT factor, {_CONFUSION_COUNTS},
           if(true_positives = 0, 0, 2 * true_positives / (2 * true_positives + false_positives + false_negatives))
               AS f1_score
    FROM trials GROUP BY factor)
SELECT *, row_number() OVER (ORDER BY f1_score DESC, factor DESC) = 1 AS is_best FROM scores"""

FRAUD_CASES = f"""
WITH {PAYMENTS},
anomalous AS (SELECT * REPLACE (coalesce(anomaly_type, 'unknown') AS anomaly_type) FROM payments WHERE is_anomaly),
paused AS (
    SELECT *, {seconds("lag(event_timestamp) OVER series", "event_timestamp")} AS pause
    FROM anomalous WINDOW series AS (PARTITION BY sender_national_id_hash, anomaly_type ORDER BY event_timestamp)),
numbered AS (
    SELECT *, count(*) FILTER (pause > 90) OVER series AS case_number
    FROM paused WINDOW series AS (PARTITION BY sender_national_id_hash, anomaly_type ORDER BY event_timestamp))
SELECT sender_national_id_hash, anomaly_type, min(event_timestamp) AS case_start, max(event_timestamp) AS case_end,
       count(*) AS payment_count, count(DISTINCT receiver_account_masked) AS receiver_count,
       sum(amount_thb) AS total_amount_thb
FROM numbered GROUP BY sender_national_id_hash, anomaly_type, case_number"""

CLIPPED_BASELINES = f"""
WITH RECURSIVE {PAYMENTS},
remaining AS (
    SELECT sender_national_id_hash, amount_thb, 0 AS pass FROM payments
    UNION ALL
    SELECT sender_national_id_hash, amount_thb, pass + 1
    FROM (
        SELECT *, coalesce(round((amount_thb - avg(amount_thb) OVER sender)
                                 / nullif(stddev_samp(amount_thb) OVER sender, 0), 6) > 3, false) AS is_outlier
        FROM remaining WINDOW sender AS (PARTITION BY sender_national_id_hash))
    QUALIFY bool_or(is_outlier) OVER (PARTITION BY sender_national_id_hash) AND NOT is_outlier),
passes AS (
    SELECT sender_national_id_hash, pass, count(*) AS kept, avg(amount_thb) AS mean, max(amount_thb) AS highest
    FROM remaining GROUP BY ALL)
SELECT sender_national_id_hash, max(kept) AS payment_count, min(kept) AS kept_count,
       arg_max(mean, pass) AS typical_amount_thb, min(highest) AS max_kept_thb, max(pass) AS rounds
FROM passes GROUP BY ALL"""

ACCOUNT_RINGS = f"""
WITH RECURSIVE {PAYMENT_MESSAGES},
links AS MATERIALIZED (
    SELECT {hashed("sender_account")} AS a, {hashed("receiver_account")} AS b FROM valid_payments
    WHERE is_anomaly AND sender_account <> receiver_account AND '' NOT IN (sender_account, receiver_account)),
edges AS MATERIALIZED (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach AS (
    SELECT a AS account_hash, a AS start FROM edges
    UNION
    SELECT b, start FROM reach JOIN edges ON a = account_hash WHERE start < b),
members AS (SELECT account_hash, min(start) AS ring_id FROM reach GROUP BY account_hash)
SELECT account_hash, ring_id, count(*) OVER ring AS ring_size, count(a) OVER ring AS ring_senders
FROM members LEFT JOIN (SELECT DISTINCT a FROM links) ON a = account_hash
WINDOW ring AS (PARTITION BY ring_id)"""

TRACED_FUNDS = f"""
WITH RECURSIVE {PAYMENT_MESSAGES},
chains AS (
    SELECT transaction_id, 0 AS hops, transaction_id AS origin, receiver_account, amount_thb, event_timestamp
    FROM first_deliveries WHERE is_anomaly AND anomaly_type = 'amount_spike'
    UNION
    SELECT b.transaction_id, hops + 1, origin, b.receiver_account, b.amount_thb, b.event_timestamp
    FROM chains a JOIN first_deliveries b ON b.sender_account = a.receiver_account AND b.sender_account <> ''
    WHERE b.event_timestamp > a.event_timestamp AND {seconds("a.event_timestamp", "b.event_timestamp")} <= 72 * 3600)
SELECT DISTINCT ON (transaction_id) transaction_id, hops, origin AS origin_transaction_id, amount_thb, event_timestamp
FROM chains ORDER BY transaction_id, hops, origin"""

COLLECTING_ACCOUNTS = f"""
WITH {PAYMENT_MESSAGES}
SELECT {hashed("receiver_account")} AS account_hash,
       count(DISTINCT sender_account) FILTER (is_anomaly) AS anomalous_senders,
       count(*) FILTER (is_anomaly) AS anomalous_payments, sum(amount_thb) FILTER (is_anomaly) AS anomalous_amount_thb,
       anomalous_payments / count(*) AS anomalous_share
FROM first_deliveries WHERE sender_account <> receiver_account AND '' NOT IN (sender_account, receiver_account)
GROUP BY receiver_account HAVING anomalous_senders >= 3"""
